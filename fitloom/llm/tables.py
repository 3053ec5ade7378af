"""Text table schemas and reader, the 20% holdout split, and tokenizer loading."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fitloom.llm.vocabulary import Vocabulary

DEFAULT_TOKENIZER = "word_bpe_49k.json"

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from classifier training. Null IDs are not held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % 5)
        .eqNullSafe(0)
        .alias("held_out")
    )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, or the default tokenizer in ``TOKENIZER_DIR`` if no path is given."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Vocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
