"""Corpus preprocessing pipeline: language filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The four filters
return rows of ``docs`` unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from fitloom.llm import bpe
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.exact_dedup import drop_exact_duplicates
from fitloom.llm.language_id import drop_unidentified, fit_languages
from fitloom.llm.minhash import MinHash
from fitloom.llm.near_dedup import drop_near_duplicates
from fitloom.llm.tables import load_vocabulary, read_text_table
from fitloom.session import new_scratch_path
from fitloom.sources import filesystem


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labels in ``docs`` and drop documents not mainly in one of those languages.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes the row from training.
    """
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the smallest id in each cluster.

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs, MinHash(percent=80, shingle_words=5))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_text_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 of the decoded text. Null and empty texts have no tokens."""
    return bpe.encode(docs, load_vocabulary(), round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared scratch directory and read back. It is deleted once
    the next stage completes, so at most two copies of the corpus are stored there at a time.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_path = new_scratch_path(spark, name)
        result_df.write.parquet(output_path)
        if previous_path:
            filesystem.drop(spark, previous_path)
        docs = spark.read.schema(result_df.schema).parquet(output_path)
        previous_path = output_path
    return docs
