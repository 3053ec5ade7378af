"""Count BPE tokens with vectorized merges over batches of pre-tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from fitloom.llm.documents import map_slices, sanitized_text
from fitloom.llm.vocabulary import Vocabulary


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, in a single scan with no shuffle.

    A batch's distinct pre-tokens are stored in one ragged array. Each step merges the lowest-ranked pair in every
    sequence, and only the final sequence lengths are kept, so per-text token IDs are never materialized. No special
    tokens are added, and a special token that appears in the text counts as one token.

    Null and empty texts have 0 bytes and 0 tokens, and long texts are not truncated. If identical pairs overlap, the
    leftmost is merged. Null IDs are preserved, duplicate rows are each counted, and empty input produces empty output.
    """

    def count_batch(texts: pa.Array) -> dict:
        pre_tokens, pre_token_indices = vocabulary.unmerged(texts)
        token_counts = np.zeros(len(pre_tokens), np.int32)
        for finished_indices, symbols in vocabulary.merge_in_step(pre_tokens):
            token_counts[finished_indices] = symbols.lengths
        return {"n_tokens": pre_token_indices.mapped(token_counts).sums()}

    texts = docs.select("doc_id", sanitized_text()).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    return map_slices(texts, "text", "n_tokens long", count_batch)
