"""BPE encoding using forced token boundaries, and BPE decoding.

If a byte pair does not occur in any vocabulary token, no merge can span it. Pre-tokens are split at every such
boundary. The resulting fragments are shorter and repeat more often, so each distinct fragment is encoded once and the
results are concatenated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from fitloom.llm.documents import map_slices, sanitized_text
from fitloom.llm.pre_tokens import BYTE_TO_UNICODE
from fitloom.llm.ragged import Ragged
from fitloom.llm.vocabulary import Vocabulary

_UNICODE_TO_BYTE = {
    int(code_point): byte for byte, code_point in enumerate(BYTE_TO_UNICODE)
}


class ForcedBoundaries:
    """Lookup table of byte pairs that occur in no token. Word-final bytes have their own tokens, so count separately."""

    def __init__(self, vocabulary: Vocabulary):
        base_tokens = np.setdiff1d(vocabulary.merges[:, :2], vocabulary.merges[:, 2])
        self._place = np.full(len(vocabulary.tokens), len(base_tokens), np.int32)
        self._place[base_tokens] = np.arange(len(base_tokens))
        self._is_forced = np.ones((len(base_tokens) + 1, len(base_tokens) + 1), bool)
        # Every adjacent byte pair in a token was joined by one of the merges that built the token.
        first = self._place.copy()
        last = self._place.copy()
        for left, right, merged in vocabulary.merges.tolist():
            self._is_forced[last[left], first[right]] = False
            first[merged], last[merged] = first[left], last[right]

    def cut(self, pre_tokens: Ragged) -> tuple[Ragged, Ragged]:
        """Split unmerged pre-tokens, returning the distinct fragments and each pre-token's fragment indices."""
        indices = self._place[pre_tokens.values]
        return pre_tokens.pieces(self._is_forced[indices[:-1], indices[1:]])


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Encode each document to ``doc_id`` and ``token_ids`` in a single scan, without a shuffle.

    With ``round_trip``, a ``decoded`` column holds the output of ``decode``, which saves a second pass through Python.
    No special tokens are added, but a special token's string in the text is encoded as that token.

    Null and empty texts produce no token ids, and long texts are not truncated. When identical pairs overlap, the
    leftmost is merged. Null ids pass through, duplicate rows are each encoded, and empty input returns no rows.
    """
    boundaries = ForcedBoundaries(vocabulary)

    def encode_batch(texts: pa.Array) -> dict:
        pre_tokens, pre_tokens_by_text = vocabulary.unmerged(texts)
        fragments, fragments_by_pre_token = boundaries.cut(pre_tokens)
        ids = (
            _encode_fragments(fragments, vocabulary)
            .joined(fragments_by_pre_token)
            .joined(pre_tokens_by_text)
        )
        return {
            "token_ids": ids.to_lists(),
            "decoded": _decode_token_ids(ids, vocabulary) if round_trip else None,
        }

    output_schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return map_slices(
        docs.select("doc_id", sanitized_text()), "text", output_schema, encode_batch
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded``. Special tokens are preserved.

    A tokenizer with a byte-level decoder reconstructs the text. One without a decoder returns the raw token strings
    joined by spaces. Null and unknown token ids are skipped; null and empty lists decode to empty strings.
    """

    def decode_batch(id_lists: pa.Array) -> dict:
        ids = Ragged.from_lengths(
            id_lists.flatten().fill_null(-1).to_numpy(),
            id_lists.value_lengths().to_numpy(),
        )
        ids = ids.where((ids.values >= 0) & (ids.values < len(vocabulary.tokens)))
        return {
            "decoded": _decode_token_ids(
                ids.where(np.asarray(vocabulary.tokens.is_valid())[ids.values]),
                vocabulary,
            )
        }

    token_ids = encoded.select(
        "doc_id", coalesce("token_ids", array()).alias("token_ids")
    )
    return map_slices(token_ids, "token_ids", "decoded string", decode_batch)


def _encode_fragments(fragments: Ragged, vocabulary: Vocabulary) -> Ragged:
    if not len(fragments):
        return fragments
    indices, symbols = zip(*vocabulary.merge_in_step(fragments))
    return Ragged.stacked(*symbols).take(np.argsort(np.concatenate(indices)))


def _decode_token_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array | list[str]:
    tokens = ids.to_lists(vocabulary.tokens.take(ids.values))
    if not vocabulary.decodes_bytes:
        return pc.binary_join(tokens, " ")
    joined_tokens = pc.binary_join(tokens, "").to_pylist()
    return [
        text.translate(_UNICODE_TO_BYTE)
        .encode("latin-1", "replace")
        .decode(errors="replace")
        for text in joined_tokens
    ]
