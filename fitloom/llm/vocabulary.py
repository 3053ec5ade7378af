"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file, with vectorized merges."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from fitloom.llm.pre_tokens import BYTE_TO_UNICODE, PreTokenizer
from fitloom.llm.ragged import Ragged

_NO_MERGE = np.iinfo(np.uint32).max
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class Vocabulary:
    """Lookup tables for a tokenizer. The file is read on the driver, so executors do not need a copy."""

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(config)
        token_to_id = tokenizer.get_vocab()
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self.pre_tokenize = PreTokenizer(tokenizer, config, special_tokens)
        self.tokens = pa.array(
            [
                tokenizer.id_to_token(token_id)
                for token_id in range(max(token_to_id.values()) + 1)
            ]
        )
        self.decodes_bytes = config["decoder"] is not None

        def get_base_token_ids(suffix: str) -> np.ndarray:
            return np.array(
                [token_to_id[chr(c) + suffix] for c in BYTE_TO_UNICODE]
                + [token_to_id[s] for s in special_tokens],
                np.int32,
            )

        self._inner_ids = get_base_token_ids("")
        self._final_ids = get_base_token_ids(
            config["model"].get("end_of_word_suffix") or ""
        )
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self.merges = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs],
            np.int32,
        ).reshape(-1, 3)
        _check_merge_order(self.merges, len(self.tokens))
        self._ranked_pairs = pd.Index(
            self._pair_keys(self.merges[:, 0], self.merges[:, 1])
        )

    def unmerged(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return a table of pre-tokens with one token ID per byte, and each text's row indices into that table."""
        pre_tokens, pre_token_indices = self.pre_tokenize(texts)
        symbols = pre_tokens.mapped(self._inner_ids)
        last_indices = pre_tokens.offsets[1:] - 1
        symbols.values[last_indices] = self._final_ids[pre_tokens.values[last_indices]]
        return symbols, pre_token_indices

    def merge_in_step(self, sequences: Ragged) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Apply BPE to a batch of non-empty sequences, merging each sequence's lowest-ranked pair at every step.

        Each step yields the indices and symbols of the sequences that have no merges left.
        """
        indices = np.arange(len(sequences))
        symbols = sequences.holding(sequences.values.copy())
        ranks = self._ranks(symbols.values, np.roll(symbols.values, -1))
        while len(indices):
            ranks[symbols.offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, symbols.offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            yield indices[~can_merge], symbols.take(np.flatnonzero(~can_merge))

            keep_mask = symbols.per_value(can_merge)
            positions = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == symbols.per_value(min_ranks)))
            )
            symbols.values[positions] = self.merges[ranks[positions], 2]
            is_merged = np.zeros(len(keep_mask), bool)
            is_merged[positions], keep_mask[positions + 1] = True, False
            lengths = symbols.lengths - np.diff(
                np.searchsorted(positions, symbols.offsets)
            )
            indices = indices[can_merge]
            symbols = Ragged.from_lengths(symbols.values[keep_mask], lengths[can_merge])
            ranks = ranks[keep_mask]
            merged_positions = np.flatnonzero(is_merged[keep_mask])
            for left in (merged_positions - 1, merged_positions):
                ranks[left] = self._ranks(
                    symbols.values[left], symbols.values.take(left + 1, mode="wrap")
                )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Missing pairs get -1, which wraps to ``_NO_MERGE`` when cast to uint32."""
        return self._ranked_pairs.get_indexer(self._pair_keys(left, right)).astype(
            np.uint32
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.tokens) + right


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (as in "aaaa"), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        != "ByteLevel"
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = {option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)}
    unsupported |= {
        option
        for token in config["added_tokens"]
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if token[option]
    }
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.add(config["decoder"]["type"])
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(unsupported))}"
        )


def _check_merge_order(merges: np.ndarray, n_tokens: int) -> None:
    """Validate that every merge is ranked after the merges that produce its inputs.

    Merging all occurrences of a pair at once matches left-to-right merging only if no merge enables a lower-ranked one.
    """
    created_at_rank = np.full(n_tokens, -1)
    np.maximum.at(created_at_rank, merges[:, 2], np.arange(len(merges)))
    if (created_at_rank[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
        raise ValueError(
            "every merge must be listed after the merges that make its parts"
        )
