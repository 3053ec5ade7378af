"""Batch pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer, normalizers

from fitloom.llm.ragged import Ragged
from fitloom.llm.words import SEPARATOR, SINGLE_CHAR_WORD, code_points, split_words

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
BYTE_TO_UNICODE = np.where(_IS_VISIBLE, np.arange(256), 0xFF + np.cumsum(~_IS_VISIBLE))

# Settings that identify tokenizers which split lowercased text into words, single digits and runs of symbols.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LETTER, _SIGN, _CONTRACTION = 1, 2, 3
_FIRST_SPECIAL_CODE_POINT = 0x200
_END_OF_LETTER_PLANES = 0x40000
_DOTTED_CAPITAL_I = "İ"


class PreTokenizer:
    """Splits texts into pre-tokens exactly as configured in a tokenizer file.

    Each pre-token is a sequence of units, where a unit is a byte value or 256 + the index of a special token.

    By default, the tokenizer's own rules are applied one text at a time. For word-splitting tokenizers, NFC-normalized
    texts without special tokens take an equivalent fast path that uses character lookup tables built from those rules.
    """

    def __init__(
        self, tokenizer: Tokenizer, settings: dict, special_tokens: Sequence[str]
    ):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token: chr(_FIRST_SPECIAL_CODE_POINT + index)
            for index, token in enumerate(special_tokens)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._any_special = re.compile(f"({special_pattern or '(?!)'})")
        self._unit_of = (
            np.arange(_FIRST_SPECIAL_CODE_POINT + len(special_tokens))
            - _FIRST_SPECIAL_CODE_POINT
            + 256
        )
        self._unit_of[BYTE_TO_UNICODE] = np.arange(256)
        self._splits_words = (settings["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS
        self._splits_words &= (
            settings["pre_tokenizer"].get("pretokenizers") == _WORD_SPLITTERS
        )
        self._lower_case, self._kind_of = _build_character_tables()

    def __call__(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return a mostly deduplicated table of pre-tokens, and each text's indices into that table."""
        is_plain = np.array([self._is_plain(text) for text in texts.to_pylist()], bool)
        fast_vocab, fast_ids = self._by_tables(texts.filter(is_plain))
        fallback_vocab, fallback_ids = self._by_rules(texts.filter(~is_plain))
        ids = Ragged.stacked(
            fast_ids, fallback_ids.holding(fallback_ids.values + len(fast_vocab))
        )
        return Ragged.stacked(fast_vocab, fallback_vocab), ids.take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _is_plain(self, text: str) -> bool:
        # The dotted capital I is the only character that lowercases to two characters.
        if (
            not self._splits_words
            or _DOTTED_CAPITAL_I in text
            or any(token in text for token in self._specials)
        ):
            return False
        return unicodedata.is_normalized("NFC", text)

    def _by_rules(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        def split(part: str) -> list[str]:
            if part in self._specials:
                return [self._specials[part]]
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            return [token for token, _ in self._splitter.pre_tokenize_str(normalized)]

        token_lists = [
            [p for part in self._any_special.split(text) for p in split(part)]
            for text in texts.to_pylist()
        ]
        encoded = (
            pa.array(token_lists, pa.list_(pa.string())).flatten().dictionary_encode()
        )
        ids = Ragged.from_lengths(
            encoded.indices.to_numpy(), [len(tokens) for tokens in token_lists]
        )
        return code_points(encoded.dictionary).mapped(self._unit_of), ids

    def _by_tables(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        characters = code_points(texts)
        characters = characters.holding(self._lower_case[characters.values])
        words = split_words(
            characters, _mark_contractions(characters, self._kind_of[characters.values])
        )
        char_codes = words.vocabulary.values
        utf8_bytes = np.frombuffer(
            char_codes.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_widths = (
            np.uint8(1)
            + (char_codes >= 0x80)
            + (char_codes >= 0x800)
            + (char_codes >= 0x10000)
        )
        return (
            Ragged.from_lengths(
                utf8_bytes, words.vocabulary.holding(byte_widths).sums()
            ),
            words.numbers,
        )


def _mark_contractions(characters: Ragged, categories: np.ndarray) -> np.ndarray:
    """Assign each contraction a different category from its neighbours, skipping apostrophes that follow a symbol."""
    starts = np.flatnonzero(characters.values == ord("'"))
    text_indices = np.searchsorted(characters.offsets, starts, side="right") - 1
    can_start = (starts == characters.offsets[text_indices]) | (
        categories[starts - 1] != _SIGN
    )
    for contraction in _CONTRACTIONS:
        candidates = np.flatnonzero(
            can_start
            & (starts + len(contraction) <= characters.offsets[text_indices + 1])
        )
        positions = starts[candidates, None] + np.arange(len(contraction))
        is_match = (characters.values[positions] == [*map(ord, contraction)]).all(
            axis=1
        )
        categories[positions[is_match]] = _CONTRACTION + candidates[is_match, None] % 2
    return categories


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and category lookup tables by code point, using the ``tokenizers`` package's Unicode version."""
    char_codes = np.setdiff1d(
        np.r_[:0xD800, 0xE000:_END_OF_LETTER_PLANES],
        ord(_DOTTED_CAPITAL_I),
        assume_unique=True,
    )
    all_chars = char_codes.astype("<u4").tobytes().decode("utf-32-le")

    def apply_normalizer(normalizer: normalizers.Normalizer) -> np.ndarray:
        return np.frombuffer(
            normalizer.normalize_str(all_chars).encode("utf-32-le"), "<u4"
        )

    lowercase = np.arange(sys.maxunicode + 1, dtype="<u4")
    categories = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    lowercase[char_codes] = apply_normalizer(normalizers.Lowercase())
    for character_class, category in (
        (r"\p{L}", _LETTER),
        (r"\p{N}", SINGLE_CHAR_WORD),
        (r"\s", SEPARATOR),
    ):
        categories[
            apply_normalizer(normalizers.Replace(Regex(f"[^{character_class}]+"), ""))
        ] = category
    return lowercase, categories
