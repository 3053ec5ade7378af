"""Batch tokenization with dictionary encoding, so that expensive work runs once per distinct word."""

import sys
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from fitloom.llm.ragged import Ragged, hash_windows

SEPARATOR = 0
SINGLE_CHAR_WORD = 255

# Avoid functools.cache: its wrapper cannot be unpickled on executors that do not have this package installed.
_CHARACTER_CLASS_CACHE: dict[str, np.ndarray] = {}


@dataclass(frozen=True)
class WordBatch:
    """A tokenized batch: its vocabulary, the word IDs of each text, and each token's start offset in the batch."""

    vocabulary: Ragged
    numbers: Ragged
    batch_starts: np.ndarray
    text_starts: np.ndarray

    def hashes(self) -> Ragged:
        """Return the 64-bit word hashes of each text. Hashes are stable across batches."""
        words = self.vocabulary.to_bytes().to_numpy(zero_copy_only=False)
        return self.numbers.mapped(
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        )

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token, given batch-level token indices."""
        return np.searchsorted(self.numbers.offsets, token_indices, side="right") - 1

    def bounds(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the given tokens within their texts."""
        starts = (
            self.batch_starts[token_indices]
            - self.text_starts[self.text_of(token_indices)]
        )
        return (
            starts,
            starts + self.vocabulary.lengths[self.numbers.values[token_indices]],
        )


def character_class_mask(character_class: str) -> np.ndarray:
    """Return a boolean mask, indexed by code point, for a character class such as ``[\\p{L}\\p{N}]``."""
    if character_class not in _CHARACTER_CLASS_CACHE:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        mask = np.zeros(len(all_chars), bool)
        for match in regex.finditer(f"{character_class}+", all_chars):
            mask[match.start() : match.end()] = True
        _CHARACTER_CLASS_CACHE[character_class] = mask
    return _CHARACTER_CLASS_CACHE[character_class]


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32_bytes = Ragged.from_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def split_words(texts: Ragged, char_classes: np.ndarray) -> WordBatch:
    """Split texts into maximal runs of one character class, skipping SEPARATOR. Classes are bytes or booleans."""
    char_classes = char_classes.view(np.uint8)
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) | (
        char_classes[1:] == SINGLE_CHAR_WORD
    )
    is_boundary[texts.offsets] = True
    in_word = char_classes != SEPARATOR
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    inclusive_ends = np.flatnonzero(is_boundary[1:] & in_word)
    vocabulary, word_ids = Ragged.from_lengths(
        texts.values.compress(in_word), inclusive_ends + 1 - starts
    ).distinct()
    return WordBatch(
        vocabulary,
        Ragged(word_ids, np.searchsorted(starts, texts.offsets)),
        starts,
        texts.offsets,
    )


def lower_case_words(texts: pa.Array, char_class_table: np.ndarray) -> WordBatch:
    """Lowercase and tokenize each text, given the class of each code point. Offsets are in code points."""
    characters = code_points(pc.utf8_lower(texts))
    return split_words(characters, char_class_table[characters.values])


def character_ngrams(words: Ragged, orders: Iterable[int], bits: int) -> Ragged:
    """Return ``bits``-bit hashes of the character n-grams of each word, padded with a space on both sides."""
    pad_positions = np.repeat(words.offsets, 2)[1:-1]
    padded = Ragged.from_lengths(
        np.insert(words.values, pad_positions, ord(" ")), words.lengths + 2
    )
    orders = np.array(orders)
    hashes = [
        hash_windows(padded.values, range(order), order) >> np.uint64(64 - bits)
        for order in orders
    ]
    ngrams = np.stack(hashes, axis=1, dtype=np.int32, casting="unsafe")[
        padded.room()[:, None] >= orders
    ]
    return Ragged.from_lengths(
        ngrams, np.maximum(padded.lengths[:, None] - orders + 1, 0).sum(axis=1)
    )
