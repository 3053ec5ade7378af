"""b-bit MinHash sketches of word shingles (Li and König, "b-Bit Minwise Hashing", 2010)."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.llm.documents import map_slices, row_key_columns, sanitized_text
from fitloom.llm.ragged import Ragged, hash_windows, iter_chunk_ranges
from fitloom.llm.words import WordBatch, split_words

_CACHE_BLOCK_SHINGLES = 2**15


@dataclass(frozen=True)
class MinHash:
    """Settings for MinHash near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``percent`` percent. A sketch stores the lowest ``bits`` bits of ``bands`` x ``band_rows`` MinHash values.

    With the defaults, LSH banding misses 1 in 4 million pairs at exactly 85% similarity and 1 in 17,000 at 80%.
    The signature estimate rejects a pair at the threshold with probability at most ``miss_rate``.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    bits: int = 2
    miss_rate: float = 1e-7
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or not 0 < self.bits <= 16
            or self.shingle_words < 1
        ):
            raise ValueError(
                "percent must be 1 to 100, bits 1 to 16, and shingle_words positive"
            )
        if self.n_minima < 64 or self.n_minima % 64:
            raise ValueError(
                "bands x band_rows must be a multiple of 64, so that signatures fill whole words"
            )

    @property
    def n_minima(self) -> int:
        return self.bands * self.band_rows

    def corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        """Estimate Jaccard similarity from the number of matching hashes, correcting for a 2^-bits collision rate."""
        collision_prob = 2.0**-self.bits
        return (n_matches / self.n_minima - collision_prob) / (1 - collision_prob)

    def lowest_plausible_estimate(self) -> float:
        """Return the estimate cutoff whose false negative rate at the threshold is at most ``miss_rate``."""
        n = self.n_minima
        p_mismatch = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        cdf = accumulate(
            math.comb(n, k) * (1 - p_mismatch) ** k * p_mismatch ** (n - k)
            for k in range(n + 1)
        )
        return self.corrected(sum(prob <= self.miss_rate for prob in cdf))

    def estimates(self, signatures: pa.Array) -> np.ndarray:
        """Estimate pairwise Jaccard similarities for a small batch of signatures using XOR and popcount."""
        packed = Ragged.from_bytes(signatures, np.uint64).values.reshape(
            len(signatures), self.bits, -1
        )
        n_matches = np.full((len(packed), len(packed)), self.n_minima, np.float32)
        for bit_planes in packed.T:
            n_matches -= np.bitwise_count(
                np.bitwise_or.reduce([plane[:, None] ^ plane for plane in bit_planes])
            )
        return self.corrected(n_matches.astype(float))


def compute_sketches(docs: DataFrame, settings: MinHash) -> DataFrame:
    """Return each row's key columns, ``n_shingles``, ``set_digest``, packed ``signature`` and ``bands``.

    ``set_digest`` is a hash of the full shingle set. The signature is stored as bit planes: the lowest bit of every
    MinHash value, then the second bit, and so on. Band keys are computed before the values are truncated, because
    using only a few bits would put unrelated texts in the same bucket.
    """
    coefficients = np.random.default_rng(settings.seed).integers(
        0, 2**64, (2, settings.n_minima), np.uint64
    )
    multipliers, band_weights = coefficients | np.uint64(1)

    def sketch_batch(texts: pa.Array) -> dict:
        words = _pad_short_texts(
            _tokenize_words(texts).hashes(), settings.shingle_words
        )
        windows = words.holding(
            hash_windows(words.values, range(settings.shingle_words))
        )
        sets = windows.where(words.room() >= settings.shingle_words).as_sets()
        min_hashes = _compute_min_hashes(sets, multipliers)
        bit_planes = np.stack(
            [(min_hashes >> np.uint64(bit)) % 2 == 1 for bit in range(settings.bits)],
            axis=1,
        )
        return {
            "n_shingles": sets.lengths,
            "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": [
                packed.tobytes() for packed in np.packbits(bit_planes, axis=2)
            ],
            "bands": (min_hashes * band_weights)
            .reshape(len(sets), settings.bands, -1)
            .sum(axis=2)
            .view(np.int64),
        }

    schema = "n_shingles long, set_digest binary, signature binary, bands array<long>"
    return map_slices(
        docs.select(*row_key_columns(), sanitized_text()), "text", schema, sketch_batch
    )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Build exact shingle sets for a small batch of texts. Shingles are dictionary-encoded, so ids never collide."""
    word_ids = _tokenize_words(texts).numbers
    words = _pad_short_texts(word_ids.holding(word_ids.values + 1), shingle_words)
    starts = words.holding(np.arange(len(words.values), dtype=np.int32)).where(
        words.room() >= shingle_words
    )
    windows = np.stack(
        [words.values[starts.values + offset] for offset in range(shingle_words)],
        axis=1,
    )
    _, shingle_ids = Ragged(
        windows.ravel(), np.arange(len(windows) + 1) * shingle_words
    ).distinct()
    return starts.holding(shingle_ids).as_sets()


def _tokenize_words(texts: pa.Array) -> WordBatch:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    characters = Ragged.from_bytes(pc.ascii_lower(texts))
    is_space = (characters.values == 0x20) | (
        (characters.values >= 0x09) & (characters.values <= 0x0D)
    )
    return split_words(characters, ~is_space)


def _pad_short_texts(words: Ragged, width: int) -> Ragged:
    """Zero-pad non-empty texts to at least ``width`` words, the length of one shingle."""
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return Ragged.from_lengths(padded, words.lengths + pad_lengths)


def _compute_min_hashes(sets: Ragged, multipliers: np.ndarray) -> np.ndarray:
    """Return a set-by-hash-function matrix of minimum 32-bit multiply-shift hashes, with 0 for empty sets."""
    non_empty = np.flatnonzero(sets.lengths)
    min_hashes = np.zeros((len(sets), len(multipliers)), np.uint64)
    for start, end in iter_chunk_ranges(sets.lengths[non_empty], _CACHE_BLOCK_SHINGLES):
        chunk = sets.take(non_empty[start:end])
        hashes, starts = np.empty_like(chunk.values), chunk.offsets[:-1]
        minima = [
            np.minimum.reduceat(np.multiply(chunk.values, factor, out=hashes), starts)
            for factor in multipliers
        ]
        min_hashes[non_empty[start:end]] = np.transpose(minima)
    return min_hashes >> np.uint64(32)
