"""A size-bounded Bloom filter, built with Spark and probed in tasks with NumPy."""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    lit,
    shiftrightunsigned,
)

# At this many keys, the false positive rate is about one in six.
CAPACITY = 2**26

# Caps the filter at 2^22 words (32 MB). More keys raise the false positive rate but never cause false negatives.
_MAX_INDEX_BITS = 22
# A key's top bits select a 64-bit word; the six bits at each of these shifts select a bit within that word.
_PROBE_SHIFTS = (36, 30, 24, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, column: str, n_keys: int) -> "BloomFilter":
        index_bits = min(max(n_keys.bit_length(), 1), _MAX_INDEX_BITS)
        bits = [
            call_function(
                "shiftleft", lit(1).cast("long"), _extract_six_bits(column, shift)
            )
            for shift in _PROBE_SHIFTS
        ]
        bitmask = functools.reduce(lambda left, right: left.bitwiseOR(right), bits)
        nonzero_words = (
            keys.groupBy(shiftrightunsigned(column, 64 - index_bits))
            .agg(bit_or(bitmask))
            .toArrow()
        )
        words = np.zeros(2**index_bits, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False positives are possible; false negatives are not."""
        probed_words = self.words.take(
            (keys >> np.uint64(65 - len(self.words).bit_length())).view(np.int64)
        )
        candidates = np.flatnonzero(probed_words)
        for shift in _PROBE_SHIFTS:
            bits = keys[candidates] >> np.uint64(shift) & np.uint64(63)
            candidates = candidates[
                probed_words[candidates] >> bits & np.uint64(1) == 1
            ]
        is_match = np.zeros(len(keys), bool)
        is_match[candidates] = True
        return is_match

    def admits(self, key: Column) -> Column:
        """Apply ``may_hold`` to a column of non-null hashes. All other columns stay in the JVM."""

        @arrow_udf("boolean")
        def probe(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy().view(np.uint64)))

        return probe(key)


def _extract_six_bits(column: str, shift: int) -> Column:
    return shiftrightunsigned(column, shift).bitwiseAND(63).cast("int")
