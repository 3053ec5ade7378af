"""Tests for the array structures used inside tasks, checked against Python lists without Spark."""

import random
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm.documents import iter_text_slices
from fitloom.llm.ragged import Ragged
from fitloom.llm.words import (
    character_ngrams,
    character_class_mask,
    code_points,
    lower_case_words,
)


def make_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged.from_lengths(
        np.array([*chain(*rows)], np.int32), [len(row) for row in rows]
    )


def to_lists(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in ragged]


@pytest.mark.parametrize("seed", range(5))
def test_row_operations_match_python_lists(seed):
    rng = random.Random(seed)
    rows = [
        [],
        *(rng.choices(range(4), k=rng.randrange(seed + 1)) for _ in range(30)),
        [],
    ]
    ragged = make_ragged(rows)
    assert ragged.sums().tolist() == [sum(row) for row in rows]
    assert to_lists(ragged.as_sets()) == [sorted(set(row)) for row in rows]
    assert to_lists(ragged.where(ragged.values > 1)) == [
        [value for value in row if value > 1] for row in rows
    ]
    assert to_lists(ragged.joined(ragged)) == [
        [*chain(*(rows[value] for value in row))] for row in rows
    ]
    distinct, inverse_indices = ragged.distinct()
    assert to_lists(distinct.take(inverse_indices)) == rows and len(distinct) == len(
        set(map(tuple, rows))
    )
    segments, segment_ids_by_row = ragged.pieces(ragged.values[1:] == 0)
    assert to_lists(segments.joined(segment_ids_by_row)) == rows and not any(
        0 in segment[1:] for segment in segments
    )


def test_words_do_not_cross_text_boundaries():
    texts = ["", "Éa b", "c", " 😀 İx", ""]
    words = lower_case_words(
        pa.array(["skipped", *texts])[1:], character_class_mask(r"\p{L}")
    )
    starts, ends = words.bounds(np.arange(len(words.numbers.values)))
    assert list(zip(starts, ends)) == [
        match.span() for text in texts for match in re.finditer(r"\w+", text)
    ]
    assert words.numbers.lengths.tolist() == [0, 2, 1, 1, 0]


def test_words_share_hashes_only_for_common_ngrams():
    first, second, single_char = character_ngrams(
        code_points(pa.array(["abcd", "bcd", "a"])), (3, 5), 22
    )
    assert (len(first), len(second), len(single_char)) == (4 + 2, 3 + 1, 1)
    assert len(set(first) & set(second)) == len(["bcd", "cd "])


def test_slice_size_is_bounded_excluding_first_text():
    texts = pa.array(["x" * length for length in (0, 4, 4, 4, 35, 0, 3, 9, 9)])
    slices = [part.to_pylist() for part in iter_text_slices(texts, 10)]
    assert [*chain(*slices)] == texts.to_pylist() and all(
        len("".join(part[1:])) < 10 for part in slices
    )
