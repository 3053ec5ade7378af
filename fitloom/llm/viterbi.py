"""Viterbi decoding of per-word labels with a constant penalty for switching labels."""

from itertools import pairwise

import numpy as np

from fitloom.llm.ragged import Ragged


def find_best_paths(
    scores: np.ndarray, texts: Ragged, switch_penalty: float
) -> np.ndarray:
    """Return each word's language on its text's Viterbi path. ``scores`` has shape (languages, distinct words).

    Texts are decoded as one batch, sorted by descending length so that those still active at step t form a prefix.
    """
    n_active = len(texts) - np.cumsum(np.bincount(texts.lengths))[:-1]
    step_offsets = np.concatenate([[0], np.cumsum(n_active)])
    position = np.arange(len(texts.values)) - texts.per_value(texts.offsets[:-1])
    packed_indices = step_offsets[position] + texts.per_value(
        np.argsort(np.argsort(-texts.lengths, kind="stable"))
    )
    packed_words = np.empty_like(texts.values)
    packed_words[packed_indices] = texts.values

    # relative_scores[language, i]: best path score ending in that language at packed index i, minus the best overall.
    relative_scores = scores.take(packed_words, axis=1)
    previous = np.zeros((len(scores), len(texts)), scores.dtype)
    for start, end in pairwise(step_offsets.tolist()):
        current = relative_scores[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return _trace_back(
        relative_scores.take(packed_indices, axis=1), texts, switch_penalty
    )


def _trace_back(
    relative_scores: np.ndarray, texts: Ragged, switch_penalty: float
) -> np.ndarray:
    """Backtrack through the best paths one language span at a time.

    A span starts after the last word where its language scored more than ``switch_penalty`` below the best path.
    """
    n_words = relative_scores.shape[1]
    switch_points = np.concatenate(
        [[-1], np.flatnonzero(relative_scores < -switch_penalty)]
    )
    first_indices = texts.offsets[:-1][texts.lengths > 0]
    last_indices = texts.offsets[1:][texts.lengths > 0] - 1
    language_at_start = np.full(n_words, -1)
    while len(last_indices):
        languages = relative_scores[:, last_indices].argmax(axis=0)
        row_offsets = languages * n_words
        starts = np.maximum(
            switch_points[
                np.searchsorted(switch_points, row_offsets + last_indices) - 1
            ]
            - row_offsets
            + 1,
            first_indices,
        )
        language_at_start[starts] = languages
        first_indices, last_indices = (
            first_indices[starts > first_indices],
            starts[starts > first_indices] - 1,
        )
    starts = np.flatnonzero(language_at_start >= 0)
    return np.repeat(language_at_start[starts], np.diff(starts, append=n_words))
