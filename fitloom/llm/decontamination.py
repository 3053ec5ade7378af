"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A seed is the hash of the words that a mask selects from a short span of text. The corpus has far too many seeds to
shuffle, so each task prefilters them with a Bloom filter of the benchmark's seeds and keeps only the hits and their
surrounding words. The hits are joined with the benchmark's seeds, and each candidate alignment is then verified word
by word.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fitloom.functions.vectors import let
from fitloom.llm.bloom import BloomFilter
from fitloom.llm.documents import drop_rows, map_slices, row_key_columns, sanitized_text
from fitloom.llm.ragged import Ragged, hash_windows
from fitloom.llm.words import (
    SINGLE_CHAR_WORD,
    WordBatch,
    character_class_mask,
    lower_case_words,
)
from fitloom.operators.joins import join_lookup
from fitloom.session import materialize, materialize_with_count

_SEEDS_TYPE = "array<struct<at: int, seed: long>>"
_REGIONS_TYPE = f"array<struct<words: array<struct<hash: long, start: int, end: int>>, hits: {_SEEDS_TYPE}>>"


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words of a benchmark item, with at most ``substitutions`` replaced.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. Items shorter
    than the window must match exactly and in full, and items shorter than the shortest mask are ignored as too common.
    A mask selects the words at its 1s. The masks must be lossless: for any placement of the substitutions, at least one
    mask must fit in the window without selecting a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("10111111", "111001111", "11110010011")

    def __post_init__(self):
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"no mask finds a window whose words {replaced} are replaced"
                )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlap between a document and a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``start`` and ``end`` (code point offsets in the document),
    ``n_words`` (from the first to the last matching word) and ``n_replaced`` (substitutions within that span).

    Null and empty texts on either side never match. Long texts are not truncated. Null ids pass through. Duplicate
    documents are each reported, while benchmark items are deduplicated. Empty input returns no rows.
    """
    return _search_overlaps(docs, benchmark, rule)[1].drop("row_no", "item_no")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, overlapping item count (``n_items``) and longest overlap.

    The overlap columns are those of ``find_overlaps`` and are null for clean rows. Ties are broken by earliest start,
    then by smallest ``item_id``. If the benchmark is empty, every row is clean.
    """
    rows, overlaps = _search_overlaps(docs, benchmark, rule)
    overlap_cols = ["item_id", "start", "end", "n_words", "n_replaced"]
    overlap_stats = overlaps.groupBy("row_no").agg(
        count_distinct("item_no").alias("n_items"),
        min_by(
            struct(*overlap_cols),
            struct(-col("n_words"), "start", "item_id", "n_replaced"),
        ).alias("longest"),
    )
    n_items = coalesce("n_items", lit(0))
    joined = rows.select("row_no", "doc_id").join(overlap_stats, "row_no", "left")
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "longest.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows for which ``find_overlaps`` reports an overlap, preserving all columns."""
    return drop_rows(
        docs,
        find_overlaps(docs, benchmark, rule).select("doc_id", "text_hash").distinct(),
    )


def _search_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``docs`` keyed by ``row_no``, and their overlaps with the benchmark."""

    def index_items(texts: pa.Array) -> dict:
        hashes = _tokenize_words(texts).hashes()
        positions, seeds = _compute_seeds(hashes, rule)
        return {
            "item_words": _to_signed_hashes(hashes).to_lists(),
            "seeds": _group_seeds_by_region(positions, seeds, hashes.offsets[:-1]),
        }

    items = benchmark.select("item_id", sanitized_text()).distinct()
    items = map_slices(
        items, "text", f"item_words array<long>, seeds {_SEEDS_TYPE}", index_items
    )
    items = materialize(items.withColumn("item_no", monotonically_increasing_id()))
    seeds = items.select(
        "item_no", size("item_words").alias("item_length"), inline("seeds")
    )
    seeds, n_seeds = materialize_with_count(seeds.withColumnRenamed("at", "item_at"))
    seed_filter = BloomFilter.of(seeds, "seed", n_seeds)

    texts = docs.select(*row_key_columns(), sanitized_text())
    rows = map_slices(
        texts,
        "text",
        f"regions {_REGIONS_TYPE}",
        lambda batch: {"regions": _extract_candidate_regions(batch, rule, seed_filter)},
    )
    rows = materialize(rows.withColumn("row_no", monotonically_increasing_id()))
    regions = rows.select(
        "row_no",
        "doc_id",
        "text_hash",
        posexplode("regions").alias("region_no", "region"),
    )

    hits = join_lookup(
        regions.select("row_no", "region_no", inline("region.hits")), seeds, ["seed"]
    ).dropna()
    shift = col("at") - col("item_at")
    alignments = hits.select(
        "row_no", "region_no", "item_no", "item_length", shift.alias("shift")
    ).distinct()
    item_offset = greatest(-col("shift"), lit(0))
    aligned_words = F.slice(
        "region.words", greatest("shift", lit(0)) + 1, col("item_length") - item_offset
    )
    aligned = (
        regions.join(alignments, ["row_no", "region_no"])
        .withColumn("words", aligned_words)
        .drop("region")
    )
    aligned = join_lookup(
        aligned, items.select("item_no", "item_id", "item_words"), ["item_no"]
    )
    overlap = _match_overlap(
        col("words"),
        F.slice("item_words", item_offset + 1, size("words")),
        col("item_length"),
        rule,
    )
    return rows, aligned.select(
        "row_no", "item_no", "doc_id", "text_hash", "item_id", inline(overlap)
    )


def _match_overlap(
    words: Column, item_words: Column, item_length: Column, rule: OverlapRule
) -> Column:
    """Return an array with one overlap if any window of the aligned words satisfies the rule, else an empty array."""
    window = least(item_length, lit(rule.window))
    min_matches = when(item_length < rule.window, item_length).otherwise(
        rule.window - rule.substitutions
    )

    def scan_windows(match_positions: Column) -> Column:
        def build_overlap(window_starts: Column) -> Column:
            low = array_min(window_starts)
            high = array_max(window_starts) + min_matches - 1
            first = match_positions[low]
            last = match_positions[high]
            overlap = struct(
                words[first].start.alias("start"),
                words[last].end.alias("end"),
                (last - first + 1).alias("n_words"),
                (last - first - (high - low)).alias("n_replaced"),
            )
            return when(
                (size(window_starts) > 0) & (size(words) >= window), array(overlap)
            ).otherwise(array())

        # A window starting at a matching word qualifies if it contains at least min_matches matching words.
        window_starts = transform(
            match_positions,
            lambda pos, i: when(
                get(match_positions, i + min_matches - 1) - pos < window, i
            ),
        )
        return let(array_compact(window_starts), build_overlap)

    match_flags = zip_with(
        words, item_words, lambda word, item_word: word.hash == item_word
    )
    return let(
        array_compact(
            transform(match_flags, lambda is_match, pos: when(is_match, pos))
        ),
        scan_windows,
    )


def _extract_candidate_regions(
    texts: pa.Array, rule: OverlapRule, seed_filter: BloomFilter
) -> pa.Array:
    """Return each text's regions of words within one window length of a Bloom filter hit, along with their hits."""
    words = _tokenize_words(texts)
    hashes = words.hashes()
    positions, seeds = _compute_seeds(hashes, rule, seed_filter)
    text_indices = words.text_of(positions)
    starts = np.maximum(positions - rule.window, hashes.offsets[text_indices])
    ends = np.minimum(positions + rule.window, hashes.offsets[text_indices + 1])
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_indices = text_indices[is_boundary[:-1]]

    word_indices = Ragged.of_ranges(starts, ends)
    fields = [
        _to_signed_hashes(hashes).values[word_indices.values],
        *words.bounds(word_indices.values),
    ]
    region_words = word_indices.to_lists(
        pa.StructArray.from_arrays(fields, ["hash", "start", "end"])
    )
    regions = pa.StructArray.from_arrays(
        [region_words, _group_seeds_by_region(positions, seeds, starts)],
        ["words", "hits"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), regions
    )


def _compute_seeds(
    hashes: Ragged, rule: OverlapRule, seed_filter: BloomFilter | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch positions and values of seeds, sorted by position and optionally filtered by ``seed_filter``."""
    words_remaining = hashes.room()
    positions = []
    seeds = []
    for mask_index, mask in enumerate(rule.masks):
        values = hash_windows(hashes.values, _mask_positions(mask), mask_index)
        in_bounds = words_remaining >= len(mask)
        positions.append(
            np.flatnonzero(
                in_bounds
                if seed_filter is None
                else in_bounds & seed_filter.may_hold(values)
            )
        )
        seeds.append(values[positions[-1]])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(seeds)[order].view(np.int64)


def _group_seeds_by_region(
    positions: np.ndarray, seeds: np.ndarray, starts: np.ndarray
) -> pa.Array:
    """Return one list of seeds per region of the batch, with positions relative to the region's start."""
    grouped = Ragged(
        positions, np.append(np.searchsorted(positions, starts), len(positions))
    )
    return grouped.to_lists(
        pa.StructArray.from_arrays(
            [positions - grouped.per_value(starts), seeds], ["at", "seed"]
        )
    )


def _tokenize_words(texts: pa.Array) -> WordBatch:
    is_word_char = character_class_mask(r"[\p{L}\p{M}\p{N}]")
    is_unspaced = character_class_mask(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
    )
    return lower_case_words(
        texts,
        np.where(is_word_char & is_unspaced, np.uint8(SINGLE_CHAR_WORD), is_word_char),
    )


def _to_signed_hashes(hashes: Ragged) -> Ragged:
    return hashes.holding(hashes.values.view(np.int64))
