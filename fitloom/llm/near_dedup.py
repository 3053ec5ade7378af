"""Near-duplicate detection using b-bit MinHash, with every match verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id as the representative.
2. Representatives that share an LSH band are candidates. Buckets with the same minimum id (the *pivot*) are merged
   into one candidate pool, so a pair that matches in many bands is still compared only about once.
3. Pools are split into *tiles* of bounded size. Within a tile, candidate pairs are filtered by their packed signatures,
   and text is fetched only for documents in the remaining pairs. Each tile emits a spanning forest instead of pairs.
4. A pool too large for one tile is first compared within overlapping blocks, which connects a dense cluster in linear
   time. Documents outside its largest component are then compared with the whole pool, so no candidate is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fitloom.functions.draws import DEFAULT_SEED, random_uniform
from fitloom.llm.components import connected_components
from fitloom.llm.documents import drop_rows, might_contain_doc_id, sanitized_text
from fitloom.llm.joins import skew_join_groups
from fitloom.llm.minhash import MinHash, build_shingle_sets, compute_sketches
from fitloom.operators.joins import hint_build_side
from fitloom.session import materialize, materialize_with_count, get_shuffle_task_count

BLOCK_DOCUMENTS = 512

# Documents with more shingles than this count as multiple documents towards a block's capacity.
_SHINGLES_PER_LOAD_UNIT = 1024
# Approximate number of documents replicated from each block to its parent in a binary tree of blocks.
_BRIDGE_DOCUMENTS = 20


def find_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and that document is marked ``kept``. The
    similarity threshold is inclusive. ``block_documents`` bounds the work per task without affecting which candidates
    are compared.

    A text shorter than the shingle size is treated as one shingle. Null, empty and blank texts have no shingles and
    never match. Long texts are not truncated. Each shingle set is represented by its smallest id, so duplicate rows get
    the same result, and different texts with the same id may share a component. A row with a null id is assigned to the
    component of documents with an identical shingle set; if there are none, it is kept with a null component. Empty
    input produces empty output.
    """
    sketches, n_rows = materialize_with_count(compute_sketches(docs, settings))
    unique_sets = sketches.where(col("n_shingles") > 0).groupBy(
        "set_digest", "n_shingles", "signature", "bands"
    )
    unique_sets = materialize(
        unique_sets.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        ).dropna()
    )

    members, n_members = materialize_with_count(
        _build_candidate_pools(unique_sets, n_rows * settings.bands, block_documents)
    )
    components = _find_duplicate_components(
        docs, members, n_members, settings
    ).withColumnRenamed("node", "doc_id")

    labels = unique_sets.select("doc_id", "set_digest", "copies").join(
        components, "doc_id", "left"
    )
    labels = labels.where(col("root").isNotNull() | (col("copies") > 1))
    labels = materialize(
        labels.select("set_digest", "copies", coalesce("root", "doc_id").alias("root"))
    )
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "set_digest")
    component_id = coalesce("root", "doc_id")
    return skew_join_groups(rows, labels, ["set_digest"], "copies", n_rows).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to one document per component found by ``find_near_duplicates``, preserving all columns."""
    return drop_rows(docs, find_near_duplicates(docs, settings).where(~col("kept")))


def _build_candidate_pools(
    unique_sets: DataFrame, n_band_rows: int, block_documents: int
) -> DataFrame:
    """Return one row per pool member: ``pivot``, ``doc_id``, ``signature`` and ``load`` (its fraction of a block)."""
    band_rows = unique_sets.select("doc_id", explode("bands").alias("band"))
    buckets = band_rows.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    members = skew_join_groups(
        band_rows,
        materialize(buckets.where(col("size") > 1)),
        ["band"],
        "size",
        n_band_rows,
    )
    load_units = least(
        ceil(col("n_shingles") / _SHINGLES_PER_LOAD_UNIT), lit(block_documents)
    )
    doc_attributes = unique_sets.select(
        "doc_id", "signature", (load_units / block_documents).alias("load")
    )
    return (
        members.select("pivot", "doc_id")
        .dropna()
        .distinct()
        .join(doc_attributes, "doc_id")
    )


def _find_duplicate_components(
    docs: DataFrame, members: DataFrame, n_members: int, settings: MinHash
) -> DataFrame:
    """Return the connected components of all verified matches within pools, as ``(node, root)`` rows."""
    pools = members.groupBy("pivot").agg(
        count("*").alias("size"), ceil(F.sum("load")).alias("n_blocks")
    )
    large_pools, n_large_pools = materialize_with_count(
        pools.where(col("n_blocks") > 1)
    )
    members = skew_join_groups(members, large_pools, ["pivot"], "size", n_members)
    large_pool_members = materialize(
        members.where(col("n_blocks").isNotNull()).drop("size", "n_blocks")
    )
    candidates = materialize(
        _filter_by_signature(_build_block_tiles(members), settings)
    )

    ids_with_count = materialize_with_count(
        candidates.select("doc_id")
        .union(large_pool_members.select("doc_id"))
        .distinct()
    )
    texts = (
        docs.select("doc_id", "text")
        .where(might_contain_doc_id(*ids_with_count))
        .join(hint_build_side(*ids_with_count), "doc_id", "semi")
    )
    texts = materialize(texts.select(col("doc_id").cast("long"), sanitized_text()))
    components = connected_components(_verify_candidates(candidates, texts, settings))
    if not n_large_pools:
        return components
    remaining = _filter_by_signature(
        _remaining_tiles(large_pool_members, components, n_members), settings
    )
    return connected_components(
        components.union(_verify_candidates(remaining, texts, settings))
    )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a sample of each block to its parent to connect a dense pool's blocks."""
    block = _assign_block(coalesce("n_blocks", lit(1)))
    is_replicated = (block > 0) & (
        random_uniform(DEFAULT_SEED, "pivot", "doc_id")
        < _BRIDGE_DOCUMENTS * col("load")
    )
    blocks = array_compact(array(block, when(is_replicated, shiftright(block, 1))))
    return _build_tile_rows(members, explode(blocks), camp=col("doc_id"))


def _remaining_tiles(crowded: DataFrame, stars: DataFrame, n_members: int) -> DataFrame:
    """Build tiles that pair each non-core block of a pool with itself and every later block, including core blocks.

    The core is the pool's largest component. ``crowded`` holds the members of multi-block pools, and ``stars`` maps
    each node to its component root from the first pass.
    """
    labelled = crowded.join(stars.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("root", coalesce("root", "doc_id"))
    components = labelled.groupBy("pivot", "root").agg(
        F.sum("load").alias("load"), count("*").alias("size")
    )
    pools = components.groupBy("pivot").agg(
        max_by("root", struct("load", "root")).alias("core"),
        ceil(F.max("load")).alias("n_core"),
        ceil(F.sum("load") - F.max("load")).alias("n_outer"),
        F.sum("size").alias("size"),
    )
    members = skew_join_groups(
        labelled, materialize(pools), ["pivot"], "size", n_members
    ).where(col("n_outer") > 0)

    n_outer = col("n_outer")
    n_blocks = col("n_outer") + col("n_core")
    in_core = col("root") == col("core")
    own_block = when(in_core, n_outer + _assign_block(col("n_core"))).otherwise(
        _assign_block(n_outer)
    )
    block_pairs = members.withColumn("own", own_block).withColumn(
        "other",
        explode(sequence(lit(0), when(in_core, n_outer).otherwise(n_blocks) - 1)),
    )
    tile = least("own", "other") * n_blocks + greatest("own", "other")
    exclusion_key = when(col("own") == col("other"), col("root")).otherwise(col("own"))
    return _build_tile_rows(block_pairs, tile, exclusion_key)


def _build_tile_rows(members: DataFrame, tile: Column, camp: Column) -> DataFrame:
    """Project members to tile rows. ``camp`` is an exclusion key: rows in a tile that share it are not compared."""
    return members.select(
        "pivot", tile.alias("tile"), "doc_id", camp.alias("camp"), "signature"
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "pivot"), n_blocks)


def _filter_by_signature(tiles: DataFrame, settings: MinHash) -> DataFrame:
    """Keep rows whose signature is similar to that of a row in the same tile with a different ``camp`` value."""
    cutoff = settings.lowest_plausible_estimate()

    def filter_tile(tile: pa.RecordBatch) -> pa.RecordBatch:
        return tile.filter(_candidate_pair_mask(tile, settings, cutoff).any(axis=1))

    return _map_tiles(tiles, filter_tile, tiles.schema.simpleString())


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: MinHash
) -> DataFrame:
    """Return a spanning forest of each tile's verified matches, computing exact Jaccard only for unvisited nodes."""
    cutoff = settings.lowest_plausible_estimate()

    def build_spanning_forest(tile: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = _candidate_pair_mask(tile, settings, cutoff)
        sets = build_shingle_sets(tile["text"], settings.shingle_words)
        sizes = sets.lengths
        in_current = np.zeros(sets.values.max() + 1, bool)
        roots = np.full(len(sets), -1)
        for root in range(len(sets)):
            frontier = [root] if roots[root] < 0 else []
            roots[frontier] = root
            while frontier:
                current = frontier.pop()
                candidates = np.flatnonzero(is_candidate[current] & (roots < 0))
                if not len(candidates):
                    continue
                in_current[sets[current]] = True
                overlap = sets.take(candidates).mapped(in_current).sums()
                in_current[sets[current]] = False
                matches = candidates[
                    100 * overlap
                    >= settings.percent * (sizes[current] + sizes[candidates] - overlap)
                ]
                roots[matches] = root
                frontier.extend(matches)
        return pa.record_batch(
            {"node": tile["doc_id"], "root": tile["doc_id"].take(roots)}
        )

    return _map_tiles(
        texts.join(tiles.hint("shuffle_hash"), "doc_id"),
        build_spanning_forest,
        "node long, root long",
    )


def _candidate_pair_mask(
    tile: pa.RecordBatch, settings: MinHash, cutoff: float
) -> np.ndarray:
    exclusion_keys = tile["camp"].to_numpy()
    return (settings.estimates(tile["signature"]) >= cutoff) & (
        exclusion_keys[:, None] != exclusion_keys
    )


def _map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile. Most tiles have only two rows, so ``applyInArrow`` would add too much overhead."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            starts = [
                0,
                *np.flatnonzero(np.diff(rows["pivot"]) | np.diff(rows["tile"])) + 1,
            ]
            if results := [func(rows[start:end]) for start, end in pairwise(starts)]:
                yield pa.concat_batches(results)
            pending = [rows[starts[-1] :]]
        yield from map(func, pending)

    # Tiles are CPU-heavy relative to their size, so set the partition count explicitly to prevent AQE coalescing.
    partitioned = tiles.repartition(
        get_shuffle_task_count(tiles.sparkSession), "pivot", "tile"
    )
    return partitioned.sortWithinPartitions("pivot", "tile", "doc_id").mapInArrow(
        process_partition, schema
    )
