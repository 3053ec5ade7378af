import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from fitloom.llm import jobs, near_dedup
from fitloom.llm.components import connected_components
from fitloom.llm.joins import skew_join_groups
from fitloom.llm.minhash import MinHash, compute_sketches
from fitloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fitloom.session import constant_table
from tests.helpers import assert_same_rows, assert_scalable_plan
from tests.llm.helpers import (
    documents,
    random_words,
    run_equivalent_sql,
    collect_tuples,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low < high
            else labels
        )
    return labels


def brute_force_clusters(texts: dict[int, str], threshold_pct: int) -> dict[int, int]:
    shingles = {
        doc_id: set(zip(*(text.split()[shift:] for shift in range(5))))
        for doc_id, text in texts.items()
    }
    pairs = combinations(shingles.items(), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return reference_connected_components(shingles, edges)


def test_job_matches_reference_sql(spark, small):
    result = jobs.near_dedup(spark, small)
    assert_scalable_plan(result)
    assert_same_rows(result, run_equivalent_sql(small, "near_duplicate_components"))


@pytest.mark.parametrize("block_documents", [8, 512])
def test_clusters_match_brute_force_near_similarity_threshold(spark, block_documents):
    rng, base = random.Random(5), random_words(0, 150)
    variants = [
        [word if rng.random() > 0.015 else f"x{n}" for word in base] for n in range(250)
    ]
    suffix_variants = [[*variant[:-1], "end"] for variant in variants[:60]]
    sliding_windows = [
        random_words(1, 400)[start : start + 100] for start in range(0, 300, 5)
    ]
    texts = dict(
        zip(
            rng.sample(range(-500, 500), 370),
            map(" ".join, variants + suffix_variants + sliding_windows),
        )
    )
    expected = brute_force_clusters(texts, 85)
    assert 20 < len(set(expected.values())) < 200
    result = find_near_duplicates(
        documents(spark, texts.items()), MinHash(85), block_documents
    )
    assert dict(collect_tuples(result, "doc_id", "component_id")) == expected


def test_merges_dense_cluster_without_cross_block_comparisons(spark, monkeypatch):
    original_remaining_tiles = near_dedup._remaining_tiles
    tile_counts = []

    def spy_remaining_tiles(*args):
        tiles = original_remaining_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_dedup, "_remaining_tiles", spy_remaining_tiles)
    base = " ".join(random_words(0, 100))
    result = find_near_duplicates(
        documents(spark, [(n, f"{base} {n}") for n in range(3000)]), block_documents=64
    )
    assert set(collect_tuples(result, "component_id")) == {(0,)} and tile_counts == [0]


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_words(2, 24)
    long_text = " ".join(random_words(3, 120_000))
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two Words"),
            (5, "two\twords "),
            (6, "two words more"),
        ],
        *[
            (7, "É"),
            (8, "é"),
            (9, " ".join(words)),
            (10, " ".join(words[:21])),
            (11, " ".join(words[4:])),
        ],
        *[
            (12, long_text),
            (13, long_text + " tail"),
            (14, "a a a a a a a"),
            (14, "a a a a a a a"),
        ],
        *[(None, "two words"), (None, "nameless")],
    ]
    docs = documents(spark, rows)
    assert collect_tuples(
        find_near_duplicates(docs, MinHash(85)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ) == [
        *[
            (None, 1, None, True),
            (None, 1, 4, False),
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
        ],
        *[
            (4, 1, 4, True),
            (5, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (8, 1, 8, True),
        ],
        *[(9, 20, 9, True), (10, 17, 9, False), (11, 16, 11, True)],
        *[
            (12, 119_996, 12, True),
            (13, 119_997, 12, False),
            (14, 1, 14, True),
            (14, 1, 14, True),
        ],
    ]


def test_dedup_preserves_columns_and_handles_empty_input(spark):
    words = random_words(4, 24)
    docs = documents(
        spark, [(2, " ".join(words)), (1, " ".join(words[4:])), (3, None), (4, None)]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and collect_tuples(deduped, "doc_id") == [
        (1,),
        (3,),
        (4,),
    ]
    assert find_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimates_are_unbiased_and_retain_true_pairs(spark, bits):
    minhash = MinHash(80, bits=bits)
    texts = [
        " ".join(random_words(pair, 104)[offset:])
        for pair in range(200)
        for offset in (0, 20)
    ]
    signatures = (
        compute_sketches(documents(spark, enumerate(texts)), minhash)
        .toArrow()
        .sort_by("doc_id")["signature"]
    )
    assert len(signatures[0].as_py()) == minhash.n_minima * bits // 8
    estimates = minhash.estimates(signatures.combine_chunks())
    assert np.diag(estimates, 1)[::2].mean() == pytest.approx(0.8, abs=0.01)
    assert (
        np.diag(estimates, 1)[::2].min()
        >= minhash.lowest_plausible_estimate()
        > np.diag(estimates, 2).max()
    )
    assert np.diag(estimates, 2).mean() == pytest.approx(0, abs=0.02)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(7)
    path = rng.sample(range(1000, 1100), 100)
    edges = [*zip(path, path[1:]), *((2999, n) for n in range(2000, 2200))]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        constant_table(spark, [*edges, (None, 1)], "node long, root long")
    )
    assert collect_tuples(result, "node", "root") == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined = skew_join_groups(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", 60_000
    )
    partition_stats = (
        joined.groupBy(spark_partition_id()).agg(count("*"), F.sum("count")).collect()
    )
    assert max(row[1] for row in partition_stats) < 1.2 * 60_000 / len(partition_stats)
    assert sum(row[2] for row in partition_stats) == 20_000**2 + 40_000
