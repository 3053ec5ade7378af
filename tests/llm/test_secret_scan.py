"""All credentials in these tests are synthetic."""

import base64
import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from fitloom.llm import jobs
from fitloom.llm.randomness import compute_fdr_thresholds, level, run_battery
from fitloom.llm.secret_scan import find_secrets
from fitloom.session import constant_table
from tests.helpers import collect_rows, read_table_rows
from tests.llm.helpers import documents, collect_tuples

BASE62 = string.ascii_letters + string.digits
SECRET_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def match_secret_patterns(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts) -> list[list[tuple]]:
    rows = collect_tuples(
        find_secrets(documents(spark, enumerate(texts))), "doc_id", "findings"
    )
    return [[tuple(finding.values()) for finding in findings] for _, findings in rows]


def test_secret_scan_matches_regex_reference(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small, "documents")}
    rows = collect_rows(jobs.secret_scan(spark, small))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        spans = match_secret_patterns(texts[row["doc_id"]])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row["spans"] == ",".join(formatted_spans)


def test_patterns_handle_length_boundaries_and_edge_case_texts(spark):
    texts = [
        *[
            None,
            "",
            '😀 PassWord\' : "abc.de" api_key=short APIKEY=longer',
            "token=token =abcdefgh",
        ],
        *["to\u212aen=abcdefgh", "a" * 23 + " " + "a" * 24],
        *["AKIA" + "A" * 15 + " xAKIAAKIA" + "1" * 24, "secret=" + "0" * 30],
        "é token=abcdef " * 30_000,
    ]
    assert collect_findings(spark, texts) == [
        match_secret_patterns(text) for text in texts
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    findings_df = find_secrets(
        documents(spark, [(None, "token=abcdef"), (1, "none"), (1, "none")])
    )
    assert [
        (doc_id, len(spans))
        for doc_id, spans in collect_tuples(findings_df, "doc_id", "findings")
    ] == [(None, 1), (1, 0), (1, 0)]
    assert find_secrets(documents(spark, [])).count() == 0


def test_flags_random_tokens_but_not_structured_tokens(spark):
    rng = random.Random(0)
    alphabets = [
        BASE62,
        BASE62 + "+/",
        BASE62 + "_-",
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    secrets = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.choice([24, 32, 40, 64])))
        for _ in range(300)
    ]
    words = "abstract request handler factory builder session window manager service default stream value index".split()
    non_secrets = [
        *("".join(map(str.title, rng.sample(words, 4))) for _ in range(300)),
        *(
            rng.choice(["/", "_", "-", ""]).join(rng.sample(words, 4))
            for _ in range(300)
        ),
        *[
            BASE62,
            "0123456789" * 2,
            "A" * 40,
            "Zz" * 20,
            base64.b64encode(" ".join(words * 9).encode()).decode(),
        ],
    ]
    findings = collect_findings(
        spark, [f"see {token} here" for token in secrets + non_secrets]
    )
    assert (
        np.mean(
            [
                spans == [("random", 4, 4 + len(token))]
                for token, spans in zip(secrets, findings)
            ]
        )
        >= 0.93
    )
    assert sum(map(bool, findings[len(secrets) :])) <= 0.05 * sum(map(bool, findings))
    assert not any(findings[-5:])


def test_long_blob_is_split_into_bounded_chunks(spark):
    blob = "".join(random.Random(2).choices(BASE62, k=2 * 4096 + 5))
    assert collect_findings(spark, [blob, "Z" * 1_000_000]) == [
        [("random", 0, 4096), ("random", 4096, 8177), ("random", 8177, 8197)],
        [],
    ]


def test_z_scores_are_standard_normal_for_uniform_strings(spark):
    rng = random.Random(1)
    tokens_df = constant_table(
        spark,
        [("".join(rng.choices(BASE62, k=80)),) for _ in range(1500)],
        "token string",
    )
    rows = collect_rows(
        tokens_df.select("token", run_battery(col("token")).alias("result"))
    )
    assert {row["result"]["encoding"] for row in rows} == {"base62"}
    z_scores = np.array([list(row["result"]["z"].values()) for row in rows])
    np.testing.assert_allclose(
        [z_scores.mean(axis=0), z_scores.std(axis=0) - 1], 0, atol=0.1
    )
    chi_squared = sum(
        (Counter(rows[0]["token"])[symbol] - 80 / 62) ** 2 / (80 / 62)
        for symbol in BASE62
    )
    assert z_scores[0, 0] == pytest.approx(
        ((chi_squared / 61) ** (1 / 3) - 1 + 2 / 549) / (2 / 549) ** 0.5
    )


def test_fdr_step_up_threshold_is_computed_per_family(spark):
    short_token_rows = [(20, p) for p in (0.001, 0.028, 0.0285, 0.3, 0.9)]
    long_token_rows = [(40, p) for p in (0.028, 0.5, 0.6, 0.7, 0.9)]
    results_df = constant_table(
        spark, short_token_rows + long_token_rows, "length int, p_value double"
    )
    results_df = results_df.select(
        struct(lit("hex").alias("encoding"), "length", "p_value").alias("result")
    )
    ((family, threshold),) = compute_fdr_thresholds(results_df, 0.05).items()
    accepted_df = results_df.where(
        (level(col("result")) >= threshold) & (col("result.length") == 20)
    )
    assert family == "hex:5" and collect_tuples(accepted_df, "result.p_value") == [
        (0.001,),
        (0.028,),
        (0.0285,),
    ]
