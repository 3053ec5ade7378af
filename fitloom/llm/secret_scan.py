"""Detect credentials in text with known patterns and randomness tests, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    create_map,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from fitloom.functions.vectors import let
from fitloom.llm.documents import sanitized_text
from fitloom.llm.randomness import compute_fdr_thresholds, family, level, run_battery
from fitloom.llm.spans import find_match_spans, prefix_scan
from fitloom.session import materialize

RANDOM = "random"
SECRET_KINDS = ("assign", "access", "hex", RANDOM)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_DIGEST_PATTERN = "[0-9a-f]{24,}"
_TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MAX_CHUNK_LENGTH = 4096


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, min_length: int = 20
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``: each secret's ``kind``, ``start`` and ``end`` (in code points).

    Three kinds are matched by regex and may overlap: ``assign`` (a keyword followed by a value of at least six
    characters), ``access`` keys and ``hex`` digests. In addition, every token of at least ``min_length`` characters
    goes through the tests in ``randomness``. It is reported as ``random`` if no regex match already covers it and it is
    significant under FDR control across all corpus tokens with the same encoding and a similar length. Findings are
    sorted by start offset, then in ``SECRET_KINDS`` order. The corpus is scanned once; no text is shuffled or stored.

    Null and empty texts have no findings. Long texts are not truncated, but tokens over 4,096 characters are tested and
    reported in chunks. Null IDs are preserved, duplicate rows are each reported and counted, and empty input produces
    empty output.
    """
    if not 2 <= min_length <= _MAX_CHUNK_LENGTH // 2:
        raise ValueError(f"min_length must be from 2 to {_MAX_CHUNK_LENGTH // 2}")
    no_short_remainder = (
        f"(?={_TOKEN_CHAR_PATTERN}{{{min_length}}}|(?!{_TOKEN_CHAR_PATTERN}))"
    )
    token_pattern = f"{_TOKEN_CHAR_PATTERN}{{{min_length},{_MAX_CHUNK_LENGTH}}}{no_short_remainder}={{0,2}}"
    text = col("text")
    assignments = F.filter(
        find_match_spans(text, _ASSIGNMENT_PATTERN), _has_min_value_length
    )
    spans_by_kind = {
        "assign": assignments,
        "access": find_match_spans(text, _ACCESS_KEY_PATTERN),
        "hex": find_match_spans(text, _HEX_DIGEST_PATTERN),
    }

    def score_token(token: Column) -> Column:
        result = let(btrim(token.value, lit("=")), run_battery)
        return struct(
            token.start.alias("start"), token.end.alias("end"), result.alias("result")
        )

    scanned = materialize(
        docs.select("doc_id", sanitized_text()).select(
            "doc_id",
            concat(
                *(_tag_spans(spans, kind) for kind, spans in spans_by_kind.items())
            ).alias("shapes"),
            transform(find_match_spans(text, token_pattern), score_token).alias(
                "tokens"
            ),
        )
    )
    thresholds = compute_fdr_thresholds(
        scanned.select(explode("tokens.result").alias("result")), false_discovery_rate
    )
    threshold_map = create_map(
        *(lit(item) for pair in thresholds.items() for item in pair)
    ).cast("map<string, long>")
    random_tokens = F.filter(
        "tokens",
        lambda token: level(token.result)
        >= try_element_at(threshold_map, family(token.result)),
    )
    sorted_spans = sort_array(concat("shapes", _tag_spans(random_tokens, RANDOM)))
    return scanned.select(
        "doc_id", let(sorted_spans, _drop_covered_tokens).alias("findings")
    )


def _has_min_value_length(assignment: Column) -> Column:
    return (
        length(regexp_extract(assignment.value, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH
    )


def _tag_spans(spans: Column, kind: str) -> Column:
    rank = lit(SECRET_KINDS.index(kind)).alias("rank")
    return transform(
        spans,
        lambda span: struct(span.start.alias("start"), rank, span.end.alias("end")),
    )


def _drop_covered_tokens(ordered: Column) -> Column:
    def drop_covered(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span.rank != SECRET_KINDS.index(RANDOM))
                | (i == 0)
                | (get(running_max_end, i - 1) < span.end)
            )

        return F.filter(ordered, should_keep)

    def to_finding(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return transform(let(prefix_scan(ordered.end, greatest), drop_covered), to_finding)
