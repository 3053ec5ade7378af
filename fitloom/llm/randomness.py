"""Randomness tests for short strings, with false discovery rate (FDR) control over their p-values.

A string's encoding is the smallest known alphabet that contains all its characters. Three statistics are standard
normal if the characters are sampled uniformly from that alphabet: chi-squared uniformity, the number of character class
runs, and serial correlation. Their L2 norm is the string's *deviation* from randomness.

Passing these tests is weak evidence, since any short string passes. The null hypothesis is therefore reversed: the
string is human-written, in which case its deviation grows with the square root of its length. A small p-value requires
a string that is both uniform and long, and the Benjamini-Hochberg procedure bounds the fraction of human-written
strings among those reported.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    concat_ws,
    desc,
    exp,
    floor,
    greatest,
    instr,
    length,
    lit,
    log10,
    octet_length,
    replace,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fitloom.functions.vectors import let

# A uniformly random string exceeds this with probability 1e-4 (chi-squared with three degrees of freedom).
_MAX_RANDOM_DEVIATION = math.sqrt(21.11)
_LEVELS_PER_DECADE, _MAX_DECADES = 50, 16
_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxyz"


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes.

    ``written_effect`` is the expected deviation / sqrt(length) of non-random strings such as words, names and counters.
    """

    name: str
    classes: tuple[str, ...]
    written_effect: float

    def constants(self) -> Column:
        """Return a literal struct with the alphabet and the moments expected under uniform sampling."""
        alphabet = "".join(self.classes)
        p_same_pair, p_same_triple = (
            sum((len(chars) / len(alphabet)) ** power for chars in self.classes)
            for power in (2, 3)
        )
        values = {
            "name": self.name,
            "alphabet": alphabet,
            "class_of": "".join(
                str(class_id) * len(chars)
                for class_id, chars in enumerate(self.classes)
            ),
            "change_rate": 1 - p_same_pair,
            "change_variance": p_same_pair * (1 - p_same_pair)
            + 2 * (p_same_triple - p_same_pair**2),
            "written_effect": self.written_effect,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))


# Ordered by alphabet size, smallest first.
ENCODINGS = (
    Encoding("decimal", ("01234", "56789"), 0.6),
    Encoding("hex", (digits, "abcdef"), 0.8),
    Encoding("hex", (digits, "ABCDEF"), 0.8),
    Encoding("letters", (_VOWELS, _CONSONANTS), 0.5),
    Encoding("letters", (_VOWELS.upper(), _CONSONANTS.upper()), 0.5),
    Encoding("base32", (ascii_uppercase, "234567"), 0.7),
    Encoding("base36", (digits, ascii_lowercase), 0.7),
    Encoding("base36", (digits, ascii_uppercase), 0.7),
    Encoding("base62", (ascii_uppercase, ascii_lowercase, digits), 0.9),
    Encoding("base64", (ascii_uppercase, ascii_lowercase, digits + "+/"), 0.9),
    Encoding("base64url", (ascii_uppercase, ascii_lowercase, digits + "_-"), 0.9),
    Encoding("mixed", (ascii_uppercase, ascii_lowercase, digits + "+/_-"), 0.9),
)


def run_battery(token: Column) -> Column:
    """Run the randomness tests and return the token's ``encoding``, ``length``, three z-scores and ``p_value``.

    The null hypothesis is that the token is human-written; a token that fails the tests gets a p-value of 1. The token
    must have at least two characters, all from the largest alphabet.
    """
    encoding = coalesce(
        *(
            when(token.rlike(f"^[{''.join(e.classes)}]*$"), e.constants())
            for e in ENCODINGS
        )
    )

    def compute_z_scores(constants: Column) -> Column:
        def build_z_struct(values: Column) -> Column:
            return struct(
                _uniformity_z_score(token, constants.alphabet).alias("uniformity"),
                _runs_z_score(values, constants).alias("runs"),
                _serial_correlation_z_score(values, length(constants.alphabet)).alias(
                    "serial"
                ),
            )

        return let(
            transform(split(token, ""), lambda char: instr(constants.alphabet, char)),
            build_z_struct,
        )

    def build_result(constants: Column, z: Column) -> Column:
        deviation = sqrt(z.uniformity**2 + z.runs**2 + z.serial**2)
        expected = constants.written_effect * sqrt(length(token))
        # The last term adjusts the normal tail to that of a noncentral chi distribution with three degrees of freedom.
        p_value = _normal_tail(expected - deviation + 2 / (expected + deviation))
        return struct(
            constants["name"].alias("encoding"),
            length(token).alias("length"),
            z.alias("z"),
            when(deviation <= _MAX_RANDOM_DEVIATION, p_value)
            .otherwise(1.0)
            .alias("p_value"),
        )

    return let(
        encoding,
        lambda constants: let(
            compute_z_scores(constants), lambda z: build_result(constants, z)
        ),
    )


def family(result: Column) -> Column:
    """Return the grouping key for FDR control: the result's encoding and power-of-two length bucket."""
    return concat_ws(":", result.encoding, length(F.bin(result.length)))


def level(result: Column) -> Column:
    """Bucket a result's p-value on a log scale, rounding the p-value up. Higher levels mean smaller p-values."""
    return floor(
        -log10(greatest(result.p_value, lit(10.0**-_MAX_DECADES))) * _LEVELS_PER_DECADE
    )


def compute_fdr_thresholds(
    results: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Run Benjamini-Hochberg on the ``result`` column and return the minimum significant level per family.

    Families with no discoveries are omitted. The procedure only needs the ranks of the levels, so it runs on a
    fixed-size histogram.
    """
    histogram = results.groupBy(
        family(col("result")).alias("family"), level(col("result")).alias("level")
    ).count()
    family_window = Window.partitionBy("family")
    rank_fraction = F.sum("count").over(family_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(family_window)
    is_significant = (
        F.pow(10, -col("level") / _LEVELS_PER_DECADE)
        <= false_discovery_rate * rank_fraction
    )
    return dict(
        histogram.withColumn("passes", is_significant)
        .where("passes")
        .groupBy("family")
        .min("level")
        .collect()
    )


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared and convert it to a z-score with the Wilson-Hilferty transformation."""
    n, k = octet_length(token), length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda char: n - octet_length(replace(token, char))
    )
    chi_squared = (
        aggregate(counts, lit(0.0), lambda acc, count: acc + count**2) * k / n - n
    )
    variance = 2 / (9 * (k - 1))
    return (cbrt(chi_squared / (k - 1)) - 1 + variance) / sqrt(variance)


def _runs_z_score(values: Column, constants: Column) -> Column:
    def is_class_change(left: Column, right: Column) -> Column:
        return (
            substring(constants.class_of, left, 1)
            != substring(constants.class_of, right, 1)
        ).cast("double")

    n_pairs = size(values) - 1
    return (
        _sum_adjacent_pairs(values, is_class_change) - n_pairs * constants.change_rate
    ) / sqrt(n_pairs * constants.change_variance)


def _serial_correlation_z_score(values: Column, k: Column) -> Column:
    mean, variance = (k + 1) / 2, (k * k - 1) / 12
    products = _sum_adjacent_pairs(
        values, lambda left, right: (left - mean) * (right - mean)
    )
    return products / (variance * sqrt(size(values) - 1))


def _sum_adjacent_pairs(
    values: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = size(values) - 1
    terms = zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term_fn)
    return aggregate(terms, lit(0.0), lambda acc, value: acc + value)


def _normal_tail(z: Column) -> Column:
    """Return P(Z > z) for a standard normal using Lin's approximation, which overestimates in the far tail."""
    tail = exp(-0.717 * F.abs(z) - 0.416 * z**2) / 2
    return when(z >= 0, tail).otherwise(1 - tail)
