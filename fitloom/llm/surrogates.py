"""Pseudonymize personal data (PII) with synthetic values of the same type, using only built-in Spark functions.

Surrogates are seeded with an HMAC of the entity, so they are deterministic for a given key and unpredictable without
it. A candidate is regenerated if it collides with a real value or another surrogate of the same kind.
"""

import hashlib
import hmac
from collections.abc import Mapping, Sequence
from functools import reduce
from string import digits

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    create_map,
    greatest,
    left,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from fitloom.functions.vectors import let
from fitloom.llm import entities
from fitloom.llm.documents import sanitized_text
from fitloom.llm.entities import FAMILY_NAME, GIVEN_NAME, GIVEN_NAMES
from fitloom.llm.joins import skew_join_groups
from fitloom.llm.spans import interleave_text, compute_spans
from fitloom.session import materialize, materialize_with_count, materialize_with_metric

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Per script: (all vowels, surrogate vowels, surrogate consonants). Surrogate letters cannot form a gendered ending.
_ALPHABETS = {
    "Cyrillic": ("аеёиоуыэюя", "аеиоу", "бгдзклмпрст"),
    "Greek": ("αάεέηήιίοόυύωώ", "αειο", "γδζκλμνπρτ"),
    "Latin": ("aeiouà-æè-ïò-öù-ü", "aeiou", "bcdfghklmnprstz"),
}
_MIN_FAMILY_NAME_LENGTH = 4
_NONZERO_GROUP = r"0*[1-9A-Fa-f]\p{XDigit}*"
# After this many collisions, treat the format's value space as saturated and add one character per retry.
_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text``, ``n_mentions`` and surrogate ``spans`` in the new text.

    Email addresses keep their case, punctuation and top-level domain; numbers keep their separators and country code;
    cards keep their first digit and Luhn validity. IBANs keep their country and get valid check digits, public IPv6
    addresses keep their zero groups, and street addresses keep their street type. A given name is replaced by another
    from the same ``given_names`` pool, and a family name keeps its script and gendered ending. The mapping from
    entities to surrogates is one-to-one across the corpus.

    Only documents with mentions are shuffled. Their original content stays in scratch tables until the application
    ends, and the key appears in the query plan, so treat the shared directory and the event log as being as sensitive
    as the input.

    Null and empty texts are unchanged, and long texts are not truncated. If mentions overlap, the leftmost is used.
    Null IDs are preserved, duplicate rows are each rewritten, and empty input produces empty output.
    """
    names = [name for pool in given_names.values() for name in pool]
    texts = docs.select(
        "doc_id", when(col("text").isNotNull(), sanitized_text()).alias("text")
    )
    has_pii = coalesce(entities.has_mentions(col("text"), names), lit(False))
    pii_docs = texts.where(has_pii).withColumn(
        "pattern", entities.mention_pattern(col("text"), names)
    )
    pii_docs = materialize(
        pii_docs.select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            split("text", col("pattern")).alias("gaps"),
            regexp_extract_all("text", col("pattern"), 0).alias("mentions"),
        )
    )
    mentions = pii_docs.select(
        "row_no", posexplode("mentions").alias("place", "mention")
    )
    mentions = mentions.withColumn(
        "kind", entities.classify_mention(col("mention"), names)
    )
    mentions = mentions.withColumn(
        "entity", entities.normalize_mention(col("mention"), col("kind"))
    )
    mentions, n_mentions = materialize_with_count(mentions)

    surrogates = assign_surrogates(
        mentions.groupBy("kind", "entity").count(), key, given_names
    )
    edits = skew_join_groups(
        mentions, surrogates, ["kind", "entity"], "count", n_mentions
    )
    edit = struct(
        "place",
        "kind",
        _apply_mention_format(col("surrogate"), col("mention"), col("kind")).alias(
            "value"
        ),
    )
    edits = edits.groupBy("row_no").agg(sort_array(collect_list(edit)).alias("edits"))

    def tag_span(kind: Column, span: Column) -> Column:
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    docs_with_edits = pii_docs.join(edits, "row_no", "left").withColumn(
        "edits", coalesce("edits", array())
    )
    rewritten = docs_with_edits.select(
        "doc_id",
        interleave_text(col("gaps"), col("edits.value")).alias("text"),
        size("edits").alias("n_mentions"),
        zip_with(
            "edits.kind", compute_spans(col("gaps"), col("edits.value")), tag_span
        ).alias("spans"),
    )
    return rewritten.unionByName(
        texts.where(~has_pii).withColumns({"n_mentions": lit(0), "spans": array()})
    )


def assign_surrogates(
    distinct_entities: DataFrame, key: str, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Add a ``surrogate`` for each ``kind`` and ``entity``. On a collision, the entity that sorts first keeps it.

    A large corpus contains every given name in a pool, so given names are permuted instead of generated. No name maps
    to itself.
    """
    if not key:
        raise ValueError("the key must not be empty")
    all_entities = materialize(distinct_entities)
    is_given_name = col("kind") == GIVEN_NAME
    assigned = [
        all_entities.where(is_given_name).withColumn(
            "surrogate", _build_name_permutation(given_names, key)[col("entity")]
        )
    ]
    real_values = all_entities.select("kind", col("entity").alias("surrogate"))
    pending = all_entities.where(~is_given_name)
    is_first = row_number().over(_collision_window()) == 1
    for attempt in range(_MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", "kind", lit(attempt), "entity"))
        generated = pending.withColumn(
            "surrogate", let(seed, lambda value: _generate_surrogate(value, attempt))
        )
        reserved = reduce(
            DataFrame.union,
            [df.select("kind", "surrogate") for df in assigned[1:]],
            real_values,
        )
        candidates = (
            generated.unionByName(reserved, allowMissingColumns=True)
            .withColumn("won", is_first)
            .dropna(subset="entity")
        )
        candidates, n_collisions = materialize_with_metric(
            candidates, count_if(~col("won"))
        )
        assigned.append(candidates.where("won").drop("won"))
        if not n_collisions:
            return reduce(DataFrame.unionByName, assigned)
        pending = candidates.where(~col("won")).drop("won", "surrogate")
    raise RuntimeError(
        f"{n_collisions} entities found no free surrogate in {_MAX_ATTEMPTS} draws"
    )


def _collision_window() -> WindowSpec:
    """Return a window that ranks candidates for the same surrogate. Reserved values (null entity) sort first."""
    return Window.partitionBy("kind", "surrogate").orderBy(asc_nulls_first("entity"))


def _build_name_permutation(pools: NamePools, key: str) -> Column:
    """Build a map from each given name to the next name in its pool, in cyclic HMAC order."""
    pairs = []
    for pool in pools.values():
        if len(set(pool)) < 2:
            raise ValueError("every pool of given names needs at least two names")
        sorted_names = sorted(
            set(pool),
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"),
        )
        pairs += zip(sorted_names, sorted_names[1:] + sorted_names[:1])
    return create_map(*(lit(name) for pair in pairs for name in pair))


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def _generate_surrogate(seed: Column, attempt: int) -> Column:
    """Generate a candidate surrogate for the row's ``entity``, in the same normalized form."""
    kind = col("kind")
    entity = col("entity")
    n_extra = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    padded = concat(lit("0" * n_extra), entity)
    octets = [
        pmod(xxhash64(seed, lit(pos)), lit(n)) + 1
        for pos, n in enumerate((223, 254, 254, 254))
    ]
    name_length = greatest(F.length(entity), lit(_MIN_FAMILY_NAME_LENGTH)) + n_extra
    account = concat(
        left(entity, lit(1)), _scramble_characters(substr(padded, lit(3)), seed)
    )

    def append_check_digit(prefix: Column) -> Column:
        return concat(
            prefix,
            pmod(_luhn_sum(entity) - _luhn_sum(concat(prefix, lit("0"))), lit(10)),
        )

    def scramble_before_last(separator: str) -> Column:
        suffix = substring_index(entity, separator, -1)
        return concat(
            _scramble_characters(
                left(padded, F.length(padded) - F.length(suffix)), seed
            ),
            suffix,
        )

    return (
        when(kind == "email", scramble_before_last("."))
        .when(kind == "street", regexp_replace(scramble_before_last(" "), "^0", "1"))
        .when(kind == "ipv4", concat_ws(".", *octets))
        .when(kind == "ipv6", _generate_public_ipv6(entity, seed))
        .when(
            kind == "iban",
            _build_iban(
                left(entity, lit(2)), _scramble_characters(substr(entity, lit(5)), seed)
            ),
        )
        .when(kind == "card", let(account, append_check_digit))
        .when(kind == FAMILY_NAME, _generate_syllables(entity, name_length, seed))
        .otherwise(_scramble_characters(padded, seed))
    )


def _scramble_characters(value: Column, seed: Column) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom character of the same class and script."""
    vowels = "".join(alphabet[0] for alphabet in _ALPHABETS.values())

    def replace_char(char: Column, pos: Column) -> Column:
        letters = _get_script_letters(char, char.rlike(f"[{vowels}]"))
        pool = (
            when(char.rlike(r"\p{N}"), digits)
            .when(char.rlike(r"\p{L}"), letters)
            .otherwise(char)
        )
        return _pick_character(pool, seed, pos)

    return array_join(transform(split(value, ""), replace_char), "")


def _generate_syllables(original: Column, length: Column, seed: Column) -> Column:
    """Generate alternating vowels and consonants in the script of ``original``, ending in a consonant."""
    positions = sequence(length, lit(1))
    return array_join(
        transform(
            positions,
            lambda pos: _pick_character(
                _get_script_letters(original, pos % 2 == 0), seed, pos
            ),
        ),
        "",
    )


def _get_script_letters(text: Column, is_vowel: Column) -> Column:
    """Return the vowels or consonants for the script of the first character of ``text``, defaulting to Latin."""
    pools = {
        script: when(is_vowel, vowels).otherwise(consonants)
        for script, (_, vowels, consonants) in _ALPHABETS.items()
    }
    matching_pools = (
        when(text.rlike(rf"^\p{{Is{script}}}"), pool) for script, pool in pools.items()
    )
    return coalesce(*matching_pools, pools["Latin"])


def _pick_character(pool: Column, seed: Column, pos: Column) -> Column:
    return let(
        pool,
        lambda chars: substring(chars, pmod(F.hash(seed, pos), F.length(chars)) + 1, 1),
    )


def _generate_public_ipv6(original: Column, seed: Column) -> Column:
    """Generate an address in 2000::/3 with zero groups in the same positions as ``original``."""

    def generate_group(group: Column, pos: Column) -> Column:
        hash_value = xxhash64(seed, pos)
        value = when(pos == 0, 0x2000 + pmod(hash_value, 0x2000)).otherwise(
            1 + pmod(hash_value, 0xFFFF)
        )
        return when(group == "0", group).otherwise(lower(F.hex(value)))

    return array_join(transform(split(original, ":"), generate_group), ":")


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid check digits from a country code and an account number."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    check_digits = 98 - aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 1, translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(number), ""), weight_digit),
        lit(0),
        lambda acc, value: acc + value,
    )


def _apply_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format the surrogate to match the original mention."""

    def match_case(new: Column, old: Column) -> Column:
        return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)

    cased = array_join(
        zip_with(split(surrogate, ""), split(mention, ""), match_case), ""
    )
    mention_digits = regexp_replace(mention, r"\D", "")
    country_code = left(mention_digits, F.length(mention_digits) - F.length("entity"))

    def replace_matches(pattern: str, value: Column) -> Column:
        return interleave_text(
            split(mention, pattern), regexp_extract_all(value, lit(pattern), 0)
        )

    return (
        when(kind.isin("ipv4", GIVEN_NAME), surrogate)
        .when(kind.isin("email", "street"), cased)
        .when(kind == "ipv6", replace_matches(_NONZERO_GROUP, surrogate))
        .when(kind == "iban", replace_matches(r"\w", upper(surrogate)))
        .when(kind == FAMILY_NAME, concat(cased, entities.gendered_ending(mention)))
        .otherwise(replace_matches(r"\d", concat(country_code, surrogate)))
    )
