"""PII detection in text, and normalization of mentions to canonical entities."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    when,
)

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names by script and gender. Excludes unisex names and names that are also ordinary words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Carmen Catherine Claire Elena Elizabeth Emily Emma Fatima Hannah
        Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Maria Marie Mary Monika Nancy
        Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Brian Carlos Charles Christopher Daniel David Edward François George Hans
        Henry Jacques James Javier John José Joseph Juan Kevin Klaus Luis Matthew Michael Miguel Mohammed Paul Peter
        Pierre Richard Robert Stefan Steven Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = """Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra
    Господин Госпожа Κύριος Κυρία""".split()

# Gendered family name suffixes in male/female pairs. Names that differ only by suffix map to the same entity.
GENDERED_ENDINGS = "ov ova ev eva ski ska sson sdóttir ов ова ев ева ин ина ский ская ος ου ης η ας α".split()

# Suffixes that end an English street address.
STREET_TYPES = "Avenue Ave Boulevard Blvd Drive Lane Road Rd Street St Terrace".split()

# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_COUNTRY_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)
_CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}]*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
_STRUCTURED_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++){1,126}+",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"[23]\p{{XDigit}}{{3}}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?=(?: ?\d){7})(?: ?\d[A-Z\d]{3}){1,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){7,14}|[2-9]\d\d-\d{4}"
    ),
    "street": rf"\d{{1,5}}(?: {_CAPITALIZED}){{1,3}} (?:{'|'.join(STREET_TYPES)})",
}
_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_GENDERED_ENDING_PATTERN = rf"(?<=\p{{L}}{{3}})(?:{'|'.join(GENDERED_ENDINGS)})$"


def has_mentions(text: Column, given_names: Iterable[str]) -> Column:
    """Return whether ``mention_pattern`` matches anywhere in the text."""
    return text.rlike(
        f"{_WORD_START}(?:{_build_structured_pattern()}|{_build_full_name_pattern(given_names)}){_WORD_END}"
    )


def mention_pattern(text: Column, given_names: Iterable[str]) -> Column:
    """Build a per-row regex matching structured PII and every word of any full name in the text.

    A full name is a title or a given name followed by capitalized words. If a text contains "Anna Miller", a standalone
    "Anna" or "Miller" anywhere in that text also counts as a mention.
    """
    full_names = regexp_extract_all(
        text, lit(_WORD_START + _build_full_name_pattern(given_names) + _WORD_END), 0
    )
    name_parts = array_except(
        regexp_extract_all(array_join(full_names, " "), lit(_CAPITALIZED), 0),
        lit(TITLES),
    )
    name_pattern = array_join(array_append(name_parts, "(?!)"), "|")
    return concat(
        lit(rf"{_WORD_START}(?:{_build_structured_pattern()}|(?=\p{{Lu}})(?:"),
        name_pattern,
        lit(f")){_WORD_END}"),
    )


def classify_mention(mention: Column, given_names: Iterable[str]) -> Column:
    """Classify a mention as email, ipv4, ipv6, iban, card, ssn, phone, street, given_name or family_name."""
    structured_cases = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in _STRUCTURED_PATTERNS.items()
    ]
    return coalesce(
        *structured_cases,
        when(mention.isin(*given_names), GIVEN_NAME),
        lit(FAMILY_NAME),
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return a mention's canonical form, ignoring case, separators, leading zeros, country code or gendered suffix."""
    omitted_groups = repeat(lit("0:"), 7 - regexp_count(mention, lit(_HEX_GROUP)))
    expanded_ip = replace(lower(mention), lit("::"), concat(lit(":"), omitted_groups))
    return (
        when(kind.isin("email", "street"), lower(mention))
        .when(kind.isin("ipv4", "ipv6"), regexp_replace(expanded_ip, r"\b0+(?=\w)", ""))
        .when(kind == "iban", lower(replace(mention, lit(" "))))
        .when(kind == GIVEN_NAME, mention)
        .when(
            kind == FAMILY_NAME,
            lower(regexp_replace(mention, _GENDERED_ENDING_PATTERN, "")),
        )
        .otherwise(regexp_replace(mention, rf"{_COUNTRY_CODE}|\D", ""))
    )


def gendered_ending(family_name: Column) -> Column:
    """Return the suffix that ``normalize_mention`` strips from a family name, or an empty string."""
    return regexp_extract(family_name, _GENDERED_ENDING_PATTERN, 0)


def _build_structured_pattern() -> str:
    numeric_pattern = "|".join(
        pattern for kind, pattern in _STRUCTURED_PATTERNS.items() if kind != "email"
    )
    return (
        rf"{_STRUCTURED_PATTERNS['email']}|(?=[\d+(]|[A-Z]{{2}}\d)(?:{numeric_pattern})"
    )


def _build_full_name_pattern(given_names: Iterable[str]) -> str:
    prefix = rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(given_names)})"
    capitals_lookahead = r"(?=\p{Lu}\p{L}++\.? \p{Lu})"
    initials = r"(?:\p{Lu}\. ){0,2}"
    return f"{capitals_lookahead}(?:{prefix} ){{1,3}}{initials}{_CAPITALIZED}(?:[ -]{_CAPITALIZED}){{0,2}}"
