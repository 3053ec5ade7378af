"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import hmac
import ipaddress
import re

from pyspark.sql.functions import col

from fitloom.llm import jobs, surrogates
from fitloom.llm.entities import GIVEN_NAMES
from fitloom.llm.surrogates import assign_surrogates, replace_personal_data
from fitloom.session import constant_table
from tests.helpers import (
    assert_scalable_plan,
    physical_plan,
    collect_rows,
    read_table_rows,
)
from tests.llm.helpers import documents, collect_tuples

INJECTED_PII_PATTERN = r"[\w.]+@\w+(?:\.\w+)+|\+1 \(\d{3}\) \d{3}-\d{4}|\b555-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"


def values_in(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


def shape(value: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in value
    )


def passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def test_pii_surrogates_maps_entities_one_to_one_and_preserves_other_text(spark, small):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(small, "documents")}
    pairs = set()
    result_df = jobs.pii_surrogates(spark, small)
    assert_scalable_plan(result_df)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    for row in collect_rows(result_df):
        original_text, replacements = texts.pop(row["doc_id"]), iter(values_in(row))
        assert row["text"] == re.sub(
            INJECTED_PII_PATTERN, lambda _: next(replacements), original_text
        )
        pairs |= set(
            zip(
                re.findall(INJECTED_PII_PATTERN, original_text.lower()),
                map(str.lower, values_in(row)),
                strict=True,
            )
        )
    original_values, surrogate_values = map(set, zip(*pairs))
    assert (
        not texts
        and len(original_values) == len(surrogate_values) == len(pairs) > 30
        and not original_values & surrogate_values
    )


def test_surrogates_preserve_format_gender_script_and_coreference(spark):
    texts = [
        "Call +1 (415) 555-0100, 415.555.0100 or +44 20 7946 0000; SSN 123-45-6789.",
        "Write to Jo.Doe42@Example.org or jo.doe42@example.org, почта@пример.рф.",
        "4111 1111 1111 1111 is 4111111111111111, not 4111111111111112, from 10.0.0.7 (010.000.000.007).",
        "Anna Miller met Dr. Peter J. Miller-O'Brien. Later Miller called Anna, and Mr. Li left.",
        "Анна Иванова и Сергей Иванов. Η Ελένη Παπαδοπούλου.",
        "Ms. Miller has 415-555-0100.",
    ]
    rows = collect_rows(
        replace_personal_data(documents(spark, enumerate(texts)), "key"), "doc_id"
    )
    phones, emails, numbers, latin_names, non_latin_names, repeat_mentions = map(
        values_in, rows
    )
    assert [shape(row["text"]) for row in rows[:2]] == [
        shape(text) for text in texts[:2]
    ]
    assert not any(
        value in text for row, text in zip(rows[:3], texts) for value in values_in(row)
    )
    assert [span["kind"] for span in rows[0]["spans"]] == [
        "phone",
        "phone",
        "phone",
        "ssn",
    ]
    assert re.sub(r"\D", "", phones[0]) == "1" + re.sub(
        r"\D", "", phones[1]
    ) and phones[2].startswith("+44")
    assert (
        emails[0].lower() == emails[1]
        and emails[1].endswith(".org")
        and re.fullmatch(r"[а-я]+@[а-я]+\.рф", emails[2])
    )
    assert numbers[0].replace(" ", "") == numbers[1] and [
        *map(passes_luhn, numbers[:3])
    ] == [True, True, False]
    assert numbers[1][0] == "4" and ipaddress.ip_address(
        numbers[3]
    ) == ipaddress.ip_address(numbers[4])

    (
        anna,
        miller,
        peter,
        hyphenated_miller,
        o_brien,
        standalone_miller,
        standalone_anna,
        li,
    ) = latin_names
    assert anna == standalone_anna != "Anna" and anna in GIVEN_NAMES["Latin", "female"]
    assert peter != "Peter" and peter in GIVEN_NAMES["Latin", "male"]
    assert (
        miller == hyphenated_miller == standalone_miller == repeat_mentions[0]
        and len({miller, o_brien, li, "Miller"}) == 4
    )
    assert (
        non_latin_names[0] in GIVEN_NAMES["Cyrillic", "female"]
        and non_latin_names[2] in GIVEN_NAMES["Cyrillic", "male"]
    )
    assert (
        re.fullmatch("[А-Я][а-я]+ов", non_latin_names[3])
        and non_latin_names[1] == non_latin_names[3] + "а" != "Иванова"
    )
    assert non_latin_names[4] in GIVEN_NAMES["Greek", "female"] and re.fullmatch(
        "[Α-Ω][α-ω]+ου", non_latin_names[5]
    )
    assert repeat_mentions[1] == phones[1].replace(".", "-")


def test_phone_surrogates_preserve_only_country_code_and_format(spark):
    phones = [
        "+45 32 12 34 56",
        "+49 30 1234567",
        "+354 555 1234",
        "+7 495 123 45 67",
        "+49 30 12345678901",
    ]
    (row,) = collect_rows(
        replace_personal_data(documents(spark, [(1, ", ".join(phones))]), "key")
    )
    assert shape(row["text"]) == shape(", ".join(phones))
    assert [value.split()[0] for value in values_in(row)] == [
        phone.split()[0] for phone in phones
    ]
    assert not any(
        value[:8] == phone[:8] for value, phone in zip(values_in(row), phones)
    )


def test_iban_ipv6_and_street_surrogates_are_valid_and_preserve_coreference(spark):
    texts = [
        "Pay DE89 3704 0044 0532 0130 00 (DE89370400440532013000), GB82 WEST 1234 5698 7654 32 or NO9386011117947.",
        "From 2001:db8::8a2e:1, that is 2001:0DB8:0:0:0000:0:8A2E:0001, to 2001:db8:1:2:3:4:5:6.",
        "She left 221 Old Baker Street for 7 Elm Rd. and misses 221 Old Baker Street.",
        "At 2001:12:30, face::add read AB12 CDEF 1234 and 12 Angry Men on Wall Street.",
    ]
    rows = collect_rows(
        replace_personal_data(documents(spark, enumerate(texts)), "key"), "doc_id"
    )
    ibans, ipv6_addresses, streets, _ = map(values_in, rows)
    assert [{span["kind"] for span in row["spans"]} for row in rows] == [
        {"iban"},
        {"ipv6"},
        {"street"},
        set(),
    ]
    assert not any(
        value in text for row, text in zip(rows, texts) for value in values_in(row)
    )
    assert [shape(row["text"]) for row in rows[::2]] == [
        shape(text) for text in texts[::2]
    ]

    ibans = [iban.replace(" ", "") for iban in ibans]
    assert ibans[0] == ibans[1] and [iban[:2] for iban in ibans] == [
        "DE",
        "DE",
        "GB",
        "NO",
    ]
    assert all(
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
        for iban in ibans
    )
    compressed_ip, expanded_ip, other_ip = map(ipaddress.IPv6Address, ipv6_addresses)
    assert (
        compressed_ip == expanded_ip != other_ip
        and "::" in ipv6_addresses[0]
        and other_ip in ipaddress.ip_network("2000::/3")
    )
    assert (
        streets[0] == streets[2]
        and streets[0].endswith(" Street")
        and streets[1].endswith(" Rd")
    )


def test_handles_edge_case_rows_and_avoids_false_positives(spark):
    non_pii_text = "Apache License, Version 2.0. In 1999-2004, 1.2.3.4.5 cost 3.14159265358979 at 300.1.1.1. Miller time."
    rows = [
        (None, "a@b.co"),
        (1, None),
        (2, ""),
        (3, non_pii_text),
        (4, "a@b.co"),
        (4, "a@b.co"),
        (5, "😀 a@b.co " * 20_000),
    ]
    result = collect_tuples(
        replace_personal_data(documents(spark, rows), "key"),
        "doc_id",
        "text",
        "n_mentions",
    )
    surrogate_email = result[0][1]
    assert surrogate_email != "a@b.co"
    assert result == [
        (
            doc_id,
            text and text.replace("a@b.co", surrogate_email),
            (text or "").count("@"),
        )
        for doc_id, text in rows
    ]
    assert replace_personal_data(documents(spark, []), "key").count() == 0


def test_collisions_are_resolved_by_resampling_then_widening(spark):
    original_values = [f"{n:02}" for n in range(60)]
    entities_df = constant_table(
        spark,
        [("phone", value) for value in original_values],
        "kind string, entity string",
    )
    surrogate_by_entity = dict(
        collect_tuples(assign_surrogates(entities_df, "key"), "entity", "surrogate")
    )
    assert (
        list(surrogate_by_entity) == original_values
        and len(set(surrogate_by_entity.values()) - set(original_values)) == 60
    )
    assert 30 <= sum(len(value) == 2 for value in surrogate_by_entity.values()) <= 40


def test_surrogates_are_deterministic_per_hmac_key(spark):
    entities_df = constant_table(
        spark, [("ssn", "123456789")], "kind string, entity string"
    )
    first_result, same_key_result, other_key_result = (
        collect_tuples(assign_surrogates(entities_df, key), "surrogate")
        for key in ("one", "one", "two")
    )
    assert first_result == same_key_result != other_key_result
    digest = entities_df.select(surrogates._hmac("one", col("entity"))).first()[0]
    assert digest == hmac.digest(
        hashlib.sha256(b"one").digest(), b"123456789", "sha256"
    )
