"""Tests that pseudonymization is reversible and preserves format, validity and linkability. All PII here is synthetic."""

import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightcast.llm import queries
from nightcast.llm.pseudonyms import ALL_KINDS, pseudonymize, depseudonymize
from nightcast.llm.text.feistel import FeistelPermutation
from tests.comparing import collect_sorted
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)

SECRET_KEY = b"a key made up for the tests"
VALID_PII = {
    "Ann.Lee+7@mail.example.com": "email",
    "zoé_9@example.org": "email",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "123-45-6789": "social_security",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "(202) 555 0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.55": "ip_address",
    "2024-02-29": "date",
    "31.12.1999": "date",
}
INVALID_PII = """4111111111111112, GB83 WEST 1234 5698 7654 32, 666-45-6789,
    256.1.1.1, 1.2.3.4.5, 2023-02-29, a@b, v2.0, 1999"""


def shape(text: str) -> str:
    return re.sub(
        r"[^\W\d_]",
        lambda match: "A" if match[0].isupper() else "a",
        re.sub("[0-9]", "9", text),
    )


def pseudonymize_texts(make, texts: list[str], key: bytes = SECRET_KEY) -> list[str]:
    return [
        text
        for _, text in collect_sorted(
            pseudonymize(make.frame(DOCS_SCHEMA, *enumerate(texts)), key),
            "doc_id",
            "text",
        )
    ]


@settings(deadline=None, max_examples=40)
@given(st.integers(2, 300), st.binary())
def test_feistel_network_permutes_any_range(size, key):
    permutation = FeistelPermutation(key, "test", size)
    numbers = list(range(size))
    ciphertexts = [permutation.encrypt(number) for number in numbers]
    assert (
        sorted(ciphertexts) == numbers
        and [permutation.decrypt(ciphertext) for ciphertext in ciphertexts] == numbers
    )
    advanced = [permutation.advance(number, 1) for number in numbers]
    assert sorted(advanced) == numbers and all(
        new != old for new, old in zip(advanced, numbers)
    )


def test_each_pii_kind_preserves_format_and_validity_and_round_trips(make):
    docs = make.frame(
        DOCS_SCHEMA, *((n, f"😀 at {value}, ok") for n, value in enumerate(VALID_PII))
    )
    pseudonymized = pseudonymize(docs, SECRET_KEY)
    for (value, kind), (_, text, spans) in zip(
        VALID_PII.items(), collect_sorted(pseudonymized), strict=True
    ):
        assert spans == [{"kind": kind, "start": 5, "end": 5 + len(value)}]
        assert (text[:5], shape(text[5:-4]), text[-4:]) == (
            "😀 at ",
            shape(value),
            ", ok",
        ) and value not in text
    assert collect_sorted(
        depseudonymize(pseudonymized, SECRET_KEY), "doc_id", "text"
    ) == collect_sorted(docs)


def test_pseudonyms_are_consistent_across_documents_and_formats(make):
    numbers = pseudonymize_texts(
        make,
        [
            "4111111111111111",
            "x 4111-1111-1111-1111",
            "+1 (202) 555-0143",
            "202-555-0143",
        ],
    )
    card, same_card, phone, same_phone = (
        re.sub("[^0-9]", "", text) for text in numbers
    )
    assert card == same_card and phone == f"1{same_phone}"
    email, uppercase_email = pseudonymize_texts(
        make, ["zoé@example.org", "ZOÉ@EXAMPLE.ORG"]
    )
    assert email.upper() == uppercase_email
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%B %d, %Y",
        "%d %b %Y",
        "%Y-%m-%dT%H:%M",
    ]
    dates = pseudonymize_texts(
        make, [f"{datetime(1984, 3, 7):{date_format}}" for date_format in date_formats]
    )
    assert (
        len(
            {
                datetime.strptime(text, date_format)
                for text, date_format in zip(dates, date_formats)
            }
        )
        == 1
    )


def test_distinct_values_and_keys_produce_distinct_pseudonyms(make):
    addresses = [
        f"1.2.{third}.{fourth}" for third in range(10) for fourth in range(256)
    ]
    pseudonymized = pseudonymize_texts(make, addresses)
    assert len(set(pseudonymized)) == len(addresses) and pseudonymized[
        :9
    ] != pseudonymize_texts(make, addresses[:9], SECRET_KEY + b"2")
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymize_texts(make, addresses, b"short")


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("IBAN ", "BE68 5390 0754 7034", " BIC GEBABEBB"),
        ("", "ES91 2100 0418 4502 0005 1332", " 2500 EUR"),
        ("card_", "4111111111111111", "_old"),
    ],
)
def test_detects_embedded_value_and_preserves_surrounding_text(
    make, before, value, after
):
    docs = make.frame(DOCS_SCHEMA, (1, before + value + after))
    pseudonymized = pseudonymize(docs, SECRET_KEY)
    [(_, text, [span])] = collect_sorted(pseudonymized)
    assert value not in text and (text[: span["start"]], text[span["end"] :]) == (
        before,
        after,
    )
    assert collect_sorted(
        depseudonymize(pseudonymized, SECRET_KEY), "doc_id", "text"
    ) == collect_sorted(docs)


def test_luhn_valid_timestamps_are_not_detected_as_cards(make):
    timestamps = [str(1_700_000_000_000 + millisecond) for millisecond in range(10)]
    assert pseudonymize_texts(make, timestamps) == timestamps


def test_ordinal_dates_map_like_plain_dates_with_correct_suffix(make):
    suffixes = {
        "1": "st",
        "21": "st",
        "31": "st",
        "2": "nd",
        "22": "nd",
        "3": "rd",
        "23": "rd",
    }
    days = [str(day) for day in range(1, 32)]
    plain_dates = pseudonymize_texts(make, [f"March {day}, 1984" for day in days])
    ordinal_dates = pseudonymize_texts(
        make, [f"March {day}{suffixes.get(day, 'th')}, 1984" for day in days]
    )
    assert ordinal_dates == [
        re.sub(
            "[0-9]+(?=,)", lambda match: match[0] + suffixes.get(match[0], "th"), text
        )
        for text in plain_dates
    ]


def test_luhn_invalid_cards_are_pseudonymized_when_enabled_and_stay_invalid(make):
    docs = make.frame(
        DOCS_SCHEMA,
        *((check_digit, f"411111111111111{check_digit}") for check_digit in range(10)),
    )
    pseudonymized = pseudonymize(docs, SECRET_KEY, ALL_KINDS)
    assert not any(
        text.startswith("411111111111111")
        for (text,) in collect_sorted(pseudonymized, "text")
    )
    restored = collect_sorted(depseudonymize(pseudonymized, SECRET_KEY, ALL_KINDS))
    assert [row[:2] for row in restored] == collect_sorted(docs)
    assert [
        check_digit for check_digit, _, [span] in restored if span["kind"] == "card"
    ] == [1]
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(docs, SECRET_KEY, ["name"])


def test_invalid_values_and_edge_case_rows_are_unchanged(make):
    docs = make.frame(
        DOCS_SCHEMA,
        *make_edge_case_documents(),
        (1, INVALID_PII),
        (2, "1" * 100_000),
        (3, "a." * 50_000 + "@"),
    )
    pseudonymized = pseudonymize(
        with_conflicting_columns(docs, "pii_spans", "spans"), SECRET_KEY
    )
    assert collect_sorted(pseudonymized) == [
        (*row, [], "extra") for row in collect_sorted(docs)
    ]
    assert collect_sorted(pseudonymize(make.frame(DOCS_SCHEMA), SECRET_KEY)) == []


def test_pseudonymized_documents_query_replaces_pii_and_round_trips(
    spark, medium_data, configure
):
    configure(queries.PSEUDONYM_KEY_SETTING, SECRET_KEY.decode())
    pseudonymized = queries.pseudonymized_documents(spark, medium_data)
    originals = collect_sorted(
        spark.read.parquet(f"{medium_data}/documents.parquet"), "doc_id", "text"
    )
    for (_, before), (_, after, n_replaced) in zip(
        originals, collect_sorted(pseudonymized), strict=True
    ):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\w|\+1 \(\d+\) [\d-]+|\d+\.\d+\.\d+\.\d+|\b4\d{15}\b", before
        )
        assert n_replaced >= len(pii_values) and not any(
            value in after for value in pii_values
        )
    assert (
        collect_sorted(
            depseudonymize(pseudonymized, SECRET_KEY, ALL_KINDS), "doc_id", "text"
        )
        == originals
    )
