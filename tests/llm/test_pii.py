"""Tests for PII pseudonymization. All names, numbers, addresses and secrets here are synthetic."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan
from tillhouse.errors import UsageError
from tillhouse.llm import queries
from tillhouse.llm.feistel import permute
from tillhouse.llm.pii import pseudonymize, depseudonymize

SECRET = "only for this test"
VALID_PII = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "667-45-6789": "ssn",
    "192.0.2.33": "ipv4",
    "+1 (202) 555-0143": "phone",
    "+1 (039) 555-0143": "phone",
    "202.555.0143": "phone",
    "+49 30 23125000": "phone",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "February 29, 2020": "date",
    "Jo.Doe81@example.com": "email",
    "jo.doe81@example.com": "email",
}
INVALID_PII = "4111111111111112, DE89 3704 0044 0532 0130 01, 666-45-6789, 192.0.2.256, 1.2.3.4.5, 2021-02-29, v4.0, a@b"
INVALID_PII += ", 039.555.0143"


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    docs = create_documents_df(
        spark,
        [
            (1, f"Write to {' or '.join(VALID_PII)}."),
            (2, f"({'), ('.join(VALID_PII)})"),
            (3, INVALID_PII),
        ],
    )
    result_df = pseudonymize(docs, SECRET).withColumn(
        "restored", depseudonymize(F.col("text"), SECRET)
    )
    first, second, third = sorted(result_df.collect())
    assert [row.restored for row in (first, second, third)] == [
        row.text for row in sorted(docs.collect())
    ]
    assert (third.text, third.n_pseudonyms) == (INVALID_PII, 0)
    assert first.pseudonyms == second.pseudonyms
    assert [entity.kind for entity in first.pseudonyms] == list(VALID_PII.values())
    return {
        value: entity.pseudonym for value, entity in zip(VALID_PII, first.pseudonyms)
    }


def test_pseudonymization_changes_every_value_and_preserves_format(pseudonyms):
    def get_format_mask(value: str) -> str:
        return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))

    assert all(value != pseudonym for value, pseudonym in pseudonyms.items())
    assert all(
        get_format_mask(value) == get_format_mask(pseudonym)
        for value, pseudonym in pseudonyms.items()
        if "February" not in value
    )


def test_check_digits_stay_valid(pseudonyms):
    for value, kind in VALID_PII.items():
        normalized = re.sub("[ -]", "", pseudonyms[value])
        if kind == "card":
            assert passes_luhn(normalized)
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36)) for char in normalized[4:] + normalized[:4]
                    )
                )
                % 97
                == 1
            )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    day = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (
        pseudonyms["4111-1111-1111-1111"].replace("-", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (202) 555-0143"]) == "1" + pseudonyms[
        "202.555.0143"
    ].replace(".", "")
    assert pseudonyms["29.02.2020"] == f"{day:%d.%m.%Y}"
    assert pseudonyms["February 29, 2020"] == f"{day:%B} {day.day}, {day:%Y}"
    assert (
        pseudonyms["Jo.Doe81@example.com"].lower() == pseudonyms["jo.doe81@example.com"]
    )


def test_feistel_network_is_a_keyed_permutation_of_the_full_domain(spark):
    digits = F.expr("array(id % 7, id div 7 % 10, 0, id div 70)").cast("array<int>")
    radices = F.lit([7, 10, 1, 3])
    permuted_a, permuted_b = (
        permute(digits, radices, F.lit(secret)) for secret in "ab"
    )
    rows = (
        spark.range(210)
        .select(
            digits,
            permuted_a,
            permuted_b,
            permute(permuted_a, radices, F.lit("a"), inverse=True),
        )
        .collect()
    )
    plaintexts, ciphertexts_a, ciphertexts_b, decrypted = zip(*rows)
    assert (
        sorted(ciphertexts_a) == sorted(ciphertexts_b) == sorted(plaintexts)
        and decrypted == plaintexts
    )
    assert sum(left == right for left, right in zip(ciphertexts_a, ciphertexts_b)) < 10


def test_distinct_dates_get_distinct_pseudonyms(spark):
    dates = [
        date(1900, 1, 1),
        date(2099, 12, 31),
        *(date(1999, 1, 1) + timedelta(offset) for offset in range(800)),
    ]
    text = (
        pseudonymize(
            create_documents_df(spark, [(1, " ".join(map(str, dates)))]), SECRET
        )
        .first()
        .text
    )
    assert len(set(map(date.fromisoformat, text.split()))) == len(dates)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_texts_without_pii_are_unchanged(spark, rows):
    assert_rows_equal(
        pseudonymize(create_documents_df(spark, rows), SECRET),
        [(*row, 0, []) for row in rows],
    )


def test_secret_is_required(spark):
    with pytest.raises(UsageError):
        pseudonymize(create_documents_df(spark, []), "")


def test_query_replaces_all_valid_pii_without_shuffles_or_python_udfs(
    spark, sample_archive
):
    result_df = queries.pii_pseudonyms(spark, sample_archive)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))
    original_texts = dict(
        queries.read_table(spark, sample_archive, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in result_df.collect():
        candidates = re.findall(
            r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+",
            original_texts[row.doc_id],
        )
        valid_pii = [
            value for value in candidates if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_pseudonyms == len(valid_pii) and all(
            (value in valid_pii) != (value in row.text) for value in candidates
        )
