"""Test that pseudonyms are format-preserving, consistent and reversible. All PII is synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date

from pyspark.sql.functions import col, lit

from cardsieve.llm import queries
from cardsieve.llm.feistel import FeistelCipher
from cardsieve.llm.pseudonyms import pseudonymise
from tests.llm.corpora import documents, make_edge_case_rows, read_texts
from tests.support import assert_same_rows, get_final_plan

SECRET = "made up for the test"
PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "DE88 3704 0044 0532 0130 00": "iban",
    "DE00 3704 0044 0532 0130 00": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "FR1420041010050500013M02606": "iban",
    "BE68 5390 0754 7034": "iban",
    "+1 (415) 555-0123": "phone",
    "415.555.0123": "phone",
    "+7 912 345 67 89": "phone",
    "+45 12345678": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "1900-01-01": "date",
    "2099/12/31": "date",
    "zoé.17@mail.example.com": "email",
    "Zoé.17@Mail.Example.COM": "email",
}
NON_PII_VALUES = (
    "2023-02-29 31.04.2024 1899-12-31 0000-00-00 666-12-3456 000-12-3456 256.1.1.1 01.2.3.4"
    " 1.2.3.4.5 1234567890123 ab4111111111111111cd 12345678901234567890 version 2.0. a@b"
    " DE88370400440532013000 DE89370400440532013000X BE12 THIS TEXT ENDS"
)


def passes_luhn(number):
    digits = [int(digit) for digit in re.findall(r"\d", number)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def compute_iban_remainder(iban):
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97


def get_format_mask(text):
    return [c if not c.isalnum() else (c.isdigit(), c.isupper()) for c in text]


def pseudonyms(spark, values, secret=SECRET):
    result = (
        pseudonymise(documents(spark, enumerate(values)), secret)
        .orderBy("doc_id")
        .collect()
    )
    return dict(zip(values, result))


def test_pseudonyms_preserve_format_and_referential_integrity(spark):
    rows = pseudonyms(spark, PII_VALUES)
    masked = {value: row.text for value, row in rows.items()}
    for value, kind in PII_VALUES.items():
        assert rows[value].pseudonyms == [(kind, masked[value])]
        assert masked[value] != value and get_format_mask(
            masked[value]
        ) == get_format_mask(value)
        assert kind != "card" or passes_luhn(masked[value]) == passes_luhn(value)
        assert kind != "iban" or (compute_iban_remainder(masked[value]) == 1) == (
            compute_iban_remainder(value) == 1
        )
    assert (
        masked["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == masked["DE89370400440532013000"]
    )
    assert masked["4111 1111 1111 1111"].replace(" ", "") == masked["4111111111111111"]
    assert masked["+1 (415) 555-0123"] == "+1 ({}) {}-{}".format(
        *masked["415.555.0123"].split(".")
    )
    assert (
        masked["Zoé.17@Mail.Example.COM"].lower() == masked["zoé.17@mail.example.com"]
    )
    assert ipaddress.ip_address(masked["192.0.2.17"])
    masked_date = date.fromisoformat(masked["2024-02-29"])
    assert (masked["29.02.2024"], masked["02/29/2024"]) == (
        f"{masked_date:%d.%m.%Y}",
        f"{masked_date:%m/%d/%Y}",
    )
    assert all(
        row.text != masked[value]
        for value, row in pseudonyms(spark, PII_VALUES, "other").items()
    )


def test_invalid_values_and_edge_case_rows_are_not_pseudonymised(spark):
    rows = [(1, NON_PII_VALUES), *make_edge_case_rows()]
    result = pseudonymise(documents(spark, rows), SECRET).drop("pseudonyms")
    assert_same_rows(result, [(doc_id, text or "", 0) for doc_id, text in rows])


def test_pseudonymisation_is_reversible_with_same_secret(spark):
    separators = " ", ", ", ".\n", " é "
    rows = [
        (doc_id, sep.join([*PII_VALUES, NON_PII_VALUES] * 20))
        for doc_id, sep in enumerate(separators)
    ]
    masked_rows = pseudonymise(documents(spark, rows), SECRET).collect()
    assert {row.n_pseudonyms for row in masked_rows} == {20 * len(PII_VALUES)}
    restored_df = pseudonymise(
        documents(spark, [row[:2] for row in masked_rows]), SECRET, inverse=True
    )
    assert_same_rows(restored_df.select("doc_id", "text"), rows)


def test_feistel_cipher_permutes_full_mixed_radix_domain(spark):
    digits_df = spark.range(7 * 10 * 13).selectExpr(
        "array(id % 7, id % 10, id % 13) AS digits"
    )
    permuted = FeistelCipher(SECRET).permute("test", col("digits"), lit([7, 10, 13]))
    pairs = digits_df.select("digits", permuted).collect()
    assert sorted(encrypted for _, encrypted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == encrypted for original, encrypted in pairs) < 8


def test_query_masks_generated_pii_without_python_udfs_or_shuffles(spark, data_root):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\d+\.\d+\.\d+\.\d+", re.I
    )
    result = queries.pii_pseudonyms(spark, str(data_root / "sf0.01"))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(result))
    masked_texts = dict(result.select("doc_id", "text").collect())
    n_matches = 0
    for doc_id, text in read_texts(data_root / "sf0.01"):
        values = pii_pattern.findall(text)
        n_matches += len(values)
        assert not any(value in masked_texts[doc_id] for value in values)
        assert pii_pattern.sub("", masked_texts[doc_id]) == pii_pattern.sub("", text)
    assert n_matches > 50
