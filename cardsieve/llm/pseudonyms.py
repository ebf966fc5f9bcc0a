"""Format-preserving PII pseudonymisation using only built-in DataFrame functions.

Each value is replaced by another of the same type, length and format. The replacement is a keyed
permutation, so it is consistent across documents and formatting variants, collision-free, and
reversible with the secret. It needs no mapping table and no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import partial
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    expr,
    format_string,
    lit,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    substring,
    translate,
    when,
    zip_with,
)

from cardsieve.llm.corpus import TEXT_EXPR, bind_once, report
from cardsieve.llm.feistel import FeistelCipher

# Each character of an email address is permuted within its own alphabet.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)

# Dates from 1900 to 2099 are permuted; that range has 17 * 4297 days.
MIN_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)

# Minimum value and number of possible values for IPv4 octets of one, two and three digits.
OCTET_FLOORS = (0, 10, 100)
OCTET_RADICES = (10, 90, 156)

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT",
    28: "BY CY HU PL",
    29: "BR UA",
    31: "MT",
    33: "RU",
}


def _interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate the segments, inserting one replacement between each adjacent pair."""
    return array_join(
        zip_with(
            segments,
            replacements,
            lambda segment, replacement: concat_ws("", segment, replacement),
        ),
        "",
    )


def _extract_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _transform_digits(value: Column, transform: Callable[[Column], Column]) -> Column:
    """Apply ``transform`` to the value's digit array; return null if it returns null."""
    digits = bind_once(_extract_all(value, r"\d").cast("array<int>"), transform)
    return _interleave(split(value, r"\d"), digits.cast("array<string>"))


def _permute_digits(cipher: FeistelCipher, domain: str, digits: Column) -> Column:
    return cipher.permute(domain, digits, array_repeat(lit(10), size(digits)))


def _luhn_remainder(digits: Column) -> Column:
    """Return the Luhn remainder, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        aggregate(
            F.transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
        )
        % 10
    )


def _pseudonymise_card(cipher: FeistelCipher, value: Column) -> Column:
    """Permute a card number, preserving its Luhn remainder and therefore its validity."""

    def permute(digits: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            return array_append(
                payload,
                pmod(
                    _luhn_remainder(digits) - _luhn_remainder(array_append(payload, 0)),
                    10,
                ),
            )

        payload = _permute_digits(cipher, "card", F.slice(digits, 1, size(digits) - 1))
        return when(
            (_luhn_remainder(digits) == 0) | (size(digits) == 16),
            bind_once(payload, append_check_digit),
        )

    return _transform_digits(value, permute)


def _iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs of the given length, either unspaced or in groups of four."""
    n_groups, remainder = divmod(length - 4, 4)
    grouped = rf"(?: [A-Z\d]{{4}}){{{n_groups}}}" + (
        rf" [A-Z\d]{{{remainder}}}" if remainder else ""
    )
    account = rf"(?:[A-Z\d]{{{length - 4}}}|{grouped})(?![A-Za-z])"
    return rf"(?:{'|'.join(countries.split())})\d\d{account}"


def _pseudonymise_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Permute the account digits, preserving the check digits' offset from their valid value."""
    country = substring(value, 1, 2)
    account = substr(value, lit(5))
    checksum = substring(value, 3, 2).cast("int")

    def mod97_step(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    def compute_checksum(account: Column) -> Column:
        characters = _extract_all(concat(account, country, lit("00")), r"\w")
        return 98 - aggregate(characters, lit(0), mod97_step)

    def format_iban(new_account: Column) -> Column:
        shifted = (
            pmod(
                checksum
                - 2
                + compute_checksum(new_account)
                - compute_checksum(account),
                97,
            )
            + 2
        )
        new_checksum = when(checksum.between(2, 98), shifted).otherwise(checksum)
        return format_string("%s%02d%s", country, new_checksum, new_account)

    is_account = account.rlike(r"\d{4}") & (
        (checksum == compute_checksum(account)) | value.contains(" ")
    )
    return when(
        is_account,
        bind_once(
            _transform_digits(account, partial(_permute_digits, cipher, "iban")),
            format_iban,
        ),
    )


def _pseudonymise_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Permute the last ten digits, preserving the first two of a short international number."""

    def permute(digits: Column) -> Column:
        n_digits = size(digits)
        prefix_length = (
            when(n_digits > 10, n_digits - 10)
            .when(value.startswith("+"), 2)
            .otherwise(0)
        )
        subscriber = _permute_digits(
            cipher, "phone", F.slice(digits, prefix_length + 1, n_digits)
        )
        return concat(F.slice(digits, 1, prefix_length), subscriber)

    return _transform_digits(value, permute)


def _pseudonymise_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Permute an SSN within valid ranges: area 001-899 (not 666), group 01-99, serial 0001-9999."""

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + when(ranks[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def permute(parts: Column) -> Column:
        area = parts[0]
        ranks = array(
            area - when(area < 666, 1).otherwise(2), parts[1] - 1, parts[2] - 1
        )
        is_valid = (array_min(parts) > 0) & (area < 900) & (area != 666)
        return when(
            is_valid,
            bind_once(cipher.permute("ssn", ranks, lit([898, 99, 9999])), format_ssn),
        )

    return bind_once(split(value, "-").cast("array<int>"), permute)


def _pseudonymise_ip_address(cipher: FeistelCipher, value: Column) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""

    def permute(octets: Column) -> Column:
        def lookup_by_length(table: tuple[int, ...]) -> Column:
            return F.transform(
                octets, lambda octet: lit(list(table))[F.length(octet) - 1]
            )

        numbers = octets.cast("array<int>")
        floors = lookup_by_length(OCTET_FLOORS)
        ranks = zip_with(numbers, floors, lambda number, floor: number - floor)
        permuted = cipher.permute("ip_address", ranks, lookup_by_length(OCTET_RADICES))
        new_octets = zip_with(
            permuted, floors, lambda rank, floor: (rank + floor).cast("string")
        )
        is_valid = (array_min(ranks) >= 0) & (array_max(numbers) <= 255)
        return when(is_valid, array_join(new_octets, "."))

    return bind_once(split(value, r"\."), permute)


def _pseudonymise_date(order: str, cipher: FeistelCipher, value: Column) -> Column:
    """Permute a date whose field order is given by ``order``, such as ``dmy``."""
    min_date = lit(MIN_DATE).cast("date")
    low_radix = DAY_RADICES[1]

    def reorder_fields(text: Column, source: str, target: str) -> Column:
        indices = [source.index(field) for field in target]
        return bind_once(
            _extract_all(text, r"\d+"),
            lambda fields: array(*(fields[i] for i in indices)),
        )

    def format_date(digits: Column) -> Column:
        new_date = date_add(min_date, digits[0] * low_radix + digits[1])
        return _interleave(
            split(value, r"\d+"), reorder_fields(new_date.cast("string"), "ymd", order)
        )

    def permute(day_offset: Column) -> Column:
        digits = array(F.floor(day_offset / low_radix), day_offset % low_radix)
        permuted = bind_once(
            cipher.permute("date", digits, lit(list(DAY_RADICES))), format_date
        )
        return when(
            (day_offset >= 0) & (day_offset < DAY_RADICES[0] * low_radix), permuted
        )

    parsed_date = array_join(reorder_fields(value, order, "ymd"), "-").try_cast("date")
    return bind_once(date_diff(parsed_date, min_date), permute)


def _pseudonymise_email(cipher: FeistelCipher, value: Column) -> Column:
    """Permute letters and digits, preserving case, the top-level domain and other characters."""
    lower = "".join(ALPHABETS)
    char_pattern = f"[{lower}{lower.upper()}](?=.*\\.)"

    def to_lower(text: Column) -> Column:
        return translate(text, lower.upper(), lower)

    def find_alphabet(character: Column) -> Column:
        return F.filter(
            lit(list(ALPHABETS)),
            lambda alphabet: alphabet.contains(to_lower(character)),
        )[0]

    def replace_char(old: Column, rank: Column) -> Column:
        new = substring(find_alphabet(old), rank + 1, 1)
        return when(old == to_lower(old), new).otherwise(
            translate(new, lower, lower.upper())
        )

    def permute(characters: Column) -> Column:
        ranks = F.transform(
            characters, lambda c: position(to_lower(c), find_alphabet(c)) - 1
        )
        radices = F.transform(characters, lambda c: F.length(find_alphabet(c)))
        return zip_with(
            characters, cipher.permute("email", ranks, radices), replace_char
        )

    return _interleave(
        split(value, char_pattern),
        bind_once(_extract_all(value, char_pattern), permute),
    )


class PiiFormat(NamedTuple):
    """A text format for one ``kind`` of PII. ``replace`` returns null for invalid values."""

    kind: str
    pattern: str
    replace: Callable[[FeistelCipher, Column], Column]


_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
EMAIL_FORMAT = PiiFormat(
    "email",
    _LOCAL_PART_CHAR + r"++@(?:[\p{L}\p{N}-]++\.){1,127}\p{L}{2,}",
    _pseudonymise_email,
)
NUMERIC_FORMATS = (
    PiiFormat(
        "iban",
        "|".join(starmap(_iban_pattern, IBAN_COUNTRIES.items())),
        _pseudonymise_iban,
    ),
    PiiFormat(
        "date", r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", partial(_pseudonymise_date, "ymd")
    ),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_pseudonymise_date, "dmy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_pseudonymise_date, "mdy")),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "card",
        r"\d{13,19}(?![A-Za-z])|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymise_card,
    ),
    PiiFormat("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ip_address),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d(?:[ ()-]{0,2}\d){7,14}(?![-/]\d)",
        _pseudonymise_phone,
    ),
)

# A numeric match must not be part of a word or a longer number.
_CANDIDATE_PATTERN = (
    rf"(?<!{_LOCAL_PART_CHAR}){EMAIL_FORMAT.pattern}|(?=[\d+(]|[A-Z][A-Z]\d)(?<![\dA-Za-z])(?<!\d\.)"
    rf"(?:{'|'.join(fmt.pattern for fmt in NUMERIC_FORMATS)})(?!\.?\d)"
)


def pseudonymise_text(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the new ``text`` and its ``pseudonyms`` (``kind`` and new ``value``)."""

    def pseudonymise_match(value: Column) -> Column:
        def try_format(kind: str, pattern: str, replace: Callable) -> Column:
            pseudonym = struct(
                lit(kind).alias("kind"), replace(cipher, value).alias("value")
            )
            return when(value.rlike(f"^(?:{pattern})$"), pseudonym)

        return coalesce(*(try_format(*fmt) for fmt in (EMAIL_FORMAT, *NUMERIC_FORMATS)))

    def build_result(text: Column, matches: Column, pseudonyms: Column) -> Column:
        replacements = zip_with(
            pseudonyms, matches, lambda new, old: coalesce(new["value"], old)
        )
        segments = split(text, _CANDIDATE_PATTERN)
        new_text = when(size(matches) == 0, text).otherwise(
            _interleave(segments, replacements)
        )
        valid = F.filter(pseudonyms, lambda pseudonym: pseudonym["value"].isNotNull())
        return struct(new_text.alias("text"), valid.alias("pseudonyms"))

    def scan_and_replace(text: Column) -> Column:
        def replace_matches(matches: Column) -> Column:
            return bind_once(
                F.transform(matches, pseudonymise_match),
                partial(build_result, text, matches),
            )

        # Prefilter: every format contains a digit or "@", and checking for those is far cheaper.
        return bind_once(
            _extract_all(
                when(text.rlike(r"[\d@]"), text).otherwise(""), _CANDIDATE_PATTERN
            ),
            replace_matches,
        )

    return bind_once(text, scan_and_replace)


def pseudonymise(docs: DataFrame, secret: str, inverse: bool = False) -> DataFrame:
    """Replace PII and return ``doc_id``, the new ``text``, ``n_pseudonyms`` and ``pseudonyms``.

    Replaces email addresses, phone numbers, valid IPv4 addresses and US social security numbers,
    valid dates from 1900 to 2099, and card numbers and IBANs with valid checksums. Sixteen-digit
    numbers and IBANs in groups of four that fail their checksum are treated as typos and also
    replaced, since they leak nearly as much information. All other text is unchanged. Use
    ``inverse`` with the same secret to restore the original text.

    Null text is returned as an empty string. Rows are processed independently, regardless of ID.
    """
    pseudonymised = report(
        docs, pseudonymise_text(expr(TEXT_EXPR), FeistelCipher(secret, inverse))
    )
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_pseudonyms", "pseudonyms"
    )
