"""PII formats: how each is matched, validated, parsed into a mixed-radix number and formatted back to text."""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.frames import let

_MONTH_PATTERN = "January|February|March|April|May|June|July|August|September|October|November|December"
_YEAR_PATTERN = r"(?:19|20)\d\d"
# The years 1900 to 2099 have 73,049 days, the product of these two primes.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
# Country calling codes: one-digit codes, then two-digit codes, otherwise three digits.
_CALLING_CODE_PATTERN = (
    r"^([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a kind of PII.

    `read` parses a match into a `number` struct, or returns null if validation fails. `write` takes the match
    and replacement digits with the same radices, and formats the valid value they encode.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def number(digits: Column, radices: Column, tweak: Column | None = None) -> Column:
    """Build the mixed-radix number to permute. `tweak`, a preserved part of the value, selects the permutation."""
    tweak = F.lit("") if tweak is None else tweak.cast("string")
    return F.struct(
        digits.alias("digits"), radices.alias("radices"), tweak.alias("tweak")
    )


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate strings alternately from two arrays. `replacements` has one element fewer than `segments`."""
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def get_standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return all built-in formats in match order. `day_first` controls how dates like 03/04/2001 are parsed."""
    slash_layouts = ["MM/dd/yyyy", "M/d/yyyy"], ["dd/MM/yyyy", "d/M/yyyy"]
    return [
        PiiFormat(
            "email",
            r"\w[\w.%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            _parse_email,
            _format_email,
        ),
        PiiFormat("iban", _iban_pattern(), _parse_iban, _format_iban),
        PiiFormat(
            "card",
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
            _parse_card,
            _format_card,
        ),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn, _format_ssn),
        PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _parse_ipv4, _format_ipv4),
        PiiFormat(
            "phone",
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
            _parse_nanp_phone,
            _format_nanp_phone,
        ),
        PiiFormat(
            "phone",
            r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
            _parse_international_phone,
            _format_international_phone,
        ),
        _build_date_format(rf"{_YEAR_PATTERN}-\d\d-\d\d", "yyyy-MM-dd"),
        _build_date_format(rf"{_YEAR_PATTERN}/\d\d/\d\d", "yyyy/MM/dd"),
        _build_date_format(rf"\d\d?\.\d\d?\.{_YEAR_PATTERN}", "dd.MM.yyyy", "d.M.yyyy"),
        _build_date_format(
            rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
            *slash_layouts[day_first],
            *slash_layouts[not day_first],
        ),
        _build_date_format(
            rf"(?:{_MONTH_PATTERN}) \d\d?, {_YEAR_PATTERN}",
            "MMMM d, yyyy",
            "MMMM dd, yyyy",
        ),
        _build_date_format(
            rf"\d\d? (?:{_MONTH_PATTERN}) {_YEAR_PATTERN}",
            "d MMMM yyyy",
            "dd MMMM yyyy",
        ),
    ]


def _strip_non_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _to_base10_number(digit_str: Column, tweak: Column) -> Column:
    return number(
        _extract_digits(digit_str),
        F.array_repeat(F.lit(10), F.length(digit_str)),
        tweak,
    )


def _spell(digits: Column) -> Column:
    return F.array_join(digits.cast("array<string>"), "")


def _replace_digits(value: Column, digit_str: Column) -> Column:
    """Replace the digits of `value` with those of `digit_str`, preserving all other characters."""
    return interleave(F.split(value, r"\d"), _extract_digits(digit_str))


def _substring_as_int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).cast("int")


def _luhn_remainder(digit_str: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        F.aggregate(
            F.transform(_extract_digits(F.reverse(digit_str)), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _parse_card(value: Column) -> Column:
    digit_str = _strip_non_digits(value)
    inner_digits = digit_str.substr(F.lit(2), F.length(digit_str) - 2)
    return F.when(
        _luhn_remainder(digit_str) == 0,
        _to_base10_number(inner_digits, F.substring(value, 1, 1)),
    )


def _format_card(value: Column, digits: Column) -> Column:
    payload = F.concat(F.substring(value, 1, 1), _spell(digits))
    return _replace_digits(
        value,
        F.concat_ws(
            "",
            payload,
            F.pmod(-_luhn_remainder(F.concat(payload, F.lit("0"))), F.lit(10)),
        ),
    )


def _iban_pattern() -> str:
    return r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){1,6} [A-Z0-9]{3}\d(?: \d{1,3})?)"


def _iban_remainder(account: Column, prefix: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    return F.aggregate(
        F.regexp_extract_all(F.concat(account, prefix), F.lit(r"\w"), 0),
        F.lit(0),
        update_remainder,
    )


def _parse_iban(value: Column) -> Column:
    account = F.substr(value, F.lit(5))
    is_valid = _iban_remainder(account, F.substring(value, 1, 4)) == 1
    return F.when(
        is_valid,
        _to_base10_number(
            _strip_non_digits(account), F.regexp_replace(value, r"[\d ]", "")
        ),
    )


def _format_iban(value: Column, digits: Column) -> Column:
    country = F.substring(value, 1, 2)

    def with_check_digits(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(account, F.concat(country, F.lit("00")))
        return F.format_string("%s%02d%s", country, check_digits, account)

    return let(
        _replace_digits(F.substr(value, F.lit(5)), _spell(digits)), with_check_digits
    )


def _parse_ssn(value: Column) -> Column:
    area = _substring_as_int(value, 1, 3)
    group = _substring_as_int(value, 5, 2)
    serial = _substring_as_int(value, 8, 4)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(is_valid, number(digits, F.lit([898, 99, 9999])))


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _min_octet(octet: Column) -> Column:
    """Return the lower bound of the octet's range. Digit count is preserved, so ranges are 0-9, 10-99 and 100-255."""
    return F.element_at(F.lit([0, 10, 100]), F.length(octet))


def _parse_ipv4(value: Column) -> Column:
    octets = F.split(value, r"\.")
    digits = F.transform(octets, lambda octet: octet.cast("int") - _min_octet(octet))
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    is_valid = F.forall(
        octets, lambda octet: octet.cast("int").between(_min_octet(octet), 255)
    )
    return F.when(is_valid, number(digits, radices))


def _format_ipv4(value: Column, digits: Column) -> Column:
    octets = F.zip_with(
        F.split(value, r"\."), digits, lambda octet, digit: digit + _min_octet(octet)
    )
    return F.array_join(octets.cast("array<string>"), ".")


def _min_area_code(value: Column) -> Column:
    """Return 200 for valid area codes, or 0 for lower ones (e.g. typos), which are permuted among themselves."""
    return F.when(
        _substring_as_int(_strip_non_digits(value), -10, 3) >= 200, 200
    ).otherwise(0)


def _parse_nanp_phone(value: Column) -> Column:
    """Parse a North American phone number, which must have a valid area code or the +1 calling code."""
    digit_str = _strip_non_digits(value)
    area = _substring_as_int(digit_str, -10, 3)
    exchange = _substring_as_int(digit_str, -7, 3)
    line = _substring_as_int(digit_str, -4, 4)
    radices = F.array(
        F.when(area >= 200, 800).otherwise(200), F.lit(1000), F.lit(10000)
    )
    digits = F.array(area - _min_area_code(value), exchange, line)
    return F.when((area >= 200) | value.startswith("+"), number(digits, radices))


def _format_nanp_phone(value: Column, digits: Column) -> Column:
    full_number = F.format_string(
        "1%03d%03d%04d", digits[0] + _min_area_code(value), digits[1], digits[2]
    )
    return _replace_digits(
        value, F.right(full_number, F.length(_strip_non_digits(value)))
    )


def _extract_calling_code(value: Column) -> Column:
    return F.regexp_extract(_strip_non_digits(value), _CALLING_CODE_PATTERN, 1)


def _parse_international_phone(value: Column) -> Column:
    return _to_base10_number(
        F.regexp_replace(_strip_non_digits(value), _CALLING_CODE_PATTERN, ""),
        _extract_calling_code(value),
    )


def _format_international_phone(value: Column, digits: Column) -> Column:
    return _replace_digits(
        value, F.concat(_extract_calling_code(value), _spell(digits))
    )


def _build_date_format(pattern: str, *layouts: str) -> PiiFormat:
    """Build a date format. A date is valid if it round-trips unchanged through one of `layouts`."""

    def apply_matching_layout(value: Column, func: Callable[[str], Column]) -> Column:
        conditions = (
            F.date_format(F.try_to_date(value, layout), layout) == value
            for layout in layouts
        )
        return F.coalesce(
            *(
                F.when(condition, func(layout))
                for condition, layout in zip(conditions, layouts)
            )
        )

    def to_mixed_radix(day_offset: Column) -> Column:
        digits = F.array(
            F.floor(day_offset / _DAY_RADICES[1]).cast("int"),
            day_offset % _DAY_RADICES[1],
        )
        return F.when(day_offset.isNotNull(), number(digits, F.lit(list(_DAY_RADICES))))

    def parse_date(value: Column) -> Column:
        return let(
            F.datediff(
                apply_matching_layout(
                    value, lambda layout: F.try_to_date(value, layout)
                ),
                F.lit(_FIRST_DAY),
            ),
            to_mixed_radix,
        )

    def format_date(value: Column, digits: Column) -> Column:
        date = F.date_add(F.lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1])
        return apply_matching_layout(value, lambda layout: F.date_format(date, layout))

    return PiiFormat("date", pattern, parse_date, format_date)


def _split_email_local_part(value: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(value, "@", 1), F.lit("."), 0)


def _get_alphabet(char: Column) -> Column:
    """Return the characters that `char` can map to. Punctuation maps only to itself, so it is preserved."""
    alphabets = (
        F.lit(letters)
        for letters in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    )
    return F.coalesce(
        *(F.when(alphabet.contains(char), alphabet) for alphabet in alphabets), char
    )


def _parse_email(value: Column) -> Column:
    digits = F.transform(
        _split_email_local_part(value),
        lambda char: F.position(char, _get_alphabet(char)) - 1,
    )
    radices = F.transform(
        _split_email_local_part(value), lambda char: F.length(_get_alphabet(char))
    )
    return number(digits, radices, F.lower(F.substring_index(value, "@", -1)))


def _format_email(value: Column, digits: Column) -> Column:
    chars = F.zip_with(
        _split_email_local_part(value),
        digits,
        lambda char, digit: _get_alphabet(char).substr(digit + 1, F.lit(1)),
    )
    return F.concat_ws("@", F.array_join(chars, ""), F.substring_index(value, "@", -1))
