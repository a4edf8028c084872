"""Keyed, format-preserving pseudonymization of PII, using only Spark's built-in functions."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import UsageError
from tillhouse.llm.feistel import permute
from tillhouse.llm.frames import let
from tillhouse.llm.pii_formats import PiiFormat, interleave, get_standard_formats

# A match cannot start or end inside a word or a longer number. A date may be followed by a time.
_START_BOUNDARY = r"(?<!\w)(?!(?<=\d[./-])\d)"
_END_BOUNDARY = r"(?:(?=T\d\d:)|(?!\w)(?!(?<=\d)[./-]\d))"
_RESULT_SCHEMA = (
    "struct<text: string, pseudonyms: array<struct<kind: string, pseudonym: string>>>"
)


def pseudonymize(
    docs: DataFrame, secret: str, formats: Sequence[PiiFormat] | None = None
) -> DataFrame:
    """Return `doc_id`, the rewritten `text`, `n_pseudonyms` and `pseudonyms` (with kinds) for each row of `docs`.

    Card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates from 1900 to 2099 and
    email local parts are each permuted among the valid values of their kind. Separators are preserved and
    check digits are recomputed. For a given `secret` the mapping is deterministic, one-to-one and independent
    of how a value is formatted, so it needs no lookup table or shuffle.

    Values that fail validation, such as a card number with a wrong check digit, are left unchanged. Null text
    stays null. Rows are processed independently, so null and duplicate IDs pass through.
    """
    result_df = docs.select(
        "doc_id",
        _rewrite_pii(F.col("text"), secret, formats, inverse=False).alias("result"),
    )
    num_pseudonyms = F.size("result.pseudonyms").cast("bigint").alias("n_pseudonyms")
    return result_df.select(
        "doc_id", "result.text", num_pseudonyms, "result.pseudonyms"
    )


def depseudonymize(
    text: Column, secret: str, formats: Sequence[PiiFormat] | None = None
) -> Column:
    """Reverse `pseudonymize` using the same secret.

    A date is parsed with the first layout that matches its pseudonym, so it may gain leading zeros. A date
    whose day and month order conflicted with `day_first` may not be recovered.
    """
    return _rewrite_pii(text, secret, formats, inverse=True)["text"]


def _rewrite_pii(
    text: Column, secret: str, formats: Sequence[PiiFormat] | None, inverse: bool
) -> Column:
    if not secret:
        raise UsageError("pseudonyms need a secret")
    formats = formats or get_standard_formats()
    pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_END_BOUNDARY}"
    key = F.lit(hashlib.sha256(secret.encode()).hexdigest())

    def build_result(replacements: Column) -> Column:
        rewritten = interleave(F.split(text, pattern), replacements["spelling"])
        return F.struct(
            rewritten, F.filter(replacements, lambda match: match["kind"].isNotNull())
        ).cast(_RESULT_SCHEMA)

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    replacements = F.transform(
        matches, lambda value: _replace(value, key, formats, inverse)
    )
    # Every format contains a digit or "@", so this prefilter lets most texts skip the full regex.
    return F.when(text.rlike("[0-9@]"), let(replacements, build_result)).otherwise(
        F.struct(text, F.array()).cast(_RESULT_SCHEMA)
    )


def _replace(
    value: Column, key: Column, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return a match's `kind` and replacement (`spelling`). An invalid match keeps its text and has a null kind."""
    kinds = F.lit([fmt.kind for fmt in formats])

    def try_parse(index: int, fmt: PiiFormat) -> Column:
        def add_format_index(parsed: Column) -> Column:
            return F.when(parsed.isNotNull(), parsed.withField("format", F.lit(index)))

        return F.when(
            value.rlike(f"^(?:{fmt.pattern})$"), let(fmt.read(value), add_format_index)
        )

    def build_replacement(parsed: Column) -> Column:
        def format_digits(digits: Column) -> Column:
            cases = (
                F.when(parsed["format"] == index, fmt.write(value, digits))
                for index, fmt in enumerate(formats)
            )
            return F.coalesce(*cases, value)

        kind = kinds[parsed["format"]]
        digits = permute(
            parsed["digits"],
            parsed["radices"],
            F.concat_ws("|", key, kind, parsed["tweak"]),
            inverse,
        )
        return F.struct(
            kind.alias("kind"), let(digits, format_digits).alias("spelling")
        )

    return let(
        F.coalesce(*(try_parse(index, fmt) for index, fmt in enumerate(formats))),
        build_replacement,
    )
