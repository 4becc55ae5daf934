"""Column expressions for parsing and formatting CSV text.

Spark's CSV reader silently repairs malformed quoting and requires one schema for all files. Use
these expressions instead to validate input files line by line, each against its own header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from epipanel.functions.numbers import as_column, finite_or_null, to_bigint

ISO_DATE = "yyyy-MM-dd"

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"|[^",]*+'
_FIELD_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^",]*+)"?+,'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class ParseOptions:
    """A source's Spark date patterns and missing-value tokens. Empty strings are always null."""

    date_formats: Sequence[str] = (ISO_DATE,)
    missing_tokens: Sequence[str] = MISSING_TOKENS


DEFAULT_PARSE_OPTIONS = ParseOptions()


def split_fields(line: Column | str) -> Column:
    """Split a line into fields without their outer quotes, or return null for malformed quoting.

    Inner quotes stay escaped, which matters only for string fields: see :func:`field_text`.
    """
    line = as_column(line)
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), extracted_fields
    )


def field_count(line: Column | str) -> Column:
    """Count the fields :func:`split_fields` would return, skipping the split for unquoted lines."""
    line = as_column(line)
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    return F.when(~line.contains('"'), comma_count + 1).otherwise(
        F.array_size(split_fields(line))
    )


def field_text(field: Column | str) -> Column:
    """Unescape the doubled quotes in a field from :func:`split_fields`."""
    return F.replace(as_column(field), F.lit('""'), F.lit('"'))


def quote(text: Column | str) -> Column:
    """Format text as a CSV field, quoting and escaping it if needed."""
    text = as_column(text)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)


def null_if_missing(
    text: Column | str, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    text = as_column(text)
    return F.when(~text.isin("", *options.missing_tokens), text)


def parse_number(text: Column | str) -> Column:
    """Parse a finite double, or return null. Padding, separators and type suffixes are invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed digits as a bigint, or return null if invalid or out of range."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict yyyy-MM-dd date, or return null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_date(
    text: Column | str, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> Column:
    """Parse a date with the first matching format, dropping any time of day, or return null."""

    def parse_with_format(pattern: str) -> Column:
        if pattern == ISO_DATE:
            return parse_iso_date(text)
        date = F.try_to_date(as_column(text), pattern)
        return F.when(F.year(date).between(1, 9999), date)

    return F.coalesce(*map(parse_with_format, options.date_formats))


def parse_cell(
    cell: Column | str, data_type: str, options: ParseOptions = DEFAULT_PARSE_OPTIONS
) -> Column:
    """Parse a string cell as the SQL type ``data_type``, mapping missing-value tokens to null.

    A malformed number also becomes null, but a malformed date fails the job.
    """
    text = null_if_missing(cell, options)
    # The default tokens are all non-numeric, so numeric parsing can skip checking for them.
    numeric_text = cell if set(options.missing_tokens) <= set(MISSING_TOKENS) else text
    if data_type == "double":
        return parse_number(numeric_text)
    if data_type == "bigint":
        return F.coalesce(
            parse_integer(numeric_text), to_bigint(parse_number(numeric_text))
        )
    if data_type == "date":
        error_prefix = F.lit(f"not a {' or '.join(options.date_formats)} date: ")
        date = F.coalesce(
            parse_date(text, options), F.raise_error(F.concat(error_prefix, text))
        )
        return F.when(text.isNotNull(), date)
    return text.cast(data_type)
