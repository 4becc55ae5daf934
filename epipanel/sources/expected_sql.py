"""Reference SQL fragments that specify how raw CSV lines are parsed."""

from epipanel.columns import VACCINATION_MEASURES
from epipanel.expected_sql import expand_template

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite decimal number, or null if it is invalid."""
    is_decimal = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if({is_decimal} AND isfinite({value}), {value}, NULL)"


def present(expr: str) -> str:
    """Return SQL that evaluates to ``expr``, or null if it is a missing-value token."""
    return f"if({expr} IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, {expr})"


def _date(
    expr: str, pattern: str = "[0-9]{4}-[0-9]{2}-[0-9]{2}", iso_replacement: str = r"\0"
) -> str:
    """Return SQL that parses ``expr`` as a date matching ``pattern``, or null if it is invalid.

    ``iso_replacement`` is the regex replacement that rewrites the match in ISO format.
    """
    iso_text = f"regexp_replace({expr}, '{pattern}', '{iso_replacement}')"
    matches_format = f"regexp_full_match({expr}, '{pattern}') AND {iso_text} >= '0001'"
    return f"if({matches_format}, try_cast({iso_text} AS DATE), NULL)"


_ISO_DATE = _date("date_text")


def _checked(table: str, date_text: str, date_expr: str = _ISO_DATE) -> str:
    """Build the CTEs ``<table>_split`` (line fields) and ``<table>_checked`` (validation results)."""
    return f"""
    {table}_split AS (
        SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
                   if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                   FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] END AS fields
        FROM {table}),
    {table}_checked AS (
        SELECT l.*, h.fields AS names, {date_text} AS date_text, {date_expr} AS date,
               CASE WHEN h.fields IS NULL THEN 'no_header'
                    WHEN l.fields IS NULL THEN 'bad_quoting'
                    WHEN len(l.fields) <> len(h.fields) THEN 'field_count'
                    WHEN date_text IS NOT NULL AND date IS NULL THEN 'bad_date' END AS reason
        FROM {table}_split l
        LEFT JOIN {table}_split h ON h.file_name = l.file_name AND h.line_no = 1
        WHERE l.line_no <> 1 AND l.line <> '')"""


def _matrix_ctes(table: str) -> str:
    """Build the CTEs for ``<table>_cells``, which has one row per accepted line and location."""
    return f"""{_checked(table, "nullif(l.fields[1], '')")},
    {table}_cells AS (
        SELECT line_id, slot, date, location, {number("cell")} AS cases
        FROM (SELECT line_id, date, generate_subscripts(names, 1) AS slot,
                     unnest(names) AS location, unnest(fields) AS cell
              FROM {table}_checked WHERE reason IS NULL)
        WHERE slot > 1)"""


_NAMED_CELL = present("fields[list_position(names, '@')]")

NEW_CASE_LINES = _matrix_ctes("new_case_lines")
TOTAL_CASE_LINES = _matrix_ctes("total_case_lines")
VACCINATION_LINES = f"""
    {_checked("vaccination_lines", present("l.fields[list_position(h.fields, 'date')]"))},
    delivered AS (
        SELECT line_id, file_name, {expand_template(f"{_NAMED_CELL} AS @", ["location", "iso_code"])}, date,
               {expand_template(f"{number(_NAMED_CELL)} AS @", VACCINATION_MEASURES)}
        FROM vaccination_lines_checked WHERE reason IS NULL)"""

LENIENT_MISSING_TOKENS = "('', 'NA', 'N/A', 'NULL', 'NaN', 'null', 'unknown', '-')"
_LENIENT_DATE = f"""coalesce(
    {_date("date_text", r"(\d{4}-\d\d-\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?", r"\1")},
    {_date("date_text", r"(\d\d)/(\d\d)/(\d{4})", r"\3-\1-\2")},
    {_date("date_text", r"(\d{4})(\d\d)(\d\d)", r"\1-\2-\3")})"""


def lenient_fields_ctes(table: str, date_position: str) -> str:
    """Build the CTEs for ``<table>_fields``: one row per field of lines that pass lenient parsing."""
    cell = f"l.fields[{date_position}]"
    return f"""{_checked(table, f"if({cell} IN {LENIENT_MISSING_TOKENS}, NULL, {cell})", _LENIENT_DATE)},
    {table}_fields AS (
        SELECT '{table}' AS source, line_id, generate_subscripts(names, 1)::INT AS position, date,
               names, fields, unnest(names) AS name, unnest(fields) AS cell
        FROM {table}_checked WHERE reason IS NULL)"""
