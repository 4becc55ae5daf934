"""Generators for small raw tables that cover edge cases.

All data is synthetic, including the deliberately corrupted CSV lines.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta

from epipanel.columns import LOCATION_ATTRIBUTES, VACCINATION_MEASURES
from epipanel.expected_sql import INDICATOR_NUMERIC_COLUMNS
from tests.support import day, utc_timestamp, line_rows

SKEWED_LOCATION = "Busy"
LOCATION_NAMES = [
    *(
        SKEWED_LOCATION,
        "Aland",
        "aland",
        "Aland ",
        "St. Bree",
        'Co"ria, Rep.',
        "",
        "NA",
        "Zürich",
    ),
    *("Zu\u0308rich", "𝔘ber", "\uffeeber", "L" * 100, "M" * 101, "#one", "back\\slash"),
]
ISO_CODES = {name: f"C{index}" for index, name in enumerate(LOCATION_NAMES)} | {
    "aland": "C1",
    "NA": "ELEVEN_LONG",
    "𝔘ber": "𝔘" * 10,
    "#one": None,
}
FIRST_DAY, DAYS = 245, 50
EDGE_CASE_NUMBERS = [
    None,
    None,
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.0,
    2.5,
    -2.5,
]
HUGE_NUMBERS = [2.0**63, 2.0**63 - 1024, 1e30]
COVERAGES = [[0.5, 20, 39.99], [70, 85.25, 105], [10, 40, 69.99, 70]]
NOTES = [
    None,
    "",
    "NA",
    " padded ",
    'say "hi"',
    "a,b",
    "back\\",
    '\\"',
    "one\ntwo",
    "cr\r\nlf\r",
]
EDGE_CASE_CELLS = [
    "",
    "NA",
    "NaN",
    '"N/A"',
    "unknown",
    '"1,204"',
    " 7",
    "1e999",
    "12d",
    '"12"',
    "1.2E+01",
]
EDGE_CASE_DATES = [
    "",
    '""',
    "NA",
    "2021-02-30",
    "01/02/2021",
    "2021-9-7",
    " 2021-09-07",
    "0000-01-01",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all six tables, skewed so one location has a third of the rows, many on one day."""
    chance = random.Random(seed)
    updates = [_random_update(chance, index) for index in range(300)]
    return {
        "vaccinations": _assign_row_ids(
            chance, [_random_vaccination(chance) for _ in range(1500)]
        ),
        "indicators": _assign_row_ids(
            chance, [_random_indicator(chance) for _ in range(1800)]
        ),
        "vaccination_updates": updates + chance.sample(updates, 30),
        "new_case_lines": line_rows(_generate_files(chance, _generate_wide_file)),
        "total_case_lines": line_rows(_generate_files(chance, _generate_wide_file)),
        "vaccination_lines": line_rows(_generate_files(chance, _generate_long_file)),
    }


def _assign_row_ids(chance: random.Random, rows: list[dict]) -> list[dict]:
    ids = chance.sample(range(2**62 - 10_000, 2**62 + 10_000), len(rows))
    return [{**row, "row_id": row_id} for row, row_id in zip(rows, ids, strict=True)]


def _random_report(chance: random.Random, extra_locations: list[str]) -> dict:
    name = (
        SKEWED_LOCATION
        if chance.random() < 0.3
        else chance.choice([*LOCATION_NAMES, *extra_locations, None])
    )
    day_offset = FIRST_DAY + (
        20
        if name == SKEWED_LOCATION and chance.random() < 0.15
        else chance.randrange(DAYS)
    )
    iso_code = ISO_CODES.get(name, "C99") if chance.random() < 0.97 else None
    delay_days = chance.choice([1, 1, 1, 1, 1.5, -2, 8, 14, 15, 40])
    return {
        "location": name,
        "iso_code": iso_code,
        "date": day(day_offset) if chance.random() < 0.95 else None,
        "received_at": utc_timestamp(day_offset + delay_days)
        - timedelta(microseconds=chance.choice([0, 0, 1])),
    }


def _random_number(chance: random.Random, default: float) -> float | None:
    return chance.choice(EDGE_CASE_NUMBERS) if chance.random() < 0.3 else float(default)


def _random_vaccination(chance: random.Random) -> dict:
    row = _random_report(chance, ["ALAND", "St Bre", "Nowhere", "two\nlines"])
    row |= {
        name: _random_number(chance, chance.randrange(2000))
        for name in VACCINATION_MEASURES
    }
    coverages = COVERAGES[len(row["location"] or "") % 3]
    row["people_vaccinated_per_hundred"] = chance.choice(
        [*coverages, *coverages, None, math.nan]
    )
    if chance.random() < 0.02:
        row[chance.choice(["people_vaccinated", "total_boosters"])] = chance.choice(
            HUGE_NUMBERS
        )
    return row | {"source_note": chance.choice(NOTES)}


def _random_indicator(chance: random.Random) -> dict:
    row = _random_report(chance, ["Cases only"])
    location_rng = random.Random(row["location"] or "")
    row |= {
        name: _random_number(chance, chance.randrange(40))
        for name in INDICATOR_NUMERIC_COLUMNS
    }
    for name in LOCATION_ATTRIBUTES:
        has_value = location_rng.random() < 0.85
        value = location_rng.randrange(1, 9) / 8
        row[name] = (
            value
            if has_value and chance.random() < 0.8
            else chance.choice([None, math.nan])
        )
    population = location_rng.choice(
        [None, 0.0, 1000.5, 1200.0, 1700.0, 2100.0, 2500.0, 2.0**33]
    )
    row["population"] = chance.choice(
        [population] * 8 + [None, math.inf, population and 1900.0]
    )
    continent = location_rng.choice(
        ["North", "North", "North", "South", "South", "S" * 51, None]
    )
    row["continent"] = chance.choice([continent, continent, None])
    row["tests_units"] = chance.choice([None, " people ", "𝔘" * 50, "u" * 51])
    if chance.random() < 0.02:
        row |= {"new_cases": 900.0, "total_tests": chance.choice(HUGE_NUMBERS)}
    return row


def _random_update(chance: random.Random, index: int) -> dict:
    withdrawn = chance.choice([False, False, True, None])
    return _random_vaccination(chance) | {
        "update_id": (index - 100) * 2**40,
        "withdrawn": withdrawn,
    }


def _generate_files(chance: random.Random, make_file) -> dict[str, list[str | None]]:
    files = {f"dir/_file {index}+%.csv": make_file(chance, 25) for index in range(6)}
    return files | {
        "large.csv": make_file(chance, 150),
        "header only.csv": make_file(chance, 0),
        "no header.csv": [None, *make_file(chance, 3)[1:]],
        "empty header.csv": ["", *make_file(chance, 3)[1:]],
        "broken header.csv": ['date,"Aland', "2021-09-07,1"],
    }


def _generate_wide_file(chance: random.Random, size: int) -> list[str]:
    header = [
        "date",
        SKEWED_LOCATION,
        *chance.choices(LOCATION_NAMES, k=chance.randrange(8)),
    ]
    body = [
        [_random_date_cell(chance), *(_random_number_cell(chance) for _ in header[1:])]
        for _ in range(size)
    ]
    return _to_corrupted_lines(chance, [list(map(_quote_csv_field, header)), *body])


def _generate_long_file(chance: random.Random, size: int) -> list[str]:
    columns = ["location", "date", "date", "iso_code", "extra", *VACCINATION_MEASURES]
    header = chance.sample(columns, chance.randrange(10, len(columns) + 1))

    def random_cell(column: str) -> str:
        if column in ("location", "iso_code", "extra"):
            return _quote_csv_field(
                chance.choice([*LOCATION_NAMES, *[SKEWED_LOCATION] * 8])
            )
        return (
            _random_date_cell(chance)
            if column == "date"
            else _random_number_cell(chance)
        )

    return _to_corrupted_lines(
        chance, [header, *([random_cell(name) for name in header] for _ in range(size))]
    )


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text


def _random_date_cell(chance: random.Random) -> str:
    day_offset = FIRST_DAY + (20 if chance.random() < 0.1 else chance.randrange(DAYS))
    return (
        chance.choice(EDGE_CASE_DATES)
        if chance.random() < 0.15
        else str(day(day_offset))
    )


def _random_number_cell(chance: random.Random) -> str:
    return (
        chance.choice(EDGE_CASE_CELLS)
        if chance.random() < 0.15
        else str(chance.randrange(-2, 40))
    )


def _to_corrupted_lines(chance: random.Random, records: list[list[str]]) -> list[str]:
    header, *lines = map(",".join, records)

    def corrupt_line(line: str) -> str:
        return chance.choice(
            ["", header, line + ",", line[:4], line + '"', f'"a"{line}', " "]
        )

    return [
        header,
        *(corrupt_line(line) if chance.random() < 0.1 else line for line in lines),
    ]
