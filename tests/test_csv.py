"""Tests for reading and writing CSV files. All test data, including corrupt files, is synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epipanel.errors import EpipanelError
from epipanel.functions.csv_text import MISSING_TOKENS, ParseOptions, parse_cell
from epipanel.plans import exports
from epipanel.session import create_small_dataframe
from epipanel.sources.csv_files import infer_numeric_types, inferred_type, read_csv
from epipanel.sources.csv_lines import read_lines
from epipanel.sources.inputs import open_rows
from tests.support import (
    assert_rows,
    assert_same_table,
    day,
    physical_plan,
    settings,
    stored_frames,
    write_files,
)

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "1",
}


def test_columns_resolve_by_name_and_missing_values_become_null(spark, tmp_path):
    text = 'count,a.b,date\n12.0,"say ""hi""",2021-01-04\nNA, padded ,\n9007199254740993,N/A,NaN\n'
    folder = write_files(tmp_path, {"in.csv": text})
    df = read_csv(spark, folder, {"date": "date", "count": "bigint"}, position="row_id")
    expected = [
        (1, 12, 'say "hi"', day(0)),
        (2, None, " padded ", None),
        (3, 2**53 + 1, None, None),
    ]
    assert_rows(df, expected)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    text = "whole,gappy,real,spoiled,a.b\n1,1,1,1,\n2,NA,2.5,unknown,\n"
    df = infer_numeric_types(read_csv(spark, write_files(tmp_path, {"in.csv": text})))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
    ]


def test_multiline_fields_are_detected(spark, tmp_path):
    folder = write_files(tmp_path, {"in.csv": 'a,b\r\n"one\ntwo",x\r\nthree,y\r\n'})
    assert_rows(
        read_csv(spark, folder, position="n"), [(1, "one\ntwo", "x"), (2, "three", "y")]
    )


def test_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path, either_size):
    notes = [f'{n}\r\n\n"a,b"\n' if n % 3 else "plain" for n in range(1, 301)]
    text = "".join(
        f'{n},"{note.replace('"', '""')}"\r\n' for n, note in enumerate(notes, 1)
    )
    folder = write_files(tmp_path, {"in.csv": f"id,note\r\n{text}"})
    with settings(spark, TINY_SPLITS), stored_frames(spark) as captured:
        df = read_csv(spark, folder, {"id": "bigint"}, position="n")
        assert captured["checkpointed"][0].rdd.getNumPartitions() > 5
    assert_rows(df, [(n, n, note) for n, note in enumerate(notes, 1)])


def test_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    folder = write_files(tmp_path, {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, folder).collect()


def test_parquet_detection_ignores_metadata_files(spark, tmp_path):
    spark.range(3).withColumn("part", F.col("id")).write.parquet(
        str(tmp_path / "in"), None, "part"
    )
    folder = write_files(tmp_path / "in", {f"_log{n}/0": "text" for n in range(20)})
    assert open_rows(spark, folder).count() == 3


def test_error_names_missing_input_path(spark, tmp_path):
    with pytest.raises(EpipanelError, match="nowhere does not exist"):
        open_rows(spark, str(tmp_path / "nowhere"))


def test_file_order_is_preserved_across_splits(spark, tmp_path):
    def make_range_csv(first, last):
        return "".join(f"{n}\n" for n in ["value", *range(first, last + 1)])

    files = {
        "b+c %.csv": make_range_csv(101, 2000),
        "a.csv": make_range_csv(1, 100),
        "c.csv": make_range_csv(2001, 2005),
    }
    folder = write_files(tmp_path / "in put", files)
    lines = [
        (name, *line)
        for name in sorted(files)
        for line in enumerate(files[name].split(), 1)
    ]
    with settings(spark, TINY_SPLITS):
        assert_rows(
            read_csv(spark, folder, position="n"), [(n, str(n)) for n in range(1, 2006)]
        )
        assert_rows(
            read_lines(spark, folder), [(n, *line) for n, line in enumerate(lines, 1)]
        )
    assert read_lines(spark, f"{folder}/c.csv").first().file_name == "c.csv"


@given(
    st.lists(
        st.none() | st.text('a ,"\\\n\r\t#\0\ufeff\u2028é𝔘') | st.text(), max_size=40
    )
)
@example(
    [
        "",
        " ",
        "NA",
        " NA",
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\r\n",
        '"\0',
        "#",
        "x" * 100_000,
    ]
)
def test_arbitrary_text_round_trips_through_export(spark, tmp_path_factory, texts):
    rows = [(text, n, text) for n, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, "location string, row_id bigint, source_note string"
    )
    export = exports.export_reports(spark, df, str(tmp_path_factory.mktemp("export")))
    assert_rows(export.read(), rows)
    expected = [
        (None, row[1], None) if row[0] in MISSING_TOKENS else row for row in rows
    ]
    assert_rows(exports.import_reports(export), expected)
    assert_rows(read_csv(spark, *export.folders(), {"row_id": "bigint"}), expected)


def test_numbers_dates_and_timestamps_round_trip_twice(spark, tmp_path):
    schema = "row_id bigint, new_cases double, date date, received_at timestamp"
    rows = [
        (
            2**63 - 1,
            0.1 + 0.2,
            date(9999, 12, 31),
            datetime(2021, 11, 7, 4, 0, 0, 999_999, UTC),
        ),
        (-(2**63), 5e-324, date(1, 1, 1), datetime(1901, 1, 1, 0, 0, 0, 1, UTC)),
        (0, 12345678.0, date(1582, 10, 10), None),
    ]
    non_finite = [(1, math.nan, None, None), (2, -math.inf, None, None)]
    df = create_small_dataframe(spark, rows + non_finite, schema)
    expected = create_small_dataframe(
        spark, [*rows, (1, None, None, None), (2, None, None, None)], schema
    )
    for _ in range(2):
        df = exports.import_reports(
            exports.export_reports(spark, df, str(tmp_path / "out"))
        )
        assert_same_table(df.toArrow(), expected.toArrow())


CSV_FILES = {
    "a.csv": 'location,date,people_vaccinated\r\nAland,2021-01-04,"1.2E1"\r\n\r\nAland,soon,1\r\n',
    "late/b.csv": 'date,extra,location\n2021-01-05,x,Aland\n2021-01-06,x\n2021-01-07,"x,Aland\n',
    "c.csv": "location,date\n",
}


EDGE_CASE_NUMBERS = [
    "+5",
    "007",
    "5.",
    "-.5e1",
    "1e999",
    "1e-999",
    "0x1p3",
    "1d",
    " 1",
    "inf",
]
EDGE_CASE_NUMBERS += ["1,2", "-", str(2**63 - 1), str(2**63), "9" * 400, "\ufeff1"]


def test_batch_parsing_matches_parse_cell(spark, tmp_path):
    cells = [*EDGE_CASE_NUMBERS, "NA", ""]
    folder = write_files(
        tmp_path, {"in.csv": "a,b\n" + "".join(f'"{c}","{c}"\n' for c in cells)}
    )
    df = read_csv(spark, folder, {"a": "double"})
    assert "FileScan csv" not in physical_plan(df)
    raw_df = create_small_dataframe(spark, zip(cells), "c string")
    assert_rows(
        df,
        raw_df.select(parse_cell("c", "double"), parse_cell("c", "string")).collect(),
    )


def test_record_identical_to_header_is_preserved(spark, tmp_path):
    folder = write_files(tmp_path, {"in.csv": "a,b\n1,2\na,b\n"})
    assert_rows(read_csv(spark, folder), [("1", "2"), ("a", "b")])


def test_batch_type_inference_matches_column_expression(spark, monkeypatch):
    cells = [*EDGE_CASE_NUMBERS, None]
    names = [f"c{n}" for n in range(len(cells))]
    ones = [["1"] * len(cells)] * 3
    df = create_small_dataframe(
        spark, [*ones, cells, *ones], ", ".join(f"{n} string" for n in names)
    )
    expected = df.agg(*(inferred_type(F.col(name)) for name in names)).first()
    monkeypatch.delattr("epipanel.sources.csv_files.inferred_type")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert [
            dtype for _, dtype in infer_numeric_types(df.coalesce(1)).dtypes
        ] == list(expected)
