"""Tests that archives conform to the WARC format and round-trip pages losslessly."""

import hashlib
import io
import struct
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from epipanel.errors import MalformedInputError
from epipanel.llm import expected_sql, queries
from epipanel.llm.warc import read_archives, restore_pages, write_archives
from epipanel.llm.warc_format import (
    compress_archive,
    decompress_archive,
    format_record,
    parse_record,
)
from epipanel.session import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows, assert_same_table, inject_transient_failure


def pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def site(n_pages):
    template = f"<html><nav>{generate_text('menu', 100)}</nav><p>{{}}</p></html>"
    return [
        (n, f"https://example.com/{n}", template.format(generate_text(n, 20)))
        for n in range(n_pages)
    ]


@settings(max_examples=100)
@given(st.lists(st.binary(), min_size=1, max_size=40))
def test_arbitrary_blocks_round_trip(blocks):
    records = [format_record({"WARC-Type": "resource"}, block) for block in blocks]
    archive = memoryview(compress_archive(records, 4096, 3))
    assert [
        parse_record(data).block for *_, data in decompress_archive(archive)
    ] == blocks


def test_rejects_corrupted_archives_and_records():
    # These archives and records are corrupted on purpose.
    record = format_record({"WARC-Type": "resource"}, generate_text(0, 200).encode())
    archive = compress_archive([record], 4096, 3)
    for corrupted in (
        archive[:-3],
        archive[:-1] + bytes([archive[-1] ^ 1]),
        archive + b"rest",
    ):
        with pytest.raises(MalformedInputError):
            list(decompress_archive(memoryview(corrupted)))
    for corrupted in (record[:-9], record[:-9] + b"?" + record[-8:]):
        with pytest.raises(MalformedInputError):
            parse_record(corrupted)


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    output_dir = tmp_path / "archives"
    rows = site(600)
    captured_at = datetime(2021, 1, 4, tzinfo=UTC)
    write_archives(
        pages(spark, rows),
        str(output_dir),
        archive_bytes=200_000,
        captured_at=captured_at,
    )
    records = read_archives(spark, str(output_dir)).collect()
    assert (
        len({row.archive for row in records})
        == len(list(output_dir.glob("*.warc.zst")))
        > 2
    )
    baseline_compressor = zstandard.ZstdCompressor()
    for row in records[::50]:
        archive = Path(row.archive.removeprefix("file:")).read_bytes()
        magic, dict_size = struct.unpack_from("<II", archive)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + dict_size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        record = decompressor.decompress(archive[row.offset :][: row.compressed_bytes])
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"\r\nWARC-Date: 2021-01-04T00:00:00Z\r\n" in record
        assert record.endswith(rows[row.page_id][2].encode() + b"\r\n\r\n")
        assert row.compressed_bytes < len(baseline_compressor.compress(record)) / 2
        decompressed = decompressor.stream_reader(
            io.BytesIO(archive), read_across_frames=True
        ).read()
        assert (
            decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
            and record in decompressed
        )


def test_large_duplicates_become_revisit_records_referencing_max_id(
    spark, tmp_path, either_size
):
    large, small = "é" * 500, "x" * 999
    rows = [(3, "c", large), (9, None, large), (None, "n", large), (-1, "a", large)]
    write_archives(
        pages(spark, [*rows, (4, "d", small), (5, "e", small)]), str(tmp_path / "out")
    )
    payload_metadata = {
        t: (len(t.encode()), hashlib.sha1(t.encode()).hexdigest())
        for t in (large, small)
    }
    expected = [
        (page_id, "revisit", 9, *payload_metadata[large]) for page_id in (3, None, -1)
    ]
    expected += [(9, "response", None, *payload_metadata[large])]
    expected += [
        (page_id, "response", None, *payload_metadata[small]) for page_id in (4, 5)
    ]
    columns = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
    assert_rows(read_archives(spark, str(tmp_path / "out")), expected, *columns)


def test_edge_case_pages_round_trip_after_task_retry(spark, tmp_path):
    # The last text mimics the start of a WARC record.
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 900_000),
        *[generate_text(1, 300)] * 20,
        "\r\n\r\nWARC/1.1\r\n\r\n",
    ]
    rows = [(n, f"https://example.com/é/{n}", text) for n, text in enumerate(texts)]
    rows += [rows[-2], rows[-3], (None, None, None), (50, "", "x")]
    source_df = with_conflicting_columns(
        inject_transient_failure(pages(spark, [*rows, (51, "a b\r\nPage-ID: 7", "y")]))
    )
    write_archives(source_df, str(tmp_path / "out"))
    expected = [(page_id, url, text or "") for page_id, url, text in rows]
    restored_df = restore_pages(read_archives(spark, str(tmp_path / "out")))
    assert_rows(restored_df, [*expected, (51, "a%20b%0D%0APage-ID:%207", "y")])


def test_writes_empty_input_and_rejects_existing_output_path(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages(spark, site(1)), str(tmp_path / "out"))


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(expected_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_table(queries.archived_pages(spark, sample_dir).toArrow(), expected)
