"""Tests for removing boilerplate lines that repeat across enough of a host's pages."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from epipanel.llm import expected_sql, queries
from epipanel.llm.lines import strip_boilerplate, url_host, filter_boilerplate
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_table, physical_plan


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    def normalize(line):
        return line.strip(" \t\x0b\x0c\r")

    pages = [
        (row[0], row[3], [] if row[1] is None else row[1].split("\n")) for row in rows
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    doc_freq = Counter(
        (host, key) for _, host, lines in pages for key in set(map(normalize, lines))
    )
    for doc_id, host, lines in pages:
        counts = [
            normalize(line) and doc_freq[host, normalize(line)] or 0 for line in lines
        ]
        is_boilerplate = [
            count >= min_pages and count / pages_per_host[host] > max_ratio
            for count in counts
        ]
        content_lines = [
            line for line, drop in zip(lines, is_boilerplate, strict=True) if not drop
        ]
        yield doc_id, host, "\n".join(content_lines) if lines else None, len(
            lines
        ), sum(is_boilerplate)


def test_boilerplate_is_detected_per_host(spark):
    small_site = [(n, f"Menu\nstory {n}", None, "small") for n in range(3)]
    texts = ["Menu"] * 5 + ["echo\n" * 9] + [""] * 4
    large_site = [(n, text, None, "large") for n, text in enumerate(texts, 10)]
    tiny_site = [(20 + n, "Menu", None, "tiny") for n in range(2)]
    result = strip_boilerplate(
        documents(spark, small_site + large_site + tiny_site), "source", 0.5, 3
    )
    stripped = [(n, f"story {n}") for n in range(3)]
    assert_rows(
        result, stripped + [row[:2] for row in large_site + tiny_site], "doc_id", "text"
    )


def test_edge_case_rows_match_brute_force(spark, either_size):
    hosts = ["hot", "hot", None, "", "Hot"]
    rows = [
        (n, f" Home\r\n\n{generate_text(n % 17, 4)}\nHome\n", None, hosts[n % 5])
        for n in range(80)
    ]
    rows += [(*row, None, "hot") for row in make_edge_case_rows("Home\nhome")]
    rows += [(1, "Home", None, "elsewhere"), (81, "Home\nbody\n" * 40_000, None, "hot")]
    result = strip_boilerplate(
        with_conflicting_columns(documents(spark, rows)), "source", 0.04, 2
    )
    assert_rows(result, reference_remove_boilerplate(rows, 0.04, 2))


def test_handles_varying_boilerplate_line_counts(spark, either_size):
    def make_page(page_id, n_repeated):
        return "\n".join(
            f"menu {line}\nstory {page_id} {line}" for line in range(n_repeated)
        )

    sizes = [1, 2, 3, 4, 7, 8, 9, 20_000]
    rows = [
        (n, make_page(n, size), None, f"site {size}")
        for size in sizes
        for n in range(3)
    ]
    result = strip_boilerplate(documents(spark, rows), "source", 0.5, 2)
    assert_rows(result, reference_remove_boilerplate(rows, 0.5, 2))


def test_small_boilerplate_set_avoids_shuffling_text(spark, sample_dir):
    assert "Exchange hash" not in physical_plan(
        queries.document_boilerplate(spark, sample_dir)
    )


def test_rejects_zero_max_ratio(spark):
    with pytest.raises(ValueError, match="max_ratio"):
        strip_boilerplate(documents(spark, []), "source", 0)


def test_filter_preserves_schema_and_drops_boilerplate_only_pages(spark):
    texts = ["Menu\nété", "Menu\n \nMenu", None, "", "plain"]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = filter_boilerplate(docs, "source", 0.3, 2)
    assert filtered_df.dtypes == docs.dtypes
    expected = [(0, "été", 3), (2, None, 0), (3, "", 0), (4, "plain", 5)]
    assert_rows(
        filtered_df.filter("host = 'extra host'"), expected, "doc_id", "text", "n_chars"
    )


def test_extracts_host_from_url(spark):
    expected_hosts = {
        "HTTPS://Blog.Example.com./a?b=//c": "blog.example.com",
        # These are dummy credentials.
        "http://user:word@example.org:8080#top": "example.org",
        "//[::1]:80/": "[::1]",
        "not a url": None,
        "file:///etc": None,
        None: None,
    }
    urls = spark.range(1).select(F.explode(F.lit(list(expected_hosts))).alias("url"))
    assert_rows(urls.select("url", url_host("url")), expected_hosts.items())


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(expected_sql.DOCUMENT_BOILERPLATE).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_table(
        queries.document_boilerplate(spark, sample_dir).toArrow(), expected
    )


def test_empty_input(spark):
    assert strip_boilerplate(documents(spark, []), "source").collect() == []
