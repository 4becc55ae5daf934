"""Remove boilerplate lines that repeat across a site's pages, such as menus, footers and notices.

Line frequency is computed per site. A line on every page of a small site is removed even if it is
rare in the corpus, while a line that is only common across sites is kept.

The first pass counts line hashes and builds a sorted boilerplate list per site. Regardless of page
count, each list is shorter than the site's mean number of lines per page divided by the ratio.
The second pass looks up every line in that list. The lists are broadcast if their measured size is
small enough, which avoids shuffling the text; otherwise the join is salted for large sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.functions.numbers import as_column
from epipanel.llm.shuffles import checkpoint_and_free_shuffles
from epipanel.operators.joins import lookup_join

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without user info, port or trailing dot; null if absent."""
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    host = F.rtrim(F.regexp_extract(F.lower(url), host_pattern, 1), F.lit("."))
    return F.nullif(host, F.lit(""))


def strip_boilerplate(
    docs: DataFrame, host: Column | str, max_ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Remove lines found on over ``max_ratio`` of a ``host``'s pages and at least ``min_pages``.

    Lines are split on line feeds and compared exactly after trimming ASCII whitespace. A line
    counts once per page, and blank lines are always kept. ``min_pages`` protects small sites, where
    a single page already exceeds the ratio.

    Returns one row per input row, with ``doc_id``, ``host``, ``text`` (remaining lines in order),
    ``n_lines`` and ``n_removed``. A null text stays null and counts as a page with no lines. Pages
    with a null host form one site, and duplicate rows count separately. Other columns are ignored.
    """
    return _remove_boilerplate_lines(docs, host, max_ratio, min_pages).select(
        "row.doc_id", "host", "text", "n_lines", "n_removed"
    )


def filter_boilerplate(
    docs: DataFrame, host: Column | str, max_ratio: float = 0.02, min_pages: int = 5
) -> DataFrame:
    """Clean ``text`` as :func:`strip_boilerplate` does, preserving all input columns.

    Pages that contain only boilerplate are dropped. ``n_chars`` is updated if the column exists.
    """
    stripped_df = _remove_boilerplate_lines(docs, host, max_ratio, min_pages)
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    has_content = F.col("text").rlike(r"\S")
    # Use a generator because a filter would be pushed down below the text reconstruction.
    output_rows = F.when(is_unchanged, F.array("row")).when(has_content, F.array(row))
    return stripped_df.select(F.inline(output_rows))


def _remove_boilerplate_lines(
    docs: DataFrame, host: Column | str, max_ratio: float, min_pages: int
) -> DataFrame:
    if not max_ratio > 0:
        raise ValueError("max_ratio is above 0")
    pages_df = docs.select(
        as_column(host).alias("host"),
        F.xxhash64(host).alias("site"),
        F.xxhash64("doc_id", "text").alias("page"),
        F.struct("*").alias("row"),
    )
    joined_df = lookup_join(
        pages_df,
        _find_site_boilerplate(pages_df, max_ratio, min_pages),
        ["site"],
        "page",
    )
    split_df = joined_df.withColumn("lines", F.split("row.text", "\n"))
    hashed_df = split_df.withColumn("keys", F.transform("lines", _hash_line))
    retained_lines = F.filter(
        "lines",
        lambda _, index: ~_sorted_array_contains(
            F.col("boilerplate"), F.col("keys")[index]
        ),
    )
    filtered_df = hashed_df.withColumn("kept", retained_lines)
    n_lines, n_retained = (
        F.zeroifnull(F.array_size(column)).cast("long") for column in ("lines", "kept")
    )
    return filtered_df.select(
        "row",
        "host",
        F.array_join("kept", "\n").alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - n_retained).alias("n_removed"),
    )


def _find_site_boilerplate(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted ``boilerplate`` line hashes for each ``site`` that has any."""
    line_hashes = F.transform(
        F.split(F.coalesce("row.text", F.lit("")), "\n"), _hash_line
    )
    # Add one null hash (a blank line) to every page, so its count is the site's page count.
    distinct_hashes = F.array_union(line_hashes, F.array(F.lit(None)))
    lines_df = pages_df.select("site", F.explode(distinct_hashes).alias("line"))
    counts_df = lines_df.groupBy("site", "line").agg(F.count("*").alias("pages"))
    # Checkpoint the join's inputs and output so AQE can split skewed partitions for large sites.
    recurring_df = checkpoint_and_free_shuffles(
        counts_df.filter(F.col("pages") >= min_pages)
    )
    totals_df = recurring_df.filter(F.isnull("line")).select(
        "site", F.col("pages").alias("site_pages")
    )
    joined_df = recurring_df.dropna(subset="line").join(totals_df, "site")
    boilerplate_df = checkpoint_and_free_shuffles(
        joined_df.filter(F.col("pages") / F.col("site_pages") > max_ratio)
    )
    return boilerplate_df.groupBy("site").agg(
        F.sort_array(F.collect_list("line")).alias("boilerplate")
    )


def _hash_line(line: Column) -> Column:
    """Hash a line after trimming whitespace, or return null if it is blank."""
    content = F.btrim(line, F.lit(_WHITESPACE_CHARS))
    return F.when(content != "", F.xxhash64(content))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether a sorted array contains ``value`` by binary search; false if either is null."""

    def advance(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, next_index) <= value, next_index).otherwise(
            index
        )

    bits = F.sequence(F.ceil(F.log2(F.array_size(sorted_array))).cast("int"), F.lit(0))
    return F.coalesce(
        F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)) == value, F.lit(False)
    )
