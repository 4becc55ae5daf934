"""Shared helpers for document tables, which have ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = ["doc", "variant"]


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def text_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def with_row_key(docs: DataFrame, *input_columns: Column | str) -> DataFrame:
    """Pack each document into a ``row`` struct and add ``ROW_KEY`` for joining results back.

    The join key is never null. It hashes the id and the operator's ``input_columns``, so rows with
    null or duplicate ids still get their own result. Nesting avoids clashes with temporary columns.
    """
    return docs.select(
        F.zeroifnull("doc_id").cast("long").alias("doc"),
        F.xxhash64("doc_id", *input_columns).alias("variant"),
        F.struct("*").alias("row"),
    )
