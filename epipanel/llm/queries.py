"""Queries that run the corpus operators on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.language import train_identifier
from epipanel.llm.lines import strip_boilerplate, url_host
from epipanel.llm.minhash import cluster_near_duplicates
from epipanel.llm.mixing import assign_cyclic_weights, plan_mixture
from epipanel.llm.packing import build_packing_manifest
from epipanel.llm.recipe import MAX_COPIES, MIX_BUDGET, SOURCE_WEIGHTS, VOCABULARY_FILE
from epipanel.llm.repeats import remove_duplicate_substrings
from epipanel.llm.simhash import near_duplicate_groups
from epipanel.llm.tokenizing import resolve_tokenizer_path
from epipanel.llm.vector_search import find_nearest_neighbours
from epipanel.llm.warc import read_archives, write_archives
from epipanel.session import new_scratch_path
from epipanel.sources.inputs import read_table

# HTML tags after which a browser starts a new line.
_LINE_ENDING_TAGS = (
    r"(?i)(<br\s*/?>|</(?:p|div|li|ul|h[1-6]|tr|nav|head|footer|article)>)"
)


def balanced_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the words sampled from each document so that sources meet their target weights."""
    docs = read_table(spark, sf_dir, "documents")
    return plan_mixture(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def minhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from removing every duplicate 400-byte substring."""
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = train_identifier(docs.filter(~is_held_out)).identify("text")
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking Hamming distances up to 3."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip repeated boilerplate lines from each document, treating its source as the host."""
    return strip_boilerplate(read_table(spark, sf_dir, "documents"), "source")


def page_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each page into one HTML block per line and strip its host's boilerplate lines."""
    pages = read_table(spark, sf_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        "url",
        F.regexp_replace("html", _LINE_ENDING_TAGS, "$1\n").alias("text"),
    )
    return strip_boilerplate(pages, url_host("url")).withColumnRenamed(
        "doc_id", "page_id"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose ID is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk in 2,048-token training sequences."""
    return build_packing_manifest(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(VOCABULARY_FILE)
    )
