"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, and its
result is written to Parquet. All stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from epipanel.llm.language import train_identifier
from epipanel.llm.lines import filter_boilerplate
from epipanel.llm.mixing import assign_cyclic_weights, mix_sources
from epipanel.llm.packing import build_packing_manifest
from epipanel.llm.recipe import MAX_COPIES, MIX_BUDGET, SOURCE_WEIGHTS, VOCABULARY_FILE
from epipanel.llm.simhash import drop_near_duplicates
from epipanel.llm.tokenizing import resolve_tokenizer_path
from epipanel.session import build_session, new_scratch_path
from epipanel.sources.inputs import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and drop documents in unknown languages.

    Documents whose text is null or contains no letters are also dropped. The result is empty if no
    document has a label.
    """
    return train_identifier(docs).accepted(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat frequently within a source, and drop documents left empty."""
    return filter_boilerplate(docs, host="source")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including those of upsampled copies, to a training sequence."""
    return build_packing_manifest(docs, resolve_tokenizer_path(VOCABULARY_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to shared scratch space."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
