"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_contiguous_packing,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["north", "south", "east"]
SOURCES = ["a", "b", "c", None]


def make_labelled_row(doc_id, text):
    return doc_id, text, LANGUAGES[doc_id % 3], SOURCES[doc_id % 4]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        n: generate_text(n, 30 + 5 * n, LANGUAGES[n % 3]) for n in range(120)
    }
    clean_texts[120] = generate_text("long", 500).replace(" ", "kari" * 100 + " ")
    rows = [
        make_labelled_row(n, f"kari tomu\n{text}" if n < 60 else text)
        for n, text in clean_texts.items()
    ]
    # The duplicates differ from their originals by case, whitespace or a boilerplate line.
    rows += [
        make_labelled_row(300, clean_texts[0]),
        make_labelled_row(363, clean_texts[63].capitalize().replace(" ", "  ")),
    ]
    rows += [
        make_labelled_row(402, "12 34 56"),
        make_labelled_row(405, "kari tomu"),
        *make_edge_case_rows(clean_texts[3]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())

    def get_seeded_texts(stage_index):
        return {
            row.doc_id: row.text
            for row in stage_outputs[stage_index]
            if row.doc_id in range(1000)
        }

    assert set(get_seeded_texts(0)) == {*clean_texts, 300, 363, 405}
    assert set(get_seeded_texts(1)) == {*clean_texts, 300, 363}
    assert get_seeded_texts(2) == clean_texts
    assert get_seeded_texts(3).items() <= clean_texts.items()
    words_before, words_after = (
        sum(len(row.text.split()) for row in stage_outputs[i]) for i in (2, 3)
    )
    assert abs(words_after / words_before - 1.5) < 0.01
    first_chunk_counts = Counter(
        chunk.doc_id for chunk in stage_outputs[4] if chunk.piece == 0
    )
    assert first_chunk_counts == Counter(row.doc_id for row in stage_outputs[3])
    assert_contiguous_packing(stage_outputs[4], 2048)


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
