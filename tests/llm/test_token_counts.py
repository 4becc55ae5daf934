"""Tests that incremental token counts match a full re-encoding of the edited text."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from epipanel.errors import EpipanelError
from epipanel.llm.token_counts import attach_edits, count_tokens
from epipanel.llm.tokenizing import WordEncoder, resolve_tokenizer_path
from epipanel.session import create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [*"ab1.,éÉЖ語'sΣİ😀́ \n\t\x1c\x85  　", "  ", "'ll", "<|endoftext|>", "the"]
EDIT_SCHEMA = "doc_id long, edit_id long, start long, length long, replacement string"


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(spark, name):
    return WordEncoder(spark, resolve_tokenizer_path(name))


def encode_token_ids(name, text):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def apply_text_edits(text, edits):
    for *_, start, length, replacement in edits:
        start = max(start or 0, 0)
        text = text[:start] + (replacement or "") + text[start + max(length or 0, 0) :]
    return text


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text())
)
def test_per_word_encoding_matches_full_text_encoding(spark, name, texts):
    token_ids, offsets = (
        encoder(spark, name).encode(pa.array(texts, pa.string())).text_ids()
    )
    actual = [
        token_ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ]
    assert actual == [encode_token_ids(name, text) for text in texts]


def test_rejects_tokenizer_that_needs_context_across_whitespace(spark, tmp_path):
    prefix_tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(EpipanelError, match="beyond white space"):
        WordEncoder(spark, str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize(
    ("name", "leaf_words"), list(zip(VOCABULARIES, [3, 1], strict=True))
)
def test_counts_are_exact_after_random_edits(spark, name, leaf_words):
    rng = random.Random(name)

    def make_random_text(fragment_limit):
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))

    def make_random_edit(doc_id, edit_id):
        start = rng.choice([None, -3, 10**6, *rng.sample(range(120), 9)])
        length = rng.choice([None, -1, 0, 1, 1, 5, 30, 10**6])
        return (
            doc_id,
            edit_id,
            start,
            length,
            rng.choice([None, " ", make_random_text(4), make_random_text(90)]),
        )

    texts = {n: make_random_text(120) for n in range(300)}
    edits = {
        n: [make_random_edit(n, edit_id) for edit_id in range(n % 9)] for n in texts
    }
    edits_df = create_small_dataframe(
        spark, [row for rows in edits.values() for row in rows[::-1] * 2], EDIT_SCHEMA
    )
    docs = attach_edits(
        with_conflicting_columns(documents(spark, texts.items())), edits_df
    )
    result = count_tokens(
        docs, resolve_tokenizer_path(name), edits="edits", leaf_words=leaf_words
    )
    edited_texts = {n: apply_text_edits(text, edits[n]) for n, text in texts.items()}
    expected = [
        (
            n,
            edited_texts[n],
            *(len(encode_token_ids(name, t[n])) for t in (texts, edited_texts)),
        )
        for n in texts
    ]
    assert_rows(result, expected, "doc_id", "text", "n_tokens_before", "n_tokens")


def test_persisted_trees_avoid_reencoding_unchanged_text(spark, tmp_path):
    name = VOCABULARIES[0]
    text = generate_text("long", 100_000)
    tokenizer_path = resolve_tokenizer_path(name)
    trees_path = str(tmp_path / "trees")
    count_tokens(
        documents(spark, [(1, text), (2, text)]), tokenizer_path
    ).write.parquet(trees_path)
    # Inflate the counts 10x to detect reuse of the persisted tree. Replacing the text invalidates it.
    inflated_tree = F.col("tree").withField(
        "tokens", F.transform("tree.tokens", lambda n: n * 10)
    )
    updated_text = F.when(F.col("doc_id") == 2, "short").otherwise(F.col("text"))
    trees_df = spark.read.parquet(trees_path).withColumns(
        {"tree": inflated_tree, "text": updated_text}
    )
    docs = attach_edits(
        trees_df,
        create_small_dataframe(spark, [(1, 1, 300_000, 3, "new words")], EDIT_SCHEMA),
    )
    reused, invalidated = sorted(
        count_tokens(docs, tokenizer_path, "edits", "tree").drop("tree").collect()
    )
    assert reused.n_tokens_before == 10 * len(encode_token_ids(name, text))
    assert 0 < reused.n_reencoded_chars < 200
    assert invalidated.n_tokens == len(encode_token_ids(name, "short"))


@pytest.mark.parametrize("rows", [make_edge_case_rows("some text"), []])
def test_counts_tokens_without_edits(spark, rows):
    name = VOCABULARIES[0]
    result = count_tokens(
        with_conflicting_columns(documents(spark, rows)), resolve_tokenizer_path(name)
    )
    expected = [(doc_id, len(encode_token_ids(name, text)), 0) for doc_id, text in rows]
    assert_rows(result, expected, "doc_id", "n_tokens", "n_reencoded_chars")
