"""Exact incremental token counts that avoid re-encoding the full text after an edit.

Each document has a segment tree over its pre-tokens, held in a column that can be persisted with
the text. An edit re-encodes only the affected leaves and updates their ancestors' sums. One code
point of context is included on each side so that the outer leaf boundaries remain valid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.llm.arrays import sizes_to_offsets, concat_ranges, split_batches
from epipanel.llm.token_tree import TokenTree
from epipanel.llm.tokenizing import WordEncoder

TREE_SCHEMA = "struct<chars:array<int>,tokens:array<int>>"
EDITS_SCHEMA = "array<struct<start:bigint,length:bigint,replacement:string>>"
_COUNT_COLUMNS = ("n_tokens_before", "n_tokens", "n_reencoded_chars")
_RESULT_SCHEMA = f"doc_id long, text string, tree {TREE_SCHEMA}, {', '.join(f'{n} long' for n in _COUNT_COLUMNS)}"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_BATCH_BYTES = 1 << 21

Leaves = tuple[list[int], list[int]]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    edits: str | None = None,
    tree: str | None = None,
    leaf_words: int = 8,
) -> DataFrame:
    """Count each text's tokens before and after applying its edits, excluding special tokens.

    ``edits`` names a column of type ``EDITS_SCHEMA``, as produced by :func:`attach_edits`. Edits
    are applied in order, each replacing ``length`` code points at the zero-based ``start`` in the
    result of the previous edit. Out-of-range offsets are clamped, null numbers default to 0 and a
    null replacement is treated as empty. ``tree`` names a column of trees from an earlier call with
    the same tokenizer. A text is fully encoded only if its tree is missing or has the wrong length.

    Returns one row per input row with ``doc_id``, the edited ``text``, its ``tree``,
    ``n_tokens_before``, ``n_tokens`` and ``n_reencoded_chars`` (the cost of the edits). Null texts
    are treated as empty, rows are processed independently, and other columns are ignored.
    ``leaf_words`` trades off tree size against the cost of an edit.
    """
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        (F.col(tree) if tree else F.lit(None)).cast(TREE_SCHEMA).alias("tree"),
        (F.col(edits) if edits else F.lit(None)).cast(EDITS_SCHEMA).alias("edits"),
    )
    encoder = WordEncoder(docs.sparkSession, tokenizer_path)
    return input_df.mapInArrow(
        partial(_count_batch_tokens, encoder=encoder, leaf_words=leaf_words),
        _RESULT_SCHEMA,
    )


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array column to ``docs`` from a table with one row per edit.

    The table has ``doc_id``, ``edit_id`` (the sort key), ``start``, ``length`` and ``replacement``.
    Duplicate edits are applied once, and edits with no matching document are ignored.
    """
    edit = F.struct("start", "length", "replacement").alias("edit")
    sorted_edits = F.sort_array(F.collect_set(F.struct("edit_id", edit)))["edit"]
    edits_by_doc = edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return docs.drop("edits").join(edits_by_doc, "doc_id", "left")


@dataclass
class _Document:
    text: str
    tree: TokenTree
    edits: list[dict]
    n_tokens_before: int
    n_reencoded_chars: int = 0

    @property
    def n_tokens(self) -> int:
        return self.tree.total

    def edit_text(self, edit_index: int) -> tuple[int, int, str]:
        """Apply one edit to the text and return the invalidated leaf range and its new text."""
        edit = self.edits[edit_index]
        start = min(max(edit["start"] or 0, 0), len(self.text))
        end = min(start + max(edit["length"] or 0, 0), len(self.text))
        first_leaf, region_start, _ = self.tree.locate(start - 1)
        last_leaf, _, region_end = self.tree.locate(end)
        region = (
            self.text[region_start:start]
            + (edit["replacement"] or "")
            + self.text[end:region_end]
        )
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.n_reencoded_chars += len(region)
        return first_leaf, last_leaf, region


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], encoder: WordEncoder, leaf_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        pending = documents = _load_documents(batch, encoder, leaf_words)
        # Batch the n-th edit of every document into a single encoder call.
        for edit_index in count():
            if not (
                pending := [
                    document for document in pending if edit_index < len(document.edits)
                ]
            ):
                break
            changes = [document.edit_text(edit_index) for document in pending]
            new_leaves = _build_leaves(
                [region for _, _, region in changes], encoder, leaf_words
            )
            for document, (first, last, _), leaves in zip(
                pending, changes, new_leaves, strict=True
            ):
                document.tree.replace(first, last, *leaves)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(
                    [document.text for document in documents], pa.string()
                ),
                "tree": pa.array(
                    [vars(document.tree) for document in documents], _TREE_ARROW_TYPE
                ),
                **{
                    name: [getattr(document, name) for document in documents]
                    for name in _COUNT_COLUMNS
                },
            }
        )


def _load_documents(
    batch: pa.RecordBatch, encoder: WordEncoder, leaf_words: int
) -> list[_Document]:
    texts = batch["text"].to_pylist()
    trees = [fields and TokenTree(**fields) for fields in batch["tree"].to_pylist()]
    rows_to_encode = [
        row
        for row, tree in enumerate(trees)
        if not tree or tree.chars[1] != len(texts[row])
    ]
    encoded = _build_leaves([texts[row] for row in rows_to_encode], encoder, leaf_words)
    for row, leaves in zip(rows_to_encode, encoded, strict=True):
        trees[row] = TokenTree.from_leaves(*leaves)
    return [
        _Document(text, tree, list(filter(None, edits or [])), tree.total)
        for text, tree, edits in zip(
            texts, trees, batch["edits"].to_pylist(), strict=True
        )
    ]


def _build_leaves(
    texts: Sequence[str], encoder: WordEncoder, leaf_words: int
) -> list[Leaves]:
    """Return each text's code point and token counts per leaf of ``leaf_words`` words.

    The last leaf includes the remainder, so that adding a few words does not require a new leaf.
    """
    encoded = encoder.encode(pa.array(texts, pa.large_string()))
    word_counts = np.diff(encoded.bounds)
    leaf_counts = np.maximum(word_counts // leaf_words, word_counts > 0)
    leaf_starts = (
        np.repeat(encoded.bounds[:-1], leaf_counts)
        + concat_ranges(0, leaf_counts) * leaf_words
    )
    chars = np.add.reduceat(
        pc.utf8_length(encoded.words).to_numpy(), leaf_starts
    ).tolist()
    tokens = np.add.reduceat(encoded.token_counts(), leaf_starts).tolist()
    return [
        (chars[start:end], tokens[start:end])
        for start, end in pairwise(sizes_to_offsets(leaf_counts).tolist())
    ]
