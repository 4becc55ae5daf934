"""Language identification with a byte-level convolutional network trained on labelled texts."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epipanel.errors import EpipanelError
from epipanel.llm.arrays import (
    as_bytes,
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    slice_by_size,
)
from epipanel.llm.byte_network import PADDING, ByteNetwork
from epipanel.session import create_small_dataframe

UNDETERMINED = "und"
WINDOW_BYTES = 128
_LETTER_PATTERN = r"\p{L}"
_TRAINING_BATCH_SIZE = 64
_MIN_CROP_BYTES = 8
_PREDICTION_BATCH_BYTES = 1 << 20
# Mask of the bytes that can be part of a letter: ASCII letters and all multi-byte characters.
_LETTER_BYTES = np.array(
    [chr(byte).isalpha() or byte > 127 for byte in range(PADDING)] + [False]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each of its classes."""

    languages: Sequence[str]
    network: ByteNetwork

    def identify(self, text: Column | str) -> Column:
        """Predict the text's language as a struct of ``lang_pred`` and a ``score`` from 0 to 1.

        The full text is split into windows. The score is their mean probability, weighted by
        letter bytes, so a mixed-language text scores about its main language's share. Ties go to
        the first language in code point order. A text that is null or has no letters is ``und``
        with score 0, as is every text if the model has no languages.
        """

        def predict(texts: pa.Array) -> pa.Array:
            chunks = slice_by_size(byte_lengths(texts), _PREDICTION_BATCH_BYTES)
            return pa.concat_arrays(
                [self._predict(texts[chunk]) for chunk in (slice(0), *chunks)]
            )

        return F.arrow_udf(predict, "lang_pred string, score double")(text)

    def accepted(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: Collection[str] | None = None,
    ) -> DataFrame:
        """Filter to rows in one of ``languages`` (default: all trained ones), keeping all columns.

        Drops texts that are ``und`` or score below ``min_score``. Rows are scored independently.
        """
        prediction = self.identify("text")
        is_allowed = prediction["lang_pred"].isin(
            list(self.languages if languages is None else languages)
        )
        return docs.filter(is_allowed & (prediction["score"] >= min_score))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        if len(rows) and self.languages:
            windows, offsets = _split_into_windows(as_bytes(texts.take(rows)))
            letter_counts = _LETTER_BYTES[windows].sum(axis=1, keepdims=True)
            class_scores = np.add.reduceat(
                self.network.probabilities(windows) * letter_counts, offsets[:-1]
            )
            labels[rows] = np.array(self.languages, object)[class_scores.argmax(axis=1)]
            scores[rows] = class_scores.max(axis=1) / class_scores.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def train_identifier(
    labelled_df: DataFrame,
    sample_docs: int = 8192,
    excerpt_chars: int = 512,
    steps: int = 600,
    filters_per_width: int = 16,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model to predict ``lang`` from ``text``. Training is deterministic.

    Samples at most ``sample_docs`` documents, with an equal quota per language, and takes a random
    excerpt of ``excerpt_chars`` from each. Rows with no label or no letters are ignored. ``doc_id``
    is used only for sampling. For many languages, increase the data, steps and model size.
    """
    sample = _sample_training_docs(labelled_df, sample_docs, excerpt_chars, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(len(languages), rng, filters_per_width=filters_per_width)
    if len(languages) > 1:
        network.fit(
            _generate_training_batches(sample["excerpt"].combine_chunks(), labels, rng),
            steps,
        )
    return LanguageIdentifier(tuple(languages), network)


def _sample_training_docs(
    docs: DataFrame, sample_docs: int, excerpt_chars: int, seed: int
) -> pa.Table:
    valid_df = docs.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    counts = valid_df.groupBy("lang").count().take(sample_docs + 1)
    if len(counts) > sample_docs:
        raise EpipanelError(
            f"a sample of {sample_docs} documents cannot hold every language"
        )
    quota = sample_docs // max(len(counts), 1)

    sample_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    hashed_df = valid_df.select("lang", "text", sample_hash.alias("chance"))
    counts_df = F.broadcast(
        create_small_dataframe(docs.sparkSession, counts, "lang string, docs long")
    )
    # Downsample each language to about twice its quota to limit the number of rows to rank.
    downsampled_df = hashed_df.join(counts_df, "lang").filter(
        F.col("chance") % F.col("docs") < 2 * quota
    )
    start = (
        F.col("chance") % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)) + 1
    )
    excerpts_df = downsampled_df.withColumn(
        "excerpt", F.substring("text", start, F.lit(excerpt_chars))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("chance", "excerpt"))
    sample_df = excerpts_df.select("lang", "excerpt", rank.alias("place")).filter(
        F.col("place") <= quota
    )
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])


def _generate_training_batches(
    excerpts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely. Half the windows are truncated to mimic a text's final window."""
    data, offsets = flatten_bytes(excerpts)
    class_offsets = sizes_to_offsets(np.bincount(labels))
    positions = np.arange(WINDOW_BYTES)
    while True:
        batch_labels = rng.integers(len(class_offsets) - 1, size=_TRAINING_BATCH_SIZE)
        rows = rng.integers(
            class_offsets[batch_labels], class_offsets[batch_labels + 1]
        )
        sizes = rng.integers(_MIN_CROP_BYTES, 2 * WINDOW_BYTES, len(rows)).clip(
            max=WINDOW_BYTES
        )
        sizes = np.minimum(sizes, offsets[rows + 1] - offsets[rows])
        starts = rng.integers(offsets[rows], offsets[rows + 1] - sizes + 1)
        crops = data.take(starts[:, None] + positions, mode="clip").astype(np.uint16)
        yield np.where(positions < sizes[:, None], crops, PADDING), batch_labels


def _split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows and return them with each text's window offsets."""
    offsets = sizes_to_offsets(
        np.array([-(-len(text) // WINDOW_BYTES) for text in texts])
    )
    windows = np.full(offsets[-1] * WINDOW_BYTES, PADDING, np.uint16)
    for text, start in zip(texts, offsets[:-1] * WINDOW_BYTES, strict=True):
        windows[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return windows.reshape(-1, WINDOW_BYTES), offsets
