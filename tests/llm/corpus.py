"""Small test corpora and plain Python reference implementations of the operators.

All texts are synthetic, generated from random syllables.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "ka ri to mu sen tal vi ko ne".split(),
    "south": "ba le do ra ción mi to ne que".split(),
    "east": "sch ung ei ber ri keit zu ne ö".split(),
    "west": "да не ко ли сто ра".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34",
    "\x00",
    "😀 é́  　 İΣ",
    "a\r\nb\x0bc\x1cd",
]
# Names that the operators use for their internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row doc variant host page site line lines keys dropped size draw rate level turn copies name "
    "fingerprint leader root node group probe data start spans piece length position tree edits "
    "payload digest original id vector part found a.b"
).split()


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate deterministic text made of synthetic words."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"other{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of up to three partitions from (id, text, language, source) tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    with_lengths = [
        {**row, "n_chars": row["text"] and len(row["text"]) or 0} for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(with_lengths, DOCUMENT_SCHEMA)
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(F.lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Build rows with edge-case texts, copies of ``text``, duplicates, and null or extreme ids."""
    rows = [
        (9000 + index, edge_case) for index, edge_case in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, text),
        (None, generate_text("nameless", 150)),
        (9100, generate_text("twice", 150)),
    ]
    rows += [(9100, generate_text("twice", 150)), (9100, generate_text("other", 150))]
    return [*rows, (2**63 - 1, text), (-(2**63), generate_text("least", 150))]


def shingles(text: str | None, width: int) -> list[str]:
    """Return the word shingles of a text, including duplicates."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return [" ".join(words[start : start + width]) for start in starts]


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    ids: Sequence, values: Sequence, has_edge: Callable
) -> list:
    """Return the minimum id in each row's connected component, by comparing all pairs of values."""
    labels = list(range(len(ids)))
    for a, b in combinations(range(len(ids)), 2):
        if labels[a] != labels[b] and has_edge(values[a], values[b]):
            old_label, new_label = labels[a], labels[b]
            labels = [new_label if label == old_label else label for label in labels]
    members = defaultdict(list)
    for label, doc_id in zip(labels, ids, strict=True):
        members[label] += [] if doc_id is None else [doc_id]
    return [min(members[label], default=None) for label in labels]


def assert_contiguous_packing(chunks: Iterable, capacity: int) -> int:
    """Assert sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)
