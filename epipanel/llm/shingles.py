"""Word shingle hashing shared by both fingerprinting algorithms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so that shingle hashes can be reproduced in SQL.
HASH_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")


def shingle_hashes(
    text: bytes, shingle_words: int, chunk_bytes: int = 1 << 18
) -> Iterator[np.ndarray]:
    """Yield the XXH64 of each space-joined shingle of ``shingle_words`` words, keeping duplicates.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer words forms a
    single shingle, and a text with no words has none. Hashes are yielded in one array per chunk of
    about ``chunk_bytes`` bytes.
    """
    words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + chunk_bytes)
        end = separator.start() if separator else len(text)
        words += text[start:end].lower().split()
        if (count := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join,
                zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count
            )
            words, has_shingles = words[count:], True
        start = end
    if words and not has_shingles:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)
