"""Two-stage suffix array and longest common prefix (LCP) array construction for byte blocks.

Only S-type suffixes (those smaller than the next suffix, about half) are sorted by comparison. One
scan over the buckets then induces the order of the remaining L-type suffixes. See Itoh and Tanaka,
"An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
"""

from __future__ import annotations

import numpy as np

from epipanel.llm.arrays import sizes_to_offsets, concat_ranges, flag_run_starts

# A symbol is a byte followed by one bit that flags an S-type suffix. S-type suffixes sort last
# among those with the same first byte, so symbol order is consistent with suffix order.
_SYMBOL_BITS = 9
_KEY_SYMBOLS = 4
_KEY_BITS = _SYMBOL_BITS * _KEY_SYMBOLS
MAX_BYTES = 1 << (63 - _KEY_BITS)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order."""
    if not 0 < len(data) <= MAX_BYTES:
        raise ValueError(
            f"a block has between 1 and {MAX_BYTES} bytes, not {len(data)}"
        )
    diffs = np.diff(data.astype(np.int16), append=np.int16(-1))
    run_ends = np.flatnonzero(diffs)
    is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))
    symbols = data.astype(np.uint16) << 1 | is_s_type
    return _induce_l_type_suffixes(
        symbols, _sort_s_type_suffixes(symbols, np.flatnonzero(is_s_type))
    )


def _sort_s_type_suffixes(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sort the S-type suffixes at ``starts`` (stage one).

    Each suffix is compared symbol by symbol up to the next S-type suffix. Remaining ties are
    resolved by prefix doubling on the ranks computed so far.
    """
    padded = np.append(symbols, np.zeros(_KEY_SYMBOLS, np.uint16)).astype(np.int64)
    gaps = np.diff(starts, append=np.iinfo(np.int64).max)
    ranks = np.zeros(len(starts), np.int64)
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        positions = np.minimum(starts[tied] + depth, len(symbols))
        keys = 0
        for offset in range(_KEY_SYMBOLS):
            keys = keys << _SYMBOL_BITS | padded[offset:][positions]
        depth += _KEY_SYMBOLS
        tied = _break_ties(ranks, tied, keys)
        tied = tied[gaps[tied] >= depth]

    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    step = 1
    while len(tied):
        tied = _break_ties(ranks, tied, ranks[tied + step])
        step = 2 * step
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranks] = starts
    return sorted_starts


def _break_ties(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Refine the ``ranks`` of ``tied`` suffixes in place by ``keys``; return those still tied."""
    keys = ranks[tied] << _KEY_BITS | keys
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    old_ranks = keys >> _KEY_BITS
    positions = np.arange(len(tied))
    is_new_key = flag_run_starts(keys)
    tie_starts = np.maximum.accumulate(positions * flag_run_starts(old_ranks))
    ranks[tied] = old_ranks + np.maximum.accumulate(positions * is_new_key) - tie_starts
    return tied[~(is_new_key & np.append(is_new_key[1:], True))]


def _induce_l_type_suffixes(
    symbols: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Scan the buckets in order, appending each L-type predecessor to its own bucket (stage two)."""
    bucket_sizes = np.bincount(symbols, minlength=1 << _SYMBOL_BITS)
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    is_s_bucket = np.arange(len(bucket_sizes)) % 2 == 1
    sorted_suffixes = np.empty(len(symbols), np.int64)
    sorted_suffixes[np.repeat(is_s_bucket, bucket_sizes)] = sorted_s_type
    write_offsets = np.where(is_s_bucket, bucket_offsets[1:], bucket_offsets[:-1])
    has_l_type_predecessor = np.append(False, symbols % 2 == 0)

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[has_l_type_predecessor[suffixes]] - 1
        buckets = symbols[predecessors]
        counts = np.bincount(buckets, minlength=len(bucket_sizes))
        sorted_suffixes[concat_ranges(write_offsets, counts)] = predecessors[
            np.argsort(buckets, kind="stable")
        ]
        write_offsets[:] += counts

    induce_from(np.array([len(symbols)]))
    read_offset = 0
    for bucket in np.flatnonzero(bucket_sizes):
        while read_offset < (end := write_offsets[bucket]):
            induce_from(sorted_suffixes[read_offset:end])
            read_offset = end
    return sorted_suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each entry in the suffix array ``suffixes`` with the previous entry.

    If two adjacent suffixes are preceded by the same byte, their LCP is one less than that of the
    suffixes starting at that byte, so only the remaining (irreducible) pairs are compared. See
    Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
    """
    preceding_bytes = np.append(np.int16(-1), data.astype(np.int16))[suffixes]
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    next_suffixes = suffixes[irreducible + 1]
    match_ends = np.arange(len(data))
    match_ends[next_suffixes] += _match_lengths(
        data, suffixes[irreducible], next_suffixes
    )
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=1).copy()
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        diff_bits = words[left[active] + depth] ^ words[right[active] + depth]
        lengths[active] += np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
        depth += 8
        active = active[diff_bits == 0]
        active = active[max_lengths[active] > depth]
    return np.minimum(lengths, max_lengths)
