"""A segment tree of code point and token counts over a text's pre-tokens."""

from __future__ import annotations

from dataclasses import dataclass
from operator import add


@dataclass
class TokenTree:
    """A segment tree stored as two lists in binary heap layout.

    Node 1 is the root, and node ``n`` holds the sum of nodes ``2n`` and ``2n + 1``. Each leaf
    covers a run of whole pre-tokens and may be empty.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def from_leaves(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        """Build a tree from the given leaves, padded with empty leaves to a power of two."""
        return cls(_build_sum_tree(chars), _build_sum_tree(tokens))

    @property
    def total(self) -> int:
        """The total token count of the text."""
        return self.tokens[1]

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to a code point offset."""
        offset = max(0, min(offset, self.chars[1] - 1))
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start, start + self.chars[node]

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves ``first`` through ``last`` (inclusive) and update their ancestors' sums.

        If the new leaves do not fit in that range, later leaves are shifted and the tree is rebuilt.
        """
        padding = last + 1 - first - len(chars)
        if padding < 0:
            self._grow(first, last, chars, tokens)
            return
        for sums, leaves in ((self.chars, chars), (self.tokens, tokens)):
            sums[first : last + 1] = leaves + [0] * padding
            low, high = first // 2, last // 2
            while low:
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]
                low, high = low // 2, high // 2

    def _grow(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        width = len(self.chars) // 2
        chars = self.chars[width:first] + chars + self.chars[last + 1 :]
        tokens = self.tokens[width:first] + tokens + self.tokens[last + 1 :]
        self.tokens = _build_sum_tree(
            [count for count, size in zip(tokens, chars, strict=True) if size]
        )
        self.chars = _build_sum_tree([size for size in chars if size])


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    while width > 1:
        level = sums[width : 2 * width]
        sums[width // 2 : width] = map(add, level[::2], level[1::2])
        width //= 2
    return sums
