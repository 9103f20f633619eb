"""Align two word sequences with the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of `pairs` with strictly increasing second values, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return the index pairs of matching words, in increasing order on both sides.

    Words that occur exactly once on each side are candidates, and their longest increasing subsequence gives the
    anchors. Each gap between anchors is aligned the same way, since a repeated word may be unique within a gap. Equal
    words at the start or next to an anchor match immediately. The ends are not anchored, so either sequence may
    continue past the shared content.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, left_end, j, right_end = gaps.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end < len(left)
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        right_positions = _unique_word_positions(right, j, right_end)
        candidates = [
            (pos, right_positions[word])
            for word, pos in _unique_word_positions(left, i, left_end).items()
            if word in right_positions
        ]
        if anchors := longest_increasing_subsequence(candidates):
            matches += anchors
            for prev_anchor, next_anchor in zip(
                [(i - 1, j - 1), *anchors], [*anchors, (left_end, right_end)]
            ):
                gaps.append(
                    (
                        prev_anchor[0] + 1,
                        next_anchor[0],
                        prev_anchor[1] + 1,
                        next_anchor[1],
                    )
                )
    return sorted(matches)
