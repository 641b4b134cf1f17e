"""Greedy string tiling with rolling Karp-Rabin hashes, based on Wise (1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from hashpulse.llm.texts import HASH_MULTIPLIER, sizes_to_offsets


class Tile(NamedTuple):
    """A contiguous sequence of words shared by a benchmark item and a text."""

    in_item: int
    in_text: int
    length: int


class _WordSequence:
    """A sequence of word hashes, with a mask marking the words already in a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        powers = np.cumprod(np.full(len(words), HASH_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(words), pow(HASH_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._running = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words.astype(np.uint64) * powers, out=self._running[1:])

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and Karp-Rabin hashes of all windows with no marked words."""
        marked_prefix_sum = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sum[length:] == marked_prefix_sum[:-length]
        )
        hashes = (
            self._running[starts + length] - self._running[starts]
        ) * self._inverses[starts]
        return starts.tolist(), hashes.tolist()

    def is_free(self, start: int, length: int) -> bool:
        # No existing tile is shorter than the window, so any overlap must include an endpoint.
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(item: _WordSequence, text: _WordSequence, length: int) -> list[Tile]:
    starts_by_hash = defaultdict(deque)
    for start, key in zip(*text.windows(length)):
        starts_by_hash[key].append(start)
    tiles = []
    for start, key in zip(*item.windows(length)):
        if key not in starts_by_hash or not item.is_free(start, length):
            continue
        while starts_by_hash[key] and not text.is_free(starts_by_hash[key][0], length):
            starts_by_hash[key].popleft()
        item_span = slice(start, start + length)
        for text_start in starts_by_hash[key]:
            text_span = slice(text_start, text_start + length)
            if text.is_free(text_start, length) and np.array_equal(
                item.words[item_span], text.words[text_span]
            ):
                item.marked[item_span] = text.marked[text_span] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles


def greedy_string_tiling(
    item_words: np.ndarray, text_words: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked words, down to ``min_match`` words.

    Ties are broken by earliest position in the item, then in the text. The longest match length is
    found by binary search, so repetitive texts are no more expensive than others.
    """
    item = _WordSequence(item_words)
    text = _WordSequence(text_words)

    def has_no_match(length: int) -> bool:
        return set(item.windows(length)[1]).isdisjoint(text.windows(length)[1])

    tiles = []
    lengths = range(min_match, min(len(item_words), len(text_words)) + 1)
    while num_matching_lengths := bisect_left(lengths, True, key=has_no_match):
        tiles += _mark_matches(item, text, lengths[num_matching_lengths - 1])
        lengths = lengths[: num_matching_lengths - 1]
    return tiles
