"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993) for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_BASE, _MODULUS = 1_000_003, 2**61 - 1

Tokens = list[int | None]


class Tile(NamedTuple):
    """A run of tokens common to the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``.

    Ties are broken by earliest position in the pattern, then in the text. Marked tokens are set
    to ``None``, which never matches. The search starts with long runs and halves the search
    length on each pass, so an exact copy needs only one scan.
    """
    pattern, text = list(pattern), list(text)
    tiles, search_length, num_unmarked = [], len(pattern), len(pattern)
    while num_unmarked >= min_length:
        queue = [
            (-run.length, run) for run in _maximal_runs(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue and num_unmarked >= search_length:
            _, run = heapq.heappop(queue)
            segments = list(_split_unmarked_runs(pattern, text, run))
            if segments == [run]:
                pattern[run.pattern_start : run.pattern_start + run.length] = [
                    None
                ] * run.length
                text[run.text_start : run.text_start + run.length] = [None] * run.length
                tiles.append(run)
                num_unmarked -= run.length
                continue
            for segment in segments:
                if segment.length >= search_length:
                    heapq.heappush(queue, (-segment.length, segment))
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _rolling_hashes(tokens: Tokens, window_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of unmarked tokens."""
    outgoing_weight = pow(_BASE, window_size, _MODULUS)
    window_hash = 0
    run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing = (
            tokens[end - window_size] * outgoing_weight
            if run_length > window_size
            else 0
        )
        window_hash = (window_hash * _BASE + token - outgoing) % _MODULUS
        if run_length >= window_size:
            yield end - window_size + 1, window_hash


def _maximal_runs(pattern: Tokens, text: Tokens, min_length: int) -> Iterator[Tile]:
    """Yield all maximal common runs of at least ``min_length`` unmarked tokens."""

    def tokens_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return in_bounds and pattern[p] is not None and pattern[p] == text[t]

    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, min_length):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in _rolling_hashes(text, min_length):
        for p in starts_by_hash.get(window_hash, ()):
            if tokens_match(p - 1, t - 1):
                continue
            length = 0
            while tokens_match(p + length, t + length):
                length += 1
            if length >= min_length:
                yield Tile(p, t, length)


def _split_unmarked_runs(pattern: Tokens, text: Tokens, run: Tile) -> Iterator[Tile]:
    p, t, length = run

    def is_unmarked(offset: int) -> bool:
        return pattern[p + offset] is not None and text[t + offset] is not None

    for unmarked, group in groupby(range(length), is_unmarked):
        if unmarked:
            offsets = list(group)
            yield Tile(p + offsets[0], t + offsets[0], len(offsets))
