"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

_INITIAL_SEARCH_LENGTH = 32
_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003


class Tile(NamedTuple):
    """A match of ``length`` tokens starting at ``pattern_at`` in the pattern and ``text_at`` in the text."""

    pattern_at: int
    text_at: int
    length: int


def greedy_string_tiling(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens as a tile, down to ``min_length``.

    Tiles never overlap on either side and may occur in any order, so reordered sentences are detected. Ties are broken
    by the earliest position in the pattern, then in the text. None tokens never match.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min_length, min(_INITIAL_SEARCH_LENGTH, len(pattern)))
    while True:
        tiles += _mark_tiles(
            pattern,
            text,
            _find_maximal_matches(pattern, text, search_length),
            search_length,
        )
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles
        search_length = max(min_length, search_length // 2)


def _iter_rolling_hashes(
    tokens: list[int | None], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of each window of ``window_size`` unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, window_size, _HASH_MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        window_hash = (
            window_hash * _HASH_BASE
            + token
            - (
                tokens[index - window_size] * outgoing_weight
                if run_length > window_size
                else 0
            )
        ) % _HASH_MODULUS
        if run_length >= window_size:
            yield index - window_size + 1, window_hash


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], min_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``min_length`` unmarked tokens that cannot be extended at either end."""
    positions_by_hash = defaultdict(list)
    for pattern_pos, window_hash in _iter_rolling_hashes(pattern, min_length):
        positions_by_hash[window_hash].append(pattern_pos)

    def tokens_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern) and 0 <= text_pos < len(text)
        return (
            in_bounds
            and pattern[pattern_pos] is not None
            and pattern[pattern_pos] == text[text_pos]
        )

    for text_pos, window_hash in _iter_rolling_hashes(text, min_length):
        for pattern_pos in positions_by_hash.get(window_hash, ()):
            if tokens_match(pattern_pos - 1, text_pos - 1):
                continue
            match_length = 0
            while tokens_match(pattern_pos + match_length, text_pos + match_length):
                match_length += 1
            if match_length >= min_length:
                yield Tile(pattern_pos, text_pos, match_length)


def _mark_tiles(
    pattern: list[int | None],
    text: list[int | None],
    matches: Iterator[Tile],
    min_length: int,
) -> list[Tile]:
    """Mark matches as tiles in place, longest first. Unmarked runs of a partially covered match are requeued."""
    heap = [(-match.length, match.pattern_at, match.text_at) for match in matches]
    tiles = []
    heapify(heap)
    num_unmarked = len(pattern) - pattern.count(None)
    while heap and num_unmarked >= min_length:
        neg_length, pattern_pos, text_pos = heappop(heap)
        unmarked = [
            pattern[pattern_pos + offset] is not None
            and text[text_pos + offset] is not None
            for offset in range(-neg_length)
        ]
        if all(unmarked):
            pattern[pattern_pos : pattern_pos + len(unmarked)] = text[
                text_pos : text_pos + len(unmarked)
            ] = [None] * len(unmarked)
            tiles.append(Tile(pattern_pos, text_pos, len(unmarked)))
            num_unmarked -= len(unmarked)
            continue
        for is_unmarked, run in groupby(range(len(unmarked)), unmarked.__getitem__):
            offsets = list(run)
            if is_unmarked and len(offsets) >= min_length:
                heappush(
                    heap,
                    (-len(offsets), pattern_pos + offsets[0], text_pos + offsets[0]),
                )
    return tiles
