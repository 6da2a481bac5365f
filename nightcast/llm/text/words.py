"""Vectorized word tokenization and hashing. A batch is one flat array plus the offsets of its texts."""

import sys
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex

_HASH_BASE = 0x9E3779B97F4A7C15
_WORD_CHARACTERS = regex.compile(r"[\p{L}\p{M}\p{N}]+")
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_CHARACTERS = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"
)


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` spans ``starts[i]:ends[i]`` of the flat array. Text ``t`` has words ``firsts[t]:firsts[t + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return owners(self.firsts)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element of a flat array, the index of the ``offsets`` range that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert the sizes of consecutive ranges to offsets, from 0 to the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize_whitespace(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Split texts into words on spaces and control characters, without normalization."""
    return _build_word_spans(data, data > 0x20, offsets, offsets)


def tokenize_normalized(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return the lowercased alphanumeric words and the text offsets. All positions are in code points."""
    strings = [text or "" for text in texts.to_pylist()]
    offsets = sizes_to_offsets([len(text) for text in strings])
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    lowercase, is_unspaced = _character_tables()
    symbols = lowercase.take(code_points)
    unspaced = np.flatnonzero(is_unspaced.take(code_points))
    return (
        _build_word_spans(
            symbols,
            symbols > 0,
            offsets,
            np.concatenate([offsets, unspaced, unspaced + 1]),
        ),
        offsets,
    )


def hash_ngrams(words: WordSpans, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram of ``length`` words. N-grams never cross text boundaries."""
    text_ids = words.owners()
    starts = np.flatnonzero(
        text_ids[length - 1 :] == text_ids[: max(len(text_ids) - length + 1, 0)]
    )
    return starts, hash_spans(words.hashes, starts, starts + length)


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each ``symbols[start:end]`` using prefix sums."""
    powers, inverse_powers = _power_tables(max(len(symbols).bit_length(), 20))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[: len(symbols)], out=prefix_sums[1:])
    hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return hashes ^ (hashes >> np.uint64(29))


def _build_word_spans(
    symbols: np.ndarray, in_word: np.ndarray, offsets: np.ndarray, breaks: np.ndarray
) -> WordSpans:
    continues = np.zeros(len(in_word) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[breaks] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    return WordSpans(
        hash_spans(symbols, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


@lru_cache(maxsize=1)
def _power_tables(size_bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << size_bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables by code point: its lowercase form (0 if not a word character) and an unspaced-script flag."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    lowercase = np.zeros_like(code_points)
    is_unspaced = np.zeros(len(code_points), bool)
    for match in _WORD_CHARACTERS.finditer(all_chars):
        lowercase[match.start() : match.end()] = code_points[
            match.start() : match.end()
        ]
    for upper_match in regex.finditer(r"[\p{Lu}\p{Lt}]", all_chars):
        lowercase[upper_match.start()] = ord(upper_match[0].lower()[0])
    for match in _UNSPACED_CHARACTERS.finditer(all_chars):
        is_unspaced[match.start() : match.end()] = True
    return lowercase, is_unspaced
