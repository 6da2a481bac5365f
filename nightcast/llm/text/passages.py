"""Split texts into passages and compute character, word and repetition features for each passage."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightcast.llm.text.words import (
    flatten_utf8,
    hash_ngrams,
    sizes_to_offsets,
    owners,
    tokenize_whitespace,
)

MAX_PASSAGE_WORDS = 64

_NUM_WORD_BUCKETS = 128
_NUM_WORD_LENGTH_BINS = 24
_NGRAM_SIZE = 3
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    string.whitespace,
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)],
    np.float64,
)

NUM_FEATURES = 256 + len(_BYTE_CLASSES) + _NUM_WORD_BUCKETS + _NUM_WORD_LENGTH_BINS + 4


class Passages(NamedTuple):
    """One feature row per passage. The passages of text ``t`` are ``features[offsets[t]:offsets[t + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray


def featurize_passages(texts: pa.Array) -> Passages:
    """Split texts evenly into passages of at most ``MAX_PASSAGE_WORDS`` words and compute their features.

    A text with no words yields a single passage.
    """
    data, text_offsets = flatten_utf8(texts)
    words = tokenize_whitespace(data, text_offsets)
    text_ids = words.owners()
    word_counts = np.diff(words.firsts)
    passage_counts = np.maximum(-(-word_counts // MAX_PASSAGE_WORDS), 1)
    offsets = sizes_to_offsets(passage_counts)
    num_passages = offsets[-1]
    passage_ids = (
        offsets[text_ids]
        + (np.arange(len(text_ids)) - words.firsts[text_ids])
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )

    byte_offsets = np.append(words.starts, len(data))[
        np.searchsorted(passage_ids, np.arange(num_passages + 1))
    ]
    byte_offsets[offsets] = text_offsets
    byte_frequencies = _compute_value_frequencies(
        owners(byte_offsets), data, 256, num_passages
    )
    ngram_starts, ngram_hashes = hash_ngrams(words, _NGRAM_SIZE)
    is_adjacent_repeat = (words.hashes[1:] == words.hashes[:-1])[
        passage_ids[1:] == passage_ids[:-1]
    ]
    # Scale word frequencies by passage length so that short passages do not look repetitive.
    passage_lengths = np.bincount(passage_ids, minlength=num_passages)
    length_ratio = passage_lengths[:, None] / MAX_PASSAGE_WORDS
    distributions = [
        byte_frequencies,
        byte_frequencies @ _BYTE_CLASS_MATRIX,
        length_ratio
        * _compute_value_frequencies(
            passage_ids,
            (words.hashes % np.uint64(_NUM_WORD_BUCKETS)).astype(np.int64),
            _NUM_WORD_BUCKETS,
            num_passages,
        ),
        length_ratio
        * _compute_value_frequencies(
            passage_ids,
            np.minimum(words.ends - words.starts, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
            num_passages,
        ),
    ]
    summary_stats = [
        _compute_value_frequencies(
            passage_ids[1:][passage_ids[1:] == passage_ids[:-1]],
            is_adjacent_repeat,
            2,
            num_passages,
        )[:, 1],
        _compute_value_frequencies(
            passage_ids, _flag_duplicates(words.hashes, passage_ids), 2, num_passages
        )[:, 1],
        _compute_value_frequencies(
            passage_ids[ngram_starts],
            _flag_duplicates(ngram_hashes, text_ids[ngram_starts]),
            2,
            num_passages,
        )[:, 1],
        np.log1p(passage_lengths) / np.log1p(MAX_PASSAGE_WORDS),
    ]
    return Passages(
        np.column_stack([*map(np.sqrt, distributions), *summary_stats]), offsets
    )


def _compute_value_frequencies(
    passage_ids: np.ndarray, values: np.ndarray, num_bins: int, num_passages: int
) -> np.ndarray:
    """Return a normalized histogram of ``values`` for each passage."""
    counts = np.bincount(
        passage_ids * num_bins + values, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    keys = hashes + group_ids.astype(np.uint64)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
