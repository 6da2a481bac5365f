"""Batch tokenization. Words repeat heavily in text, so each distinct word is tokenized once and cached."""

import json
import re
from array import array
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from nightcast.llm.text.words import flatten_utf8

TOKEN_ID_BYTES = 4

_MAX_CACHE_BYTES = 16 << 20
# Latin letters with an optional leading space. The pre-tokenizer never splits these, so they go straight to BPE.
_PLAIN_WORD_PATTERN = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")
# A byte-level vocabulary maps each unprintable byte to the next unused code point, starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_BYTE_SYMBOLS = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]
# Lookup table by UTF-8 byte: true if a character starting with that byte can never be whitespace.
_IS_VISIBLE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_WORD_DELIMITERS = '!"#$%&()*+,-.:;=?\n'
_IS_LETTER, _IS_ENDING = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (ascii_letters, _WORD_DELIMITERS)
)


class TokenEncoder:
    """Batch encoder that matches ``tokenizers`` output for each full text, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Nulls are treated as empty."""
        data, offsets = flatten_utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[:-2] = (data[:-1] == 0x20) & _IS_VISIBLE_BYTE.take(data[1:])
            is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & _IS_ENDING.take(data[1:])
            is_boundary[2:-1] |= (
                _IS_VISIBLE_BYTE.take(data[:-2])
                & (data[1:-1] == 0x0A)
                & _IS_VISIBLE_BYTE.take(data[2:])
            )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        ids, word_offsets = flatten_utf8(
            self._packed_ids(encoded.dictionary).take(encoded.indices)
        )
        return (
            ids.view(np.uint32),
            word_offsets[np.searchsorted(bounds, offsets)] // TOKEN_ID_BYTES,
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The lookup hashes the batch, not the cache, to keep its table small."""
        positions = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(positions) + np.arange(len(new_words))
        new_ids = pa.array(
            map(self._tokenize, new_words.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        all_ids = pa.concat_arrays([self._known_ids, new_ids])
        if all_ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                all_ids,
            )
        return all_ids.take(cache_indices)

    def _tokenize(self, word: bytes) -> bytes:
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(word):
            ids = [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        return array("I", ids).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TokenEncoder:
    """Return this Python worker's encoder, so that its word cache is reused across tasks."""
    return TokenEncoder(definition)


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether texts can be split into words without changing their tokenization.

    Splits occur at a space before a visible character, at a delimiter after a letter, and after a single newline.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition["added_tokens"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            char in token["content"]
            for token in added_tokens
            for char in f" {_WORD_DELIMITERS}"
        )
    )
