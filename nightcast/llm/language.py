"""Language identification with a bidirectional GRU that classifies each byte, pooled per document.

Each text is scored in full as consecutive fixed-size windows, so one long text is as fast as many short ones.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcast.llm.models import gru
from nightcast.llm.models.learning import Weights
from nightcast.llm.support.batches import make_text_udf
from nightcast.llm.support.lookups import materialize_lookup_table
from nightcast.llm.text.words import flatten_utf8, sizes_to_offsets, owners
from nightcast.operators.joins import join_dimension

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 96
MAX_TRAINING_WINDOWS = 20_000

_WINDOW_BATCH_SIZE = 512
_WINDOWS_PER_DOCUMENT = 4
_LETTER_PATTERN = r"\p{L}"
_SPANS_SCHEMA = "array<struct<lang: string, start: long, end: long>>"
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level language classifier."""

    languages: tuple[str, ...]
    weights: Weights

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, its ``score``, and the ``shares`` of bytes assigned to each language.

        The score is the language's mean probability over all bytes, with ties broken by language name. Use the shares
        to detect mixed-language texts. The result is ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """
        return make_text_udf(
            self._identify, "lang_pred string, score double, shares array<double>"
        )(text)

    def spans(self, text: Column | str, context_bytes: int = WINDOW_BYTES) -> Column:
        """Segment a text into single-language spans of ``lang, start, end`` (code point offsets, end exclusive).

        Each character is assigned the most likely language within ``context_bytes`` on either side, so a loanword
        does not start a new span. Texts that ``identify`` labels ``und`` have no spans.
        """

        def find_spans(texts: pa.Array) -> list[list[tuple]]:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_pylist()
            if not self.languages or not any(has_letter):
                return [[]] * len(texts)
            (data, offsets), probabilities = flatten_utf8(texts), self._by_byte(texts)
            return [
                (
                    self._runs(data[start:end], probabilities[start:end], context_bytes)
                    if is_text
                    else []
                )
                for (start, end), is_text in zip(pairwise(offsets), has_letter)
            ]

        return make_text_udf(find_spans, _SPANS_SCHEMA)(text)

    def _by_byte(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities for each byte of the concatenated texts."""
        windows, _ = _encode_windows(texts)
        batches = np.split(
            windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
        )
        predictions = [
            gru.predict_position_probabilities(self.weights, batch.T).transpose(2, 0, 1)
            for batch in batches
        ]
        return np.concatenate(predictions)[windows != gru.PAD_ID]

    def _runs(
        self, data: np.ndarray, probabilities: np.ndarray, radius: int
    ) -> list[tuple]:
        prefix_sums = np.pad(probabilities, ((1, 0), (0, 0))).cumsum(
            axis=0, dtype=np.float64
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        context_sums = (
            prefix_sums[np.minimum(char_starts + radius + 1, len(data))]
            - prefix_sums[np.maximum(char_starts - radius, 0)]
        )
        labels = context_sums.argmax(axis=1)
        boundaries = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        return [
            (self.languages[labels[start]], start, end)
            for start, end in pairwise(boundaries)
        ]

    def _identify(self, texts: pa.Array) -> pa.Array | list[tuple]:
        if not self.languages:
            return [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts)
        probabilities, shares = self._pooled(texts)
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        fields = {
            "lang_pred": np.where(
                has_letter,
                np.take(self.languages, probabilities.argmax(axis=1)),
                UNDETERMINED_LANGUAGE,
            ),
            "score": has_letter * probabilities.max(axis=1).clip(max=1),
            "shares": shares.tolist(),
        }
        return pa.record_batch(fields).to_struct_array()

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        """Return, per text and language, the mean probability and the share of bytes where that language ranks first."""
        windows, text_indices = _encode_windows(texts)
        totals = np.zeros((2, len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            probabilities = gru.predict_position_probabilities(
                self.weights, windows[batch_slice].T
            )
            is_max = probabilities == probabilities.max(axis=1, keepdims=True)
            valid_mask = windows[batch_slice].T[:, None] != gru.PAD_ID
            for total, values in zip(totals, (probabilities, is_max)):
                np.add.at(
                    total,
                    text_indices[batch_slice],
                    (values * valid_mask).sum(axis=0, dtype=np.float32).T,
                )
        return totals / np.maximum(totals.sum(axis=2, keepdims=True), 0.5)


def fit_language_model(
    docs: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    steps: int = 500,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on at most ``max_windows`` windows sampled at random offsets from ``docs`` (``text, lang``).

    The sample is stratified by language, so rare languages are learned as well as common ones. Rows with a null
    language or no letters are ignored, and duplicate texts count once.
    """
    sample = _sample_training_windows(docs, max_windows).toArrow()
    if not len(sample):
        return LanguageModel((), {})
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    windows, text_indices = _encode_windows(sample["window"].combine_chunks())
    # Truncate every fourth window so the network also learns to classify inputs of only a word or two.
    truncation_mask = (
        np.arange(WINDOW_BYTES) >= 4 + np.arange(0, len(windows), 4)[:, None] % 21
    )
    windows[::4][truncation_mask] = gru.PAD_ID
    return LanguageModel(
        tuple(languages),
        gru.train(windows.T, labels[text_indices], len(languages), steps, seed),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score, shares`` for each row of ``docs``, including duplicates and null ids."""
    return docs.select("doc_id", model.identify("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _sample_training_windows(docs: DataFrame, max_windows: int) -> DataFrame:
    """Sample windows round-robin by language. ``turn`` is a document's estimated hash rank within its language."""
    labelled_df = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    with_counts_df = join_dimension(
        labelled_df,
        materialize_lookup_table(labelled_df.groupBy("lang").count()),
        ["lang"],
    )
    ranked_df = with_counts_df.withColumn(
        "turn", (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("count")
    )
    sampled_df = ranked_df.filter(
        (F.col("turn") <= max_windows / _WINDOWS_PER_DOCUMENT)
        & F.col("text").rlike(_LETTER_PATTERN)
    )
    num_offsets = F.greatest(F.octet_length("text") - WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.hash("turn", F.lit(i)), num_offsets) + 1
        for i in range(_WINDOWS_PER_DOCUMENT)
    )
    window = F.explode(
        F.array(
            *(
                F.substring(F.col("text").cast("binary"), start, WINDOW_BYTES)
                for start in starts
            )
        )
    )
    windows_df = sampled_df.select("turn", "lang", window.alias("window")).distinct()
    return windows_df.orderBy(*windows_df.columns).limit(max_windows)


def _encode_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows with A-Z lowercased. Return the windows and each window's text index."""
    data, offsets = flatten_utf8(texts)
    window_offsets = sizes_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    text_indices = owners(window_offsets)
    remaining = (
        np.diff(offsets)[text_indices]
        - (np.arange(len(text_indices)) - window_offsets[text_indices]) * WINDOW_BYTES
    )
    windows = np.full((len(text_indices), WINDOW_BYTES), gru.PAD_ID, np.int16)
    windows[np.arange(WINDOW_BYTES) < remaining[:, None]] = _LOWERCASE_TABLE.take(data)
    return windows, text_indices
