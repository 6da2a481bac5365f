"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values therefore map to the same pseudonym across documents,
tasks and runs, and distinct values never collide, with no mapping table or shuffle required.
"""

import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcast.llm.support.batches import make_text_udf
from nightcast.llm.text.feistel import FeistelPermutation
from nightcast.llm.text.identifiers import PII_FORMATS

MIN_KEY_BYTES = 16
ALL_KINDS = tuple(PII_FORMATS)
STRICT_KINDS = tuple(kind for kind in ALL_KINDS if kind != "mistyped_card")

# A match must not be adjacent to a letter or digit, except that a date may be followed by an ISO 8601 time.
_END_BOUNDARY = r"(?:(?![^\W_])|(?=T[0-9]{2}:))"
_PATTERNS = {
    kind: re.compile(f"(?:{pattern}){_END_BOUNDARY}")
    for kind, (pattern, _) in PII_FORMATS.items()
}
_ANY_PII_PATTERN = re.compile(
    rf"(?<![^\W_])(?:{'|'.join(pattern.pattern for pattern in _PATTERNS.values())})"
)
# Every format contains one of these characters and none spans lines, so only matching lines need the full search.
_PREFILTER_PATTERN = re.compile("[0-9@]")
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = STRICT_KINDS
) -> DataFrame:
    """Pseudonymize PII in ``text`` and record each replacement's ``kind, start, end`` in ``pii_spans``.

    Offsets are code point positions in the output text. Supported kinds are email and IPv4 addresses, card, bank
    account, phone and social security numbers, and dates. Only values that pass their format's validation are
    replaced, always with another valid value. ``ALL_KINDS`` also covers card numbers with an invalid check digit,
    since a number with one typo still leaks the other fifteen digits. Rows and other columns are preserved, but an
    existing ``pii_spans`` column is overwritten. A null text stays null and has no spans.
    """
    return _rewrite_documents(docs, key, kinds, steps=1)


def depseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = STRICT_KINDS
) -> DataFrame:
    """Reverse ``pseudonymize``. Dates are restored to the same day, but padding or abbreviation may differ."""
    return _rewrite_documents(docs, key, kinds, steps=-1)


def _rewrite_documents(
    docs: DataFrame, key: bytes, kinds: Collection[str], steps: int
) -> DataFrame:
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
    if unknown_kinds := set(kinds) - set(ALL_KINDS):
        raise ValueError(
            f"kinds must be among {ALL_KINDS}, not {sorted(unknown_kinds)}"
        )

    def rewrite_batch(texts: pa.Array) -> list[tuple]:
        candidate_mask = pc.match_substring_regex(
            texts, _PREFILTER_PATTERN.pattern
        ).to_pylist()
        return [
            (
                _rewrite_text(text.as_py(), key, kinds, steps)
                if is_candidate
                else (None, [])
            )
            for text, is_candidate in zip(texts, candidate_mask)
        ]

    # The UDF returns null for unchanged texts to avoid serializing them back to the JVM.
    result = make_text_udf(rewrite_batch, _RESULT_SCHEMA)("text")
    return docs.withColumns(
        {"text": F.coalesce(result["text"], "text"), "pii_spans": result["spans"]}
    )


def _rewrite_text(
    text: str, key: bytes, kinds: Collection[str], steps: int
) -> tuple[str | None, list[tuple]]:
    segments = []
    spans = []
    input_pos = 0
    output_pos = 0
    for kind, match, pseudonym in _find_pii_matches(text, key, kinds, steps):
        segments += [text[input_pos : match.start()], pseudonym]
        start = output_pos + match.start() - input_pos
        input_pos = match.end()
        output_pos = start + len(pseudonym)
        spans.append((kind, start, output_pos))
    return "".join([*segments, text[input_pos:]]) if spans else None, spans


def _find_pii_matches(
    text: str, key: bytes, kinds: Collection[str], steps: int
) -> Iterator[tuple[str, re.Match, str]]:
    """Yield ``(kind, match, pseudonym)`` for the leftmost non-overlapping valid matches."""

    def permute_rank(tweak: str, rank: int, size: int) -> int:
        return _get_permutation(key, tweak, size).advance(rank, steps)

    for position, line_end in _iter_candidate_lines(text):
        while candidate := _ANY_PII_PATTERN.search(text, position, line_end):
            position = candidate.start() + 1
            for kind, (_, permute) in PII_FORMATS.items():
                match = kind in kinds and _PATTERNS[kind].match(
                    text, candidate.start(), line_end
                )
                if match and (pseudonym := permute(match[0], permute_rank)):
                    yield kind, match, pseudonym
                    position = match.end()
                    break


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.start())
        end = len(text) if end < 0 else end
        yield text.rfind("\n", 0, match.start()) + 1, end


@lru_cache(maxsize=1024)
def _get_permutation(key: bytes, tweak: str, size: int) -> FeistelPermutation:
    return FeistelPermutation(key, tweak, size)
