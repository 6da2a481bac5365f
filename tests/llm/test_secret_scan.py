"""Tests that detected spans match a Python regex reference and the Markov model distinguishes keys from identifiers.

All credentials here are fake test data.
"""

import base64
import hashlib
import math
import random
import re
import string

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nightcast.llm import queries
from nightcast.llm.randomness import ALPHABET, fit_randomness_model, bootstrap_samples
from nightcast.llm.tables import read_corpus_table
from tests.comparing import collect_sorted

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    *"token Api_Key SECRET ſecret AKIA ABC123 0123abcd = 😀".split(),
    ": ",
    '"',
    " ",
    "\n",
    "f" * 24,
]
FAKE_API_KEY = "q7Zx9KvB2mWp4RtY8LnJ3cHd"
# Identifiers from public APIs that are not in the model's training data.
CODE_IDENTIFIERS = """getElementsByClassName XMLHttpRequestUpload DJANGO_SETTINGS_MODULE requestAnimationFrame
    ThreadPoolExecutor sortWithinPartitions monotonically_increasing_id Access-Control-Allow-Origin
    usr/share/applications IllegalArgumentException componentWillUnmount annual_report_2021_final
    internationalization 2023-11-15_backup_copy PYTHONDONTWRITEBYTECODE 4111111111111111""".split()


def reference_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, small_data):
    return fit_randomness_model(
        bootstrap_samples(read_corpus_table(spark, small_data, "documents"))
    )


def test_log_likelihood_ratio_matches_manual_calculation(make):
    samples = make.frame(
        "token string, is_random boolean",
        ("aab", True),
        ("ab", False),
        (None, True),
        ("aa", None),
    )
    ratio = fit_randomness_model(samples).log_likelihood_ratio(F.col("token"))
    smoothing_mass = len(ALPHABET) / 2
    expected = (
        2 * math.log(1.5 / (2 + smoothing_mass))
        - math.log(0.5 / (1 + smoothing_mass))
        - math.log(1.5 / (1 + smoothing_mass))
    )
    actual = collect_sorted(
        make.frame("token string", ("",), ("aabé",), (None,)), "token", ratio
    )
    assert actual == [
        ("", 0.0),
        ("aabé", pytest.approx(expected, abs=1e-3)),
        (None, None),
    ]
