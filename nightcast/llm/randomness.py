"""Classify strings as random or ordinary identifiers with two character-level Markov chains, without UDFs."""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcast.llm.support.arrays import let

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
MAX_SAMPLE_DOCUMENTS = 2000

_SMOOTHING_ALPHA = 0.5
_NUM_ASCII_CODES = 128
_CELL_WIDTH = 6
_WORDS_PER_DOCUMENT = 30
_GENERATED_SAMPLES = 6000
# Common encodings for secret keys: hexadecimal, base32, base36, base62 and base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_lowercase,
    ALPHABET[:62],
    ALPHABET[:64],
    ALPHABET[:62] + "-_",
)
# Words that are common in variable names, config keys and file names.
_PROGRAMMING_WORDS = """
    abstract access account action adapter add address api application array async attribute auth backup base batch
    bean binary block body buffer build button byte cache call change check child class click client close code column
    command common component config connection container content context control convert copy count create current
    data date debug default delete dialog directory display document download element empty enable engine entry
    environment error event exception execute export factory field file filter find first format frame function get
    global graph group handler header helper http image import index info init input instance interface item java job
    json key label layout length level library limit line link list load local lock log main manager map max message
    method min mode model module name network new next node null number object offset open option order output package
    page parameter parse password path policy pool process project property provider proxy public query queue range
    read record remove request resource response result retry row run save schema search security select server service
    session set size socket source start state status stream string support system table target task test text thread
    timeout token type update url user util valid value version view widget window worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Bigram model: ``log_ratios[128 * a + b]`` is log P(b | a, random) - log P(b | a, ordinary) for ASCII codes."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio that ``token`` is random, in nats. Bigrams outside the alphabet add 0."""
        # Encode the table as one literal of fixed-width cells; an array would add an expression per cell to the plan.
        lookup_table = F.lit(
            "".join(
                f"{round(1000 * ratio):{_CELL_WIDTH}}" for ratio in self.log_ratios
            ).encode()
        )

        def add_log_ratio(acc: Column, bigram: Column) -> Column:
            return acc + F.substring(
                lookup_table, _CELL_WIDTH * bigram + 1, _CELL_WIDTH
            ).cast("string").cast("int")

        return F.aggregate(_get_bigram_indices(token), F.lit(0.0), add_log_ratio) / 1000


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit one Markov chain per label from the character bigram counts of ``samples`` (``token, is_random``).

    Null tokens and labels are skipped, and duplicate rows each count. With no samples, every log ratio is 0.
    """
    bigrams = samples.select(
        "is_random", F.explode(_get_bigram_indices(F.col("token"))).alias("pair")
    )
    counts = {
        (label, bigram): count
        for label, bigram, count in bigrams.groupBy("is_random", "pair")
        .count()
        .collect()
    }
    log_ratios = [0.0] * _NUM_ASCII_CODES**2
    for first in ALPHABET:
        row_indices = [
            _NUM_ASCII_CODES * ord(first) + ord(second) for second in ALPHABET
        ]
        for label, sign in ((True, 1), (False, -1)):
            smoothed_counts = [
                counts.get((label, bigram), 0) + _SMOOTHING_ALPHA
                for bigram in row_indices
            ]
            total = sum(smoothed_counts)
            for bigram, count in zip(row_indices, smoothed_counts):
                log_ratios[bigram] += sign * math.log(count / total)
    return RandomnessModel(tuple(log_ratios))


def bootstrap_samples(
    docs: DataFrame, max_documents: int = MAX_SAMPLE_DOCUMENTS
) -> DataFrame:
    """Generate synthetic training samples (``token, is_random``) for use when no labelled data is available.

    Positive samples are hashes encoded in common key alphabets. Negative samples are identifiers in common naming
    styles, built from programming words and from words in at most ``max_documents`` of ``docs``, so that long words
    in the corpus languages are not misclassified as keys.
    """
    spark = docs.sparkSession
    phrases = _sample_corpus_phrases(docs, max_documents).union(
        _generate_programming_phrases(spark)
    )
    identifiers = phrases.select(
        F.explode(_build_identifiers(F.col("words"))).alias("token"),
        F.lit(False).alias("is_random"),
    )
    return identifiers.union(
        _generate_random_strings(spark).withColumn("is_random", F.lit(True))
    )


def _get_bigram_indices(token: Column) -> Column:
    """Return the table index of each character bigram. Non-ASCII characters are clamped to the last ASCII code."""

    def to_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, F.size(codes))
        return F.transform(
            next_codes, lambda code, i: _NUM_ASCII_CODES * F.get(codes, i) + code
        )

    return let(
        F.transform(
            F.split(token, ""),
            lambda char: F.least(F.ascii(char), F.lit(_NUM_ASCII_CODES - 1)),
        ),
        to_bigrams,
    )


def _generate_random_strings(spark: SparkSession) -> DataFrame:
    alphabet = F.get(
        F.lit(list(_KEY_ALPHABETS)), (F.col("id") % len(_KEY_ALPHABETS)).cast("int")
    )

    def sample_char(position: Column) -> Column:
        return F.substring(
            alphabet,
            F.pmod(F.xxhash64("id", position), F.length(alphabet)).cast("int") + 1,
            1,
        )

    token = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), sample_char), "")
    return spark.range(_GENERATED_SAMPLES, numPartitions=2).select(token.alias("token"))


def _generate_programming_phrases(spark: SparkSession) -> DataFrame:
    vocabulary = F.split(F.lit(" ".join(_PROGRAMMING_WORDS)), " ")
    word_indices = [
        F.pmod(F.xxhash64("id", F.lit(position)), len(_PROGRAMMING_WORDS)).cast("int")
        for position in range(3)
    ]
    words = F.array(*(F.get(vocabulary, index) for index in word_indices))
    return spark.range(_GENERATED_SAMPLES, numPartitions=2).select(words.alias("words"))


def _sample_corpus_phrases(docs: DataFrame, max_documents: int) -> DataFrame:
    """Sample phrases of three lowercase words. Ids are sampled first so the regex only runs on the sampled texts."""
    sampled_ids = (
        docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_documents)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    words = F.slice(
        F.regexp_extract_all("text", F.lit(r"(?<!\S)[a-z]{2,15}(?!\S)"), 0),
        1,
        _WORDS_PER_DOCUMENT,
    )
    word_lists = (
        sampled_docs.select(words.alias("plain"))
        .distinct()
        .orderBy(F.xxhash64("plain"))
        .limit(max_documents)
    )
    phrase_starts = word_lists.select(
        "plain", F.explode(F.lit(list(range(1, _WORDS_PER_DOCUMENT, 3)))).alias("start")
    )
    return phrase_starts.select(
        F.slice("plain", F.col("start"), 3).alias("words")
    ).filter(F.size("words") == 3)


def _build_identifiers(words: Column) -> Column:
    """Build one camelCase identifier and one in another naming style, sometimes including a number."""
    style_hash = F.pmod(F.xxhash64(words), 1 << 30).cast("int")
    separator = F.get(F.lit(["_", "_", "-", "/", ""]), style_hash % 5)
    number = (
        F.when(style_hash % 7 == 0, style_hash % 101)
        .when(style_hash % 7 == 1, 1990 + style_hash % 41)
        .cast("string")
    )
    delimited = F.call_function(
        "concat_ws", separator, F.slice(words, 1, 2), number, F.get(words, 2)
    )
    camel_case = F.concat_ws(
        "",
        F.get(words, 0),
        F.initcap(F.get(words, 1)),
        F.initcap(F.get(words, 2)),
        number,
    )
    return F.array(
        camel_case, F.when(style_hash % 3 == 0, F.upper(delimited)).otherwise(delimited)
    )
