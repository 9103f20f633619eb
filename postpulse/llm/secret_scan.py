"""Detect credentials in text using known patterns and a model that distinguishes random strings from identifiers."""

import re
import string
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    initcap,
    left,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from postpulse.llm.rows import bounded_sample
from postpulse.llm.text import or_empty, apply_text_udf

# Patterns that are always reported, in order. Each is (regex whose only group is the secret, minimum secret length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Span kind for tokens flagged by the Markov models.
RANDOM = "random"
KINDS = (*SECRET_PATTERNS, RANDOM)

# Characters allowed in a token.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Alphabets used by key generators: hex, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
# Words that are common in code identifiers, file names and config keys.
IDENTIFIER_WORDS = """
    abstract account action add address application array async backup base buffer build button cache callback check
    class client column command config connection context controller count create current data database default delete
    description directory display document element engine error event exception execute factory field file filter
    format function get group handler header helper http image index input instance interface item job json key layout
    length library list load local manager map max message method model module name network node number object option
    output package page parameter parse path policy process project property provider public query queue read record
    request resource response result row schema security server service session set settings size source state
    status stream string system table task test thread time type update user util value version view window write
""".split()

# Pseudocount added to each context, distributed according to the next lower-order model.
SMOOTHING = 30.0
# Interpolation weight of the character-class model, which generalizes to unseen words.
CLASS_SHARE = 0.5

_START = "^"
_SYMBOLS = _START + ALPHABET
# Each symbol belongs to the first class that contains it.
_CLASSES = (
    _START,
    "aeiouy",
    string.ascii_lowercase,
    "AEIOUY",
    string.ascii_uppercase,
    string.digits,
    "+",
    "/_-",
)
_TO_SYMBOLS = bytes.maketrans(_SYMBOLS.encode(), bytes(range(len(_SYMBOLS))))
_TOKEN = "[A-Za-z0-9+/_-]"
_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
# Regex group indices. Their spans differ for an assignment, where the full match starts at the variable name.
_WHOLE_MATCH, _SECRET = 0, 1


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode().translate(_TO_SYMBOLS), np.uint8)


def _class_based_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute P(class of c | classes of a and b) * P(c | class of c) from trigram counts."""
    classes = np.array(
        [[symbol in members for members in _CLASSES].index(True) for symbol in _SYMBOLS]
    )
    class_index = np.ix_(classes, classes, classes)
    class_counts = np.ones([len(_CLASSES)] * 3)
    np.add.at(class_counts, class_index, counts)
    unigram_counts = counts.sum(axis=(0, 1)) + 1
    emission_probabilities = (
        unigram_counts / np.bincount(classes, unigram_counts)[classes]
    )
    return (class_counts / class_counts.sum(axis=-1, keepdims=True))[
        class_index
    ] * emission_probabilities


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute log P(c | a, b) from trigram counts, backing off to bigram, unigram and uniform distributions."""
    probabilities = 1 / len(_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + SMOOTHING * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + SMOOTHING
        )
    return np.log(
        (1 - CLASS_SHARE) * probabilities
        + CLASS_SHARE * _class_based_probabilities(counts)
    )


@dataclass(frozen=True)
class TokenModel:
    """Two second-order character Markov models, stored as their log-probability ratio for each trigram."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "TokenModel":
        """Train on all `(token, is_random)` rows. Only the trigram counts, at most 67^3, are collected to the driver.

        Rows containing a null are ignored, and tokens are split at characters outside `ALPHABET`. Unless both classes
        have samples, the model classifies nothing as random.
        """
        tokens = samples.select(
            "is_random", explode(regexp_extract_all("token", lit(f"{_TOKEN}+"), 0))
        )
        trigrams = regexp_extract_all(
            concat(lit(_START * 2), "col"), lit("(?=(...))."), 1
        )
        counts = (
            tokens.withColumn("triple", explode(trigrams))
            .groupBy("triple")
            .agg(
                count_if("is_random").alias("random"),
                count_if(~col("is_random")).alias("ordinary"),
            )
            .toArrow()
        )
        indices = tuple(
            _encode_symbols("".join(counts["triple"].to_pylist())).reshape(-1, 3).T
        )
        random_counts, ordinary_counts = np.zeros((2, *[len(_SYMBOLS)] * 3))
        random_counts[indices], ordinary_counts[indices] = (
            counts["random"].to_numpy(),
            counts["ordinary"].to_numpy(),
        )
        has_both_classes = random_counts.any() and ordinary_counts.any()
        return cls(
            (
                (
                    _log_probabilities(random_counts)
                    - _log_probabilities(ordinary_counts)
                )
                * has_both_classes
            ).astype(np.float32)
        )

    def log_ratio(self, token: str) -> float:
        """Return the log-likelihood ratio of a token being random rather than ordinary."""
        symbols = _encode_symbols(_START * 2 + token)
        return float(
            self.log_ratios[symbols[:-2], symbols[1:-1], symbols[2:]].sum(dtype=float)
        )


def _pick_by_hash(choices: Column, *seeds: Column) -> Column:
    return get(choices, pmod(xxhash64(*seeds), size(choices)).cast("int"))


def _format_identifier(words: Column, seed: Column) -> Column:
    """Join words into an identifier, using a common naming convention chosen by `seed`."""
    lower = F.lower(array_join(words, " "))
    pascal = replace(initcap(lower), lit(" "))
    camel = concat(left(lower, lit(1)), substr(pascal, lit(2)))
    joined = [
        replace(lower, lit(" "), lit(separator)) for separator in ("_", "-", "/", "")
    ]
    numbered = concat_ws("_", joined[0], pmod(seed, lit(2100)))
    return _pick_by_hash(
        array(
            *joined, upper(joined[0]), pascal, camel, numbered, array_join(words, " ")
        ),
        seed,
    )


def generate_seed_samples(
    docs: DataFrame, max_documents: int = 500, generated: int = 20_000
) -> DataFrame:
    """Generate synthetic `(token, is_random)` training samples for a corpus with no labeled tokens.

    Positive samples are `generated` random strings over the `KEY_ALPHABETS`. Negative samples are identifiers: the same
    number built from `IDENTIFIER_WORDS`, plus more built from the words and numbers of at most `max_documents`
    documents, with known secret patterns removed.
    """
    ids = docs.sparkSession.range(generated)
    row_id = col("id")
    characters = split(_pick_by_hash(lit(list(KEY_ALPHABETS)), row_id), "")
    keys = ids.select("id", characters.alias("characters")).select(
        array_join(
            transform(
                sequence(lit(1), lit(32)),
                lambda i: _pick_by_hash(col("characters"), row_id, i),
            ),
            "",
        )
    )

    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    vocab_phrases = ids.select(
        array(*(_pick_by_hash(vocabulary, row_id, lit(pos)) for pos in range(3))).alias(
            "words"
        )
    )
    secret_regex = "|".join(pattern for pattern, _ in SECRET_PATTERNS.values())
    words = regexp_extract_all(
        regexp_replace(or_empty("text"), secret_regex, " "),
        lit(r"(?<!\w)(?:[A-Za-z][a-z]*|[0-9]+)(?!\w)"),
        0,
    )
    doc_words = bounded_sample(docs.select("doc_id", "text"), max_documents).select(
        words.alias("all")
    )
    starts = sequence(lit(1), greatest(size("all"), lit(1)), lit(3))
    corpus_phrases = doc_words.select(
        explode(transform(starts, lambda start: F.slice("all", start, 3))).alias(
            "words"
        )
    )
    identifiers = vocab_phrases.union(corpus_phrases).select(
        _format_identifier(col("words"), xxhash64("words"))
    )
    samples = keys.withColumn("is_random", lit(True)).union(
        identifiers.withColumn("is_random", lit(False))
    )
    return samples.toDF("token", "is_random")


def _find_secret_spans(
    text: str,
    model: TokenModel,
    min_length: int,
    min_log_ratio: float,
    group: int = _WHOLE_MATCH,
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_secret_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[_SECRET]) >= min_secret_length
    ]
    spans.sort(key=lambda span: span[1])
    starts = [start for _, start, _ in spans]
    max_ends = [0, *accumulate((end for _, _, end in spans), max)]
    for match in re.finditer(f"({_TOKEN}{{{min_length},}})=?=?", text):
        is_covered = max_ends[bisect_right(starts, match.start())] >= match.end(1)
        if not is_covered and model.log_ratio(match[1]) >= min_log_ratio * len(
            match[1]
        ):
            spans.append((RANDOM, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def find_secrets(
    docs: DataFrame, model: TokenModel, min_length: int = 16, min_log_ratio: float = 0.7
) -> DataFrame:
    """Return `(doc_id, spans)` for every row, in one pass without a shuffle.

    `spans` lists `(kind, start, end)` in code points, end exclusive, sorted by start and then in `KINDS` order. Each of
    the `SECRET_PATTERNS` yields leftmost, non-overlapping matches. A span covers the full match, so for an assignment
    it runs from the name to the end of the value. Tokens not contained in such a span are also reported if they have at
    least `min_length` characters and a log-likelihood ratio of at least `min_log_ratio` per character.

    Null text is treated as empty and has no spans. Each row is scanned independently and in full, so ids may be null
    or duplicated. Empty input returns no rows.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)
    spans = apply_text_udf(
        lambda text: _find_secret_spans(
            text, TokenModel(broadcast_ratios.value), min_length, min_log_ratio
        ),
        _SPANS_SCHEMA,
        col("text"),
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, model: TokenModel, min_length: int = 16, min_log_ratio: float = 0.7
) -> DataFrame:
    """Return `docs` with each secret reported by `find_secrets` replaced by `[SECRET]`.

    For assignments, only the value is redacted. Null text stays null.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def redact(text: str) -> str:
        segments, offset = [], 0
        for _, start, end in _find_secret_spans(
            text, TokenModel(broadcast_ratios.value), min_length, min_log_ratio, _SECRET
        ):
            if start >= offset:
                segments.append(text[offset:start])
            offset = max(offset, end)
        return "[SECRET]".join([*segments, text[offset:]])

    return docs.withColumn(
        "text",
        when(col("text").isNotNull(), apply_text_udf(redact, "string", col("text"))),
    )
