"""Match posts against a table of tracked terms.

A term matches if it appears literally in the text, ignoring ASCII case, with no adjacent letter, number or underscore.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    array_union,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    regexp_like,
    sequence,
    some,
    struct,
    transform,
    trim,
    when,
)

from postpulse.functions.text import NON_WORD, lower_ascii, mention_pattern, split_words
from postpulse.operators.statuses import get_first_deliveries
from postpulse.schemas import TRACK_TERM_SCHEMA

# Term lists of up to this many characters are broadcast. Larger ones use a shuffle join salted over `NUM_SALT_BUCKETS`.
BROADCAST_CHARACTERS = 5_000_000
NUM_SALT_BUCKETS = 16


class TermList:
    """The trimmed terms of a `(term_id, term)` table of any size, excluding null and empty terms.

    A term can only match if its longest word is one of the text's words, so that word is used as the join key.
    Only phrases and terms with punctuation are then verified against the full text. Terms without any word use the
    join key '', which is then added to every text's words.
    """

    def __init__(self, track_terms: DataFrame):
        term = col("term")
        word_lengths = transform(
            split_words(lower_ascii(term)),
            lambda word: struct(length(word), word.alias("word")),
        )
        self._filed = (
            track_terms.select("term_id", trim(term).alias("term"))
            .filter(term != "")
            .withColumns(
                {
                    "_word": coalesce(array_max(word_lengths)["word"], lit("")),
                    "_phrase": when(term.rlike(NON_WORD), lower_ascii(term)),
                    "_pattern": mention_pattern(term),
                }
            )
        )
        total_chars, self._has_wordless = self._filed.agg(
            F.sum(length(term)), some(col("_word") == "")
        ).first()
        self._is_short = (total_chars or 0) <= BROADCAST_CHARACTERS
        self.is_empty = not total_chars

    def match(self, posts: DataFrame, text: str) -> DataFrame:
        """Replace the `text` column with one row per matching `term_id` and `term`. Supports batch and streaming."""
        lowered = col("_text")
        words = array_union(
            split_words(lowered), array_repeat(lit(""), int(bool(self._has_wordless)))
        )
        tokenized = (
            posts.withColumn("_text", lower_ascii(col(text)))
            .drop(text)
            .withColumn("_word", explode(words))
        )
        if self._is_short:
            candidates = tokenized.join(broadcast(self._filed), "_word")
        else:
            replicated_terms = self._filed.withColumn(
                "_lane", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
            )
            salted = tokenized.withColumn(
                "_lane", pmod(F.hash(*tokenized.columns), lit(NUM_SALT_BUCKETS))
            )
            candidates = salted.join(replicated_terms, ["_word", "_lane"])
        # A regex that varies by row is recompiled each time, so run a cheap substring check first.
        is_match = col("_phrase").isNull() | (
            lowered.contains(col("_phrase")) & regexp_like(lowered, "_pattern")
        )
        return candidates.filter(is_match).drop(
            "_text", "_word", "_lane", "_phrase", "_pattern"
        )


def match_keywords(statuses: DataFrame, track_terms: DataFrame) -> DataFrame:
    """Return `(id, term_id, term)` per status and matching term. With no valid terms, return every status once."""
    terms = TermList(track_terms)
    if terms.is_empty:
        null_term_columns = {
            field.name: lit(None).cast(field.dataType) for field in TRACK_TERM_SCHEMA
        }
        return statuses.select("id").distinct().withColumns(null_term_columns)
    return terms.match(get_first_deliveries(statuses, "text"), "text").select(
        "id", "term_id", "term"
    )
