"""Detect license texts and notices in documents, tolerating rewording, rewrapped lines and inserted text."""

import operator
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    lit,
    lower,
    struct,
    transform,
    when,
)

from postpulse.llm.license_texts import CATEGORIES, PROPRIETARY, TEMPLATES, Template
from postpulse.llm.patience import Pair, align
from postpulse.llm.text import apply_text_udf

# A version number such as 2.0 is a single token.
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_MATCHES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: bigint, end: bigint>>"


class _TokenizedTemplate(NamedTuple):
    template: Template
    words: list[str]
    keys: list[str]


class _Candidate(NamedTuple):
    aligned: int
    coverage: float
    first: int
    last: int
    template: Template


def _tokenize(text: str) -> list[str]:
    return [token.lower() for token in _WORD.findall(text)]


def _align_around(
    template: list[str],
    template_pos: int,
    tokens: list[str],
    text_pos: int,
    min_density: float,
) -> list[Pair]:
    """Align in both directions from a shared anchor token, within the widest window that `min_density` allows."""
    window_size = int(len(template) / min_density)
    before = align(
        template[:template_pos][::-1],
        tokens[max(0, text_pos - window_size) : text_pos][::-1],
    )
    after = align(template[template_pos:], tokens[text_pos : text_pos + window_size])
    return [(template_pos - 1 - i, text_pos - 1 - j) for i, j in reversed(before)] + [
        (template_pos + i, text_pos + j) for i, j in after
    ]


def _trim_alignment(pairs: list[Pair], min_density: float) -> list[Pair]:
    """Trim outlying pairs from the ends, larger gap first, until the aligned span reaches `min_density`."""
    first, last = 0, len(pairs) - 1
    while last - first + 1 < min_density * (pairs[last][1] - pairs[first][1] + 1):
        if pairs[first + 1][1] - pairs[first][1] >= pairs[last][1] - pairs[last - 1][1]:
            first += 1
        else:
            last -= 1
    return pairs[first : last + 1]


def _find_candidates(
    tokens: list[str],
    wordings: Sequence[_TokenizedTemplate],
    min_coverage: float,
    min_density: float,
) -> Iterator[_Candidate]:
    """Yield candidate matches by aligning each template at every occurrence of its rarest keyword in the text."""
    keywords = {keyword for wording in wordings for keyword in wording.keys}
    keyword_positions = defaultdict(list)
    for text_pos, token in enumerate(tokens):
        if token in keywords:
            keyword_positions[token].append(text_pos)
    for wording in wordings:
        rarest_keyword = min(
            wording.keys, key=lambda keyword: len(keyword_positions[keyword])
        )
        for text_pos in keyword_positions[rarest_keyword]:
            for template_pos in (
                pos
                for pos, token in enumerate(wording.words)
                if token == rarest_keyword
            ):
                pairs = _trim_alignment(
                    _align_around(
                        wording.words, template_pos, tokens, text_pos, min_density
                    ),
                    min_density,
                )
                coverage = len(pairs) / len(wording.words)
                if coverage >= min_coverage and {
                    tokens[j] for _, j in pairs
                }.issuperset(wording.keys):
                    yield _Candidate(
                        len(pairs),
                        coverage,
                        pairs[0][1],
                        pairs[-1][1],
                        wording.template,
                    )


def _find_matches(
    text: str,
    wordings: Sequence[_TokenizedTemplate],
    min_coverage: float,
    min_density: float,
) -> list[tuple]:
    tokens = _tokenize(text)
    matched_mask = bytearray(len(tokens))
    selected = []
    candidates = (
        _find_candidates(tokens, wordings, min_coverage, min_density) if tokens else ()
    )
    for candidate in sorted(
        candidates, key=lambda c: (-c.aligned, -c.coverage, c.last - c.first, c.first)
    ):
        if not any(matched_mask[candidate.first : candidate.last + 1]):
            matched_mask[candidate.first : candidate.last + 1] = [1] * (
                candidate.last + 1 - candidate.first
            )
            selected.append(candidate)
    spans = (
        [token_match.span() for token_match in _WORD.finditer(text)] if selected else []
    )
    return [
        (
            match.template.license,
            match.template.category,
            match.coverage,
            spans[match.first][0],
            spans[match.last][1],
        )
        for match in sorted(selected, key=lambda c: c.first)
    ]


def _effective_license(matches: Column) -> Column:
    """Return the match for the most restrictive license granted.

    "All rights reserved" is only a fallback, because that notice also precedes many license grants.
    """

    def sort_key(match: Column) -> Column:
        return struct(
            match["category"] != PROPRIETARY,
            array_position(lit(list(CATEGORIES)), match["category"]),
            match["coverage"],
            -match["start"],
            match.alias("match"),
        )

    return array_max(transform(matches, sort_key))["match"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    min_density: float = 0.6,
) -> DataFrame:
    """Return `(doc_id, license, category, coverage, matches)` for every row, in a single pass without a shuffle.

    A template matches when patience alignment finds at least `min_coverage` of its tokens, including all its keywords,
    and those tokens make up at least `min_density` of the matched span. Overlaps are resolved by most aligned tokens,
    then highest coverage, shortest span and earliest start. `matches` lists `(license, category, coverage, start, end)`
    with end-exclusive code point offsets. The other columns describe the most restrictive license granted.

    Only texts containing the first keyword of some template are passed to the Python UDF, since no others can match.

    If nothing matches, as with null or empty text, `matches` is empty and the license columns are null. Each row is
    scanned independently and in full, so ids may be null or duplicated. Empty input returns no rows.
    """
    wordings = [
        _TokenizedTemplate(
            template, _tokenize(template.text), _tokenize(template.key_words)
        )
        for template in templates
    ]
    for wording in wordings:
        if not wording.keys or not set(wording.words).issuperset(wording.keys):
            raise ValueError(
                f"the key words of {wording.template.license} must be words of its text"
            )
    first_keywords = sorted({wording.keys[0] for wording in wordings})
    has_keyword = reduce(
        operator.or_,
        (col("lowered").contains(keyword) for keyword in first_keywords),
        lit(False),
    )
    find_matches = partial(
        _find_matches,
        wordings=wordings,
        min_coverage=min_coverage,
        min_density=min_density,
    )
    matches_df = docs.select("doc_id", "text", lower("text").alias("lowered")).select(
        "doc_id",
        apply_text_udf(
            find_matches, _MATCHES_SCHEMA, when(has_keyword, col("text"))
        ).alias("matches"),
    )
    resolved_df = matches_df.withColumn("governing", _effective_license(col("matches")))
    return resolved_df.select(
        "doc_id",
        "governing.license",
        "governing.category",
        "governing.coverage",
        "matches",
    )
