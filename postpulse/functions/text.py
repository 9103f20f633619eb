"""Match and extract keywords, hashtags, links and client names in post text."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    trim,
    when,
)

WORD = r"[\p{L}\p{N}_]"
NON_WORD = r"[^\p{L}\p{N}_]"

# Scripts written without spaces: Thai, kana and Han.
UNSPACED = r"[\x{0e00}-\x{0e7f}\x{3040}-\x{30ff}\x{4e00}-\x{9fff}]"

# Matches the HTML anchor in a post's source and captures the client name.
CLIENT_ANCHOR = "<a href.*?>(.*)</a>"

# Whole-word pattern template; takes the same escaped literal twice. The literal precedes the lookarounds to fail fast.
# Without the Unicode flag, (?i) folds ASCII letters only. Java's lookbehind uses full code points only if the pattern
# contains one above U+FFFF.
_MENTION = f"(?i)%s(?!{WORD})(?<![\\p{{L}}\\p{{N}}_\N{MATHEMATICAL BOLD CAPITAL A}]%s)"


def platform(source: Column | str) -> Column:
    """Extract the client name verbatim from a source anchor. Return '' if there is no anchor, null for null input."""
    return regexp_extract(source, CLIENT_ANCHOR, 1)


def hashtags(text: str) -> Column:
    """Extract distinct lowercase hashtags without the leading #. Return null if the text contains no #."""
    raw_tags = regexp_extract_all(text, lit(f"#({WORD}+)"), 1)
    return when(col(text).contains("#"), array_distinct(transform(raw_tags, lower)))


def has_link(text: Column) -> Column:
    """Check whether the text contains an HTTP or HTTPS URL."""
    return text.contains("http://") | text.contains("https://")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses Spark's `lower`, which gives the same result much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def split_words(text: Column) -> Column:
    """Tokenize the text into sequences of word characters."""
    return regexp_extract_all(text, lit(f"{WORD}+"), 0)


def mentions_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains a literal, whole-word match for any keyword, ignoring ASCII case."""
    return text.rlike(
        "|".join(_MENTION % (literal, literal) for literal in map(re.escape, keywords))
    )


def mention_pattern(term: Column) -> Column:
    """Build a regex from a term column, with the same matching rules as `mentions_any`."""
    literal = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return format_string(_MENTION, literal, literal)


def json_may_mention(raw_json: Column, keywords: Iterable[str]) -> Column:
    """Prefilter unparsed JSON for keyword mentions, with no false negatives and few false positives.

    JSON encodes ASCII letters and digits literally or as Unicode escapes, so this matches either such an escape or
    any keyword's longest ASCII alphanumeric substring. A keyword without one, or an empty list, matches everything.
    """
    substrings = [
        max(re.findall("[A-Za-z0-9]*", keyword), key=len) for keyword in keywords
    ]
    return raw_json.rlike("(?i)" + "|".join(substrings)) | raw_json.rlike(r"\\u00[3-7]")


def content_words(text: Column | str) -> Column:
    """Extract distinct lowercase words and symbols, excluding links and mentions. Null input yields an empty array."""
    # Each match consumes a whole run of words and spaces, which is far cheaper than searching at every character.
    words_pattern = r"\G([a-z ]*+(?:[\p{L}\p{M}\p{N}_]++[a-z ]*+)*+)"
    separator_pattern = r"(?:://\S++|@\w++|&\w++;|(\p{So})|(?s:.))"
    normalized = regexp_replace(
        lower(coalesce(text, lit(""))), words_pattern + separator_pattern, "$1 $2 "
    )
    return array_except(split(normalized, " "), lit(["", "http", "https"]))


def unspaced_triples(text: Column | str) -> Column:
    """Extract overlapping character trigrams as a substitute for word tokens in scripts written without spaces."""
    has_multibyte_chars = octet_length(text) - length(text) >= 6
    trigrams = regexp_extract_all(text, lit(f"(?=({UNSPACED}{{3}}))."), 1)
    return when(has_multibyte_chars, trigrams).otherwise(array())
