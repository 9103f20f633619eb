"""Tokenize HTML into tags and text.

The standard library's parser takes quadratic time on unterminated markup and emits it as text. Crawled pages are often
truncated, so this tokenizer treats unterminated markup as extending to the end of the page, as browsers do.
"""

import html
import re
from collections.abc import Iterator

START, END, TEXT = "start", "end", "text"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?
    |<[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
# End patterns for raw text elements, whose contents are not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects thousands of digits in an int.
_DECIMAL_CODE = re.compile("&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    return html.unescape(_DECIMAL_CODE.sub(r"&#\1", text))


def tokenize_html(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """Yield `(token type, lowercase tag or decoded text, attributes)` for each token.

    Comments, declarations and the contents of script, style and textarea elements are skipped.
    """
    pos = 0
    while match := _MARKUP.search(page, pos):
        if match.start() > pos:
            yield TEXT, _decode_entities(page[pos : match.start()]), {}
        pos, tag, raw_attributes = (
            match.end(),
            (match["tag"] or "").lower(),
            match["rest"],
        )
        if match["closes"]:
            yield END, tag, {}
        elif tag:
            yield START, tag, {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            if raw_attributes[-2:] in ("/", " /", '"/', "'/"):
                yield END, tag, {}
            elif tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
    yield TEXT, _decode_entities(page[pos:]), {}
