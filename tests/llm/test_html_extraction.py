"""Tests for main text extraction from synthetic pages: boilerplate, malformed markup and per-host layout voting."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import queries
from postpulse.llm.html_blocks import read_page
from postpulse.llm.html_extraction import extract_main_text
from tests.llm.corpus import make_text, read, table, with_clashing_columns
from tests.support import rows

BODY = make_text(1, 80)
PAGE_WITH_BOILERPLATE = f"""<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>x = "</p><p>no"</script>
<body class="sidebar-left"><header><h1>Site</h1></header><div id=mainMenu><a href=/>Home</a></div>
<div class="cookie-notice">We use cookies.</div><form><div class="page has-sidebar"><main><article class="post-17">
<header><h1>A &amp;amp; B</h1><p>By someone</header><p>{BODY}<p>Caf&eacute; &#x1F600; <b>bo</b>ld<br>next
  line<span class=ad>Buy!</span></p><!-- <p>no --><div class="ad-slot"><p>Buy now</div><p hidden>no
<ul><li>one<li><a href=x>two</a></ul><h2 id="related-work">Related work</h2><form><label>Mail</label></form>
<section class=comments><article><p>{make_text(2, 300)}</p></article></section><footer>Tags</footer></article></main>
<aside>{make_text(3, 300)}</aside></div></form><footer>&copy; Site"""


def extract_texts(spark, pages, **options):
    pages_df = table(
        spark,
        "pages",
        [(page_id, *page) for page_id, page in enumerate(pages)],
        partitions=3,
    )
    return [
        text
        for _, text in rows(extract_main_text(pages_df, **options), "page_id", "text")
    ]


def test_query_extracts_article_from_every_page(spark, sample):
    expected = []
    for page in read(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in re.split("<p>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(
        queries.page_texts(spark, sample), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_removes_boilerplate_and_preserves_full_article(spark):
    pages = {
        PAGE_WITH_BOILERPLATE: f"A &amp; B\n\n{BODY}\n\nCafé 😀 bold next line\n\none\n\ntwo\n\nRelated work",
        f"<div><a href=x>{make_text(4, 200)}</a></div><div><h1>Title</h1><div><p>{BODY}</div></div>": f"Title\n\n{BODY}",
        f"<table><tr><td><a href=x>Home</a><td>{BODY}<p>End<tr><td>Imprint</table>": f"{BODY}\n\nEnd",
        "<article>" + f"<section><p>{BODY}</section>" * 3: "\n\n".join([BODY] * 3),
        "<div><p>one <noscript><div><p>Turn scripts on</p></div></noscript>block</p>more</div>": "one block\n\nmore",
        "plain &lt;text&gt; only": "plain <text> only",
        "</div></b><p>a<![odd]>b <i>c</p>d</i>": "ab c\n\nd",
    }
    assert extract_texts(spark, [(None, page) for page in pages]) == list(
        pages.values()
    )


def test_host_layout_vote_selects_article_over_longer_teasers(spark, any_size):
    def make_page(seed, num_words):
        return f'<div class="x c{seed}"><p>{make_text(seed, num_words)}</div><div class="y"><p>{BODY}</div>'

    pages = [(f"http://A.example/{n}", make_page(n, 300)) for n in range(6)]
    pages += [
        ("http://a.example/short", make_page(6, 5)),
        ("http://a.example/empty", make_page(7, 0)),
    ]
    pages += [
        ("http://a.example/other", "<nav>Home</nav><main>Own layout</main>"),
        ("http://b.example/", make_page(6, 5)),
    ]
    assert extract_texts(spark, pages) == [
        *(make_text(n, 300) for n in range(6)),
        make_text(6, 5),
        "",
        "Own layout",
        BODY,
    ]
    assert extract_texts(spark, pages, min_votes=99)[6] == BODY


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<p><i>", "<span></b>"])
def test_deep_nesting_loses_no_text(opening):
    blocks, _ = read_page(f"{opening}x " * 20_000)
    assert " ".join(blocks).count("x") == 20_000


@pytest.mark.parametrize(
    "unfinished", ["<a ", '<a href="', "<!--", "</", "<?", "<script>", "<header><p>x"]
)
def test_skips_unterminated_markup_without_hanging(unfinished):
    assert read_page("<p>a < b&#" + "9" * 5000 + ";" + unfinished * 50_000)[0] == [
        "a < b\N{REPLACEMENT CHARACTER}"
    ]


TAGS = [
    f"<{end}{tag}>"
    for tag in "p div nav header article h1 a b li td svg script".split()
    for end in ("", "/")
]


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *TAGS,
                "<",
                "<!",
                "<![",
                "<!--",
                "&#",
                "&#xD800;",
                "\0",
                "<i class>",
                "text ",
            ]
        )
    )
)
def test_container_ranges_stay_in_bounds_for_any_markup(fragments):
    blocks, containers = read_page("".join(fragments))
    assert all(0 <= start <= end <= len(blocks) for _, _, start, end in containers)
    assert containers[-1][1:] == ("", 0, len(blocks))


def test_handles_nulls_duplicates_long_pages_and_extra_columns(spark):
    data = [
        (None, None, None),
        (1, "", ""),
        (2, "u", "<p> <nav>a"),
        (3, None, f"<p>{BODY}" * 5000),
    ]
    duplicates = [(4, "http://a.example/", "<div>one</div><div>two</div>")] * 2
    pages = with_clashing_columns(table(spark, "pages", data + duplicates))
    assert rows(extract_main_text(pages), "page_id", "text") == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "\n\n".join([BODY] * 5000)),
        *[(4, "one\n\ntwo")] * 2,
    ]
    assert rows(extract_main_text(pages.limit(0))) == []
