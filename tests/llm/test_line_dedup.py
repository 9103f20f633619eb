"""Tests for line deduplication against the reference SQL and on edge cases."""

from postpulse.llm import queries
from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.tables import load
from tests.llm.corpus import (
    make_documents,
    get_executed_plan,
    make_text,
    run_sql,
    table,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, rows

NOTICE = "subscribe to our letter for more of this"


def test_query_matches_reference_sql_without_python_udfs(spark, sample):
    result = queries.deduplicated_lines(spark, sample)
    assert_rows_equal(
        result,
        run_sql(load(spark, sample, "documents"), queries.DEDUPLICATED_LINES_SQL),
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_normalizes_only_ascii_case_and_whitespace_and_counts_code_points(
    spark, any_size
):
    short, accented = "😀" * 39, "É" + NOTICE
    variants = [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        f"a\n{NOTICE}\n\n{NOTICE}\nb",
        f"\x0b{NOTICE}\x0c",
    ]
    variants.append(f"{NOTICE}\n{NOTICE}")
    unchanged = [f"\xa0{NOTICE}", *[short] * 5, *[accented] * 4, accented.lower()]
    assert rows(drop_repeated_lines(make_documents(spark, variants + unchanged))) == [
        (0, "", 1, 1),
        (1, "", 1, 1),
        (2, "a\n\nb", 5, 2),
        (3, "", 1, 1),
        (4, variants[4], 2, 0),
        *((5 + i, text, 1, 0) for i, text in enumerate(unchanged)),
    ]


def test_handles_nulls_duplicate_ids_long_texts_and_extra_columns(spark):
    long_text = "\n".join(make_text(i, 12) if i % 2 else NOTICE for i in range(20_000))
    unshared_line = make_text(-1.5, 12)
    data = [
        (None, NOTICE),
        (1, None),
        (2, ""),
        (3, unshared_line),
        (3, unshared_line),
        (3, f"x\n{NOTICE}"),
        (4, long_text),
        (5, NOTICE),
    ]
    result = drop_repeated_lines(
        with_clashing_columns(table(spark, "documents", data)), min_documents=2
    )
    assert rows(result) == [
        (None, "", 1, 1),
        (1, "", 1, 0),
        (2, "", 1, 0),
        (3, unshared_line, 1, 0),
        (3, unshared_line, 1, 0),
        (3, "x", 2, 1),
        (4, "\n".join(long_text.split("\n")[1::2]), 20_000, 10_000),
        (5, NOTICE, 1, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_repeated_lines(make_documents(spark, []))) == []
