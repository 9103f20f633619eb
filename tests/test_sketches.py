"""Check that sketch estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from postpulse.functions.times import DAY
from postpulse.jobs.reach import ReachSketchStore
from postpulse.operators import sketches
from postpulse.plans import audience, monitoring, load_reference_sql
from tests.support import at, list_data_files, make_df, rows, run_sql, make_status

DELIVERIES_SQL = (
    f"(FROM ({load_reference_sql('shared/deliveries')}) WHERE author_id IS NOT NULL)"
)
HOUR_START_SQL = "date_trunc('hour', received_at)::TIMESTAMP"


@pytest.fixture(params=["sample", "awkward_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def test_hourly_authors(spark, folder):
    exact_counts = run_sql(
        folder,
        f"SELECT {HOUR_START_SQL}, lang, count(DISTINCT author_id) FROM {DELIVERIES_SQL} GROUP BY ALL",
    )
    expected = [
        (hour, lang, pytest.approx(author_count, rel=0.05, abs=2))
        for hour, lang, author_count in rows(exact_counts)
    ]
    assert rows(audience.approx_hourly_authors(spark, folder)) == expected


def test_rolling_reach(spark, folder):
    hourly_authors = rows(
        run_sql(
            folder, f"SELECT DISTINCT {HOUR_START_SQL}, author_id FROM {DELIVERIES_SQL}"
        )
    )

    def expected_reach(end_hour, lookback):
        return pytest.approx(
            len(
                {
                    author
                    for hour, author in hourly_authors
                    if end_hour - lookback < hour <= end_hour
                }
            ),
            rel=0.06,
            abs=3,
        )

    expected = [
        (hour, expected_reach(hour, DAY), expected_reach(hour, 999 * DAY))
        for hour in sorted({hour for hour, _ in hourly_authors})
    ]
    assert rows(audience.approx_rolling_reach(spark, folder)) == expected


def test_reach_store_merges_new_statuses_without_counting_duplicates(spark, tmp_path):
    store = ReachSketchStore(spark, str(tmp_path / "reach"))
    first, second, third = (
        make_status(i, at(hours=hour), author_id=i)
        for i, hour in enumerate((0, 24, 24))
    )
    store.add(make_df(spark, "statuses", [first, second]))
    (first_day_file,) = list_data_files(str(tmp_path / "reach/day=2024-01-01"))
    store.add(make_df(spark, "statuses", [second, third]))
    assert first_day_file.exists()
    assert rows(store.reach()) == [(at(0), 1, 1), (at(hours=24), 2, 3)]


def test_heavy_hashtags(spark, folder):
    exact_counts = dict(
        run_exact_query(
            folder,
            f"SELECT hashtag, count(*) FROM ({load_reference_sql('shared/hashtag_uses')}) GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    estimates = dict(rows(audience.approx_heavy_hashtags(spark, folder)))
    assert {
        tag for tag in exact_counts if exact_counts[tag] >= 0.005 * total
    } <= estimates.keys()
    assert all(
        exact_counts[tag] >= 0.004 * total
        and abs(estimates[tag] - exact_counts[tag]) <= 0.001 * total
        for tag in estimates
    )


def test_heavy_hashtags_when_cardinality_exceeds_sketch_capacity(spark):
    tag_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 260 = 1 THEN 'light' ELSE string(id) END"
    statuses_df = spark.range(400_000).selectExpr(
        "id", "timestamp_micros(id) AS received_at", f"'#' || {tag_expr} AS text"
    )
    assert rows(sketches.find_frequent_hashtags(statuses_df)) == [
        ("heavy", pytest.approx(2000, abs=400))
    ]


def test_delivery_lag(spark, folder):
    lag_expr = "epoch_us(received_at) - epoch_us(posted_at)"
    posts_sql = (
        f"({load_reference_sql('shared/first_deliveries')}) WHERE posted_at IS NOT NULL"
    )
    lags_by_hour = dict(
        rows(
            run_sql(
                folder,
                f"SELECT {HOUR_START_SQL}, list_sort(list({lag_expr})) FROM {posts_sql} GROUP BY ALL",
            )
        )
    )
    estimates = rows(monitoring.approx_delivery_lag(spark, folder))
    assert [row[:2] for row in estimates] == [
        (hour, len(lags)) for hour, lags in lags_by_hour.items()
    ]
    for hour, row_count, *percentiles in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(lags_by_hour[hour], value) + 1
            max_rank = bisect_right(lags_by_hour[hour], value)
            tolerance = 0.005 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_audience_overlap(spark, folder):
    matches_sql = f"WITH posts AS {DELIVERIES_SQL} SELECT term_id, list(author_id) FROM ({load_reference_sql('shared/post_terms')})"
    audiences = {
        term: set(authors)
        for term, authors in run_exact_query(folder, f"{matches_sql} GROUP BY ALL")
    }
    estimates = rows(audience.approx_audience_overlap(spark, folder))
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for a, b, approx_overlap, approx_union in estimates:
        exact_overlap = len(audiences[a] & audiences[b])
        exact_union = len(audiences[a] | audiences[b])
        assert 0 <= approx_overlap <= approx_union and max(
            abs(approx_overlap - exact_overlap), abs(approx_union - exact_union)
        ) <= max(3, 0.06 * exact_union)
