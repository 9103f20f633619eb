"""Backfill rows missing from the category series after incomplete writes."""

from functools import partial

from pyspark.sql import DataFrame

from postpulse.operators.categories import SERIES, Series
from postpulse.session import run_concurrently
from postpulse.sources.store import Store


def backfill_series(store: Store, tweets: DataFrame) -> None:
    """Derive each category series from `tweets` and upsert the rows missing from the store.

    Rows with no matching tweet are kept, because overwritten and expired tweets leave such rows by design. Only missing
    rows are written, so the backfill is idempotent.
    """

    def upsert_missing_rows(series: Series) -> None:
        table = store.table(series.table)
        table.upsert(series.rows(tweets).subtract(table.versions()))

    run_concurrently(
        store.spark, [partial(upsert_missing_rows, series) for series in SERIES]
    )
