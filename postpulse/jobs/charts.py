"""Build the dashboard's two time series charts and two pie charts from the current contents of a store."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType

from postpulse.operators.feeds import compute_category_shares
from postpulse.operators.timelines import (
    stack_types,
    tweet_timeline,
    build_type_timeline,
)
from postpulse.schemas import BIGINT, STRING, TIMESTAMP, make_struct
from postpulse.sources.partitioned import PartitionedTable
from postpulse.sources.store import TableSource

CHART_ROW = make_struct(
    chart=STRING,
    window_start=TIMESTAMP,
    category=STRING,
    count=BIGINT,
    stacked=BIGINT,
    percentage=DoubleType(),
)


def write_charts(store: TableSource, results: str) -> DataFrame:
    """Atomically overwrite the four charts in the table `<results>/charts` and return its rows."""

    def build_pie_chart(table_name: str, column: str) -> DataFrame:
        return compute_category_shares(
            store.read(table_name).groupBy(col(column).alias("category")).count(),
            "category",
        )

    charts = {
        "tweet_count": tweet_timeline(store.read("tweets")),
        "types": stack_types(
            build_type_timeline(store.read("tweet_types"))
        ).withColumnRenamed("type", "category"),
        "platforms": build_pie_chart("platform_types", "platform"),
        "languages": build_pie_chart("languages", "language"),
    }
    chart_dfs = (df.withColumn("chart", lit(name)) for name, df in charts.items())
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), chart_dfs
    )
    table = PartitionedTable(
        combined_df.sparkSession, f"{results}/charts", CHART_ROW, "name", col("chart")
    )
    table.replace(table.gathered(combined_df), charts)
    return table.scan()
