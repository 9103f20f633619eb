"""Schemas and loader for the tables in a corpus folder, each stored as `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder.rstrip('/')}/{table_name}.parquet"
    )
