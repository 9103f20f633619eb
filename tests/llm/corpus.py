"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postpulse.llm.tables import SCHEMAS

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row line lines position dropped digest salt keep_id fingerprint label turn score keep size rate copies copy "
    "rows weight count leaks spans matches lowered host path query rule verdict page blocks main grade features"
).split()


def table(spark, schema, data, partitions=1):
    """Create a DataFrame from tuples, which may omit trailing columns. `schema` is a table name or a DDL string."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct).repartition(partitions)


def make_documents(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "documents", enumerate(texts), partitions)


def with_clashing_columns(df):
    """Add columns that collide with internal column names, plus a dotted name and a non-comparable map column."""
    extra_columns = [lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return df.select(
        "*",
        *extra_columns,
        lit(1).alias("a.b"),
        create_map(lit("k"), lit(1)).alias("tags"),
    )


def make_text(seed, num_words=60):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tas vu ne sor pi da el on".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read(data_dir, table_name):
    """Read a corpus table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(docs, statement):
    """Run a SQL statement in DuckDB, with `docs` registered as the `documents` table."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
