"""Built-in queries. Each takes a SparkSession and a `Dataset` folder, and returns a DataFrame.

Queries that persist tables, logs or models write to a new folder under `spark.checkpoint.dir` and do not modify the
dataset. Queries that can be expressed in plain SQL have a reference statement of the same name in `sql/`.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__) / "sql"

# Names of the queries that have reference SQL.
SQL_QUERY_NAMES = frozenset(
    file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
)


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, expanding each `${other}` placeholder to its subquery from `sql/shared`."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_reference_sql(f'shared/{match[1]}')})",
        statement,
    )
