"""Text and URL column functions shared by several operators."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from postpulse.functions.text import lower_ascii

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(column_name: str) -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return coalesce(col(column_name), lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("bigint")


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty if there is no `://`."""
    return lower_ascii(regexp_extract(url, "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is no `://`."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def apply_text_udf(
    func: Callable[[str], Any], return_type: str, text: Column
) -> Column:
    """Apply a Python function to each full text, in Arrow batches. Nulls are passed as empty strings."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func((raw.as_py() or b"").decode(errors="replace")) for raw in texts],
            arrow_type,
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in each filter on its result.
    return apply_batch.asNondeterministic()(text.cast("binary"))
