"""Strict parsing of a string column that should contain exactly one JSON object."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from postpulse.schemas import BOOLEAN, STRING, make_struct, with_fields

# Accept standard JSON only. On any parse error, the full input is stored in the corrupt record column `faulty`.
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# The envelope's last field. Its name is random so that the input cannot forge it and close the envelope early.
_SENTINEL_FIELD = f"s{secrets.token_hex(6)}"
_SENTINEL_SCHEMA = make_struct(**{_SENTINEL_FIELD: BOOLEAN})

# Matches values the parser can produce when it reformats a number read into a string field.
_REFORMATTED_NUMBER_PATTERN = r'\A(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")\z'
# Captures everything before the next unquoted number, then the number itself.
_UNQUOTED_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Add `output_col` containing the parsed object, or null if `text` is not exactly one complete JSON object.

    A missing field or type mismatch yields null for that field without affecting the others.

    On its own, `from_json` ignores content after the first value and returns the same result for `{}` as for
    malformed input. The text is therefore wrapped in an envelope whose trailing sentinel field is reached only if the
    text is well formed. Skipping a mistyped field can also hide a syntax error, so the few records flagged as corrupt
    are parsed again to validate their syntax.
    """
    wrapped = concat(lit('{"values":['), text, lit(f'],"{_SENTINEL_FIELD}":true}}'))
    parsed = from_json(
        wrapped,
        with_fields(_SENTINEL_SCHEMA, values=ArrayType(schema), faulty=STRING),
        _OPTIONS,
    )
    envelope = col(output_col)
    is_well_formed = (
        envelope["faulty"].isNull()
        | from_json(envelope["faulty"], _SENTINEL_SCHEMA, _OPTIONS)[_SENTINEL_FIELD]
    )
    is_valid = (
        envelope[_SENTINEL_FIELD] & (size(envelope["values"]) == 1) & is_well_formed
    )
    # The explode blocks predicate pushdown, which would otherwise repeat the parsing for each downstream filter.
    parsed_df = df.withColumn(output_col, explode(array(parsed)))
    return parsed_df.withColumn(output_col, when(is_valid, get(envelope["values"], 0)))


def preserve_number_format(value: Column, text: Column, field: str) -> Column:
    """Return the parsed `value` of a top-level string field of `text`, preserving a number's original formatting.

    The parser normalizes 1.50 to 1.5. The few records that may be affected are parsed again with their numbers quoted.
    """
    quoted = regexp_replace(text, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    # The comparison rules out all values that start with a letter and is much cheaper than the regex.
    needs_reparse = (value < ":") & value.rlike(_REFORMATTED_NUMBER_PATTERN)
    return when(
        needs_reparse, from_json(quoted, make_struct(**{field: STRING}))[field]
    ).otherwise(value)
