"""JSON envelopes: one source row as one JSON object in a string column.

The snapshot lake stores every source row as ``json_field`` text, so a source
can add or drop columns without a table change.  Encoding keeps every key
(NULL as ``null``), writes integers and decimals as exact JSON numbers and
times as ISO text with milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_COLUMN = "json_field"

# to_json options of the envelope: keep NULL keys, ISO times with milliseconds,
# dates written as midnight of that day.
ENVELOPE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd'T00:00:00.000'",
}

# Text form of times in string records.
STRING_RECORD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _finite(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)
    return c


def envelope_struct(df: DataFrame) -> Column:
    """A struct of all columns with lower-case names; NaN and infinities
    become NULL so they are written as ``null``."""
    return F.struct(*[_finite(F.col(f.name), f.dataType).alias(f.name.lower()) for f in df.schema.fields])


def to_envelope(df: DataFrame, *more: Column) -> DataFrame:
    """One ``json_field`` row per input row, with further columns if asked for."""
    check_unique_columns(df)
    return df.select(F.to_json(envelope_struct(df), ENVELOPE_JSON_OPTIONS).alias(ENVELOPE_COLUMN), *more)


def from_envelope(envelopes: DataFrame, schema: T.StructType) -> DataFrame:
    """The typed rows that ``to_envelope`` made from a table of ``schema``,
    times cut to milliseconds."""
    lower = T.StructType([T.StructField(f.name.lower(), f.dataType) for f in schema.fields])
    row = F.from_json(ENVELOPE_COLUMN, lower, {"dateFormat": ENVELOPE_JSON_OPTIONS["timestampFormat"], "mode": "FAILFAST"})
    return envelopes.select(row.alias("row")).select(*[F.col("row")[f.name.lower()].alias(f.name) for f in schema.fields])


def wrap_document(text: Column) -> Column:
    """Put a whole document (an HTTP body, a converted XML tree) into the
    envelope column without parsing or flattening it."""
    return text.alias(ENVELOPE_COLUMN)


def check_unique_columns(df: DataFrame) -> None:
    """Reject results with two columns of the same name (case-insensitive),
    which would collapse into one JSON key."""
    seen: set[str] = set()
    for name in df.columns:
        key = name.lower()
        if key in seen:
            raise ValueError(f"duplicate column name {name!r}")
        seen.add(key)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, STRING_RECORD_TIME_FORMAT)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def string_records(df: DataFrame) -> DataFrame:
    """One JSON object per row keyed by column name, every value the
    column's text form or null (integers as plain digits, times as
    ``yyyy-MM-dd HH:mm:ss.SSS``).  Column name order is kept."""
    check_unique_columns(df)
    fields = [_as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    return df.select(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json_line"))


def json_object_map(text: Column) -> Column:
    """The top-level keys and values of a JSON object as ``map<string,
    string>`` (nested values as JSON text); NULL when the text is not a JSON
    object (empty text, arrays, scalars, malformed text, text after it)."""
    return _only_object(text, "string")


def json_object_values(text: Column) -> Column:
    """Like ``json_object_map``, each value as ``kind`` (number, STRING,
    BOOLEAN, VOID, or the type of a nested value) and ``value``, which is the
    same text for equal values: ``1e2`` and ``100.0`` give what ``100`` gives."""
    def typed(_: Column, v: Column) -> Column:
        kind, plain = F.schema_of_variant(v), v.cast("string")
        # the decimal tells long numbers apart, the double those too small or large for it
        number = F.concat_ws("|", plain.try_cast("decimal(38,12)").cast("string"), plain.try_cast("double").cast("string"))
        is_number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        return F.struct(F.when(is_number, "number").otherwise(kind).alias("kind"),
                        F.when(is_number, number).otherwise(plain).alias("value"))

    return F.transform_values(_only_object(text, "variant"), typed)


#: Follows the text inside the brackets.
_END = "fieldlake:end"


def _only_object(text: Column, value_type: str) -> Column:
    # in brackets and with an end mark behind it, a text is one object only if exactly two elements are found, the mark
    # last: other elements, text after the object and brackets that close too early all show
    found = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":0}}]')), f"array<map<string,{value_type}>>",
                        {"allowSingleQuotes": "false"})
    whole = (F.size(found) == 2) & F.map_contains_key(F.get(found, 1), _END)
    return F.when(whole, F.get(found, 0))


def is_json_object(text: Column) -> Column:
    return json_object_map(text).isNotNull()
