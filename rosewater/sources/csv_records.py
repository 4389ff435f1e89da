"""Parsing of raw CSV records held as text, one record per row.

Records split on commas outside double quotes; a quoted field may hold commas,
line breaks and doubled quotes (one literal quote). Fields bind by position to a
schema: an empty field is NULL, a field that is not a valid number for a numeric
column is NULL, a short record gets trailing NULLs and extra fields are dropped.
The same rules tell malformed records apart for quarantine. Everything is a
built-in expression evaluated on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

# A comma and the field after it, read in one pass. A comma goes before the first field.
_FIELD = ',((?:"[^"]*+"|[^,"]++)*+)'
_QUOTED = '(?s)^".*"$'
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def split_record(line: Column) -> Column:
    """The raw field texts of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """A field's value: quotes removed and doubled quotes undone; empty gives NULL."""
    inner = F.when(
        field.rlike(_QUOTED),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)
    return F.when(inner != "", inner)


def convert(value: Column, dtype: DataType) -> Column:
    """Text to ``dtype``: integers must be whole numbers, floats any number or NaN."""
    if isinstance(dtype, (IntegerType, LongType, ShortType)):
        return F.when(value.rlike(_INTEGER), value.try_cast(dtype))
    if isinstance(dtype, (FloatType, DoubleType)):
        return value.try_cast(dtype)
    return value.cast(dtype)


def parse_records(lines: DataFrame, schema: StructType, line: str = "line") -> DataFrame:
    """Adds the typed fields of ``schema`` and ``n_fields`` to rows holding one record."""
    fields = split_record(F.col(line))
    values = {
        f.name: convert(unquote(F.try_element_at(fields, F.lit(i + 1))), f.dataType)
        for i, f in enumerate(schema.fields)
    }
    return lines.withColumn("_fields", fields).withColumns(
        {"n_fields": F.size("_fields").cast("int"), **{k: v for k, v in values.items()}}
    ).drop("_fields")


def bad_value(schema: StructType) -> Column:
    """True when a non-empty numeric field failed to convert (after :func:`parse_records`)."""
    fields = split_record(F.col("line"))
    checks = []
    for i, f in enumerate(schema.fields):
        if isinstance(f.dataType, (IntegerType, LongType, ShortType, FloatType, DoubleType)):
            raw = unquote(F.try_element_at(fields, F.lit(i + 1)))
            checks.append(raw.isNotNull() & F.col(f.name).isNull())
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def data_records(lines: DataFrame) -> DataFrame:
    """Records of CSV line tables without headers (line 0) and blank lines."""
    return lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"^\s*$"))
