"""Conform a source table to warehouse types.

Relational sources deliver DECIMAL for integer ids and amounts and native
timestamps; the warehouse keeps integers as int or bigint, fractions as
double and times as text. The rule is applied per column from the schema, as
one projection of casts, so it runs inside the scan's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Times become text in the warehouse's row time format.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"


def conformed_type(dtype: T.DataType) -> T.DataType | None:
    """The warehouse type for a source type, or None to keep the column as is."""
    if isinstance(dtype, T.DecimalType):
        if dtype.scale == 0:
            if dtype.precision <= 9:
                return T.IntegerType()
            if dtype.precision <= 18:
                return T.LongType()
            return None
        return T.DoubleType()
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return T.StringType()
    return None


def _conform(column: str, dtype: T.DataType) -> Column:
    c = F.col(column)
    target = conformed_type(dtype)
    if target is None:
        return c
    if isinstance(target, T.StringType):
        return F.date_format(c, TIME_TEXT).alias(column)
    return c.cast(target).alias(column)


def conform_source_types(df: DataFrame) -> DataFrame:
    """df with every column cast to its warehouse type, order and values kept."""
    return df.select(*[_conform(f.name, f.dataType) for f in df.schema.fields])
