"""Sort keys as struct columns.

Spark orders structs field by field with NULL fields first, so a struct of
the right fields is a total order that ``min``/``max`` aggregates, struct
comparisons and range boundaries can all use. Descending fields and
"NULLs last" fields are encoded by negation and a leading NULL flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _negate(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return -F.timestamp_diff("MICROSECOND", epoch, c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -c.cast("long")
    if isinstance(dtype, (T.LongType, T.DecimalType, T.FloatType, T.DoubleType)):
        return -c
    raise TypeError(f"cannot order {dtype} descending inside a struct key")


def order_key(schema: T.StructType, spec: Sequence) -> list[Column]:
    """Struct fields that sort like ``spec``.

    ``spec`` items are column names (ascending, NULLs first) or tuples
    ``(name, "asc"|"desc", "first"|"last")``. The returned fields are meant to
    be placed first in a struct whose remaining fields carry the payload.
    """
    types = {f.name: f.dataType for f in schema.fields}
    fields: list[Column] = []
    for i, item in enumerate(spec):
        name, direction, nulls = (item, "asc", "first") if isinstance(item, str) else item
        c = F.col(name)
        if nulls == "last":
            fields.append(F.when(c.isNull(), 1).otherwise(0).alias(f"_o{i}n"))
        value = c if direction == "asc" else _negate(c, types[name])
        fields.append(value.alias(f"_o{i}"))
    return fields
