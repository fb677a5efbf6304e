"""Columns that change type from one append to the next.

Values of another type are stored in a column of their own, named for column and type (``price@@double``). An append
thus only adds columns, and no earlier file is rewritten. Reading gives each column the widest of its types.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "@@"
_NUMBERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
#: Stands for the type of a column without values.
NO_VALUE = "none"
#: Integers up to here are exact as doubles.
EXACT = 1 << 53


def stored_name(name: str, dtype: T.DataType | str) -> str:
    """The stored name of column ``name`` for values of type ``dtype``."""
    kind = dtype if isinstance(dtype, str) else dtype.simpleString()
    return f"{name}{MARK}{re.sub(r'[^0-9A-Za-z]+', '_', kind)}"


def wider(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both: the wider number, fields of both structs, else text."""
    if a == b:
        return a
    if isinstance(a, _NUMBERS) and isinstance(b, _NUMBERS):
        return max(a, b, key=lambda t: _NUMBERS.index(type(t)))
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = wider(fields[f.name], f.dataType) if f.name in fields else f.dataType
        return T.StructType([T.StructField(n, t) for n, t in fields.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(wider(a.elementType, b.elementType))
    return T.StringType()


def loses_digits(old: T.DataType, new: T.DataType) -> bool:
    """Whether some numbers of type ``old`` are rounded in ``new``."""
    return isinstance(old, T.LongType) and isinstance(new, (T.FloatType, T.DoubleType))


def widened(col: Column, old: T.DataType, new: T.DataType) -> Column:
    """``col`` of type ``old`` as the wider type ``new``; nested values become JSON text if need be."""
    if old == new:
        return col
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        own = {f.name: f.dataType for f in old.fields}
        fields = [widened(col[f.name], own[f.name], f.dataType) if f.name in own else F.lit(None).cast(f.dataType) for f in new.fields]
        return F.when(col.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, new.fields, strict=True)]))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return F.transform(col, lambda x: widened(x, old.elementType, new.elementType))
    if isinstance(old, (T.StructType, T.ArrayType)):
        return F.to_json(col)
    return col.cast(new)


def merge_types(table: DataFrame) -> DataFrame:
    """``table`` as stored, with one column per name, NULL where an append lacked it.

    Integers that a double would round make their column text, so that no digit is lost.
    """
    if not any(MARK in c for c in table.columns):
        return table
    variants: dict[str, list[T.StructField]] = {}
    for f in table.schema.fields:
        variants.setdefault(f.name.rpartition(MARK)[0] or f.name, []).append(f)
    types: dict[str, T.DataType] = {}
    for name, fields in variants.items():
        for f in fields:
            if f.name != stored_name(name, NO_VALUE):
                types[name] = wider(types[name], f.dataType) if name in types else f.dataType
    mixed = {f.name: name for name, fields in variants.items() for f in fields
             if isinstance(types.get(name), T.DoubleType) and isinstance(f.dataType, T.LongType)}
    if mixed:
        long = table.agg(*[F.coalesce(F.bool_or(~F.col(f"`{c}`").between(-EXACT, EXACT)), F.lit(False)).alias(c) for c in mixed]).first()
        types |= {name: T.StringType() for c, name in mixed.items() if long[c]}
    return table.select(*[
        F.coalesce(*[widened(F.col(f"`{f.name}`"), f.dataType, types.get(name, f.dataType)) for f in fields]).alias(name)
        for name, fields in variants.items()])
