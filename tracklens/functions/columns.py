"""Arithmetic and ordering helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, FloatType, StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator``; NULL when the denominator is 0 or NULL."""
    # Multiplied first, so that whole percentages come out exact.
    return ratio(F.lit(100.0) * _col(numerator).cast("double"), denominator)


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round half away from zero on the double value.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``; the trailing ``+ 0.0`` turns a
    negative zero into zero. The same formula is easy to state in other SQL
    engines, so results can be compared digit for digit.
    """
    scale = float(10**digits)
    x = _col(c).cast("double")
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def first_non_null(value: Column | str, order: Sequence[Column | str]) -> Column:
    """Aggregate: the value of the earliest row whose value is not NULL.

    Rows are ordered by ``order`` with NULLs last in every key; rows still
    tied (the same event logged twice with different attributes) fall back to
    the smallest value. When no row has a value the result is NULL.
    Deterministic, unlike ``any_value``.
    """
    v = _col(value)
    key_parts: list[Column] = [v.isNull()]
    for o in order:
        oc = _col(o)
        key_parts.extend([oc.isNull(), oc])
    key_parts.append(v)
    return F.min_by(v, F.struct(*key_parts))


def typed_text(c: Column | str) -> Column:
    """Text in lower case with single spaces, however it was typed; NULL when nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(_col(c)), r"[ \t\n\x0B\f\r]+", " "))
    return F.when(spaced != "", spaced)


def _one_zero(c: Column, dtype: DataType) -> Column:
    """``c`` with 0.0 for every -0.0 in it, since grouping takes the two as equal."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return c + F.lit(0.0).cast(dtype)
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: _one_zero(x, dtype.elementType))
    if isinstance(dtype, StructType):
        return F.when(c.isNotNull(), F.struct(*[_one_zero(c[f.name], f.dataType).alias(f.name) for f in dtype]))
    return c


def with_digest(df: DataFrame, name: str) -> DataFrame:
    """``df`` and a column with the SHA-256 of each whole row: 32 bytes that stand for it when rows are compared.

    It is taken from JSON that names every value and writes NULLs and microseconds, so that
    different rows never have the same text, wherever their NULLs are.
    """
    def text(plain: bool) -> Column:
        row = F.struct(*[(df[f.name] if plain else _one_zero(df[f.name], f.dataType)).alias(f.name) for f in df.schema])
        return F.to_json(row, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})

    # Few rows have a -0.0, and looking into every array costs more than writing the row.
    written = df.select("*", text(plain=True).alias(name))
    settled = F.when(F.col(name).contains("-0.0"), text(plain=False)).otherwise(F.col(name))
    return written.withColumn(name, F.unhex(F.sha2(settled, 256)))
