"""Partition routing for published records, as Column expressions.

``java_string_hash`` reproduces the JVM's ``String.hashCode``: the 32-bit
two's-complement sum over the UTF-16 code units ``c_1..c_L`` of
``c_i * 31^(L-i)``. It is built from ``encode``, ``hex`` and ``aggregate``
so it runs on the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def java_string_hash(text: Column) -> Column:
    """``String.hashCode`` of ``text`` as an int (NULL for NULL)."""
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    units = (F.length(hexed) / 4).cast("int")
    idx = F.sequence(F.lit(0), units - 1)

    def step(acc, i):
        unit = F.conv(F.substr(hexed, i * 4 + 1, F.lit(4)), 16, 10).cast("bigint")
        return F.pmod(acc * 31 + unit, F.lit(_TWO_32))

    unsigned = F.when(units == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(idx, F.lit(0).cast("bigint"), step)
    )
    signed = F.when(unsigned >= _TWO_31, unsigned - F.lit(_TWO_32)).otherwise(unsigned)
    return F.when(text.isNull(), F.lit(None)).otherwise(signed.cast("int"))


def route_by_key(key: Column, partitions: int, null_route: int = 1) -> Column:
    """Target partition of a record: non-negative hash remainder, a constant for NULL keys."""
    return F.when(key.isNull(), F.lit(null_route)).otherwise(
        F.pmod(java_string_hash(key), F.lit(partitions))
    ).cast("int")
