"""Sorting rows out before a shuffle.

Often only few rows of a large table have a key that a join or a group needs, and
the others can stay where they are.  A bitmap of the wanted keys' hashes tells most
of them apart in place.  Its size is bounded; the fuller it is, the more rows take
the way of the wanted ones, which has to be right for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap, as a power of two.  It is broadcast as rows of 64 bits.
BITS = 25


def sift(rows: DataFrame, key: Column, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be one of ``wanted``, and those whose key surely is not.

    ``wanted`` has one column, of the key's type.
    """
    place = lambda value: F.xxhash64(value).bitwiseAND(F.lit((1 << BITS) - 1))
    low = F.col("_place").bitwiseAND(F.lit(63)).cast("int")
    table = (wanted.select(place(wanted.columns[0]).alias("_place"))
             .select(F.shiftright("_place", 6).alias("_part"), F.call_function("shiftleft", F.lit(1).cast("long"), low).alias("_bit"))
             .groupBy("_part").agg(F.bit_or("_bit").alias("_bits")))
    marked = rows.withColumn("_place", place(key)).withColumn("_part", F.shiftright("_place", 6)).join(
        F.broadcast(table), "_part", "left")
    held = F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), low) == 1
    return tuple(marked.where(part).drop("_place", "_part", "_bits") for part in (held, ~held))
