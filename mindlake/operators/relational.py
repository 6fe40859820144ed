"""Relational building blocks: keyed deduplication, top-n, unions, lookups.

Keyed deduplication is written as a grouped ``min_by`` over an ordering
struct instead of a ranked window: the hash aggregate combines rows map-side,
so a key repeated millions of times collapses before the shuffle and no
partition has to sort a hot key's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is smallest.

    ``order`` holds ascending sort expressions (nulls first); negate a number
    to sort it descending.  All columns of the winning row are kept.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)
    win = F.min_by(packed, F.struct(*order)).alias("_win")
    out = df.groupBy(*keys).agg(win)
    return out.select(*keys, *[F.col(f"_win.{c}").alias(c) for c in others]).select(*df.columns)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order``; ties never share a rank.

    A rank filter over ``row_number`` is planned as a window group limit, so
    each partition keeps only ``n`` rows per group before the final sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates and null-filling missing columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_distinct(dfs: list[DataFrame]) -> DataFrame:
    """Distinct rows over several tables of the same columns."""
    return union_all(dfs).distinct()


def exclude_seen(candidates: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose keys are not in ``seen`` (a left anti-join), each once."""
    return candidates.join(seen.select(*keys).distinct(), keys, "left_anti").dropDuplicates(keys)


#: Bits that mark keys, in parts of 2 ** 15: 16 MB at most, however many keys there are.
MARK_BITS = 27


def marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose values in the columns of ``keys`` are among its rows, and few others.

    For wide rows, such as files, that must stay where they were read: only a table of bits of
    bounded size is sent to them.  A row passes wrongly if its bit is that of another key, so an
    exact join has to follow once the rows are narrow.
    """
    place = F.xxhash64(*keys.columns).bitwiseAND(F.lit((1 << MARK_BITS) - 1))
    within = F.col("_place").bitwiseAND(F.lit((1 << 15) - 1))
    part = F.shiftright("_place", 15)
    marks = keys.select(place.alias("_place")).groupBy(part.alias("_part")).agg(
        F.bitmap_construct_agg(within).alias("_marks"))
    byte = F.conv(F.hex(F.substring(F.col("_marks"), (F.shiftright(within, 3) + 1).cast("int"), F.lit(1))), 16, 10)
    is_set = F.expr("shiftright(_byte, cast(_place % 8 as int)) % 2 = 1")
    return (rows.withColumn("_place", place).join(F.broadcast(marks), part == F.col("_part"))
            .withColumn("_byte", byte.cast("int")).where(is_set).select(*rows.columns))
