"""Running values and flat-to-flat segments of ordered groups.

A running position is a prefix sum over a group of rows in a total order. When
every group fits in a task (``groups_fit`` counts them), one sort of the groups
gives all running values, and later steps on the same groups need no shuffle.
The count also gives the number of tasks, so that tasks do not grow with the table.

An account's history, or one busy account-day, can also be a large share of all
rows. Then the running value is computed in blocks, so no task sorts a group:

1. Rows get a block number that is monotone in the order (for fills, the
   minute of their time). The window runs per (group, block).
2. Block totals are pre-aggregated map-side, and a small window over the block
   totals of each group gives every block the value of all earlier blocks.
3. Each row combines its block's offset with the running value in its block.

Both ways give the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillflow.functions.times import minute_index

BLOCK = "_block"
# Groups of up to so many rows are sorted whole, each in one task.
GROUP_ROWS = 1_000_000
# Tasks that sort whole groups get about so many rows each.
TASK_ROWS = 250_000


def groups_fit(rows: DataFrame, keys: Sequence[str | Column], together: int = 1) -> int:
    """How many tasks should sort the groups of ``keys`` whole; 0 if ``together`` of them can have more than ``GROUP_ROWS`` rows."""
    busiest, total = rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    return -(-(total or 1) // TASK_ROWS) if (busiest or 0) * together <= GROUP_ROWS else 0


def spread_groups(df: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """``df`` with the groups of ``keys`` dealt to ``tasks`` tasks, unless Spark's own shuffles have as many."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df


def signed_volume(side: Column, volume: Column) -> Column:
    """Plus volume for a side of exactly 'Buy', minus it for any other side."""
    return F.when(side == F.lit("Buy"), volume).otherwise(-volume)


def _with_block(df: DataFrame, block: Column | None) -> DataFrame:
    if BLOCK in df.columns:
        return df
    return df.withColumn(BLOCK, block if block is not None else minute_index(F.col("Timestamp")))


def _up_to_here(keys: Sequence[str], order: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    name: str,
    largest: bool = False,
    block: Column | None = None,
    whole: bool = False,
    total: str | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over this and all earlier rows of the same ``keys``.

    With ``largest`` it is the greatest value so far instead; for structs this carries
    the latest row along when their first field grows with the order. ``order`` must be a total order
    within each group and ``block`` a column that never decreases along it (by default the minute of
    ``Timestamp``). Keys must not be null. ``whole`` sorts each group in one task. ``total`` names a
    column for the value of the whole group.
    """
    keys, combined = list(keys), F.max if largest else F.sum
    if whole:
        out = df.withColumn(name, combined(value).over(_up_to_here(keys, order)))
        return out.withColumn(total, combined(value).over(Window.partitionBy(*keys))) if total else out
    x = _with_block(df, block).withColumn("_value", value)
    local = x.withColumn("_local", combined("_value").over(_up_to_here([*keys, BLOCK], order)))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = x.groupBy(*keys, BLOCK).agg(combined("_value").alias("_in_block"))
    offsets = offsets.select(
        *keys,
        BLOCK,
        combined("_in_block").over(earlier).alias("_before"),
        *([combined("_in_block").over(Window.partitionBy(*keys)).alias(total)] if total else []),
    )
    before, here = F.col("_before"), F.col("_local")
    both = F.greatest(before, here) if largest else F.coalesce(before + here, here)
    return local.join(offsets, [*keys, BLOCK]).withColumn(name, both).drop("_value", "_local", "_before")


def label_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    whole: int = 0,
) -> DataFrame:
    """Add ``position``: the net signed volume after each row, from 0 in each ``by`` group.

    ``whole`` is the number of tasks that ``groups_fit`` gives.
    """
    signed = signed_volume(F.col("Side"), F.col("Volume"))
    return running(spread_groups(df, by, whole), by, order, signed, "position", block=block, whole=whole).drop(BLOCK)


def label_trips(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    whole: int = 0,
) -> DataFrame:
    """Add ``position``, ``trip`` and ``closed`` to merged fills.

    ``trip`` is 1 plus the number of earlier rows of the group whose position
    is 0, so the row that returns to flat belongs to the trip it closes.
    ``closed`` is false for the rows after the group's last flat point.
    ``whole`` is the number of tasks that ``groups_fit`` gives.
    """
    by = list(by)
    df = spread_groups(df, by, whole)
    signed = signed_volume(F.col("Side"), F.col("Volume"))
    flat = (F.col("position") == 0).cast("long")
    positioned = running(df, by, order, signed, "position", block=block, whole=whole).withColumn("_flat", flat)
    counted = running(positioned, by, order, F.col("_flat"), "_flats", block=block, whole=whole, total="_closed")
    return (
        counted.withColumn("trip", F.lit(1) + F.col("_flats") - F.col("_flat"))
        .withColumn("closed", F.col("trip") <= F.col("_closed"))
        .drop("_flat", "_flats", "_closed", BLOCK)
    )
