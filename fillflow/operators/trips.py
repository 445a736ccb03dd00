"""Round trips: cut merged fills wherever the net position returns to zero.

Rules, per group of ``by`` columns (by default each account-day):

* rows are ordered by Timestamp, Contract, Side, Price (a total order on
  merged fills; columns of ``by`` are left out as they are constant);
* the position starts at 0 and adds Volume for a side of exactly 'Buy' and
  subtracts it for any other side; all contracts of the group share it;
* a row that leaves the position at 0 closes the trip holding every row since
  the previous close; rows after the last close are an open tail, dropped;
* per trip: Contract of its last row, Type 'Short' when its first row sells,
  first and last times as 'MM/dd/yyyy HH:mm:ss', Size the volume of both sides,
  EntryPrice the plain mean of its 'Sell' prices and ExitPrice of its 'Buy'
  prices (``prices="by_direction"`` swaps them for long trips), and PnL the
  reported profit less fees. Prices and PnL are rounded to cents, halves to even.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillflow.functions.numbers import half_even_mean, round_cents
from fillflow.functions.times import format_us_time, ntz_micros
from fillflow.operators.segments import label_trips
from fillflow.schemas import PRICE, TRIP_FIELDS

ORDER = ("Timestamp", "Contract", "Side", "Price")
DEFAULT_BY = ("account_id", "date")
PRICE_RULES = ("by_side", "by_direction")


def trip_order(by: Sequence[str]) -> list[str]:
    """The row order within a group: ORDER without the grouping columns."""
    return [c for c in ORDER if c not in by]


def _side_sum(side: str) -> Column:
    return F.sum(F.when(F.col("Side") == side, F.col("Price")))


def _side_count(side: str) -> Column:
    return F.count(F.when(F.col("Side") == side, F.lit(1)))


def trip_aggregates(by: Sequence[str]) -> list[Column]:
    """Aggregates over the rows of one trip; all of them combine partially map-side."""
    rank = F.struct(*[F.col(c) for c in trip_order(by)])
    contract = [] if "Contract" in by else [F.max_by("Contract", rank).alias("Contract")]
    return [
        *contract,
        F.min_by("Side", rank).alias("_first_side"),
        F.min("Timestamp").alias("_entered"),
        F.max("Timestamp").alias("_exited"),
        F.sum("Volume").cast("long").alias("Size"),
        _side_sum("Sell").alias("_sell_sum"),
        _side_count("Sell").alias("_sell_n"),
        _side_sum("Buy").alias("_buy_sum"),
        _side_count("Buy").alias("_buy_n"),
        (F.coalesce(F.sum("PnL"), F.lit(0)) - F.coalesce(F.sum("Fees"), F.lit(0))).alias("_net"),
        F.count(F.lit(1)).alias("fills"),
        F.min("date").alias("_first_date"),
    ]


def finish_trips(summary: DataFrame, prices: str = "by_side") -> DataFrame:
    """Turn the raw trip aggregates into the report columns (plus helper columns)."""
    if prices not in PRICE_RULES:
        raise ValueError(f"prices must be one of {PRICE_RULES}, got {prices!r}")
    scale = PRICE.scale
    sell = half_even_mean(F.col("_sell_sum"), F.col("_sell_n"), scale)
    buy = half_even_mean(F.col("_buy_sum"), F.col("_buy_n"), scale)
    trip_type = F.when(F.col("_first_side") == "Sell", "Short").otherwise("Long")
    if prices == "by_side":
        entry, exit_ = sell, buy
    else:
        long_ = trip_type == "Long"
        entry = F.when(long_, buy).otherwise(sell)
        exit_ = F.when(long_, sell).otherwise(buy)
    return (
        summary.withColumn("Type", trip_type)
        .withColumn("EnteredAt", format_us_time(F.col("_entered")))
        .withColumn("ExitedAt", format_us_time(F.col("_exited")))
        .withColumn("EntryPrice", entry)
        .withColumn("ExitPrice", exit_)
        .withColumn("PnL", round_cents(F.col("_net")))
        .withColumn("held_us", ntz_micros(F.col("_exited")) - ntz_micros(F.col("_entered")))
    )


def summarize_trips(labelled: DataFrame, by: Sequence[str], prices: str = "by_side") -> DataFrame:
    """Closed trips of fills labelled by ``label_trips``, one row per (by, trip)."""
    by = list(by)
    summary = labelled.where(F.col("closed")).groupBy(*by, "trip").agg(*trip_aggregates(by))
    return finish_trips(summary, prices)


def round_trips(
    merged: DataFrame,
    by: Sequence[str] = DEFAULT_BY,
    prices: str = "by_side",
    extra: Sequence[str] = (),
    whole: int = 0,
) -> DataFrame:
    """Round trips of merged fills: ``by`` columns, trip, the eight report fields, then ``extra``.

    ``whole`` sorts each ``by`` group in one task, for groups that fit; it is the number of tasks that ``groups_fit`` gives.
    """
    by = list(by)
    labelled = label_trips(merged, by, trip_order(by), whole=whole)
    trips = summarize_trips(labelled, by, prices)
    return trips.select(*by, "trip", *TRIP_FIELDS, *extra)
