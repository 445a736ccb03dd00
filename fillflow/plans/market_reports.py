"""Reports that set positions against the market: overnight positions at the latest price, and how far prices moved during trips.

The prices of all accounts' fills in a contract stand for its market.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillflow.operators.segments import BLOCK, groups_fit, label_trips, running
from fillflow.operators.trips import trip_order
from fillflow.plans.position_reports import LOTS_IN_BLOCK
from fillflow.storage import read_table, written_back

HOLDING = ["account_id", "Contract"]
# Narrower than the result, so that differences keep all eight decimals.
COST = "decimal(36,8)"
LOTS = "decimal(15,0)"


def _until_next(keys: list[str], last: Column) -> Column:
    """The day before the next row's ``date`` within ``keys``; ``last`` for the latest row."""
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    return F.coalesce(F.date_sub(following, 1), last)


def _each_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows repeated for every one of ``days`` from their ``date`` to ``until``."""
    spread = rows.withColumn("date", F.explode(F.sequence("date", "until"))).drop("until")
    return spread.join(days, "date", "left_semi")


def value_positions(merged: DataFrame) -> DataFrame:
    """Per account, contract and day with open lots: their number, cost, latest price and gain at that price.

    Lots close first in, first out. So after a day with ``b`` lots bought and ``s`` sold so far, the open ones are the
    last ``b - s`` bought, or the last ``s - b`` sold. Their cost is what that side cost so far, less the cost of its
    first lots, which is read off the fill that holds the oldest open lot. A running value carries that fill to the
    day's end, so no row per lot is made. Only days with fills are worked out; the days between repeat them.
    """
    side, order = [*HOLDING, "bought"], ["Timestamp", "Side", "Price"]
    fills = merged.where("Volume > 0").select(
        *HOLDING,
        *order,
        "Volume",
        F.col("Timestamp").cast("date").alias("date"),
        (F.col("Side") == "Buy").alias("bought"),
        (F.col("Volume").cast(LOTS) * F.col("Price")).alias("paid"),
    )
    whole = groups_fit(fills, HOLDING)
    days = fills.select("date").distinct()
    last = F.lit(days.agg(F.max("date")).first()[0]).cast("date")

    so_far = Window.partitionBy(*HOLDING).orderBy("date")
    total = lambda value, mine: F.sum(F.sum(F.when(mine, F.col(value)).otherwise(0))).over(so_far)
    buys, sells = F.col("bought"), ~F.col("bought")
    daily = fills.groupBy(*HOLDING, "date").agg(
        total("Volume", buys).alias("b"),
        total("Volume", sells).alias("s"),
        total("paid", buys).cast(COST).alias("b_paid"),
        total("paid", sells).cast(COST).alias("s_paid"),
    )
    states = daily.withColumn("until", _until_next(HOLDING, last)).where("b <> s").select(
        *HOLDING,
        (F.col("b") > F.col("s")).alias("bought"),
        F.least("b", "s").alias("at"),
        F.struct("date", "until", (F.col("b") - F.col("s")).alias("lots"), F.greatest("b", "s").alias("all"),
                 F.when(F.col("b") > F.col("s"), F.col("b_paid")).otherwise(F.col("s_paid")).alias("paid")).alias("state"),
    )

    numbered = running(fills, side, order, F.col("Volume"), "end", whole=whole)
    numbered = running(numbered, side, order, F.col("paid"), "paid_after", whole=whole).drop(BLOCK)
    start = F.col("end") - F.col("Volume")
    before = (F.col("paid_after").cast(COST) - F.col("paid")).cast(COST)
    lots = numbered.select(
        *side, start.alias("at"), F.struct(start.alias("start"), "Timestamp", "Price", before.alias("before")).alias("fill")
    )
    stream = lots.unionByName(states, allowMissingColumns=True).withColumn("ends", F.col("state").isNotNull())
    block = F.floor(F.col("at") / LOTS_IN_BLOCK)
    held = running(stream, side, ["at", "ends"], F.col("fill"), "oldest", largest=True, block=block, whole=whole)
    closed = F.col("oldest.before") + (F.col("at") - F.col("oldest.start")).cast(LOTS) * F.col("oldest.Price")
    positions = held.where("ends").select(
        *HOLDING,
        "state.date",
        "state.until",
        "state.lots",
        F.col("oldest.Timestamp").alias("opened_at"),
        (F.col("state.paid") - closed.cast(COST)).cast(COST).alias("cost"),
    )

    prices = fills.groupBy("Contract", "date").agg(F.max(F.struct("Timestamp", "Price"))["Price"].alias("price"))
    prices = prices.withColumn("until", _until_next(["Contract"], last))
    valued = _each_day(positions, days).join(_each_day(prices, days), ["Contract", "date"])
    signed_cost = F.when(F.col("lots") > 0, F.col("cost")).otherwise(-F.col("cost"))
    return valued.select(
        *HOLDING,
        "date",
        F.col("lots").cast("long").alias("lots"),
        "opened_at",
        F.col("cost").cast("decimal(38,8)").alias("cost"),
        "price",
        (F.col("lots").cast(LOTS) * F.col("price") - signed_cost).cast("decimal(38,8)").alias("points"),
    )


def open_position_values(spark: SparkSession, tables: str) -> DataFrame:
    """Every position held overnight, day by day, at the latest known price."""
    return value_positions(read_table(spark, tables, "swing_store"))


def _blocks_of_spans(spans: DataFrame) -> DataFrame:
    """``level, block``: the fewest aligned blocks of 2**level places that make up each span from ``start`` to before ``end``."""
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.col("end") - F.col("start"))).cast("int"))
    cut = spans.withColumn("level", F.explode(levels)).selectExpr(
        "*", "shiftright(start + shiftleft(1L, level) - 1, level) AS low", "shiftright(end, level) AS high"
    )
    # A block whose neighbour in the next larger block lies outside the span stands alone.
    alone = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    found = cut.where("low < high").withColumn("block", F.explode(F.array_compact(alone)))
    return found.drop("start", "end", "low", "high")


def price_excursions(merged: DataFrame) -> DataFrame:
    """Per closed trip of an account in a contract: the highest and lowest market price while it was open.

    A trip is never joined with all prices of its time. The price times of a contract are numbered, and the extremes of
    aligned blocks of 1, 2, 4, ... times are kept. Any span of times is made up of a few such blocks: at
    most two of each size.
    """
    ticks = merged.groupBy("Contract", "Timestamp").agg(F.min("Price").alias("low"), F.max("Price").alias("high"))
    whole = groups_fit(ticks, ["Contract"])
    ticks = running(ticks, ["Contract"], ["Timestamp"], F.lit(1).cast("long"), "place", whole=whole).drop(BLOCK)
    ticks = written_back(ticks, "price_times")

    order = trip_order(HOLDING)
    labelled = label_trips(merged, HOLDING, order, whole=groups_fit(merged, HOLDING)).where("closed")
    trips = labelled.groupBy(*HOLDING, "trip").agg(
        F.min(F.struct(*order)).alias("first"), F.max("Timestamp").alias("exited")
    )
    places = lambda time, name, place: ticks.select("Contract", F.col("Timestamp").alias(time), place.alias(name))
    spans = (
        trips.withColumn("entered", F.col("first.Timestamp"))
        .join(places("entered", "start", F.col("place")), ["Contract", "entered"])
        .join(places("exited", "end", F.col("place") + 1), ["Contract", "exited"])
        .drop("entered", "exited")
    )
    parts = written_back(_blocks_of_spans(spans), "trip_blocks")

    top = parts.agg(F.coalesce(F.max("level"), F.lit(0))).first()[0]
    leveled = ticks.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
    extremes = leveled.groupBy("Contract", "level", F.expr("shiftright(place, level)").alias("block")).agg(
        F.min(F.struct("low", "Timestamp")).alias("lowest"),
        F.min(F.struct((-F.col("high")).alias("fallen"), "Timestamp")).alias("highest"),
    )
    seen = parts.join(extremes, ["Contract", "level", "block"]).groupBy(*HOLDING, "trip").agg(
        F.first("first").alias("first"), F.min("lowest").alias("lowest"), F.min("highest").alias("highest")
    )
    bought = F.col("first.Side") != "Sell"
    moves = seen.select(
        *HOLDING,
        "trip",
        F.when(bought, "Long").otherwise("Short").alias("Type"),
        F.col("first.Price").alias("entry"),
        (-F.col("highest.fallen")).alias("high"),
        F.col("lowest.low").alias("low"),
        F.when(bought, F.col("lowest.Timestamp")).otherwise(F.col("highest.Timestamp")).alias("adverse_at"),
    )
    up, down, long_ = F.col("high") - F.col("entry"), F.col("entry") - F.col("low"), F.col("Type") == "Long"
    return moves.select(
        *HOLDING,
        "trip",
        "Type",
        "entry",
        "high",
        "low",
        F.when(long_, up).otherwise(down).alias("favourable"),
        F.when(long_, down).otherwise(up).alias("adverse"),
        "adverse_at",
    )


def trip_excursions(spark: SparkSession, tables: str) -> DataFrame:
    """How far the market moved for and against every closed trip while it was open."""
    return price_excursions(read_table(spark, tables, "swing_store"))
