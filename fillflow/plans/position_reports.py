"""Reports on how positions were built, closed and carried on: lot matches, contract rolls, drawdowns and fees."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillflow.functions.times import month_start
from fillflow.operators.segments import BLOCK, groups_fit, label_trips, running, signed_volume
from fillflow.operators.trips import DEFAULT_BY, trip_order
from fillflow.plans.store_trips import daily_store, labelled_store, stored_trips
from fillflow.schemas import MONEY_SUM
from fillflow.storage import read_table

CENTS_SUM = "decimal(28,2)"
LOTS_IN_BLOCK = 4096
# Contract months by letter, January to December.
MONTH_LETTERS = "FGHJKMNQUVXZ"


def match_lots(merged: DataFrame) -> DataFrame:
    """Bought lot n matched with sold lot n, per account and contract: one row per pair of fills.

    Each fill covers a range of lot numbers on its side. A pair of fills overlaps in one range, which starts
    where the later of the two starts. So each fill is paired with the fill of the other side that is
    current at its own first lot, which a running value carries along. No row per lot is made, and
    the two sides are never joined.
    """
    key, order = ["account_id", "Contract"], ["Timestamp", "Side", "Price"]
    whole = groups_fit(merged, key)
    fills = merged.where(F.col("Volume") > 0).withColumn("buys", F.col("Side") == "Buy")
    numbered = running(fills, [*key, "buys"], order, F.col("Volume"), "end", whole=whole).drop(BLOCK)
    numbered = numbered.withColumn("start", F.col("end") - F.col("Volume"))
    fill = F.struct("start", "end", *order)
    at = ["start", "buys"]
    block = F.floor(F.col("start") / LOTS_IN_BLOCK)
    for name, mine in (("buy", F.col("buys")), ("sell", ~F.col("buys"))):
        numbered = running(numbered, key, at, F.when(mine, fill), name, largest=True, block=block, whole=whole)
    buy, sell = F.col("buy"), F.col("sell")
    lots = F.least(buy["end"], sell["end"]) - F.col("start")
    bought_first = F.struct(*[buy[c] for c in order]) < F.struct(*[sell[c] for c in order])
    return numbered.where(buy.isNotNull() & sell.isNotNull() & (lots > 0)).select(
        *key,
        buy["Timestamp"].alias("bought_at"),
        buy["Price"].alias("buy_price"),
        sell["Timestamp"].alias("sold_at"),
        sell["Side"].alias("sell_side"),
        sell["Price"].alias("sell_price"),
        lots.cast("long").alias("lots"),
        F.when(bought_first, "Long").otherwise("Short").alias("Type"),
        (sell["Price"] - buy["Price"]).cast("decimal(19,8)").alias("points"),
    )


def fifo_lot_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Which fills closed which, first in, first out, over the whole stored history."""
    return match_lots(daily_store(spark, tables))


def drawdowns(trips: DataFrame, whole: bool = False) -> DataFrame:
    """Per account, the deepest fall of the running result of its round trips below an earlier high, and when.

    The result starts at 0, which counts as a high. The first trip that reaches the deepest fall is
    named; an account that never falls has none.
    """
    order, by_day = ["date", "trip"], F.unix_date("date")
    earned = trips.select("account_id", *order, F.col("PnL").cast("decimal(20,2)").alias("cents"))
    ran = running(earned, ["account_id"], order, F.col("cents"), "result", block=by_day, whole=whole)
    ran = running(ran, ["account_id"], order, F.col("result"), "best", largest=True, block=by_day, whole=whole)
    high = F.greatest("best", F.lit(0).cast(CENTS_SUM))
    summed = ran.withColumn("high", high).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.max_by("result", F.struct(*order)).cast(CENTS_SUM).alias("net_pnl"),
        F.max("high").cast(CENTS_SUM).alias("high_pnl"),
        F.min(F.struct((F.col("result") - F.col("high")).alias("fall"), *order)).alias("low"),
    )
    fell = F.col("low.fall") < 0
    return summed.select(
        "account_id",
        "trips",
        "net_pnl",
        "high_pnl",
        (-F.col("low.fall")).cast(CENTS_SUM).alias("max_drawdown"),
        F.when(fell, F.col("low.date")).alias("low_date"),
        F.when(fell, F.col("low.trip")).alias("low_trip"),
    )


def account_drawdowns(spark: SparkSession, tables: str) -> DataFrame:
    """The deepest fall of each account's running round-trip result."""
    store = daily_store(spark, tables)
    return drawdowns(stored_trips(store), whole=groups_fit(store, ["account_id"]))


def _contract_month(contract: Column) -> Column:
    """Months since a year ending in 0, from a contract's month letter and year digit."""
    letter, digit = F.substring(contract, -2, 1), F.substring(contract, -1, 1)
    return digit.cast("int") * 12 + F.instr(F.lit(MONTH_LETTERS), letter)


def position_changes(merged: DataFrame) -> DataFrame:
    """Per account, contract and day with fills: by how much its long and short lots changed overnight to overnight.

    The running position is taken over days, of which there are few, and not over fills.
    """
    net = F.sum(signed_volume(F.col("Side"), F.col("Volume"))).alias("net")
    daily = merged.groupBy("account_id", "Contract", "date").agg(net)
    after = F.sum("net").over(Window.partitionBy("account_id", "Contract").orderBy("date"))
    moved = daily.withColumn("after", after).withColumn("before", F.col("after") - F.col("net"))
    none = F.lit(0)
    changes = {
        "Long": F.greatest("after", none) - F.greatest("before", none),
        "Short": F.greatest(-F.col("after"), none) - F.greatest(-F.col("before"), none),
    }
    both = F.array(*[F.struct(F.lit(side).alias("Type"), change.alias("change")) for side, change in changes.items()])
    return moved.select("account_id", "Contract", "date", F.inline(both)).where("change <> 0")


def roll_gaps(merged: DataFrame) -> DataFrame:
    """Days on which lots left a contract and entered a later one of the same root.

    ``mixed`` tells whether one round trip of that account-day holds fills of both contracts.
    """
    day = list(DEFAULT_BY)
    dated = position_changes(merged).where(F.col("Contract").rlike(rf"(?s)\A.+[{MONTH_LETTERS}][0-9]\z"))
    dated = dated.withColumn("month", _contract_month(F.col("Contract"))).withColumn(
        "root", F.expr("substring(Contract, 1, length(Contract) - 2)")
    )
    left, entered = dated.where("change < 0"), dated.where("change > 0")
    same = [*day, "root", "Type"]
    pairs = left.select(*same, F.col("Contract").alias("from_contract"), "month", F.col("change").alias("fall")).join(
        entered.select(*same, F.col("Contract").alias("to_contract"), F.col("month").alias("later"), "change"), same
    )
    rolls = pairs.where(F.pmod(F.col("later") - F.col("month"), F.lit(120)).between(1, 59)).select(
        *day, "from_contract", "to_contract", "Type", F.least(-F.col("fall"), "change").cast("long").alias("lots")
    )
    labelled = label_trips(merged, day, trip_order(day), whole=groups_fit(merged, day))
    held = labelled.where("closed").select(*day, "trip", "Contract").distinct()
    key = [*day, "from_contract", "to_contract"]
    mixed = (
        rolls.select(*key)
        .join(held.withColumnRenamed("Contract", "from_contract"), [*day, "from_contract"])
        .join(held.withColumnRenamed("Contract", "to_contract"), [*day, "trip", "to_contract"])
        .select(*key, F.lit(True).alias("mixed"))
        .distinct()
    )
    return rolls.join(mixed, key, "left").withColumn("mixed", F.coalesce("mixed", F.lit(False)))


def contract_roll_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Positions carried from an expiring contract into a later one, by day."""
    return roll_gaps(read_table(spark, tables, "swing_store"))


def trip_fee_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per account and month, fees as a share of the gross result of closed round trips."""
    closed = labelled_store(spark, tables).where("closed")
    trips = closed.groupBy(*DEFAULT_BY, "trip").agg(F.sum("PnL").alias("pnl"), F.sum("Fees").alias("fees"))
    monthly = trips.groupBy("account_id", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("pnl").cast(MONEY_SUM).alias("gross_pnl"),
        F.sum("fees").cast(MONEY_SUM).alias("fees"),
    )
    share = F.col("fees").cast("double") / F.col("gross_pnl").cast("double")
    return monthly.withColumn("fee_share", F.when(F.col("gross_pnl") != 0, share))
