"""Performance and activity reports over the daily store and its round trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillflow.functions.times import month_start, week_start
from fillflow.plans.store_trips import daily_store, store_round_trips
from fillflow.schemas import MONEY_SUM

TOP_ACCOUNTS = 10


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_account_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Per account and day: trips closed, by direction and outcome, size and net result."""
    trips = store_round_trips(spark, tables)
    return trips.groupBy("account_id", "date").agg(
        F.count(F.lit(1)).alias("trips"),
        _count_if(F.col("Type") == "Long").alias("long_trips"),
        _count_if(F.col("Type") == "Short").alias("short_trips"),
        _count_if(F.col("PnL") > 0).alias("winners"),
        _count_if(F.col("PnL") < 0).alias("losers"),
        F.sum("Size").cast("long").alias("size"),
        _sum_cents("PnL").alias("net_pnl"),
    )


def _sum_cents(column: str) -> F.Column:
    # Trip results are whole cents; summing them as decimals keeps the total
    # exact and independent of partition order.
    return F.sum(F.col(column).cast("decimal(20,2)")).cast("double")


def account_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Per account, its whole record of round trips."""
    trips = store_round_trips(spark, tables)
    agg = trips.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("date").alias("days"),
        _count_if(F.col("PnL") > 0).alias("winners"),
        F.sum(F.col("PnL").cast("decimal(20,2)")).alias("_net"),
        F.max("PnL").alias("best_pnl"),
        F.min("PnL").alias("worst_pnl"),
        F.sum("Size").cast("long").alias("size"),
    )
    return agg.select(
        "account_id",
        "trips",
        "days",
        "winners",
        (F.col("winners") / F.col("trips")).alias("win_rate"),
        F.col("_net").cast("double").alias("net_pnl"),
        (F.col("_net").cast("double") / F.col("trips")).alias("avg_pnl"),
        "best_pnl",
        "worst_pnl",
        "size",
    )


def contract_trip_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per contract (of a trip's last fill): trips, accounts, directions, size and net result."""
    trips = store_round_trips(spark, tables)
    return trips.groupBy("Contract").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("account_id").alias("accounts"),
        _count_if(F.col("Type") == "Long").alias("long_trips"),
        _count_if(F.col("Type") == "Short").alias("short_trips"),
        F.sum("Size").cast("long").alias("size"),
        _sum_cents("PnL").alias("net_pnl"),
    )


def weekly_account_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Per account and calendar week (from Monday): trips, days, size and net result."""
    trips = store_round_trips(spark, tables).withColumn("week", week_start(F.col("date")))
    return trips.groupBy("account_id", "week").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("date").alias("days"),
        F.sum("Size").cast("long").alias("size"),
        _sum_cents("PnL").alias("net_pnl"),
    )


def monthly_account_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Per account and month of the store: trips, net result, fills, volume and all fees paid."""
    month = month_start(F.col("date")).alias("month")
    trips = (
        store_round_trips(spark, tables)
        .groupBy("account_id", month)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("PnL").cast("decimal(20,2)")).alias("_net"),
        )
    )
    fills = (
        daily_store(spark, tables)
        .groupBy("account_id", month)
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("Volume").cast("long").alias("volume"),
            F.sum("Fees").cast(MONEY_SUM).alias("fees"),
        )
    )
    return fills.join(trips, ["account_id", "month"], "left").select(
        "account_id",
        "month",
        F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
        F.coalesce(F.col("_net").cast("double"), F.lit(0.0)).alias("net_pnl"),
        "fills",
        "volume",
        "fees",
    )


def daily_fill_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per account and day: rows, contracts, volume by side, reported profit, fees and time span."""
    side = F.col("Side")
    return (
        daily_store(spark, tables)
        .groupBy("account_id", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("Contract").alias("contracts"),
            F.coalesce(F.sum(F.when(side == "Buy", F.col("Volume"))), F.lit(0)).cast("long").alias("buy_volume"),
            F.coalesce(F.sum(F.when(side == "Sell", F.col("Volume"))), F.lit(0)).cast("long").alias("sell_volume"),
            F.coalesce(
                F.sum(F.when(~side.isin("Buy", "Sell"), F.col("Volume"))), F.lit(0)
            ).cast("long").alias("other_volume"),
            F.sum("PnL").cast(MONEY_SUM).alias("gross_pnl"),
            F.sum("Fees").cast(MONEY_SUM).alias("fees"),
            F.min("Timestamp").alias("first_at"),
            F.max("Timestamp").alias("last_at"),
        )
    )


def top_accounts_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """For each month, the ten accounts with the highest net round-trip result.

    Ranking runs over one row per (account, month) with trips, never over
    fills; each month's window holds at most one row per account.
    """
    monthly = monthly_account_pnl(spark, tables).where(F.col("trips") > 0)
    rank = Window.partitionBy("month").orderBy(F.col("net_pnl").desc(), F.col("account_id"))
    return (
        monthly.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= TOP_ACCOUNTS)
        .select("month", "rank", "account_id", "trips", "net_pnl")
    )


def account_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per account: first and last day, distinct days and contracts, rows and volume."""
    return (
        daily_store(spark, tables)
        .groupBy("account_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.countDistinct("date").alias("days"),
            F.countDistinct("Contract").alias("contracts"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("Volume").cast("long").alias("volume"),
        )
    )


def approx_trip_pnl_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per account: trip count and approximate median and 90th percentile of trip results.

    ``percentile_approx`` keeps a bounded sketch per account and merges the
    sketches map-side; with accuracy 10000 the rank error is at most n/10000,
    inside the allowed ceil(n/100).
    """
    trips = store_round_trips(spark, tables)
    q = F.percentile_approx("PnL", [0.5, 0.9], 10000)
    return trips.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q")
    ).select("account_id", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
