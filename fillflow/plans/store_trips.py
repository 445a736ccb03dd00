"""Round trips and position reports over the daily store of merged fills.

Each function takes the Spark session and the folder holding the tables and
returns a DataFrame; only ``round_trips_job`` writes, and it returns what it
wrote, read back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fillflow.functions.numbers import round_cents
from fillflow.operators.segments import groups_fit, label_positions, label_trips, signed_volume
from fillflow.operators.trips import (
    DEFAULT_BY,
    finish_trips,
    round_trips,
    summarize_trips,
    trip_aggregates,
    trip_order,
)
from fillflow.schemas import MERGE_KEY, ROUND_TRIP_COLUMNS, ROUND_TRIPS, TRIP_FIELDS
from fillflow.sources.files import bind, read_csv_text, write_csv
from fillflow.storage import read_table, run_folder, written_back


# What a fill's row shows of its trip.
TRIP_VALUES = {
    "_first_side": f"min_by(Side, struct({', '.join(trip_order(DEFAULT_BY))}))",
    "_size": "sum(Volume)",
    "_pnl": "sum(PnL)",
    "_fees": "sum(Fees)",
}


def daily_store(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "daily_store")


def labelled_store(spark: SparkSession, tables: str, by: Sequence[str] = DEFAULT_BY) -> DataFrame:
    """Every stored merged fill with its position, trip and whether the trip closes."""
    store = daily_store(spark, tables)
    return label_trips(store, by, trip_order(by), whole=groups_fit(store, by))


def stored_trips(store: DataFrame, by: Sequence[str] = DEFAULT_BY, prices: str = "by_side") -> DataFrame:
    """Round trips of merged fills that are stored, so that counting their groups first is cheap."""
    return round_trips(store, by, prices, whole=groups_fit(store, by))


def store_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Round trips of every account-day of the store, not written anywhere."""
    return stored_trips(daily_store(spark, tables))


def write_round_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write round trips as CSV with a header, ordered by account, date and trip; read them back.

    They are stored before, as the sort reads its input twice.
    """
    write_csv(written_back(trips, "unordered_trips"), path, order=["account_id", "date", "trip"])
    return bind(read_csv_text(trips.sparkSession, path), ROUND_TRIPS)


def round_trips_job(spark: SparkSession, tables: str) -> DataFrame:
    """The summary job: round trips of every stored account-day, saved as one ordered CSV table."""
    return write_round_trips(store_round_trips(spark, tables), run_folder(spark, "round_trips"))


def running_position(spark: SparkSession, tables: str) -> DataFrame:
    """Net position after every stored merged fill within its account-day."""
    by, store = list(DEFAULT_BY), daily_store(spark, tables)
    positioned = label_positions(store, by, trip_order(by), whole=groups_fit(store, by))
    return positioned.select(*MERGE_KEY, "position")


def trip_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored merged fill with the trip it belongs to and whether that trip closes."""
    return labelled_store(spark, tables).select(*MERGE_KEY, "trip", "closed")


def open_tails(spark: SparkSession, tables: str) -> DataFrame:
    """Per account-day that never returns to flat after some fills: those fills' count, volume and start."""
    by = list(DEFAULT_BY)
    labelled = labelled_store(spark, tables, by)
    last = F.struct(*trip_order(by))
    return (
        labelled.where(~F.col("closed"))
        .groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("Volume").cast("long").alias("volume"),
            F.max_by("position", last).alias("end_position"),
            F.min("Timestamp").alias("first_at"),
        )
    )


def latest_days(store: DataFrame) -> DataFrame:
    """Each account's greatest stored date."""
    return store.groupBy("account_id").agg(F.max("date").alias("date"))


def latest_day_rows(store: DataFrame) -> DataFrame:
    """Only the rows of each account's most recent day.

    The per-account maxima read only the ``date`` and ``account_id``
    columns. Their distinct dates, at most one per calendar day, become a
    literal filter that Spark pushes into the scan (pruning partitions of a
    store partitioned by date), and the maxima are then semi-joined, broadcast
    when their count is small.
    """
    latest = latest_days(store)
    dates = sorted(r["date"] for r in latest.select("date").distinct().collect())
    selected = store.where(F.col("date").isin(dates))
    return selected.join(latest, ["account_id", "date"], "left_semi")


def latest_day_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Round trips of each account's most recent stored day only."""
    return stored_trips(latest_day_rows(daily_store(spark, tables)))


def latest_day_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Each account's most recent stored day and how many merged rows it holds."""
    rows = latest_day_rows(daily_store(spark, tables))
    return rows.groupBy("account_id").agg(
        F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("rows")
    )


def round_trips_by_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per account and contract over the whole history, positions carried across days."""
    return stored_trips(daily_store(spark, tables), by=("account_id", "Contract")).select(
        "account_id", "Contract", "trip", *TRIP_FIELDS[1:]
    )


def round_trips_by_contract_day(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per account, day and contract, so that different contracts never close each other."""
    return stored_trips(daily_store(spark, tables), by=("account_id", "date", "Contract")).select(
        "account_id", "date", "Contract", "trip", *TRIP_FIELDS[1:]
    )


def overnight_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per account over its whole history, one position across all contracts and days."""
    by = ["account_id"]
    labelled = labelled_store(spark, tables, by)
    trips = summarize_trips(labelled, by)
    return trips.select(
        "account_id", "trip", F.col("_first_date").alias("date"), *TRIP_FIELDS
    )


def round_trips_by_direction(spark: SparkSession, tables: str) -> DataFrame:
    """Round trips with conventional prices: a long trip enters at its buy mean."""
    return stored_trips(daily_store(spark, tables), prices="by_direction")


def _store_trip_summaries(spark: SparkSession, tables: str) -> DataFrame:
    by = list(DEFAULT_BY)
    labelled = labelled_store(spark, tables, by)
    return summarize_trips(labelled, by)


def trip_durations(spark: SparkSession, tables: str) -> DataFrame:
    """How long each round trip was held, in microseconds, with its fill count."""
    return _store_trip_summaries(spark, tables).select(
        "account_id", "date", "trip", "fills", "held_us", "Type"
    )


def mixed_contract_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Round trips whose fills span two or more contracts."""
    by = list(DEFAULT_BY)
    labelled = labelled_store(spark, tables, by)
    # Distinct contracts per trip are few, so collecting them per trip is bounded.
    summary = (
        labelled.where(F.col("closed"))
        .groupBy(*by, "trip")
        .agg(*trip_aggregates(by), F.array_sort(F.collect_set("Contract")).alias("contract_list"))
    )
    return (
        finish_trips(summary)
        .withColumn("contracts", F.size("contract_list").cast("long"))
        .where(F.col("contracts") >= 2)
        .select("account_id", "date", "trip", "contracts", "contract_list", "Contract")
    )


def trip_fill_detail(spark: SparkSession, tables: str) -> DataFrame:
    """Every merged fill of a closed trip with its trip's type, size and result.

    When whole account-days are sorted anyway, the trip's values come from a window on the same sort.
    Otherwise a trip may be too large for one task, and its summary is joined.
    """
    by, store = list(DEFAULT_BY), daily_store(spark, tables)
    whole = groups_fit(store, by)
    labelled = label_trips(store, by, trip_order(by), whole=whole).where(F.col("closed"))
    key = [*by, "trip"]
    values = {name: F.expr(value) for name, value in TRIP_VALUES.items()}
    if whole:
        detailed = labelled.withColumns({name: v.over(Window.partitionBy(*key)) for name, v in values.items()})
    else:
        detailed = labelled.join(labelled.groupBy(*key).agg(*[v.alias(name) for name, v in values.items()]), key)
    return detailed.select(
        *MERGE_KEY,
        "Volume",
        "date",
        "trip",
        F.when(F.col("_first_side") == "Sell", "Short").otherwise("Long").alias("Type"),
        F.col("_size").cast("long").alias("Size"),
        round_cents(F.coalesce("_pnl", F.lit(0)) - F.coalesce("_fees", F.lit(0))).alias("trip_pnl"),
    )


def volume_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per account-day: stored volume against trip sizes plus the open tail."""
    by = list(DEFAULT_BY)
    labelled = labelled_store(spark, tables, by)
    # Closed rows make up the trips, so their volume is the sum of trip sizes.
    sums = labelled.groupBy(*by).agg(
        F.sum("Volume").cast("long").alias("volume"),
        F.coalesce(F.sum(F.when(F.col("closed"), F.col("Volume"))), F.lit(0))
        .cast("long")
        .alias("trip_size"),
        F.coalesce(F.sum(F.when(~F.col("closed"), F.col("Volume"))), F.lit(0))
        .cast("long")
        .alias("tail_volume"),
    )
    return sums.withColumn(
        "balanced", F.col("volume") == F.col("trip_size") + F.col("tail_volume")
    )


def end_of_day_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Per account, day and contract, the net position left open at the end of the day."""
    return (
        daily_store(spark, tables)
        .groupBy("account_id", "date", "Contract")
        .agg(
            F.sum(signed_volume(F.col("Side"), F.col("Volume"))).cast("long").alias("net"),
            F.max("Timestamp").alias("last_at"),
        )
        .where(F.col("net") != 0)
    )


__all__ = [
    "ROUND_TRIP_COLUMNS",
    "end_of_day_positions",
    "latest_day_round_trips",
    "latest_day_scan",
    "mixed_contract_trips",
    "open_tails",
    "overnight_round_trips",
    "round_trips_by_contract",
    "round_trips_by_contract_day",
    "round_trips_by_direction",
    "round_trips_job",
    "running_position",
    "store_round_trips",
    "trip_durations",
    "trip_fill_detail",
    "trip_segments",
    "volume_reconciliation",
]
