"""Streaming versions of the jobs, over fill records and page answers as they arrive.

Each job reads its table as a file stream and handles every micro-batch in
``foreachBatch``. Work per batch is bounded by what the batch touches: the
account-days that received fills, the record ids delivered, or the runs that
received pages. Results live in version logs (see ``logs``); the final view
after the stream has been read equals the batch job over the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillflow.functions.times import SOURCE_ZONE, instant_micros, parse_local, time_problem
from fillflow.operators.merge import merge_fills
from fillflow.operators.segments import groups_fit
from fillflow.operators.trips import round_trips
from fillflow.plans.ingest_jobs import (
    clean_accounts,
    current_runs,
    read_account_fills,
    run_table,
    write_account_fills,
)
from fillflow.schemas import FILL_COLUMNS, FILLS, MERGED, MERGED_COLUMNS, ROUND_TRIPS
from fillflow.sources import pages as P
from fillflow.sources.records import classify_records, latest_versions, to_fills
from fillflow.storage import read_table, run_folder
from fillflow.streaming.logs import (
    BATCH,
    append_version,
    latest_versions_of,
    read_log,
    run_available,
)

ACCOUNT_DAY = ["account_id", "date"]
MARK = "_marker"
MAX_DELAY_SECONDS = 3600

PROBLEMS = ["time_problem", "number_reason"]
RAW_LOG = T.StructType(
    [*FILLS.fields, T.StructField("date", T.DateType()), *[T.StructField(p, T.StringType()) for p in PROBLEMS]]
)
TOUCHED_LOG = T.StructType([RAW_LOG["account_id"], RAW_LOG["date"]])
FAILED_LOG = T.StructType([T.StructField("account_id", T.StringType())])
MERGED_LOG = T.StructType([*MERGED.fields, T.StructField(MARK, T.BooleanType())])
TRIPS_LOG = T.StructType([*ROUND_TRIPS.fields, T.StructField(MARK, T.BooleanType())])
HOURS_LOG = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)


def table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A stored table ``<tables>/<name>.parquet`` (a file or a folder of files) read as a stream."""
    folder = tables.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{name}.parquet").schema
    # A glob for the same path: the file stream source takes a non-glob path as
    # its base folder, which fails when the table is a single file.
    pattern = f"{folder}/{name}[.]parquet"
    return spark.readStream.schema(schema).parquet(pattern)


# -- fills kept per account-day ------------------------------------------------


class AccountDayLogs:
    """Version logs that recompute every account-day receiving fill records.

    ``raw`` holds each batch's fills with the problems of their times and numbers,
    sorted by New York date, so that a later batch skips the days it does not
    touch; ``failed`` the accounts seen with a bad time. A batch's
    touched account-days are those of its fills plus every account-day of an
    account that failed in it; each is recomputed from ``raw`` and written to
    ``merged`` as a whole (with a marker row, so an account-day that empties
    is visible as empty).

    A batch is converted once, into ``raw``, and all later steps read the logs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.raw = f"{root}/raw"
        self.failed = f"{root}/failed"
        self.touched = f"{root}/touched"
        self.merged = f"{root}/merged"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch)
        # Problems are filtered when the log is read. A filter here would work them out several times for each record.
        fills = to_fills(classified, carry=PROBLEMS).withColumn("date", F.col("Timestamp").cast("date"))
        append_version(fills, self.raw, batch_id, sort_by=["date"])

        now, bad_time = F.col(BATCH) == batch_id, F.col("time_problem").isNotNull()
        sound = ~bad_time & F.col("number_reason").isNull()
        log = read_log(self.spark, self.raw, RAW_LOG)
        append_version(log.where(now & bad_time).select("account_id").distinct(), self.failed, batch_id)
        raw, failed = log.where(sound), read_log(self.spark, self.failed, FAILED_LOG)
        newly_failed_days = raw.join(failed.where(now), ["account_id"], "left_semi").select(*ACCOUNT_DAY)
        touched = raw.where(now).select(*ACCOUNT_DAY).unionByName(newly_failed_days)
        append_version(touched.where(F.col("date").isNotNull()).distinct(), self.touched, batch_id)

        touched = self.touched_in(batch_id)
        dates = [r["date"] for r in touched.select("date").distinct().collect()]
        rows = raw.where(F.col("date").isin(dates))
        rows = rows.join(touched, ACCOUNT_DAY, "left_semi")
        rows = rows.join(failed.select("account_id").distinct(), ["account_id"], "left_anti")
        append_version(with_markers(merge_fills(rows.select(*FILL_COLUMNS)), touched), self.merged, batch_id)

    def touched_in(self, batch_id: int) -> DataFrame:
        """The account-days that a batch recomputed."""
        log = read_log(self.spark, self.touched, TOUCHED_LOG)
        return log.where(F.col(BATCH) == batch_id).select(*ACCOUNT_DAY)

    def merged_in(self, batch_id: int) -> DataFrame:
        """The merged fills of the account-days that a batch recomputed, each whole."""
        log = read_log(self.spark, self.merged, MERGED_LOG)
        return log.where((F.col(BATCH) == batch_id) & ~F.col(MARK)).select(*MERGED_COLUMNS)

    def current_merged(self) -> DataFrame:
        log = read_log(self.spark, self.merged, MERGED_LOG)
        return latest_versions_of(log, ACCOUNT_DAY).where(~F.col(MARK)).select(*MERGED_COLUMNS)


def with_markers(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """``rows`` and a marker row for each touched account-day."""
    marks = touched.withColumn(MARK, F.lit(True))
    return rows.withColumn(MARK, F.lit(False)).unionByName(marks, allowMissingColumns=True)


def stream_daily_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The daily merge kept up to date from the record stream; each batch rewrites only its days."""
    root = run_folder(spark, "stream_daily_merge")
    return daily_merge_stream(spark, table_stream(spark, tables, "fill_records"), root)


def daily_merge_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run (or resume) the streaming daily merge under ``root``; return the store it keeps.

    The store is the version log by day. Its current rows are those of the
    last batch that touched an account-day, so an account-day that a batch
    empties is gone.
    """
    logs = AccountDayLogs(spark, root)
    run_available(stream, logs.handle, f"{root}/checkpoint")
    return logs.current_merged()


def round_trips_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run (or resume) streaming round trips under ``root``; return the current trips."""
    logs = AccountDayLogs(spark, root)
    trips_log = f"{root}/trips"

    def handle(batch: DataFrame, batch_id: int) -> None:
        logs.handle(batch, batch_id)
        merged = logs.merged_in(batch_id)
        trips = round_trips(merged, whole=groups_fit(merged, ACCOUNT_DAY))
        append_version(with_markers(trips, logs.touched_in(batch_id)), trips_log, batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    log = read_log(spark, trips_log, TRIPS_LOG)
    return latest_versions_of(log, ACCOUNT_DAY).where(~F.col(MARK)).select(*ROUND_TRIPS.fieldNames())


def stream_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Round trips kept up to date from the record stream; a late fill recomputes its account-day."""
    root = run_folder(spark, "stream_round_trips")
    return round_trips_stream(spark, table_stream(spark, tables, "fill_records"), root)


def stream_daily_pnl(spark: SparkSession, tables: str) -> DataFrame:
    """Per account and day, closed trips and net result, maintained from the record stream."""
    root = run_folder(spark, "stream_daily_pnl")
    trips = round_trips_stream(spark, table_stream(spark, tables, "fill_records"), root)
    return trips.groupBy(*ACCOUNT_DAY).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("Size").cast("long").alias("size"),
        F.sum(F.col("PnL").cast("decimal(20,2)")).cast("double").alias("net_pnl"),
    )


# -- latest version of each record --------------------------------------------


def dedupe_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run (or resume) the record upsert under ``root``; return the latest version of every record.

    Each batch logs the best version of each record id it delivered; the
    held table is the best over all logged versions, the same rule applied
    once more, so the order of batches cannot change the result.
    """
    log_dir = f"{root}/versions"
    schema = stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_version(latest_versions(batch).select(*schema.fieldNames()), log_dir, batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    return latest_versions(read_log(spark, log_dir, schema).drop(BATCH)).select(*schema.fieldNames())


def stream_dedupe_records(spark: SparkSession, tables: str) -> DataFrame:
    """The latest version of each broker fill, maintained from the record stream."""
    root = run_folder(spark, "stream_dedupe_records")
    return dedupe_stream(spark, table_stream(spark, tables, "fill_records"), root)


# -- page answers ---------------------------------------------------------------


def page_ingest_stream(
    spark: SparkSession, stream: DataFrame, accounts: DataFrame, root: str
) -> DataFrame:
    """Run (or resume) the streaming download job under ``root``; return each account's current fills.

    Each batch logs its page answers, replays the walk of every run it
    touched, and logs the result of each run whose walk has ended ('done' or
    'failed'; an incomplete run may still receive its missing page). An
    account's fills are those of its latest successful run.
    """
    pages_log = f"{root}/pages"
    runs_log = f"{root}/runs"
    fills_dir = f"{root}/fills"
    schema = stream.schema
    valid = clean_accounts(accounts).select("account_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        mine = batch.join(valid, ["account_id"], "left_semi")
        append_version(mine, pages_log, batch_id)
        touched = mine.select("fetch_id").distinct()
        logged = read_log(spark, pages_log, schema).join(touched, ["fetch_id"], "left_semi")
        logged = P.decoded(logged.drop(BATCH))
        ended = run_table(logged, P.walk(logged)).where(F.col("run_result").isin("done", "failed"))
        append_version(ended, runs_log, batch_id)
        runs = latest_versions_of(read_log(spark, runs_log, ended.schema), ["fetch_id"]).drop(BATCH)
        changed = current_runs(runs).join(ended.select("account_id").distinct(), ["account_id"], "left_semi")
        chosen = changed.select("fetch_id")
        pages = read_log(spark, pages_log, schema).drop(BATCH).join(chosen, ["fetch_id"], "left_semi")
        fills = to_fills(P.concat_fills(pages)).select(*FILL_COLUMNS)
        if not fills.isEmpty():
            write_account_fills(fills, fills_dir)

    run_available(stream, handle, f"{root}/checkpoint")
    try:
        return read_account_fills(spark, fills_dir)
    except Exception as error:  # no account has fills yet
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], FILLS)
        raise


def stream_page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The download job run continuously over page answers as they are stored."""
    root = run_folder(spark, "stream_page_ingest")
    accounts = read_table(spark, tables, "accounts")
    return page_ingest_stream(spark, table_stream(spark, tables, "fill_pages"), accounts, root)


# -- arrival monitor --------------------------------------------------------------


def arrival_stream(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Run (or resume) the hourly arrival monitor under ``root``; return one row per hour.

    Each batch logs its totals per hour and account, and the totals of all
    batches are added up at the end. Records may therefore arrive in any order
    and any time later.
    """
    log_dir = f"{root}/hours"
    local = parse_local(F.col("timeStamp"))
    delay_us = F.unix_micros(F.col("received_at")) - instant_micros(local, SOURCE_ZONE)
    late = (time_problem(F.col("timeStamp")) == "ok") & (delay_us > MAX_DELAY_SECONDS * 1_000_000)

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_hour = (
            batch.groupBy(F.window("received_at", "1 hour").alias("w"), "account_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(late, 1)).alias("late"))
            .select(F.col("w.start").alias("window_start"), "account_id", "records", "late")
        )
        append_version(per_hour, log_dir, batch_id)

    run_available(stream, handle, f"{root}/checkpoint")
    per_account = (
        read_log(spark, log_dir, HOURS_LOG)
        .groupBy("window_start", "account_id")
        .agg(F.sum("records").alias("records"), F.sum("late").alias("late"))
    )
    return per_account.groupBy("window_start").agg(
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("accounts"),
        F.sum("late").cast("long").alias("late"),
    )


def arrival_rate_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming monitor: fill records received per UTC hour, with distinct accounts and late fills."""
    root = run_folder(spark, "arrival_rate_by_hour")
    return arrival_stream(spark, table_stream(spark, tables, "fill_records"), root)
