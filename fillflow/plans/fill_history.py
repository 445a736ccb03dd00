"""What was known when: every fill that any download returned, and results that changed after their day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillflow.functions.times import TARGET_ZONE
from fillflow.operators.merge import merge_fills
from fillflow.operators.segments import groups_fit
from fillflow.operators.trips import DEFAULT_BY, round_trips
from fillflow.plans.ingest_jobs import write_account_fills
from fillflow.plans.records_jobs import fill_records
from fillflow.schemas import FILL_COLUMNS, RAW_FIELDS, RAW_FILL
from fillflow.sources.pages import distinct_attempts, is_json, keep_numbers_as_written
from fillflow.sources.records import (
    classify_records,
    failed_accounts,
    fills_of_sound_accounts,
    latest_versions,
    to_fills,
)
from fillflow.storage import read_table, run_folder, written_back

BROKER_FILL = ["account_id", "fill_id"]
CENTS_SUM = "decimal(28,2)"
# The id stays a variant, as a text field would hide whether it was a number.
_IDENTIFIED = T.StructType([T.StructField("id", T.VariantType()), *RAW_FILL.fields])
_TRADES = T.StructType(
    [T.StructField("account", T.StructType([T.StructField("trades", T.ArrayType(_IDENTIFIED))]))]
)


def returned_fills(exchanges: DataFrame) -> DataFrame:
    """Every fill object of every good answer, with its broker id; null when that is no whole number."""
    answers = distinct_attempts(exchanges).where((F.col("status") == 200) & is_json(F.col("body")))
    source = ["account_id", "requested_at", "fetch_id", "page", "attempt"]
    trades = F.from_json(keep_numbers_as_written(F.col("body")), _TRADES)["account"]["trades"]
    objects = answers.select(*source, F.posexplode(trades).alias("pos", "fill")).where(F.col("fill").isNotNull())
    number = F.schema_of_variant(F.col("fill.id")) == "BIGINT"
    fill_id = F.when(number, F.try_variant_get("fill.id", "$", "bigint"))
    return objects.select(*source, "pos", fill_id.alias("fill_id"), *[F.col("fill")[f].alias(f) for f in RAW_FIELDS])


def latest_returned(returned: DataFrame) -> DataFrame:
    """One row per broker fill: its latest object, the number of runs that returned it, and when it was seen.

    Counting by run first lets each step combine partially, so a fill that every run returns is no hot spot.
    """
    latest = F.struct("requested_at", "fetch_id", "page", "attempt", "pos", *RAW_FIELDS)
    by_run = returned.groupBy(*BROKER_FILL, "fetch_id").agg(
        F.max(latest).alias("latest"), F.min("requested_at").alias("first_seen_at")
    )
    found = by_run.groupBy(*BROKER_FILL).agg(
        F.max("latest").alias("latest"),
        F.count(F.lit(1)).alias("runs"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    seen = ["runs", "first_seen_at", F.col("latest.requested_at").alias("last_seen_at")]
    return found.select(*BROKER_FILL, *[F.col("latest")[f].alias(f) for f in RAW_FIELDS], *seen)


def complete_fill_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every fill that any download returned, once each, also from failed runs and pages that had shifted.

    The fills are also saved as one folder of CSV per account. Fills without an id, or whose values do not
    convert, go to a quarantine table with the reason.
    """
    returned = written_back(returned_fills(read_table(spark, tables, "api_exchanges")), "returned_fills")
    checked = classify_records(latest_returned(returned.where("fill_id is not null")))
    reason = F.coalesce(F.concat(F.lit("time_"), "time_problem"), "number_reason")
    checked = written_back(checked.withColumn("reason", reason), "checked_fills")

    kept = ["account_id", "fill_id", *RAW_FIELDS, "reason"]
    unnamed = returned.where("fill_id is null").withColumn("reason", F.lit("no_id"))
    refused = unnamed.select(*kept).unionByName(checked.where("reason is not null").select(*kept))
    refused.write.parquet(run_folder(spark, "fill_quarantine"))

    seen = ["fill_id", "runs", "first_seen_at", "last_seen_at"]
    good = checked.where("reason is null")
    fills = written_back(to_fills(good, carry=seen), "fill_history")
    write_account_fills(fills.select(*FILL_COLUMNS), run_folder(spark, "account_fill_history"))
    return fills.select(*BROKER_FILL, *FILL_COLUMNS[1:], *seen[1:])


def local_date(moment: Column, zone: str = TARGET_ZONE) -> Column:
    """The calendar date of an instant in ``zone``, whatever the session's time zone."""
    days = F.floor(F.unix_micros(F.from_utc_timestamp(moment, zone)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def day_results(fills: DataFrame, name: str) -> DataFrame:
    """Per account-day with merged fills: its number of round trips and the sum of their results."""
    by = list(DEFAULT_BY)
    merged = written_back(merge_fills(fills), "merged_fills")
    trips = round_trips(merged, whole=groups_fit(merged, by)).groupBy(*by).agg(
        F.count(F.lit(1)).alias(f"{name}_trips"),
        F.sum(F.col("PnL").cast("decimal(20,2)")).cast(CENTS_SUM).alias(f"{name}_pnl"),
    )
    return merged.select(*by).distinct().join(trips, by, "left")


def result_revisions(records: DataFrame) -> DataFrame:
    """Per account-day: its round-trip result when the day closed, and with all that arrived later.

    A day closes at midnight, so of the versions of a record that arrive on one date only the last can count at
    any close. That leaves at most one version per record and date. Each is the current one until the date
    on which the next arrives, and a fill was known at the close of its own day if that day lies in this span.
    The versions are converted once, for both results.
    """
    sound = records.join(failed_accounts(classify_records(records)), ["account_id"], "left_anti")
    arrived = sound.withColumn("arrived", local_date(F.col("received_at")))
    versions = written_back(latest_versions(arrived, by=["arrived"]), "daily_versions")
    superseded = F.lead("arrived").over(Window.partitionBy("record_id").orderBy("arrived"))
    spans = versions.withColumn("superseded", superseded)
    fills = written_back(fills_of_sound_accounts(spans, carry=["arrived", "superseded"]), "version_spans")

    last = F.col("superseded").isNull()
    day = F.col("Timestamp").cast("date")
    at_close = fills.where((F.col("arrived") <= day) & (last | (F.col("superseded") > day)))
    by = list(DEFAULT_BY)
    both = day_results(at_close, "closing").join(day_results(fills.where(last), "final"), by, "full")
    trips, pnl = ("closing_trips", "final_trips"), ("closing_pnl", "final_pnl")
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in trips]
    filled += [F.coalesce(c, F.lit(0).cast(CENTS_SUM)).alias(c) for c in pnl]
    revised = (F.col(trips[0]) != F.col(trips[1])) | (F.col(pnl[0]) != F.col(pnl[1]))
    return both.select(*by, *filled).select(*by, trips[0], pnl[0], trips[1], pnl[1], revised.alias("revised"))


def day_result_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Account-days with their result at the close of the day and in the end."""
    return result_revisions(fill_records(spark, tables))
