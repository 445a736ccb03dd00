"""Streaming jobs over several micro-batches, with a restart, equal the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fillflow.plans import ingest_jobs, records_jobs
from fillflow.storage import read_table, run_folder
from fillflow.streaming import jobs as streaming
from tests.conftest import rows_of_spark


def _split_by_time(spark, tables, name, column, parts, into):
    """Write ``name`` as ``parts`` files in ``into``, each a later slice of ``column``."""
    df = read_table(spark, tables, name).withColumn("_t", F.unix_micros(F.col(column)))
    low, high = df.agg(F.min("_t"), F.max("_t")).first()
    step = (high - low) // parts + 1
    folder = os.path.join(into, f"{name}.parquet")
    for i in range(parts):
        piece = df.where((F.col("_t") >= low + i * step) & (F.col("_t") < low + (i + 1) * step))
        piece.drop("_t").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def sliced(spark, sf0001):
    into = tempfile.mkdtemp(prefix="fillflow-stream-")
    _split_by_time(spark, sf0001, "fill_records", "received_at", 3, into)
    _split_by_time(spark, sf0001, "fill_pages", "requested_at", 3, into)
    return into


def test_stream_dedupe_equals_batch(spark, sf0001, sliced):
    root = run_folder(spark, "test_stream_dedupe")
    got = streaming.dedupe_stream(spark, streaming.table_stream(spark, sliced, "fill_records"), root)
    want = records_jobs.dedupe_fill_records(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_round_trips_equal_batch(spark, sf0001, sliced):
    root = run_folder(spark, "test_stream_trips")
    got = streaming.round_trips_stream(spark, streaming.table_stream(spark, sliced, "fill_records"), root)
    want = records_jobs.fills_to_round_trips(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_daily_merge_resumes(spark, sf0001, sliced):
    root = run_folder(spark, "test_stream_merge")
    stream = streaming.table_stream(spark, sliced, "fill_records")
    first = streaming.daily_merge_stream(spark, stream, root)
    again = streaming.daily_merge_stream(spark, streaming.table_stream(spark, sliced, "fill_records"), root)
    want = records_jobs.merged_records(spark, sf0001)
    assert rows_of_spark(first) == rows_of_spark(want)
    assert rows_of_spark(again) == rows_of_spark(want)


def test_stream_page_ingest_equals_batch(spark, sf0001, sliced):
    root = run_folder(spark, "test_stream_pages")
    accounts = read_table(spark, sf0001, "accounts")
    got = streaming.page_ingest_stream(
        spark, streaming.table_stream(spark, sliced, "fill_pages"), accounts, root
    )
    want = ingest_jobs.ingest_account_fills(spark, sf0001)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_arrival_monitor_counts_every_record(spark, sf0001, sliced):
    root = run_folder(spark, "test_arrivals")
    got = streaming.arrival_stream(spark, streaming.table_stream(spark, sliced, "fill_records"), root)
    records = read_table(spark, sf0001, "fill_records")
    assert got.agg(F.sum("records")).first()[0] == records.count()
    exact = records.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.countDistinct("account_id").alias("exact_accounts")
    )
    joined = got.join(exact, "window_start")
    assert joined.count() == got.count() == exact.count()
    assert joined.where(F.col("accounts") != F.col("exact_accounts")).count() == 0


DAYS = 60


@pytest.fixture(scope="module")
def many_days(spark):
    """Tables with one round trip a day of one account, made up for the test."""
    folder = tempfile.mkdtemp(prefix="fillflow-days-")
    day = F.date_add(F.lit("2024-03-11").cast("date"), (F.col("id") / 2).cast("int"))
    side = F.col("id") % 2
    records = spark.range(2 * DAYS).select(
        F.col("id").cast("string").alias("record_id"),
        F.lit("77").alias("account_id"),
        F.current_timestamp().alias("received_at"),
        F.concat(day.cast("string"), F.lit("T10:00:0"), side.cast("string")).alias("timeStamp"),
        F.lit("ESU4").alias("contractName"),
        F.when(side == 0, "Buy").otherwise("Sell").alias("action"),
        F.lit("2").alias("lots"),
        F.lit("100.25").alias("price"),
        F.when(side == 1, "12.5").alias("pl"),
        F.lit("1").alias("fees"),
        F.lit(None).cast("string").alias("extra"),
    )
    records.write.parquet(os.path.join(folder, "fill_records.parquet"))
    return folder


def _stored_files(root):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(root.removeprefix("file:")) for name in names)


def test_stored_merge_has_fewer_files_than_days(spark, many_days):
    root = run_folder(spark, "test_merge_files")
    merged = streaming.daily_merge_stream(spark, streaming.table_stream(spark, many_days, "fill_records"), root)
    assert merged.count() == 2 * DAYS
    assert 0 < _stored_files(f"{root}/merged") < DAYS


def test_stored_trips_have_fewer_files_than_days(spark, many_days):
    root = run_folder(spark, "test_trip_files")
    trips = streaming.round_trips_stream(spark, streaming.table_stream(spark, many_days, "fill_records"), root)
    assert trips.count() == DAYS
    assert 0 < _stored_files(f"{root}/trips") < DAYS


def test_daily_results_come_from_few_files(spark, many_days):
    daily = streaming.stream_daily_pnl(spark, many_days)
    assert {tuple(r)[2:] for r in daily.collect()} == {(1, 4, 10.5)}
    assert daily.count() == DAYS
    assert len(daily.inputFiles()) < DAYS


def test_refused_numbers_are_logged_and_left_out(spark, many_days):
    records = spark.read.parquet(f"{many_days}/fill_records.parquet")
    # Two records of the made-up table get a number that does not convert.
    broken = records.withColumn("lots", F.when(F.col("record_id") < 2, "1.5").otherwise(F.col("lots")))
    folder = tempfile.mkdtemp(prefix="fillflow-refused-")
    broken.write.parquet(os.path.join(folder, "fill_records.parquet"))
    root = run_folder(spark, "test_refused")
    merged = streaming.daily_merge_stream(spark, streaming.table_stream(spark, folder, "fill_records"), root)
    assert merged.count() == 2 * DAYS - 2
    assert spark.read.parquet(f"{root}/raw").where("number_reason = 'bad_lots'").count() == 2
