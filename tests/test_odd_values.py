"""Values that must not stop a job or change a row: CSV fields, numbers, times, page bodies, stored text."""

import csv
import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from fillflow.functions.numbers import whole_number
from fillflow.functions.text import split_csv_line
from fillflow.functions.times import time_problem
from fillflow.schemas import FILLS, MERGED
from fillflow.sources.files import read_daily_store, read_fills_csv, write_csv, write_daily_store
from fillflow.storage import run_folder
from fillflow.streaming.jobs import arrival_stream, daily_merge_stream, table_stream

LINES = [
    ",2024-07-04 19:20:28,Buy,2",
    "a,,b,",
    ",,",
    '"a,b","say ""hi""",c',
    '"",x',
    '"' + "long, " * 20_000 + '",2',
    '"' + '""' * 5_000 + '",2',
    "one",
]


def values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in rows.select("i", column(F.col("t")).alias("v")).orderBy("i").collect()]


def test_csv_fields_are_those_of_pythons_reader(spark):
    assert values(spark, LINES, split_csv_line) == [next(csv.reader([line])) for line in LINES]


def test_whole_numbers(spark):
    texts = ["2", "2.0", " 3 ", "99999999999999999999", "2.00000000001", "1.5", "x", None, "-4"]
    assert values(spark, texts, whole_number) == [2, 2, 3, None, None, None, None, None, -4]


def test_times(spark):
    texts = ["2024-02-30T10:00:00Z", "2024-02-28T10:00:00Z", "2024-02-28T10:00:00\n", "2024-02-28 10:00:00.5", None]
    assert values(spark, texts, time_problem) == ["unparseable", "has_zone", "unparseable", "ok", None]


@pytest.mark.parametrize("text", ["", " ", "two\nlines", 'a "quote", b', "\\"])
def test_csv_files_keep_texts_and_nulls(spark, text):
    path = run_folder(spark, "odd_csv")
    row = {f.name: None for f in FILLS.fields} | {"account_id": "7", "Contract": text}
    write_csv(spark.createDataFrame([row], FILLS), path)
    assert [r.asDict() for r in read_fills_csv(spark, path).collect()] == [row]


def test_a_daily_store_without_rows_can_be_read(spark):
    path = run_folder(spark, "empty_store")
    write_daily_store(spark.createDataFrame([], MERGED), path)
    assert read_daily_store(spark, path).count() == 0


RECORDS = (
    "record_id long, account_id string, timeStamp string, contractName string, action string, "
    "lots string, price string, pl string, fees string, received_at timestamp, extra string"
)


def record(number, account, time, received):
    return number, account, time, "ESH4", "Buy", "1", "10.5", None, "1", received, None


def test_a_day_whose_only_account_fails_later_is_emptied(spark):
    tables, at = run_folder(spark, "streamed"), dt.datetime(2024, 1, 9, 12)
    root = f"{tables}/merge"
    batches = [
        [record(1, "7", "2024-01-02T10:00:00", at), record(2, "8", "2024-01-03T10:00:00", at)],
        [record(3, "7", "2024-01-04T10:00:00Z", at)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(f"{tables}/fill_records.parquet")
        got = daily_merge_stream(spark, table_stream(spark, tables, "fill_records"), root).collect()
    assert [(r.account_id, r.date, r.Price) for r in got] == [("8", dt.date(2024, 1, 3), decimal.Decimal("10.5"))]


def test_records_that_arrive_newest_first_are_all_counted(spark):
    tables = run_folder(spark, "arrivals")
    for day in (9, 6, 3, 1):
        rows = [record(day, "7", "2024-01-01T10:00:00", dt.datetime(2024, 1, day, 12))]
        spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(f"{tables}/fill_records.parquet")
        got = arrival_stream(spark, table_stream(spark, tables, "fill_records"), f"{tables}/hours").collect()
    assert sorted((r.records, r.accounts) for r in got) == [(1, 1)] * 4
