"""Fill-record jobs against their reference SQL over the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fillflow.functions.times import with_time_check
from fillflow.operators import segments
from fillflow.plans import records_jobs as jobs
from fillflow.plans import records_sql as sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (jobs.normalized_fills, sql.NORMALIZED_FILLS_SQL),
    (jobs.record_rejects, sql.FILL_RECORD_REJECTS_SQL),
    (jobs.fill_time_check, sql.FILL_TIME_CHECK_SQL),
    (jobs.dedupe_fill_records, sql.DEDUPE_FILL_RECORDS_SQL),
    (jobs.fill_corrections, sql.FILL_CORRECTIONS_SQL),
    (jobs.duplicate_fill_suspects, sql.DUPLICATE_FILL_SUSPECTS_SQL),
    (jobs.late_fills, sql.LATE_FILLS_SQL),
    (jobs.daily_merge, sql.DAILY_MERGE_SQL),
    (jobs.daily_file_counts, sql.DAILY_FILE_COUNTS_SQL),
    (jobs.upsert_daily_store, sql.UPSERT_DAILY_STORE_SQL),
    (jobs.store_vs_records_days, sql.STORE_VS_RECORDS_DAYS_SQL),
    (jobs.fills_to_round_trips, sql.FILLS_TO_ROUND_TRIPS_SQL),
    (jobs.dedupe_impact, sql.DEDUPE_IMPACT_SQL),
    (jobs.fills_csv_roundtrip, sql.FILLS_CSV_ROUNDTRIP_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_record_job_matches_sql(spark, sf001, job, query):
    assert_same_rows(job(spark, sf001), duck(sf001), query)


def test_returned_plus_rejected_is_every_record(spark, sf001):
    records = jobs.fill_records(spark, sf001).count()
    kept = jobs.normalized_fills(spark, sf001).count()
    rejected = jobs.record_rejects(spark, sf001).count()
    assert kept + rejected == records


def test_approximate_counts_within_five_percent(spark, sf001):
    exact = {r[0]: r for r in duck(sf001).execute(sql.ACTIVE_ACCOUNTS_EXACT_SQL).fetchall()}
    got = jobs.approx_active_accounts(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[r["date"]]
        assert r["fills"] == want[1]
        assert abs(r["accounts"] - want[2]) <= 0.05 * want[2]
        assert abs(r["contracts"] - want[3]) <= 0.05 * want[3]


def test_upsert_twice_changes_nothing(spark, sf001):
    from fillflow.sources.files import read_daily_store, write_daily_store
    from fillflow.storage import read_table, run_folder

    path = run_folder(spark, "upsert_twice")
    write_daily_store(read_table(spark, sf001, "daily_store"), path)
    new = jobs.merged_records(spark, sf001)
    jobs.upsert_store(spark, path, new)
    once = sorted(read_daily_store(spark, path).collect())
    jobs.upsert_store(spark, path, new)
    twice = sorted(read_daily_store(spark, path).collect())
    assert once == twice


def test_a_write_that_stops_before_its_end_leaves_the_store_as_it_was(spark, sf001, monkeypatch):
    from pyspark.sql import DataFrameReader

    from fillflow.sources.files import read_daily_store, write_daily_store
    from fillflow.storage import read_table, run_folder

    path = run_folder(spark, "stopped_write")
    rows = read_table(spark, sf001, "daily_store")
    write_daily_store(rows, path)
    before = sorted(read_daily_store(spark, path).collect())
    changed = rows.withColumn("Volume", F.col("Volume") + 1)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # The rows are written; reading their days back, to publish them, fails.
        patch.setattr(DataFrameReader, "parquet", stop)
        write_daily_store(changed, path)
    assert sorted(read_daily_store(spark, path).collect()) == before
    write_daily_store(changed, path)
    assert sorted(read_daily_store(spark, path).collect()) == sorted(changed.select(*rows.columns).collect())


def test_normalising_keeps_rejects_and_failed_accounts(spark, sf001, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    jobs.normalize_records(spark, sf001)
    rejected = spark.read.parquet(f"{tmp_path}/record_quarantine")
    assert sorted(map(str, rejected.collect())) == sorted(map(str, jobs.record_rejects(spark, sf001).collect()))
    failed = {r.account_id for r in spark.read.parquet(f"{tmp_path}/failed_accounts").collect()}
    times = jobs.fill_time_check(spark, sf001).where("problem <> 'ok'")
    assert failed == {r.account_id for r in times.collect()}


def test_tasks_do_not_grow_with_the_records(spark, sf001, monkeypatch):
    expected = sorted(map(tuple, jobs.fills_to_round_trips(spark, sf001).collect()))
    monkeypatch.setattr(segments, "TASK_ROWS", 400)
    spread = jobs.fills_to_round_trips(spark, sf001)
    tasks = -(-jobs.fill_records(spark, sf001).count() // 400)
    assert tasks > 8 and spread.rdd.getNumPartitions() == tasks
    assert sorted(map(tuple, spread.collect())) == expected


def test_every_hour_of_the_clock_changes_is_found(spark):
    start = dt.datetime(2024, 1, 1)
    texts = [(start + dt.timedelta(minutes=30 * k)).isoformat() for k in range(48 * 366)]
    checked = with_time_check(spark.createDataFrame([(t,) for t in texts], "timeStamp string"))
    found = {r.timeStamp: r.time_problem for r in checked.where("time_problem <> 'ok'").collect()}
    assert found == {
        "2024-03-10T02:00:00": "skipped",
        "2024-03-10T02:30:00": "skipped",
        "2024-11-03T01:00:00": "repeated",
        "2024-11-03T01:30:00": "repeated",
    }
