"""Store jobs against their reference SQL over the sf0.01 tables."""

import pytest

from fillflow.operators import segments
from fillflow.plans import store_reports, store_sql, store_trips
from tests.conftest import assert_same_rows, duck

CASES = [
    (store_trips.round_trips_job, store_sql.ROUND_TRIPS_SQL),
    (store_trips.running_position, store_sql.RUNNING_POSITION_SQL),
    (store_trips.trip_segments, store_sql.TRIP_SEGMENTS_SQL),
    (store_trips.open_tails, store_sql.OPEN_TAILS_SQL),
    (store_trips.latest_day_round_trips, store_sql.LATEST_DAY_ROUND_TRIPS_SQL),
    (store_trips.latest_day_scan, store_sql.LATEST_DAY_SCAN_SQL),
    (store_trips.round_trips_by_contract, store_sql.ROUND_TRIPS_BY_CONTRACT_SQL),
    (store_trips.round_trips_by_contract_day, store_sql.ROUND_TRIPS_BY_CONTRACT_DAY_SQL),
    (store_trips.overnight_round_trips, store_sql.OVERNIGHT_ROUND_TRIPS_SQL),
    (store_trips.round_trips_by_direction, store_sql.ROUND_TRIPS_BY_DIRECTION_SQL),
    (store_trips.trip_durations, store_sql.TRIP_DURATIONS_SQL),
    (store_trips.mixed_contract_trips, store_sql.MIXED_CONTRACT_TRIPS_SQL),
    (store_trips.trip_fill_detail, store_sql.TRIP_FILL_DETAIL_SQL),
    (store_trips.volume_reconciliation, store_sql.VOLUME_RECONCILIATION_SQL),
    (store_trips.end_of_day_positions, store_sql.END_OF_DAY_POSITIONS_SQL),
    (store_reports.daily_account_pnl, store_sql.DAILY_ACCOUNT_PNL_SQL),
    (store_reports.account_performance, store_sql.ACCOUNT_PERFORMANCE_SQL),
    (store_reports.contract_trip_stats, store_sql.CONTRACT_TRIP_STATS_SQL),
    (store_reports.weekly_account_pnl, store_sql.WEEKLY_ACCOUNT_PNL_SQL),
    (store_reports.monthly_account_pnl, store_sql.MONTHLY_ACCOUNT_PNL_SQL),
    (store_reports.top_accounts_by_month, store_sql.TOP_ACCOUNTS_BY_MONTH_SQL),
    (store_reports.daily_fill_activity, store_sql.DAILY_FILL_ACTIVITY_SQL),
    (store_reports.account_activity, store_sql.ACCOUNT_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_store_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


IN_BLOCKS = [c for c in CASES if c[0].__name__ in ("round_trips_job", "trip_segments", "trip_fill_detail", "overnight_round_trips")]


@pytest.mark.parametrize("job,sql", IN_BLOCKS, ids=[c[0].__name__ for c in IN_BLOCKS])
def test_groups_too_large_for_a_task_match_sql(spark, sf001, monkeypatch, job, sql):
    monkeypatch.setattr(segments, "GROUP_ROWS", 3)
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_round_trips_sort_their_table_once(spark, sf001):
    for job in (store_trips.store_round_trips, store_trips.trip_fill_detail):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
        assert plan.count("hashpartitioning") == 1


def test_every_closed_trip_is_balanced(spark, sf001):
    rows = store_trips.volume_reconciliation(spark, sf001).where("NOT balanced").count()
    assert rows == 0


def test_quantiles_are_ranks_of_trip_results(spark, sf001):
    import math

    trips = store_trips.store_round_trips(spark, sf001).select("account_id", "PnL").collect()
    by_account = {}
    for r in trips:
        by_account.setdefault(r["account_id"], []).append(r["PnL"])
    got = store_reports.approx_trip_pnl_quantiles(spark, sf001).collect()
    assert len(got) == len(by_account)
    for r in got:
        values = sorted(by_account[r["account_id"]])
        n = len(values)
        assert r["trips"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)
