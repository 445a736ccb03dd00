"""Fill history and revised results against plain Python, on stored tables and small rows made up for the tests."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo
from fillflow.plans import fill_history
from fillflow.schemas import RAW_FIELDS
from fillflow.sources import records as record_source
from fillflow.sources.records import classify_records, normalize_fill_records

NEW_YORK = ZoneInfo("America/New_York")


def test_every_returned_fill_once(spark, sf0001):
    seen = defaultdict(list)
    copies = {}
    for r in spark.read.parquet(f"{sf0001}/api_exchanges.parquet").collect():
        copies[r.fetch_id, r.page, r.attempt] = r
    for r in copies.values():
        try:
            body = json.loads(r.body) if r.status == 200 else {}
        except (TypeError, ValueError):
            continue
        for pos, fill in enumerate((body.get("account") or {}).get("trades") or []):
            if type(fill.get("id")) is int:
                seen[r.account_id, fill["id"]].append((r.requested_at, r.fetch_id, r.page, r.attempt, pos, fill))
    got = {(r.account_id, r.fill_id): r for r in fill_history.complete_fill_history(spark, sf0001).collect()}
    assert got and set(got) <= set(seen)
    for key, r in got.items():
        places = [p[:5] for p in seen[key]]
        last = max(seen[key], key=lambda p: p[:5])
        assert (r.first_seen_at, r.last_seen_at) == (min(places)[0], max(places)[0])
        assert (r.runs, r.Contract, r.Side) == (len({p[1] for p in places}), last[5].get("contractName"), last[5].get("action"))
        assert r.Price is None or r.Price == Decimal(str(last[5]["price"]))
    # What is missing has a value that does not convert.
    for key in set(seen) - set(got):
        fill = max(seen[key], key=lambda p: p[:5])[5]
        texts = (None if fill.get(f) is None else str(fill[f]) for f in RAW_FIELDS)
        schema = ", ".join(f"{f} string" for f in ["account_id", *RAW_FIELDS])
        rows = spark.createDataFrame([(key[0], *texts)], schema)
        assert normalize_fill_records(rows).count() == 0


def test_ids_that_are_no_whole_numbers(spark):
    ids = ['"id":7,', '"id":"7",', '"id":7.0,', '"id":null,', "", '"id":99999999999999999999,']
    trades = ",".join(f'{{{i}"lots":1}}' for i in ids)
    body = f'{{"account":{{"trades":[{trades}]}}}}'
    row = (1, "5", 1, 1, dt.datetime(2024, 1, 2), 200, body)
    schema = "fetch_id long, account_id string, page int, attempt int, requested_at timestamp, status int, body string"
    found = fill_history.returned_fills(spark.createDataFrame([row], schema)).orderBy("pos").collect()
    assert [r.fill_id for r in found] == [7, None, None, None, None, None]


def test_records_are_checked_once_for_both_results(spark, sf0001, monkeypatch):
    checks = []
    for module in (fill_history, record_source):
        monkeypatch.setattr(module, "classify_records", lambda *a: checks.append(a) or classify_records(*a))
    fill_history.result_revisions(spark.read.parquet(f"{sf0001}/fill_records.parquet"))
    assert len(checks) == 1
