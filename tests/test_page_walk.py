"""The page walk against a plain Python replay of the same retry and paging rules."""

import json
import os
from collections import defaultdict

import pytest

from fillflow.plans import ingest_jobs
from tests.conftest import data_root

RETRIED = {429, 500, 502, 503, 504}
FIELDS = ["timeStamp", "contractName", "action", "lots", "price", "pl", "fees"]


def _decode(body):
    """(ok, trades, total) of a 200 body, numbers kept as written."""
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except (TypeError, ValueError):
        return False, [], None
    account = doc.get("account") if isinstance(doc, dict) else None
    account = account if isinstance(account, dict) else {}
    trades = account.get("trades")
    paging = account.get("tradesPagination")
    total = paging.get("totalPages") if isinstance(paging, dict) else None
    return True, trades if isinstance(trades, list) else [], total


def _page(attempts):
    """(outcome, attempts used, trades, total) of one page's stored attempts."""
    retried = 0
    for used, (status, body) in enumerate(attempts, start=1):
        if status == 200:
            ok, trades, total = _decode(body)
            return ("ok" if ok else "failed"), used, trades, total
        if status in RETRIED:
            retried += 1
            if retried == 4:
                return "failed", used, [], None
            continue
        return "failed", used, [], None
    return "missing", len(attempts), [], None


def replay(rows):
    """Rows of page outcomes and of fills, walked run by run in Python."""
    by_page = defaultdict(list)
    accounts = {}
    for r in rows:
        by_page[(r["fetch_id"], r["page"])].append((r["attempt"], r["status"], r["body"]))
        accounts[r["fetch_id"]] = r["account_id"]
    outcomes, fills = [], []
    for run in sorted(accounts):
        walked, page, result = [], 1, None
        while True:
            stored = sorted(by_page.get((run, page), []), key=lambda a: a[0])
            outcome, used, trades, total = _page([(s, b) for _, s, b in stored])
            walked.append((page, used, outcome, trades))
            if outcome != "ok":
                result = "failed" if outcome == "failed" else "incomplete"
                break
            if not trades or total is None or page >= int(total):
                result = "done"
                break
            page += 1
        for page, used, outcome, trades in walked:
            outcomes.append((run, page, outcome, result))
            if result == "done":
                for pos, fill in enumerate(trades):
                    fill = fill if isinstance(fill, dict) else {}
                    fills.append((run, page, pos, *[fill.get(k) for k in FIELDS]))
    return outcomes, fills


# The odd tables hold nulls, repeated attempts and repeated keys.
@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def replayed(spark, tables):
    rows = ingest_jobs.fill_pages(spark, tables).collect()
    return replay(rows)


def test_run_results_and_page_outcomes_match_replay(spark, tables, replayed):
    got = ingest_jobs.page_fetch_outcomes(spark, tables).select(
        "fetch_id", "page", "outcome", "run_result"
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(replayed[0])


def test_concatenated_fills_match_replay(spark, tables, replayed):
    got = ingest_jobs.concat_pages(spark, tables).select("fetch_id", "page", "pos", *FIELDS)
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted(replayed[1], key=str)
    assert len(replayed[1]) > 0
