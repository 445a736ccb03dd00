"""Reports over accounts and stored pages against plain Python over the same rows."""

import json
from collections import Counter, defaultdict

from fillflow.plans import ingest_jobs

BUSY = {429, 500, 502, 503, 504}


def test_typed_account_numbers(spark, sf0001):
    want = defaultdict(list)
    for r in spark.read.parquet(f"{sf0001}/accounts.parquet").collect():
        if r.account_ref.strip().isdigit():
            want[r.account_ref.strip()].append(r.added_at)
    found = {r.account_id: (r.entries, r.first_added_at) for r in ingest_jobs.valid_accounts(spark, sf0001).collect()}
    assert found == {a: (len(t), min(t)) for a, t in want.items()}


def test_requests_by_day_and_status(spark, sf0001):
    attempts, runs, retries = Counter(), defaultdict(set), Counter()
    for r in spark.read.parquet(f"{sf0001}/fill_pages.parquet").selectExpr("*", "string(requested_at) AS asked").collect():
        key = r.asked[:10], r.status
        attempts[key] += 1
        runs[key].add(r.fetch_id)
        retries[key] += r.attempt > 1
    found = ingest_jobs.request_status_summary(spark, sf0001).collect()
    assert {(str(r.day), r.status): (r.attempts, r.runs, r.retries) for r in found} == {
        k: (n, len(runs[k]), retries[k]) for k, n in attempts.items()
    }


def read_pages(pages):
    """Page numbers and numbers of fills that the walk over one run reads."""
    page = 1
    while page in pages:
        busy = 0
        for status, body in pages[page]:
            busy += status in BUSY
            if status not in BUSY or busy == 4:
                break
        try:
            account = json.loads(body).get("account") or {} if status == 200 else None
        except ValueError:
            account = None
        if account is None:
            return
        fills, total = len(account.get("trades") or []), (account.get("tradesPagination") or {}).get("totalPages")
        yield page, fills
        if not fills or total is None or page >= total:
            return
        page += 1


def test_running_count_of_fetched_fills(spark, sf0001):
    runs = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{sf0001}/fill_pages.parquet").orderBy("fetch_id", "page", "attempt").collect():
        runs[r.fetch_id][r.page].append((r.status, r.body))
    want = set()
    for run, pages in runs.items():
        so_far = 0
        for page, fills in read_pages(pages):
            so_far += fills
            want.add((run, page, fills, so_far))
    found = ingest_jobs.page_row_counts(spark, sf0001).select("fetch_id", "page", "page_trades", "fetched_so_far").collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want
