"""Downloading fill pages from the broker's paged API.

The caller supplies the connection, so that sessions, credentials and addresses
stay outside the library: a function that takes an account's row and returns a function
from a page number to the HTTP status and the body. Every answer becomes a row, failed
attempts included, and the jobs over stored pages read the result.

A request that raises a connection error is retried like a busy server and stored with
status ``NO_ANSWER`` and the error's text. An account that keeps failing ends there; the others go on.
"""

import datetime as dt
import http.client
import json
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.sources.pages import MAX_RETRIED_ANSWERS, NO_ANSWER, RETRIED
from fillflow.storage import written_back

Request = Callable[[int], tuple[int, str | None]]
Connect = Callable[[dict], Request]

_ANSWERS = pa.schema(
    [
        ("fetch_id", pa.int64()),
        ("account_id", pa.string()),
        ("page", pa.int32()),
        ("attempt", pa.int32()),
        ("requested_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)


def has_next(body: str | None, page: int) -> bool:
    """Whether an answered page holds fills and names a later last page."""
    try:
        account = json.loads(body)["account"]
        return bool(account["trades"]) and page < float(account["tradesPagination"]["totalPages"])
    except (KeyError, TypeError, ValueError):
        return False


def _asked(request: Request, page: int) -> tuple[int, str | None]:
    try:
        return request(page)
    except (OSError, http.client.HTTPException) as error:
        return NO_ANSWER, f"{type(error).__name__}: {error}"


def answers(request: Request, pause: float) -> Iterator[dict]:
    """Every answer of one account's download, in order; the pause doubles with each retry of a page."""
    page = attempt = 1
    while True:
        asked = dt.datetime.now(dt.UTC)
        status, body = _asked(request, page)
        yield {"page": page, "attempt": attempt, "requested_at": asked, "status": status, "body": body}
        if status in RETRIED and attempt < MAX_RETRIED_ANSWERS:
            time.sleep(pause * 2 ** (attempt - 1))
            attempt += 1
        elif status == 200 and has_next(body, page):
            page, attempt = page + 1, 1
        else:
            return


def download_pages(
    accounts: DataFrame, connect: Connect, run: str, at_once: int = 8, pause: float = 1.0
) -> DataFrame:
    """The stored answers of one download of every ``account_id``, written to the shared folder.

    ``connect`` gets each account's row once, with any further columns of ``accounts``, such as a region or the name
    of a secret. ``run`` names the download and, with the account, gives each ``fetch_id``.
    At most ``at_once`` requests are open at a time. An account whose task is
    lost is downloaded again from its first page.
    """
    names = ["fetch_id", "account_id"]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                account = batch.slice(at, 1).to_pylist()[0]
                for answer in answers(connect(account), pause):
                    yield pa.RecordBatch.from_pylist([{n: account[n] for n in names} | answer], schema=_ANSWERS)

    wanted = accounts.where("account_id is not null").dropDuplicates(["account_id"])
    runs = wanted.withColumn("fetch_id", F.xxhash64("account_id", F.lit(run)))
    schema = (
        "fetch_id long, account_id string, page int, attempt int, requested_at timestamp, status int, body string"
    )
    return written_back(runs.repartition(at_once, "account_id").mapInArrow(fetch, schema), "downloaded_pages")
