"""The download job in stages that can stop and restart.

A job folder holds everything a restart needs:

* ``plan``: every run of a valid account with the batch it belongs to. Runs
  are grouped by the period of their first request, so batch ``k`` holds only
  runs requested after those of every earlier batch.
* ``pages``: the pages of those runs, one partition per batch, stored once before the plan.
* ``chosen``: a version log (one partition per batch) of the run each
  account's fills came from after that batch.
* ``fills``: one folder of fills per account, rewritten whole when a batch picks a
  newer run for it.
* ``progress``: one marker per finished batch, written last.

A batch reads its own partition of the pages only, replays their walks, keeps per
account the last successful run with fills, and rewrites just those
accounts' files. Since later batches hold later runs, that run is the
account's current run so far. A batch stopped half way has no marker, so it is
done again on restart; every write it makes replaces its own earlier attempt,
so each run is applied once and each account's file holds the fills of one run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillflow.plans.ingest_jobs import (
    clean_accounts,
    current_runs,
    fill_pages,
    fills_of_runs,
    read_account_fills,
    run_table,
    write_account_fills,
)
from fillflow.schemas import FILLS
from fillflow.sources import pages as P
from fillflow.storage import read_table, run_folder, written_back
from fillflow.streaming.logs import BATCH, append_version, read_log

PLAN_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("first_requested_at", T.TimestampType()),
        T.StructField(BATCH, T.LongType()),
    ]
)
CHOSEN_SCHEMA = T.StructType(
    [T.StructField("account_id", T.StringType()), T.StructField("fetch_id", T.LongType())]
)
PROGRESS_SCHEMA = T.StructType([T.StructField("runs", T.LongType())])

DAY_MICROS = 86_400_000_000


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as error:  # not written yet
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise


def plan_batches(pages: DataFrame, batch_days: int) -> DataFrame:
    """One row per run: its account, first request time and batch (period of the first request)."""
    width = F.lit(batch_days * DAY_MICROS)
    return (
        pages.groupBy("fetch_id")
        .agg(F.first("account_id").alias("account_id"), F.min("requested_at").alias("first_requested_at"))
        .withColumn(BATCH, F.floor(F.unix_micros("first_requested_at") / width).cast("long"))
    )


def _plan(spark: SparkSession, pages: DataFrame, root: str, batch_days: int) -> DataFrame:
    """The run plan of a job folder, written with the pages on the first start and read back on every restart."""
    path = f"{root}/plan"
    plan = _exists(spark, path, PLAN_SCHEMA)
    if plan is None:
        planned = written_back(plan_batches(pages, batch_days).select(*PLAN_SCHEMA.fieldNames()), "run_plan")
        by_batch = pages.join(planned.select("fetch_id", BATCH), ["fetch_id"]).repartitionByRange(BATCH, "fetch_id")
        by_batch.sortWithinPartitions(BATCH).write.mode("overwrite").partitionBy(BATCH).parquet(f"{root}/pages")
        planned.write.mode("overwrite").parquet(path)
        plan = spark.read.schema(PLAN_SCHEMA).parquet(path)
    return plan


def finished_batches(spark: SparkSession, root: str) -> set[int]:
    """Batches whose progress marker is written."""
    log = read_log(spark, f"{root}/progress", PROGRESS_SCHEMA)
    return {r[BATCH] for r in log.select(BATCH).distinct().collect()}


def apply_batch(spark: SparkSession, root: str, batch: int) -> None:
    """Replay the runs of one batch and rewrite the fills of the accounts it changes."""
    batch_pages = P.decoded(spark.read.parquet(f"{root}/pages/{BATCH}={batch}"))
    walked = P.walk(batch_pages)
    runs = run_table(batch_pages, walked)
    chosen = current_runs(runs)
    append_version(chosen.select(*CHOSEN_SCHEMA.fieldNames()), f"{root}/chosen", batch)
    fills = fills_of_runs(batch_pages, chosen, walked)
    if not fills.isEmpty():
        write_account_fills(fills, f"{root}/fills")
    marker = spark.createDataFrame([(runs.count(),)], PROGRESS_SCHEMA)
    append_version(marker, f"{root}/progress", batch)


def resume_ingest(
    spark: SparkSession,
    pages: DataFrame,
    accounts: DataFrame,
    root: str,
    batch_days: int = 7,
    max_batches: int | None = None,
) -> bool:
    """Start or resume the staged download job in ``root``; True once every batch is done.

    ``max_batches`` stops the job after that many batches of this start, as an
    operator would stop it; calling again resumes after the last finished batch.
    """
    valid = clean_accounts(accounts).select("account_id")
    mine = pages.join(valid, ["account_id"], "left_semi")
    plan = _plan(spark, mine, root, batch_days)
    done = finished_batches(spark, root)
    # One row per period of requests: a short list, read on the driver to order the batches.
    todo = sorted(r[BATCH] for r in plan.select(BATCH).distinct().collect() if r[BATCH] not in done)
    for count, batch in enumerate(todo):
        if max_batches is not None and count >= max_batches:
            return False
        apply_batch(spark, root, batch)
    return True


def resumed_fills(spark: SparkSession, root: str) -> DataFrame:
    """Each account's current fills in a job folder."""
    try:
        return read_account_fills(spark, f"{root}/fills")
    except Exception as error:  # no batch has written fills yet
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], FILLS)
        raise


def chosen_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the run its fills came from, after the last batch that changed it."""
    log = read_log(spark, f"{root}/chosen", CHOSEN_SCHEMA)
    last = log.groupBy("account_id").agg(F.max(BATCH).alias(BATCH))
    return log.join(last, ["account_id", BATCH], "left_semi").drop(BATCH)


def resume_page_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """The staged download job over the stored pages: stopped after its first batch, then resumed to the end."""
    root = run_folder(spark, "resume_page_ingest")
    pages = fill_pages(spark, tables)
    accounts = read_table(spark, tables, "accounts")
    if not resume_ingest(spark, pages, accounts, root, max_batches=1):
        resume_ingest(spark, pages, accounts, root)
    return resumed_fills(spark, root)

