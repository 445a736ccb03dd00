"""The download job and its reports: accounts, page replay, run results and current fills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.functions.text import clean_account_id
from fillflow.operators.merge import merge_fills
from fillflow.operators.trips import round_trips
from fillflow.schemas import FILL_COLUMNS, FILLS
from fillflow.sources import pages as P
from fillflow.sources.files import (
    bind,
    read_csv_groups,
    read_daily_store,
    write_csv,
    write_daily_store,
)
from fillflow.sources.records import classify_records, to_fills
from fillflow.storage import read_table, run_folder, written_back


def fill_pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fill_pages")


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """One row per acceptable account number: entries and first time entered."""
    cleaned = accounts.withColumn("account_id", clean_account_id(F.col("account_ref")))
    return (
        cleaned.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("added_at").alias("first_added_at"))
    )


def valid_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """The typed account numbers, stripped of white space, that are all digits; once each."""
    return clean_accounts(read_table(spark, tables, "accounts"))


def page_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored 200 answer decoded into its fill count and paging total."""
    return P.decode_pages(fill_pages(spark, tables))


def page_fetch_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Each run's page requests replayed with the retry rule: pages obtained and how the run ended."""
    return P.fetch_outcomes(fill_pages(spark, tables))


def page_cutoff(spark: SparkSession, tables: str) -> DataFrame:
    """Per run, the last page the paging rule reads (HTTP failures ignored) and the fills kept."""
    return P.cutoff(fill_pages(spark, tables))


def concat_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every fill object of every read page of each completed run, repeats kept."""
    return P.concat_fills(fill_pages(spark, tables))


def page_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running count of fills fetched after each read page of each run."""
    return P.running_page_counts(fill_pages(spark, tables))


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def request_status_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of requests and status: attempts, runs and retries."""
    attempts = P.distinct_attempts(fill_pages(spark, tables))
    return attempts.groupBy(utc_date(F.col("requested_at")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct("fetch_id").alias("runs"),
        F.count(F.when(F.col("attempt") > 1, 1)).alias("retries"),
    )


def run_checks(raw: DataFrame) -> DataFrame:
    """Per run: its fill count and whether any fill has a bad time or a bad number."""
    checked = classify_records(raw)
    return checked.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("fills"),
        F.max(F.col("time_problem").isNotNull()).alias("bad_time"),
        F.max(F.col("number_reason").isNotNull()).alias("bad_number"),
    )


def run_table(pages: DataFrame, walked: DataFrame) -> DataFrame:
    """One row per run: account, first and last request time, walk result and conversion checks.

    ``walked`` is the walk over ``pages``.
    """
    times = pages.groupBy("fetch_id").agg(
        F.first("account_id").alias("account_id"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    results = walked.select("fetch_id", "run_result").distinct()
    checks = run_checks(P.concat_fills(pages, walked=walked))
    runs = times.join(results, ["fetch_id"], "left").join(checks, ["fetch_id"], "left")
    converts = ~F.coalesce(F.col("bad_time"), F.lit(False)) & ~F.coalesce(
        F.col("bad_number"), F.lit(False)
    )
    # One small row per run, read by several later steps: written once and read back.
    return written_back(
        runs.withColumn("fills", F.coalesce("fills", F.lit(0).cast("long"))).withColumn(
            "succeeded", (F.col("run_result") == "done") & converts
        ),
        "run_table",
    )


def current_runs(runs: DataFrame) -> DataFrame:
    """Per account: its last successful run with at least one fill, by first request time."""
    good = runs.where(F.col("succeeded") & (F.col("fills") > 0))
    return good.groupBy("account_id").agg(
        F.max_by("fetch_id", F.struct("first_requested_at", "fetch_id")).alias("fetch_id")
    )


def account_fills(pages: DataFrame) -> DataFrame:
    """The fills of each account's current run, converted to typed New York fills."""
    pages = P.decoded(pages)
    walked = P.walk(pages)
    return fills_of_runs(pages, current_runs(run_table(pages, walked)), walked)


def fills_of_runs(pages: DataFrame, chosen: DataFrame, walked: DataFrame) -> DataFrame:
    """The typed fills of the runs in ``chosen``; ``pages`` may be decoded already."""
    mine = pages.join(chosen.select("fetch_id"), ["fetch_id"], "left_semi")
    fills = to_fills(P.concat_fills(mine, walked=walked)).select(*FILL_COLUMNS)
    return written_back(fills, "current_fills")


def _valid_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The pages of valid accounts' runs (account text matched exactly)."""
    accounts = valid_accounts(spark, tables).select("account_id")
    return fill_pages(spark, tables).join(accounts, ["account_id"], "left_semi")


def write_account_fills(fills: DataFrame, path: str) -> None:
    """One folder of fills CSV per account, newest first; the files of a busy account follow each other in order."""
    write_csv(
        fills.withColumn("account", F.col("account_id")),
        path,
        order=[F.col("Timestamp").desc_nulls_last()],
        partition_by=["account"],
        dynamic=True,
    )


def read_account_fills(spark: SparkSession, path: str) -> DataFrame:
    return bind(read_csv_groups(spark, path, FILL_COLUMNS, ["account"]), FILLS)


def current_fills(spark: SparkSession, tables: str) -> DataFrame:
    """The fills of every valid account's current run."""
    return account_fills(_valid_pages(spark, tables))


def ingest_account_fills(spark: SparkSession, tables: str) -> DataFrame:
    """The download job: each valid account's current fills, one folder per account, read back."""
    fills = current_fills(spark, tables)
    path = run_folder(spark, "account_fills")
    if fills.isEmpty():
        return fills
    write_account_fills(fills, path)
    return read_account_fills(spark, path)


def account_fetch_status(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid account: its runs, how many succeeded, and which one supplies its fills."""
    accounts = valid_accounts(spark, tables).select("account_id")
    pages = fill_pages(spark, tables).join(accounts, ["account_id"], "left_semi")
    pages = P.decoded(pages)
    runs = run_table(pages, P.walk(pages))
    current = current_runs(runs).join(runs.select("fetch_id", "fills"), ["fetch_id"])
    per_account = runs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("succeeded"), 1)).alias("done_runs"),
        F.count(F.when(~F.col("succeeded") | F.col("succeeded").isNull(), 1)).alias("failed_runs"),
        F.max("last_requested_at").alias("last_requested_at"),
    )
    zero = F.lit(0).cast("long")
    return (
        accounts.join(per_account, ["account_id"], "left")
        .join(current.withColumnRenamed("fetch_id", "current_fetch_id"), ["account_id"], "left")
        .select(
            "account_id",
            F.coalesce("runs", zero).alias("runs"),
            F.coalesce("done_runs", zero).alias("done_runs"),
            F.coalesce("failed_runs", zero).alias("failed_runs"),
            "current_fetch_id",
            F.coalesce(F.col("fills"), zero).alias("current_fills"),
            "last_requested_at",
        )
    )


def failed_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Every failing run with the page where it failed and the first reason."""
    pages = P.decoded(fill_pages(spark, tables))
    walked = P.walk(pages)
    last = walked.groupBy("fetch_id").agg(
        F.max_by(F.struct("page", "outcome", "status", "valid_json", "account_id"), "page").alias("_l"),
        F.first("run_result").alias("run_result"),
    )
    l = F.col("_l")
    walk_reason = (
        F.when(F.col("run_result") == "incomplete", "incomplete")
        .when(l["status"].isin(*P.RETRIED), "retries_exhausted")
        .when((l["status"] == 200) & ~l["valid_json"], "bad_json")
        .otherwise(F.concat(F.lit("http_"), l["status"].cast("string")))
    )
    walk_failures = last.where(F.col("run_result") != "done").select(
        "fetch_id", l["account_id"].alias("account_id"), l["page"].alias("page"), walk_reason.alias("reason")
    )
    done = last.where(F.col("run_result") == "done").select("fetch_id")
    checks = run_checks(P.concat_fills(pages, walked=walked).join(done, ["fetch_id"], "left_semi"))
    accounts = pages.groupBy("fetch_id").agg(F.first("account_id").alias("account_id"))
    conversion = (
        checks.where(F.col("bad_time") | F.col("bad_number"))
        .join(accounts, ["fetch_id"])
        .select(
            "fetch_id",
            "account_id",
            F.lit(None).cast("int").alias("page"),
            F.when(F.col("bad_time"), "bad_time").otherwise("bad_number").alias("reason"),
        )
    )
    return walk_failures.unionByName(conversion)


def full_chain_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """All three steps for every valid account: download, merge by day, round trips of every day.

    Each step writes its output to the shared folder and the next step reads
    it back, so a lost executor never recomputes the whole chain.
    """
    from fillflow.plans.store_trips import stored_trips, write_round_trips

    fills_path = run_folder(spark, "account_fills")
    fills = current_fills(spark, tables)
    if fills.isEmpty():
        return round_trips(merge_fills(fills))
    write_account_fills(fills, fills_path)
    store_path = run_folder(spark, "daily_store")
    write_daily_store(merge_fills(read_account_fills(spark, fills_path)), store_path)
    trips = stored_trips(read_daily_store(spark, store_path))
    return write_round_trips(trips, run_folder(spark, "round_trips"))
