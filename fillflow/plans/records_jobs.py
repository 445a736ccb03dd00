"""Jobs over bulk fill records: normalising, checking, deduplicating and the daily merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.functions.times import (
    SOURCE_ZONE,
    TARGET_ZONE,
    convert_zone,
    instant_micros,
    parse_local,
    time_problem,
    with_time_check,
)
from fillflow.operators.merge import merge_fills
from fillflow.operators.segments import groups_fit, spread_groups
from fillflow.operators.trips import round_trips
from fillflow.schemas import FILL_COLUMNS, MERGED_COLUMNS, MONEY_SUM
from fillflow.sources.files import (
    read_daily_store,
    read_fills_csv,
    write_csv,
    write_daily_store,
)
from fillflow.sources.records import (
    failed_accounts,
    fill_record_rejects,
    latest_versions,
    normalize_fill_records,
    classify_records,
)
from fillflow.storage import read_table, run_folder, written_back

MAX_DELAY_SECONDS = 3600
ACCOUNT_DAY = ["account_id", "date"]
RECORD_FIELDS = ["timeStamp", "contractName", "action", "lots", "price", "pl", "fees"]


def fill_records(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "fill_records")


def normalized_fills(spark: SparkSession, tables: str) -> DataFrame:
    """Typed New York fills of every record that passes the time and number checks."""
    return normalize_fill_records(fill_records(spark, tables))


def normalize_records(spark: SparkSession, tables: str) -> DataFrame:
    """The typed fills; rejected records and accounts with a bad time are written to tables of their own."""
    record_rejects(spark, tables).write.parquet(run_folder(spark, "record_quarantine"))
    failed_record_accounts(spark, tables).write.parquet(run_folder(spark, "failed_accounts"))
    return normalized_fills(spark, tables)


def record_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """The records the normaliser sets aside, with the reason for each."""
    return fill_record_rejects(fill_records(spark, tables))


def failed_record_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts whose records contain a bad time, with the first bad time by arrival."""
    return failed_accounts(classify_records(fill_records(spark, tables)))


def fill_time_check(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct time text per account with its problem and New York time."""
    records = fill_records(spark, tables).where(F.col("timeStamp").isNotNull())
    counted = records.groupBy("account_id", "timeStamp").agg(F.count(F.lit(1)).alias("rows"))
    problem = time_problem(F.col("timeStamp"))
    return counted.select(
        "account_id",
        "timeStamp",
        problem.alias("problem"),
        F.when(problem == "ok", convert_zone(parse_local(F.col("timeStamp")))).alias("ny_time"),
        "rows",
    )


def dedupe_fill_records(spark: SparkSession, tables: str) -> DataFrame:
    """The latest delivered version of each broker fill, written as a table and read back."""
    path = run_folder(spark, "dedupe_fill_records")
    latest_versions(fill_records(spark, tables)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_latest_versions(existing: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge later deliveries into a table of latest versions by record_id.

    The held version and the new deliveries compete under the same rule, so
    merging in batches gives the same table as one pass over everything.
    """
    return latest_versions(existing.unionByName(deliveries.select(*existing.columns)))


def fill_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Broker fills delivered in more than one version."""
    version = ["account_id", *RECORD_FIELDS, "extra"]
    per_version = (
        fill_records(spark, tables)
        .groupBy("record_id", *version)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        per_version.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("deliveries"),
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
        )
        .where(F.col("versions") >= 2)
    )


def duplicate_fill_suspects(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of identical fills within an account, which the daily merge would double count."""
    key = ["account_id", *RECORD_FIELDS]
    # Distinct ids are counted after a first aggregate on (key, record_id),
    # so a group of many copies is combined map-side before any shuffle.
    per_id = fill_records(spark, tables).groupBy(*key, "record_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy(*key)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("ids"))
        .where(F.col("copies") > 1)
    )


def late_fills(spark: SparkSession, tables: str) -> DataFrame:
    """Per New York date, fills that arrived more than an hour after they happened."""
    checked = with_time_check(fill_records(spark, tables))
    ok = F.col("time_problem") == "ok"
    delay_us = F.unix_micros(F.col("received_at")) - instant_micros(F.col("_local"), SOURCE_ZONE)
    # Rows that are not 'ok' fall in a null date and are dropped after the
    # aggregate; filtering first would evaluate the time checks twice.
    dated = checked.select(
        F.when(ok, convert_zone(F.col("_local"), SOURCE_ZONE, TARGET_ZONE).cast("date")).alias("date"),
        F.when(ok, delay_us).alias("delay_us"),
    )
    return (
        dated.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.count(F.when(F.col("delay_us") > MAX_DELAY_SECONDS * 1_000_000, 1)).alias("late"),
            F.expr("max(delay_us) div 1000000").alias("max_delay_seconds"),
        )
        .where(F.col("date").isNotNull())
    )


def merged_records(spark: SparkSession, tables: str) -> DataFrame:
    """The daily merge of every normalised fill record, not written anywhere."""
    return merge_fills(normalized_fills(spark, tables))


def daily_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The daily job: merge normalised fills and store them as one folder per New York day."""
    path = run_folder(spark, "daily_store")
    write_daily_store(merged_records(spark, tables), path)
    return read_daily_store(spark, path)


def daily_file_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, volume and fees the daily job writes per account and day."""
    return merged_records(spark, tables).groupBy(*ACCOUNT_DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Volume").cast("long").alias("volume"),
        F.sum("Fees").cast(MONEY_SUM).alias("fees"),
    )


def replace_account_days(store: DataFrame, new: DataFrame) -> DataFrame:
    """The store after a rerun: every new row, plus old rows of account-days the rerun lacks."""
    touched = new.select(*ACCOUNT_DAY).distinct()
    kept = store.join(touched, ACCOUNT_DAY, "left_anti")
    return new.select(*MERGED_COLUMNS).unionByName(kept.select(*MERGED_COLUMNS))


def upsert_store(spark: SparkSession, store_path: str, new: DataFrame) -> None:
    """Rerun the daily job into a store folder, replacing each touched account-day.

    Only the days that receive new rows are rewritten, each whole (its other
    accounts' rows carried over). Readers see all of them change at once.
    Running it twice with the same input gives the same store.
    """
    new = written_back(new.select(*MERGED_COLUMNS), "upsert_rows")
    store = read_daily_store(spark, store_path)
    days = new.select("date").distinct()
    touched_days = store.join(days, ["date"], "left_semi")
    write_daily_store(replace_account_days(touched_days, new), store_path)


def upsert_daily_store(spark: SparkSession, tables: str) -> DataFrame:
    """Rerun the daily job over the fill records into a copy of the existing store."""
    path = run_folder(spark, "daily_store")
    write_daily_store(read_table(spark, tables, "daily_store").select(*MERGED_COLUMNS), path)
    upsert_store(spark, path, merged_records(spark, tables))
    return read_daily_store(spark, path)


def store_vs_records_days(spark: SparkSession, tables: str) -> DataFrame:
    """Plan a rerun: which account-days the records would add, replace or leave alone."""
    def per_day(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy(*ACCOUNT_DAY).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum("Volume").cast("long").alias(f"{prefix}_volume"),
        )

    store = per_day(read_table(spark, tables, "daily_store"), "store")
    new = per_day(merged_records(spark, tables), "new")
    both = store.join(new, ACCOUNT_DAY, "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        *ACCOUNT_DAY,
        F.coalesce("store_rows", zero).alias("store_rows"),
        F.coalesce("new_rows", zero).alias("new_rows"),
        F.coalesce("store_volume", zero).alias("store_volume"),
        F.coalesce("new_volume", zero).alias("new_volume"),
        F.when(F.col("store_rows").isNotNull() & F.col("new_rows").isNotNull(), "replace")
        .when(F.col("new_rows").isNotNull(), "add")
        .otherwise("keep")
        .alias("action"),
    )


def raw_fills_to_round_trips(raw: DataFrame) -> DataFrame:
    """Round trips per account-day of raw fill rows: normalise, merge, cut, summarise.

    A New York day holds times of two Chicago days at most, so counting the raw days bounds it. Account-days that fit in
    a task are dealt to as many tasks as the rows need, once for both the merge and the trips.
    """
    day = F.substring("timeStamp", 1, 10)
    tasks = groups_fit(raw, ["account_id", day], together=2)
    fills = normalize_fill_records(raw).withColumn("date", F.col("Timestamp").cast("date"))
    return round_trips(merge_fills(spread_groups(fills, ACCOUNT_DAY, tasks)), whole=min(tasks, 1))


def fills_to_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """End to end from fill records to round trips for every account and day, nothing written."""
    return raw_fills_to_round_trips(fill_records(spark, tables))


def dedupe_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per account-day, merged volume due to repeated or superseded deliveries."""
    records = fill_records(spark, tables)

    def per_day(raw: DataFrame, prefix: str) -> DataFrame:
        merged = merge_fills(normalize_fill_records(raw))
        return merged.groupBy(*ACCOUNT_DAY).agg(
            F.sum("Volume").cast("long").alias(f"{prefix}_volume"),
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
        )

    everything = per_day(records, "all")
    deduped = per_day(latest_versions(records), "dedup")
    zero = F.lit(0).cast("long")
    both = everything.join(deduped, ACCOUNT_DAY, "full_outer")
    return both.select(
        *ACCOUNT_DAY,
        F.coalesce("all_volume", zero).alias("all_volume"),
        F.coalesce("dedup_volume", zero).alias("dedup_volume"),
        (F.coalesce("all_volume", zero) - F.coalesce("dedup_volume", zero)).alias("extra_volume"),
        F.coalesce("all_rows", zero).alias("all_rows"),
        F.coalesce("dedup_rows", zero).alias("dedup_rows"),
    )


def approx_active_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Per New York date: fills, and approximate distinct accounts and contracts (within 5%)."""
    fills = normalized_fills(spark, tables).where(F.col("Timestamp").isNotNull())
    return fills.groupBy(F.col("Timestamp").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("fills"),
        F.approx_count_distinct("account_id", 0.01).alias("accounts"),
        F.approx_count_distinct("Contract", 0.01).alias("contracts"),
    )


def fills_csv_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Save normalised fills as CSV with a header, newest first, and read them back by name."""
    fills = normalized_fills(spark, tables)
    path = run_folder(spark, "fills_csv")
    out = fills.select(*FILL_COLUMNS[1:], "account_id")
    if out.isEmpty():
        return fills.limit(0)
    write_csv(out, path, order=[F.col("Timestamp").desc_nulls_last()])
    return read_fills_csv(spark, path).select(*FILL_COLUMNS)
