"""Jobs over exported CSV fill files: scan, validate, organise by period, merge by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.functions.text import account_from_file, folder_of
from fillflow.functions.times import month_start, week_start
from fillflow.operators.merge import merge_fills
from fillflow.schemas import FILL_COLUMNS, FILL_NAMES, FILLS
from fillflow.sources.exports import (
    BOM,
    distinct_lines,
    rejected_export_lines,
    typed_export_fills,
    validate_exports,
)
from fillflow.sources.files import read_csv_groups, read_daily_store, write_csv, write_daily_store
from fillflow.storage import read_table, run_folder, written_back

PERIODS = ("day", "week", "month")
PERIOD_GROUP = ["account_id", "period_start"]
ORGANIZED_COLUMNS = [*PERIOD_GROUP, "file_name", "line_no", *FILL_NAMES]


def export_lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "export_lines")


def export_csv_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every data line of every exported file, its fields bound by the file's own header."""
    return validate_exports(export_lines(spark, tables)).select(
        "file_name", "line_no", "n_fields", *FILL_NAMES
    )


def validate_required(spark: SparkSession, tables: str) -> DataFrame:
    """Per data line, the required fields that are missing or malformed (empty when valid)."""
    return validate_exports(export_lines(spark, tables)).select("file_name", "line_no", "errors")


def split_valid(spark: SparkSession, lines: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Valid exported lines as typed fills; malformed lines go to ``quarantine`` when given."""
    # Stored, as a filter on the errors would take every field from its line again for each check that reads it.
    validated = written_back(validate_exports(lines), "validated_lines")
    if quarantine:
        rejected_export_lines(validated, lines).write.mode("overwrite").parquet(quarantine)
    return typed_export_fills(validated)


def split_valid_rows(spark: SparkSession, tables: str) -> DataFrame:
    """The valid exported lines as typed fills; rejected lines are written to a quarantine table."""
    return split_valid(spark, export_lines(spark, tables), run_folder(spark, "export_quarantine"))


def with_periods(fills: DataFrame) -> DataFrame:
    """Add day, week (Monday on or before) and month (its first day) of each fill's time."""
    day = F.col("Timestamp").cast("date")
    return (
        fills.withColumn("day", day)
        .withColumn("week", week_start(day))
        .withColumn("month", month_start(day))
    )


def fill_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid exported fill labelled with its day, week and month."""
    fills = split_valid(spark, export_lines(spark, tables))
    return with_periods(fills).select("file_name", "line_no", "day", "week", "month")


def organize(fills: DataFrame, period: str = "day") -> DataFrame:
    """Valid exported fills with the start of their ``period`` ('day', 'week' or 'month')."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return with_periods(fills).withColumn("period_start", F.col(period)).select(*ORGANIZED_COLUMNS)


def write_periods(organized: DataFrame, path: str) -> None:
    """CSV with header per (account_id, period_start) folder; only present groups are replaced.

    Newest fill first. The files of a large group follow each other in order.
    """
    write_csv(
        organized,
        path,
        order=[F.col("Timestamp").desc()],
        partition_by=PERIOD_GROUP,
        dynamic=True,
    )


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """Organised fills read back from ``write_periods`` output, typed, with the group of each file."""
    text = read_csv_groups(spark, path, ["file_name", "line_no", *FILL_NAMES], PERIOD_GROUP)
    typed = [F.col("period_start").cast("date"), "file_name", F.col("line_no").cast("int")]
    typed += [F.col(f.name).cast(f.dataType) for f in FILLS.fields[1:]]
    return text.select("account_id", *typed)


def organize_export_files(spark: SparkSession, tables: str, period: str = "day") -> DataFrame:
    """The file organiser: combine, validate, quarantine, group by period and save each group."""
    lines = export_lines(spark, tables)
    organized = organize(split_valid(spark, lines, run_folder(spark, "export_quarantine")), period)
    path = run_folder(spark, f"organized_{period}")
    write_periods(written_back(organized, "organized_fills"), path)
    return read_periods(spark, path).select(*ORGANIZED_COLUMNS)


def period_sink(spark: SparkSession, tables: str, period: str = "day") -> DataFrame:
    """What the organiser wrote: per account and period, its rows and first and last time."""
    written = organize_export_files(spark, tables, period)
    return written.groupBy("account_id", "period_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("Timestamp").alias("first_at"),
        F.max("Timestamp").alias("last_at"),
    )


def export_file_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Per exported file: layout, line counts, and how many data lines are valid or rejected."""
    lines = distinct_lines(export_lines(spark, tables))
    stripped = F.regexp_replace(F.col("line"), "\r$", "")
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when((F.col("line_no") > 1) & (stripped == ""), 1)).alias("blank_lines"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.max(F.when(F.col("line_no") == 1, F.regexp_replace(stripped, f"^{BOM}", ""))).alias("header"),
        F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))).alias("has_bom"),
    )
    verdicts = (
        validate_exports(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.when(F.size("errors") == 0, 1)).alias("valid_rows"),
            F.count(F.when(F.size("errors") > 0, 1)).alias("rejected_rows"),
        )
    )
    zero = F.lit(0).cast("long")
    return per_file.join(verdicts, ["file_name"], "left").select(
        "file_name",
        folder_of(F.col("file_name")).alias("folder"),
        account_from_file(F.col("file_name")).alias("account_id"),
        "header",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "crlf",
        "lines",
        "blank_lines",
        F.coalesce("valid_rows", zero).alias("valid_rows"),
        F.coalesce("rejected_rows", zero).alias("rejected_rows"),
    )


def duplicate_export_files(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of two or more exported files with identical content.

    Files are grouped by a content signature (line count and two independent
    order-sensitive sums of line hashes, kept as decimals so they never
    overflow), then every member is checked line by line against the group's
    first file, so a hash collision cannot join two different files.
    """
    lines = distinct_lines(export_lines(spark, tables))
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    signature = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")
    )
    groups = signature.groupBy("lines", "s1", "s2").agg(
        F.min("file_name").alias("first_file"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    members = signature.join(groups, ["lines", "s1", "s2"]).select("file_name", "first_file", "lines")
    mine = lines.join(members, ["file_name"]).select("file_name", "first_file", "lines", "line_no", "line")
    first = lines.select(
        F.col("file_name").alias("first_file"), "line_no", F.col("line").alias("first_line")
    )
    same = (
        mine.join(first, ["first_file", "line_no"], "left")
        .groupBy("file_name", "first_file", "lines")
        .agg(F.count(F.when(F.col("line") == F.col("first_line"), 1)).alias("equal"))
        .where(F.col("equal") == F.col("lines"))
    )
    return (
        same.groupBy("first_file", "lines")
        .agg(F.array_sort(F.collect_list("file_name")).alias("files"))
        .where(F.size("files") >= 2)
        .select("first_file", "files", "lines")
    )


def merged_exports(spark: SparkSession, tables: str) -> DataFrame:
    """The daily merge of every valid exported fill, not written anywhere."""
    return merge_fills(split_valid(spark, export_lines(spark, tables)).select(*FILL_COLUMNS))


def export_daily_merge(spark: SparkSession, tables: str) -> DataFrame:
    """The daily job fed from exported files: merge valid fills and store them by day."""
    path = run_folder(spark, "export_daily_store")
    write_daily_store(merged_exports(spark, tables), path)
    return read_daily_store(spark, path)
