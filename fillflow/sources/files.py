"""CSV files and the daily store: writers and readers that lose nothing.

Spark's CSV writer trims spaces and cuts times to milliseconds unless told
otherwise, and a CSV schema given to the reader binds columns by position. The
helpers here keep spaces, write microseconds, and bind columns by header name.

A null is written as ``\\N``. A text that starts with a backslash gets a second one in front, so no text looks
like a null.
"""

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillflow.schemas import FILLS, MERGED
from fillflow.sources.group_files import is_mounted, read_groups, write_groups

MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": MICROS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    # Without a mark of its own, a null would be read back as empty text or the reverse.
    "nullValue": "\\N",
    "multiLine": "true",
}


def _texts(df: DataFrame, leave_out: Sequence[str]) -> list[str]:
    return [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in leave_out]


def _marked(df: DataFrame, leave_out: Sequence[str]) -> DataFrame:
    """``df`` with a second backslash before texts that start with one."""
    slash = F.lit("\\")
    marked = {c: F.when(F.startswith(c, slash), F.concat(slash, c)).otherwise(F.col(c)) for c in _texts(df, leave_out)}
    return df.withColumns(marked) if marked else df


def unmarked(df: DataFrame, leave_out: Sequence[str] = ()) -> DataFrame:
    """Texts as they were before ``write_csv`` put a second backslash in front."""
    plain = {c: F.regexp_replace(c, r"\A\\", "") for c in _texts(df, leave_out)}
    return df.withColumns(plain) if plain else df


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[Column | str] = (),
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header.

    With ``order`` the rows are globally sorted (range-partitioned, so part
    files follow each other in order). With ``partition_by`` each partition
    folder is sorted by ``order``; a large folder is split over several
    tasks whose files follow each other in order. ``dynamic`` replaces only
    the partition folders present in ``df``.
    """
    if partition_by and dynamic and is_mounted(path):
        columns = [c for c in df.columns if c not in partition_by]
        line = F.to_csv(F.struct(*columns), _CSV_OPTIONS)
        write_groups(_marked(df, partition_by), line, columns, path, partition_by, order)
        return
    if partition_by:
        out = df.repartitionByRange(*partition_by, *order).sortWithinPartitions(
            *partition_by, *order
        )
    else:
        out = df.orderBy(*order) if order else df
    writer = _marked(out, partition_by).write.mode("overwrite").options(**_CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV files with a header, every column as text, bound by header name."""
    paths = [path] if isinstance(path, str) else list(path)
    text = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").option("mode", "FAILFAST")
    return unmarked(text.csv(paths))


def read_csv_groups(spark: SparkSession, path: str, columns: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """``columns`` of the folders that ``write_csv`` made for ``partition_by``, and the values of each folder, as text."""
    if is_mounted(path):
        text = read_groups(spark, path, columns, partition_by, _CSV_OPTIONS["nullValue"])
    else:
        schema = ", ".join(f"`{c}` string" for c in [*columns, *partition_by])
        text = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(path)
    return unmarked(text, partition_by)


def bind(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name from all-text columns and cast them (failing on bad text)."""
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_fills_csv(spark: SparkSession, path: str) -> DataFrame:
    """Fills written by ``write_csv``: columns bound by name whatever their order."""
    return bind(read_csv_text(spark, path), FILLS)


# Which version of each day is current: the greatest one published.
_PUBLISHED = T.StructType([T.StructField("day", T.DateType()), T.StructField("version", T.StringType())])
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def write_daily_store(merged: DataFrame, path: str) -> None:
    """Store merged fills by day, newest row first, replacing only the days present.

    The store is Parquet, so types, nulls and texts come back as they were. The
    rows are written as a new version of their days. One small file, written
    last, makes that version current, so a write that stops half-way changes
    nothing for readers. One job writes to a store at a time.
    """
    spark = merged.sparkSession
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    order = ["day", F.col("Timestamp").desc()]
    rows = f"{path}/rows/{version}"
    (
        merged.withColumn("day", F.col("date"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.partitionBy("day")
        .parquet(rows)
    )
    stored = T.StructType([*MERGED.fields, _PUBLISHED["day"]])
    days = spark.read.schema(stored).parquet(rows).select("day").distinct()
    days.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/published")


def read_daily_store(spark: SparkSession, path: str, schema: T.StructType = MERGED) -> DataFrame:
    """The current merged fills of a store written by ``write_daily_store``; ``schema`` may name further columns."""
    published = spark.read.schema(_PUBLISHED).parquet(f"{path}/published")
    current = published.groupBy("day").agg(F.max("version").alias("version")).collect()
    folders = [f"{path}/rows/{r.version}/day={r.day or _NO_DAY}" for r in current]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def copy_daily_store(spark: SparkSession, path: str, new_path: str, schema: T.StructType = MERGED) -> None:
    """Write the current version of every day to a new store.

    A store keeps the versions that later writes replaced, so that readers can finish. Whoever owns it can
    move to a copy now and then and remove the old folder when no job reads it any more.
    """
    write_daily_store(read_daily_store(spark, path, schema), new_path)
