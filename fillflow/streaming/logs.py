"""Micro-batch plumbing shared by the streaming jobs.

Every streaming job here runs ``foreachBatch`` over a file stream with the
``availableNow`` trigger, and keeps its results in *version logs*: Parquet
tables partitioned by ``batch_id``. A batch writes only its own partition
(dynamic overwrite), so a batch replayed after a failure replaces its earlier
attempt and is applied exactly once. The current state of a key is the row of
the greatest batch that wrote it. Progress across restarts is the stream's
checkpoint, kept in the shared folder.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"


def log_path(root: str, name: str) -> str:
    return f"{root}/{name}"


def append_version(df: DataFrame, path: str, batch_id: int, sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the rows of ``batch_id`` in a version log, replacing an earlier attempt.

    Each task writes one file, so the number of files follows the rows. A
    folder per day, say, would take a file per task and day. Readers skip what a
    filter on the columns ``sort_by`` rules out.
    """
    (
        (df.sortWithinPartitions(*sort_by) if sort_by else df)
        .withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All versions in a log; an empty DataFrame of ``schema`` (plus batch_id) before the first write."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as error:  # the log folder does not exist yet
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], full)
        raise


def latest_versions_of(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the rows written by the greatest batch that wrote that key."""
    last = log.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return log.join(last, [*keys, BATCH], "left_semi")


def run_available(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything the stream has now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
