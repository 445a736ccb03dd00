"""Where jobs put what they write, and how tables are found.

Jobs write only under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), each run
in a fresh sub-folder, so that every executor can read what another wrote and
a rerun never clobbers an earlier run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a folder all executors share"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty location for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/fillflow/{job}/{uuid.uuid4().hex}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``, spread over the cluster's cores.

    A table of many files already gives one task per file split. A table
    stored as fewer splits than there are cores (one file of one row group,
    say) would run every step before the first shuffle in that many tasks,
    so it is spread round-robin first.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def written_back(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet to a new folder under the shared folder and read back.

    This cuts the lineage like ``checkpoint()``, but computes ``df`` once:
    an uncached checkpoint computes it for its count and again for its write.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path, compression=compression)
    return spark.read.parquet(path)
