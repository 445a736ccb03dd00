"""Bounded samples of labelled rows for fitting classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


# Rows of a label are ranked in so many parts first, so that no task sorts a whole label.
PARTS = 64


def labelled_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """Up to ``per_label`` rows of each label, chosen by the hash of ``key``; rows without a label are left out.

    The rows are chosen from ``key`` and ``label`` alone, so texts of rows
    outside the sample are never sorted or moved.
    """
    order = F.xxhash64(key)
    chosen = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), order.alias("order")).dropna()
    chosen = chosen.withColumn("part", F.pmod("order", F.lit(PARTS)))
    for group in (["label", "part"], ["label"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "key"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= per_label)
    chosen = chosen.select(F.col("key").alias(key)).distinct()
    return rows.where(F.col(label).isNotNull()).join(F.broadcast(chosen), key, "left_semi")
