"""One complete daily store from every source of fills at hand."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fillflow.operators.merge import merge_fills
from fillflow.plans.export_jobs import merged_exports
from fillflow.plans.ingest_jobs import current_fills
from fillflow.plans.records_jobs import ACCOUNT_DAY, merged_records
from fillflow.schemas import MERGED, MERGED_COLUMNS
from fillflow.sources.files import read_daily_store, write_daily_store
from fillflow.storage import read_table, run_folder, written_back

SOURCED = T.StructType([*MERGED.fields, T.StructField("source", T.StringType())])


def latest_source_days(sources: dict[str, DataFrame]) -> DataFrame:
    """Merged fills with their ``source``; each account-day comes whole from the last source that has it.

    The sources are computed once and stored together. The last source of each account-day is then an
    aggregate over three columns, so loading any number of them takes one pass instead of one rewrite of the
    store for each. Fills of different sources are never added up.
    """
    ranked = [
        rows.select(*MERGED_COLUMNS, F.lit(name).alias("source"), F.lit(rank).alias("rank"))
        for rank, (name, rows) in enumerate(sources.items())
    ]
    loaded = written_back(reduce(DataFrame.unionByName, ranked), "backfill_sources")
    last = loaded.groupBy(*ACCOUNT_DAY).agg(F.max("rank").alias("rank"))
    return loaded.join(last, [*ACCOUNT_DAY, "rank"], "left_semi").select(*SOURCED.fieldNames())


def backfill_daily_store(spark: SparkSession, tables: str) -> DataFrame:
    """Old store, exported files, bulk records and downloads as one store by day, later sources replacing earlier ones."""
    path = run_folder(spark, "complete_store")
    sources = {
        "store": read_table(spark, tables, "daily_store"),
        "exports": merged_exports(spark, tables),
        "records": merged_records(spark, tables),
        "api": merge_fills(current_fills(spark, tables)),
    }
    write_daily_store(latest_source_days(sources), path)
    return read_daily_store(spark, path, SOURCED)
