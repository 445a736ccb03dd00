"""The corpus pipeline: documents in, cleaned documents with their token ids out.

Each stage takes the session, the documents that the stage before kept, and the
folder of the input tables. It is written as Parquet and read again before the
next one starts, so a failure costs one stage.

1. Language identification drops documents without a letter in them.
2. Exact deduplication keeps one document of each text.
3. The shingle join keeps one document of each group of near duplicates.
4. Benchmark decontamination drops documents that hold a benchmark item.
5. Encoding adds the token ids of a sampled segmentation.

All stages but the last return the columns of ``documents``, whatever their names. A ``doc_id`` may be
missing or repeated, so stages 2 to 4 number the rows and decide by that number.
Of equal texts the longest stays, then the one with the smallest ``doc_id``. Of near duplicates
the one with the smallest ``doc_id`` stays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillflow.llm import exact_dedup, jaccard_join, language_kernel, piece_sampling, queries, template_leaks
from fillflow.storage import run_folder, written_back


def _numbered(docs: DataFrame) -> DataFrame:
    """``row``, a number for each row, and ``document``, its columns; stored so that every later step sees the same numbers."""
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return written_back(numbered, "numbered_documents", compression="zstd")


def _by_number(rows: DataFrame) -> DataFrame:
    """The numbered rows as operators take them, with the number as their id."""
    return rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of the numbered rows less those whose number is a ``doc_id`` of ``dropped``."""
    numbers = written_back(dropped.select(F.col("doc_id").alias("row")).distinct(), "dropped_documents")
    return rows.join(numbers, "row", "left_anti").select("document.*")


def _all_but_first(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The numbers of all rows but the first of each group, by ``order`` and then ``doc_id``.

    ``groups`` has ``doc_id``, which is the row's number, and ``group``. Only groups of several rows need be in it.
    """
    doc_id = F.col("document.doc_id")
    places = rows.select("row", F.struct(*order, doc_id.isNull().alias("none"), doc_id.alias("id"), "row").alias("place"))
    members = written_back(groups.withColumnRenamed("doc_id", "row").join(places, "row"), "document_groups")
    first = members.groupBy("group").agg(F.min("place").alias("place")).select(F.col("place.row").alias("row"))
    return members.join(first, "row", "left_anti").select(F.col("row").alias("doc_id"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which a language can be identified: all that have a letter."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = language_kernel.identify(docs, language_kernel.train(docs), {"others": others}, text_as="text")
    columns = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]
    return found.where("has_letters").select(*columns)


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the longest, then the smallest ``doc_id``."""
    rows = _numbered(docs)
    copies = exact_dedup.deduplicate(_by_number(rows)).where("group_size > 1")
    longest = -F.coalesce(F.length("document.text"), F.lit(0))
    groups = copies.select("doc_id", F.col("keep_id").alias("group"))
    return _without(rows, _all_but_first(rows, groups, longest.alias("longest")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the smallest ``doc_id``."""
    rows = _numbered(docs)
    found = jaccard_join.near_duplicates(_by_number(rows))
    return _without(rows, _all_but_first(rows, found.select("doc_id", F.col("component_id").alias("group"))))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an item of the table ``benchmark``, also with other numbers, names or units."""
    rows = _numbered(docs)
    return _without(rows, template_leaks.leaks(_by_number(rows), queries.table(spark, sf_dir, "benchmark")))


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with ``pieces``, the token ids of a sampled segmentation; replaces a column of that name."""
    return piece_sampling.encode(docs, queries.vocabulary(), F.col("doc_id"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_each_text),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_items),
    ("token encoding", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
