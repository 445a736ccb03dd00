"""Packing documents into shards of near equal size by longest-processing-time scheduling.

Documents with equal texts stay together. Groups go, largest first, to the
shard with the least bytes so far, which a heap yields.

The schedule never sees more than a bounded number of items. A group with at
least ``1 / (shards * PARCELS)`` of all bytes is an item of its own, and there
can be at most ``shards * PARCELS`` of these. All smaller groups are first
gathered by hash into ``shards * PARCELS`` parcels, and each parcel is an item.
A group larger than an even share of all bytes fills a shard alone and makes
it larger than the others.
"""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fillflow.storage import written_back

PARCELS = 500
ROW_OVERHEAD_BYTES = 16
ROWS_PER_CHUNK = 100_000


def longest_first(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item when items go, largest first, to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard = heap[0]
        out[item] = shard
        heapq.heapreplace(heap, (load + sizes[item], shard))
    return out


def numbered(rows: DataFrame, group: str, order: list[str], chunk_rows: int = ROWS_PER_CHUNK) -> DataFrame:
    """``rows`` with ``slot``, a number from 0 without gaps within each ``group``.

    Rows are numbered within chunks of a group, and each chunk starts where
    the one before it ends, so no task sorts a whole group.
    """
    chunks = rows.count() // chunk_rows + 1
    chunked = rows.withColumn("chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        chunked.groupBy(group, "chunk")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(group, "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "chunk").orderBy(*order))
    return (
        chunked.withColumn("within", within)
        .join(starts, [group, "chunk"])
        .withColumn("slot", F.col("start") + F.col("within") - 1)
        .drop("chunk", "within", "start")
    )


def pack(docs: DataFrame, shards: int) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_OVERHEAD_BYTES``. Null texts
    count as empty. The law is ``bytes``: shards are near equal in bytes, and
    adding a shard means packing anew, so ``grown_shard`` is null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written_back(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD_BYTES)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        ),
        "shard_sizes",
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parcel = F.pmod(F.xxhash64("digest"), F.lit(shards * PARCELS))
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    large = F.col("bytes") * F.lit(shards * PARCELS) >= F.lit(total)
    items = (
        groups.select(F.when(~large, parcel).alias("parcel"), F.when(large, F.col("digest")).alias("whole"), "bytes")
        .groupBy("parcel", "whole")
        .agg(F.sum("bytes").alias("bytes"))
        .orderBy("parcel", "whole")
        .toArrow()
    )
    placed = items.append_column("to", pa.array(longest_first(items.column("bytes").to_pylist(), shards), pa.int32()))
    schedule = docs.sparkSession.createDataFrame(
        placed.select(["parcel", "whole", "to"]),
        T.StructType.fromDDL("parcel long, whole binary, to int"),
    )
    wholes = schedule.where("whole is not null").select(F.col("whole").alias("digest"), F.col("to").alias("own"))
    parcels = schedule.where("whole is null").select("parcel", F.col("to").alias("shared"))
    packed = (
        rows.withColumn("parcel", parcel)
        .join(F.broadcast(wholes), "digest", "left")
        .join(F.broadcast(parcels), "parcel", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"))
    )
    return numbered(packed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
