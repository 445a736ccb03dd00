"""CSV files of many small groups, written to a folder that every machine has mounted.

Without Hadoop's native library, Spark's own writer starts two system processes for each file on such a folder,
to set its permissions. That takes far longer than writing a small file, so the tasks here write the files themselves.
They also find and read them, as Spark's reader keeps a list of all files in the driver.
"""

import csv
import io
import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fillflow.storage import written_back

# How Spark names partition folders: these characters are escaped, and nulls and empty texts have a name of their own.
_ESCAPED = re.compile(r"[\x01-\x1f\"#%'*/:=?\\\x7f{\[\]^]")
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
_PARTS = "folder string, staged string, part string"
_CHUNK = 10_000
_LONGEST_FIELD = 2**31 - 1


def is_mounted(path: str) -> bool:
    return path.startswith("file:")


def _local(path: str) -> str:
    return re.sub("^file:/*", "/", path)


def _folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    escaped = (_ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", v) if v else _NO_VALUE for v in values)
    return "/".join(f"{n}={v}" for n, v in zip(names, escaped, strict=True))


def _values(folder: str) -> list[str | None]:
    """The values that ``_folder`` was given."""
    escaped = (level.partition("=")[2] for level in folder.split("/"))
    return [None if v == _NO_VALUE else re.sub("%([0-9A-F]{2})", lambda c: chr(int(c[1], 16)), v) for v in escaped]


def _header(names: Sequence[str]) -> str:
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerow(names)
    return text.getvalue()


def _staged_parts(root: str, names: list[str], header: str, run: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Write each group of the task's sorted rows to a hidden file in the group's folder."""
    task = TaskContext.get()
    staged, part = f".{run}-{task.taskAttemptId()}", f"part-{task.partitionId():05d}.csv"
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    for values, group in groupby(rows, itemgetter(slice(len(names)))):
        folder = _folder(names, values)
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        with open(f"{root}/{folder}/{staged}", "w", encoding="utf-8", newline="") as out:
            out.write(header)
            out.writelines(f"{row[-1]}\n" for row in group)
        yield {"folder": folder, "staged": staged, "part": part}


def _stage(root: str, names: list[str], header: str, run: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = _staged_parts(root, names, header, run, batches)
    while chunk := list(islice(parts, _CHUNK)):
        yield pa.RecordBatch.from_pylist(chunk)


def _publish(root: str, header: str, groups: Iterator[Row]) -> None:
    """Put the staged files of each group in the place of its earlier ones, of which only the header may stay."""
    for folder, parts in groups:
        at = f"{root}/{folder}"
        earlier = {name for name in os.listdir(at) if not name.startswith(".")}
        for staged, part in parts:
            if os.path.exists(f"{at}/{staged}"):  # else an earlier attempt of this task has moved it
                os.replace(f"{at}/{staged}", f"{at}/{part}")
        for name in earlier - {part for _, part in parts}:
            with open(f"{at}/{name}", "w", encoding="utf-8") as out:
                out.write(header)


def _tasks(spark: SparkSession) -> int:
    """How many tasks share the files. Without a number Spark goes by bytes, and many small files are few bytes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_groups(
    df: DataFrame, line: Column, columns: Sequence[str], path: str, keys: Sequence[str], order: Sequence[Column | str]
) -> None:
    """Write one folder of CSV per group of ``keys``, sorted by ``order``; other groups in ``path`` stay.

    ``line`` is the CSV text of a row, with the fields ``columns``. The files of a large group follow each other in
    order. All files are written before the first one is put in place, so a write that fails in a task changes
    nothing for readers.
    """
    root, header = _local(path), _header(columns)
    spark, by = df.sparkSession, [*keys, *order]
    # Null and empty keys share a folder, so they have to be one group.
    named = df.withColumn("line", line).withColumns({k: F.nullif(F.col(k).cast("string"), F.lit("")) for k in keys})
    texts = named.repartitionByRange(_tasks(spark), *by).sortWithinPartitions(*by).select(*keys, "line")
    stage = partial(_stage, root, list(keys), header, uuid.uuid4().hex)
    parts = written_back(texts.mapInArrow(stage, _PARTS), "group_parts")
    groups = parts.repartition(_tasks(spark), "folder").groupBy("folder").agg(F.collect_list(F.struct("staged", "part")))
    groups.foreachPartition(partial(_publish, root, header))


def _files(root: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The visible files below each folder."""
    folders = (folder for b in batches for folder in b.column(0).to_pylist())
    walked = ((at, name) for folder in folders for at, _, names in os.walk(f"{root}/{folder}") for name in names)
    files = ({"folder": os.path.relpath(at, root), "part": name} for at, name in walked if not name.startswith("."))
    while chunk := list(islice(files, _CHUNK)):
        yield pa.RecordBatch.from_pylist(chunk)


def _rows(root: str, columns: list[str], null: str, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, ...]]:
    csv.field_size_limit(_LONGEST_FIELD)
    for folder, part in (file for b in batches for file in zip(*(c.to_pylist() for c in b.columns), strict=True)):
        values = _values(folder)
        with open(f"{root}/{folder}/{part}", encoding="utf-8", newline="") as text:
            lines = csv.reader(text)
            names = next(lines)
            places = [names.index(c) for c in columns]
            for fields in lines:
                yield *values, *(None if fields[p] == null else fields[p] for p in places)


def _read(root: str, keys: list[str], columns: list[str], null: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = _rows(root, columns, null, batches)
    while chunk := list(islice(rows, _CHUNK)):
        texts = [pa.array(c, pa.string()) for c in zip(*chunk, strict=True)]
        yield pa.RecordBatch.from_arrays(texts, names=[*keys, *columns])


def read_groups(spark: SparkSession, path: str, columns: Sequence[str], keys: Sequence[str], null: str) -> DataFrame:
    """The rows written by ``write_groups``: ``keys``, then the fields ``columns``, all as text; ``null`` marks nulls.

    There are none if nothing was written yet.
    """
    root = _local(path)
    names = os.listdir(root) if os.path.isdir(root) else []
    top = spark.createDataFrame([(name,) for name in names], "folder string")
    files = top.mapInArrow(partial(_files, root), "folder string, part string")
    spread = files.repartition(_tasks(spark))
    schema = ", ".join(f"`{c}` string" for c in [*keys, *columns])
    return spread.mapInArrow(partial(_read, root, list(keys), list(columns), null), schema)
