"""CSV files per group: what is written, replaced and read back."""

import os

from fillflow.sources.files import read_csv_groups, read_csv_text, write_csv
from fillflow.storage import run_folder

TEXTS = [None, "\\N", "\\", '"', '\\"', "a,b", " x ", "two\nlines", "two\r\nlines", "null", "é😀", "", "a=b/c%41:{[", "+"]


def _groups(spark, path):
    return sorted(map(tuple, read_csv_groups(spark, path, ["text", "n"], ["place", "kind"]).collect()), key=str)


def test_every_text_comes_back_with_its_group(spark):
    path = run_folder(spark, "test_group_texts")
    rows = [(text, "k", text, str(n)) for n, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "place string, kind string, text string, n string")
    write_csv(df, path, order=["n"], partition_by=["place", "kind"], dynamic=True)
    # A folder name cannot tell an empty text from a null.
    assert _groups(spark, path) == sorted(((place or None, *rest) for place, *rest in rows), key=str)
    by_spark = read_csv_text(spark, path).select("text", "n").collect()
    assert sorted(map(tuple, by_spark), key=str) == sorted((row[2:] for row in rows), key=str)


def test_a_group_is_one_file_and_replaced_alone(spark):
    path = run_folder(spark, "test_group_files")
    first = spark.range(3000).selectExpr("string(id % 300) place", "'k' kind", "'old' text", "string(id) n")
    write_csv(first.coalesce(1), path, partition_by=["place", "kind"], dynamic=True)
    found = [names for _, _, names in os.walk(path.removeprefix("file:")) if names]
    # No file has a second one with its check sum: each would cost two processes more.
    assert len(found) == 300 and all(len(names) == 1 for names in found)

    again = spark.createDataFrame([("7", "k", "new", "1")], first.schema)
    write_csv(again, path, partition_by=["place", "kind"], dynamic=True)
    rows = _groups(spark, path)
    assert [row for row in rows if row[0] == "7"] == [("7", "k", "new", "1")]
    assert len(rows) == 2991
    assert read_csv_text(spark, path).count() == 2991


def test_files_of_a_large_group_follow_each_other(spark):
    path = run_folder(spark, "test_group_order")
    rows = spark.range(20_000).selectExpr("'a' place", "'k' kind", "'x' text", "id n")
    write_csv(rows, path, order=["n"], partition_by=["place", "kind"], dynamic=True)
    folder = f"{path.removeprefix('file:')}/place=a/kind=k"
    found = []
    for name in sorted(os.listdir(folder)):
        with open(f"{folder}/{name}") as lines:
            assert next(lines) == "text,n\n"
            found += [int(line.split(",")[1]) for line in lines]
    assert len(os.listdir(folder)) > 1
    assert found == list(range(20_000))
