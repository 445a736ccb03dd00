"""Texts that a CSV file could mistake for a null, or lose."""

from fillflow.sources.files import read_csv_text, write_csv


def test_every_text_and_null_comes_back(spark, tmp_path):
    texts = [None, "", "\\N", "\\", "\\\\N", "a\\N", "N", '"', '\\"', "a,b", " x ", "two\nlines", "null", "é😀"]
    rows = spark.createDataFrame(list(enumerate(texts)), "place int, text string").selectExpr("*", "text AS other")
    for folder, options in (("flat", {}), ("parts", {"partition_by": ["place"]})):
        path = str(tmp_path / folder)
        write_csv(rows, path, **options)
        found = read_csv_text(spark, path).selectExpr("int(place) place", "text", "other").collect()
        assert sorted(map(tuple, found)) == [(i, t, t) for i, t in enumerate(texts)]
