"""The bounded sample of labelled rows against a plain sort."""

from pyspark.sql import functions as F

from fillflow.llm.sampling import labelled_sample


def test_sample_takes_the_first_keys_of_each_label_by_hash(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).alias("label"), F.lit("x").alias("part"))
    rows = rows.withColumn("label", F.when(F.col("label") < 2, F.col("label")))
    rows = rows.union(spark.createDataFrame([(None, 1, "x")], "doc_id long, label long, part string"))
    found = labelled_sample(rows, "label", 50)
    assert found.columns == rows.columns
    ordered = rows.dropna().orderBy(F.xxhash64("doc_id")).collect()
    want = [r for label in (0, 1) for r in [x for x in ordered if x.label == label][:50]]
    assert sorted(found.collect()) == sorted(want)
    assert labelled_sample(rows.limit(0), "label", 50).count() == 0
