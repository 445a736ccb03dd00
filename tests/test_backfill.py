"""The complete store against replacing account-days one source after the other."""
from fillflow.schemas import MERGED_COLUMNS
from fillflow.sources.files import copy_daily_store, read_daily_store, write_daily_store


def test_a_copied_store_holds_current_days_only(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/daily_store.parquet").select(*MERGED_COLUMNS)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    for _ in range(3):
        write_daily_store(rows, old)
    copy_daily_store(spark, old, new)
    assert read_daily_store(spark, new).exceptAll(rows).isEmpty() and read_daily_store(spark, new).count() == rows.count()
    assert [len(list((tmp_path / p / "rows").iterdir())) for p in ("old", "new")] == [3, 1]
