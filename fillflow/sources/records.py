"""Raw fill records to typed fills in New York time.

Rules:

* Timestamp: the record's ``timeStamp`` read as ISO local time in Chicago and
  converted to New York wall time; null stays null. An account with any time
  that has a zone or offset, does not parse, or falls in a daylight-saving gap
  or overlap fails as a whole: none of its rows are returned.
* Volume: ``lots`` as a whole number ('2.0' is 2). Price, PnL, Fees: decimals
  at the column scale, rounded half up. A row whose numbers do not convert is
  rejected on its own.
* Contract and Side are kept verbatim; nothing is deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.functions.numbers import bad_decimal, bad_whole, money, price, whole_number
from fillflow.functions.times import (
    SOURCE_ZONE,
    TARGET_ZONE,
    convert_zone,
    parse_local,
    with_time_check,
)
from fillflow.schemas import FILL_COLUMNS, MONEY, PRICE

TIME_REASONS = {
    "has_zone": "time_has_zone",
    "unparseable": "time_unparseable",
    "skipped": "time_skipped",
    "repeated": "time_repeated",
}


def _number_reason():
    return (
        F.when(bad_whole(F.col("lots")), F.lit("bad_lots"))
        .when(bad_decimal(F.col("price"), PRICE.precision, PRICE.scale), F.lit("bad_price"))
        .when(bad_decimal(F.col("pl"), MONEY.precision, MONEY.scale), F.lit("bad_pl"))
        .when(bad_decimal(F.col("fees"), MONEY.precision, MONEY.scale), F.lit("bad_fees"))
    )


def classify_records(records: DataFrame, source_zone: str = SOURCE_ZONE) -> DataFrame:
    """Add ``time_problem`` (null when fine) and ``number_reason`` to each record."""
    checked = with_time_check(records, "timeStamp", source_zone, "_problem")
    return (
        checked.withColumn("time_problem", F.when(F.col("_problem") != "ok", F.col("_problem")))
        .withColumn("number_reason", _number_reason())
        .drop("_problem")
    )


def failed_accounts(classified: DataFrame) -> DataFrame:
    """One row per account with a bad time: the first bad time by arrival, and its problem.

    Records without arrival columns are ordered by their time text.
    """
    arrival = [c for c in ("received_at", "record_id") if c in classified.columns]
    # A conditional aggregate rather than a filter: a filter on the computed
    # problem would be pushed below its projection and evaluate it twice.
    bad = F.col("time_problem").isNotNull()
    first = F.min(F.when(bad, F.struct(*arrival, "timeStamp", "time_problem")))
    return (
        classified.groupBy("account_id")
        .agg(first.alias("_first"))
        .where(F.col("_first").isNotNull())
        .select(
            "account_id",
            F.col("_first.timeStamp").alias("first_bad_time"),
            F.col("_first.time_problem").alias("problem"),
        )
    )


def _with_account_failed(classified: DataFrame) -> DataFrame:
    failed = failed_accounts(classified).select("account_id", F.lit(True).alias("account_failed"))
    return classified.join(failed, ["account_id"], "left").withColumn(
        "account_failed", F.coalesce(F.col("account_failed"), F.lit(False))
    )


def to_fills(
    rows: DataFrame,
    source_zone: str = SOURCE_ZONE,
    target_zone: str = TARGET_ZONE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Typed fill columns from raw text columns, then the columns ``carry``, without any filtering.

    A ``_local`` column left by ``classify_records`` is reused as the parsed time.
    """
    local = F.col("_local") if "_local" in rows.columns else parse_local(F.col("timeStamp"))
    return rows.select(
        "account_id",
        convert_zone(local, source_zone, target_zone).alias("Timestamp"),
        F.col("contractName").alias("Contract"),
        F.col("action").alias("Side"),
        whole_number(F.col("lots")).alias("Volume"),
        price(F.col("price")).alias("Price"),
        money(F.col("pl")).alias("PnL"),
        money(F.col("fees")).alias("Fees"),
        *carry,
    )


def normalize_fill_records(
    records: DataFrame,
    source_zone: str = SOURCE_ZONE,
    target_zone: str = TARGET_ZONE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Typed fills of every record that survives the account and number checks, then the columns ``carry``."""
    checked = _with_account_failed(classify_records(records, source_zone))
    kept = checked.where(~F.col("account_failed") & F.col("number_reason").isNull())
    return to_fills(kept, source_zone, target_zone, carry).select(*FILL_COLUMNS, *carry)


def fills_of_sound_accounts(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """What ``normalize_fill_records`` gives for records whose accounts are known to have no bad time."""
    return to_fills(records.where(_number_reason().isNull()), carry=carry)


def fill_record_rejects(records: DataFrame, source_zone: str = SOURCE_ZONE) -> DataFrame:
    """Every record that ``normalize_fill_records`` does not return, with its reason."""
    checked = _with_account_failed(classify_records(records, source_zone))
    time_reason = F.coalesce(
        *[F.when(F.col("time_problem") == k, F.lit(v)) for k, v in TIME_REASONS.items()]
    )
    reason = F.when(
        F.col("account_failed"), F.coalesce(time_reason, F.lit("account_failed"))
    ).otherwise(F.col("number_reason"))
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("record_id", "account_id", "received_at", "reason")
    )


def latest_versions(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per record_id (and ``by``): the latest delivery, ties broken by the greatest field text.

    Text compares by code point and nulls are lowest. ``max`` of a struct
    combines partially on each map task, so a record delivered many times
    never gathers in one task.
    """
    tie = ["timeStamp", "contractName", "action", "lots", "price", "pl", "fees", "extra"]
    best = F.max(F.struct("received_at", *tie, "account_id"))
    return (
        records.groupBy("record_id", *by)
        .agg(best.alias("_best"))
        .select(
            "record_id",
            *by,
            F.col("_best.account_id").alias("account_id"),
            *[F.col(f"_best.{c}").alias(c) for c in tie[:-1]],
            F.col("_best.received_at").alias("received_at"),
            F.col("_best.extra").alias("extra"),
        )
    )
