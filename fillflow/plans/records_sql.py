"""Reference SQL (DuckDB dialect) stating what the fill-record jobs return."""

from fillflow.plans.store_sql import DAY_ORDER, TRIP_COLS, trips_sql

_ISO_LOCAL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
_ISO_ZONED = _ISO_LOCAL + r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

# Each record with its Chicago wall time (local), time problem and number problem.
CLASSIFIED_SQL = f"""
SELECT r.*, t.local,
  CASE WHEN r.timeStamp IS NULL THEN NULL
       WHEN regexp_full_match(r.timeStamp, '{_ISO_ZONED}') THEN 'has_zone'
       WHEN t.local IS NULL THEN 'unparseable'
       WHEN CAST(timezone('America/Chicago', timezone('America/Chicago', t.local)) AS TIMESTAMP) <> t.local
         THEN 'skipped'
       WHEN CAST(timezone('America/Chicago', timezone('America/Chicago', t.local) + INTERVAL 1 HOUR) AS TIMESTAMP) = t.local
         OR CAST(timezone('America/Chicago', timezone('America/Chicago', t.local) - INTERVAL 1 HOUR) AS TIMESTAMP) = t.local
         THEN 'repeated'
       ELSE 'ok' END AS problem,
  CASE WHEN r.lots IS NOT NULL AND (TRY_CAST(r.lots AS DECIMAL(38,10)) IS NULL
            OR TRY_CAST(r.lots AS DECIMAL(38,10)) <> floor(TRY_CAST(r.lots AS DECIMAL(38,10)))) THEN 'bad_lots'
       WHEN r.price IS NOT NULL AND TRY_CAST(r.price AS DECIMAL(18,8)) IS NULL THEN 'bad_price'
       WHEN r.pl IS NOT NULL AND TRY_CAST(r.pl AS DECIMAL(18,4)) IS NULL THEN 'bad_pl'
       WHEN r.fees IS NOT NULL AND TRY_CAST(r.fees AS DECIMAL(18,4)) IS NULL THEN 'bad_fees'
  END AS number_reason
FROM fill_records r,
LATERAL (SELECT CASE WHEN regexp_full_match(r.timeStamp, '{_ISO_LOCAL}')
                     THEN TRY_CAST(replace(r.timeStamp, 'T', ' ') AS TIMESTAMP) END AS local) t
"""

_CHECKED = f"""
WITH c AS ({CLASSIFIED_SQL}),
failed AS (SELECT DISTINCT account_id FROM c WHERE problem IN ('has_zone', 'unparseable', 'skipped', 'repeated')),
checked AS (SELECT c.*, f.account_id IS NOT NULL AS account_failed
            FROM c LEFT JOIN failed f USING (account_id))
"""

NORMALIZED_FILLS_SQL = (
    _CHECKED
    + """SELECT account_id,
       CAST(timezone('America/New_York', timezone('America/Chicago', local)) AS TIMESTAMP) AS Timestamp,
       contractName AS Contract, action AS Side,
       CAST(TRY_CAST(lots AS DECIMAL(38,10)) AS BIGINT) AS Volume,
       TRY_CAST(price AS DECIMAL(18,8)) AS Price, TRY_CAST(pl AS DECIMAL(18,4)) AS PnL,
       TRY_CAST(fees AS DECIMAL(18,4)) AS Fees
FROM checked WHERE NOT account_failed AND number_reason IS NULL"""
)

FILL_RECORD_REJECTS_SQL = (
    _CHECKED
    + """SELECT record_id, account_id, received_at,
       CASE WHEN account_failed THEN
              CASE problem WHEN 'has_zone' THEN 'time_has_zone' WHEN 'unparseable' THEN 'time_unparseable'
                           WHEN 'skipped' THEN 'time_skipped' WHEN 'repeated' THEN 'time_repeated'
                           ELSE 'account_failed' END
            ELSE number_reason END AS reason
FROM checked WHERE account_failed OR number_reason IS NOT NULL"""
)

FILL_TIME_CHECK_SQL = f"""
WITH c AS ({CLASSIFIED_SQL})
SELECT account_id, timeStamp, any_value(problem) AS problem,
       any_value(CASE WHEN problem = 'ok' THEN
         CAST(timezone('America/New_York', timezone('America/Chicago', local)) AS TIMESTAMP) END) AS ny_time,
       count(*) AS rows
FROM c WHERE timeStamp IS NOT NULL GROUP BY account_id, timeStamp
"""

DEDUPE_FILL_RECORDS_SQL = """
SELECT record_id, account_id, timeStamp, contractName, action, lots, price, pl, fees, received_at, extra
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at DESC, timeStamp DESC NULLS LAST, contractName DESC NULLS LAST,
             action DESC NULLS LAST, lots DESC NULLS LAST, price DESC NULLS LAST, pl DESC NULLS LAST,
             fees DESC NULLS LAST, extra DESC NULLS LAST, account_id DESC NULLS LAST) AS rn
  FROM fill_records
) WHERE rn = 1
"""

FILL_CORRECTIONS_SQL = """
WITH v AS (
  SELECT record_id, account_id, timeStamp, contractName, action, lots, price, pl, fees, extra,
         count(*) AS n, min(received_at) AS f, max(received_at) AS l
  FROM fill_records GROUP BY ALL
)
SELECT record_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS deliveries,
       min(f) AS first_received_at, max(l) AS last_received_at
FROM v GROUP BY record_id HAVING count(*) >= 2
"""

DUPLICATE_FILL_SUSPECTS_SQL = """
SELECT account_id, timeStamp, contractName, action, lots, price, pl, fees,
       count(*) AS copies, count(DISTINCT record_id) AS ids
FROM fill_records GROUP BY ALL HAVING count(*) > 1
"""

LATE_FILLS_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
d AS (
  SELECT CAST(timezone('America/New_York', timezone('America/Chicago', local)) AS DATE) AS date,
         epoch_us(received_at) - epoch_us(timezone('America/Chicago', local)) AS delay_us
  FROM c WHERE problem = 'ok'
)
SELECT date, count(*) AS fills, count(*) FILTER (delay_us > 3600000000) AS late,
       CAST(trunc(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY date
"""

DAILY_MERGE_SQL = f"""
WITH n AS ({NORMALIZED_FILLS_SQL})
SELECT account_id, Timestamp, Contract, Side, Price,
       CAST(coalesce(sum(Volume), 0) AS BIGINT) AS Volume,
       CAST(coalesce(sum(PnL), 0) AS DECIMAL(18,4)) AS PnL,
       CAST(coalesce(sum(Fees), 0) AS DECIMAL(18,4)) AS Fees,
       CAST(Timestamp AS DATE) AS date
FROM n
WHERE account_id IS NOT NULL AND Timestamp IS NOT NULL AND Contract IS NOT NULL
  AND Side IS NOT NULL AND Price IS NOT NULL
GROUP BY account_id, Timestamp, Contract, Side, Price
"""

DAILY_FILE_COUNTS_SQL = f"""
SELECT account_id, date, count(*) AS rows, CAST(sum(Volume) AS BIGINT) AS volume,
       CAST(sum(Fees) AS DECIMAL(28,4)) AS fees
FROM ({DAILY_MERGE_SQL}) GROUP BY account_id, date
"""

UPSERT_DAILY_STORE_SQL = f"""
WITH new AS ({DAILY_MERGE_SQL})
SELECT * FROM new
UNION ALL
SELECT s.account_id, s.Timestamp, s.Contract, s.Side, s.Price, s.Volume, s.PnL, s.Fees, s.date
FROM daily_store s
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.account_id = s.account_id AND new.date = s.date)
"""

STORE_VS_RECORDS_DAYS_SQL = f"""
WITH s AS (SELECT account_id, date, count(*) AS n, CAST(sum(Volume) AS BIGINT) AS v
           FROM daily_store GROUP BY ALL),
m AS (SELECT account_id, date, count(*) AS n, CAST(sum(Volume) AS BIGINT) AS v
      FROM ({DAILY_MERGE_SQL}) GROUP BY ALL)
SELECT coalesce(s.account_id, m.account_id) AS account_id, coalesce(s.date, m.date) AS date,
       coalesce(s.n, 0) AS store_rows, coalesce(m.n, 0) AS new_rows,
       coalesce(s.v, 0) AS store_volume, coalesce(m.v, 0) AS new_volume,
       CASE WHEN s.n IS NOT NULL AND m.n IS NOT NULL THEN 'replace'
            WHEN m.n IS NOT NULL THEN 'add' ELSE 'keep' END AS action
FROM s FULL OUTER JOIN m ON s.account_id = m.account_id AND s.date = m.date
"""

FILLS_TO_ROUND_TRIPS_SQL = (
    trips_sql(DAILY_MERGE_SQL, ["account_id", "date"], DAY_ORDER)
    + f"SELECT account_id, date, trip, {TRIP_COLS} FROM trips"
)

_DEDUPED_MERGE_SQL = DAILY_MERGE_SQL.replace(
    "FROM fill_records r,", f"FROM ({DEDUPE_FILL_RECORDS_SQL}) r,"
)

DEDUPE_IMPACT_SQL = f"""
WITH a AS (SELECT account_id, date, CAST(sum(Volume) AS BIGINT) AS v, count(*) AS n
           FROM ({DAILY_MERGE_SQL}) GROUP BY ALL),
d AS (SELECT account_id, date, CAST(sum(Volume) AS BIGINT) AS v, count(*) AS n
      FROM ({_DEDUPED_MERGE_SQL}) GROUP BY ALL)
SELECT coalesce(a.account_id, d.account_id) AS account_id, coalesce(a.date, d.date) AS date,
       coalesce(a.v, 0) AS all_volume, coalesce(d.v, 0) AS dedup_volume,
       coalesce(a.v, 0) - coalesce(d.v, 0) AS extra_volume,
       coalesce(a.n, 0) AS all_rows, coalesce(d.n, 0) AS dedup_rows
FROM a FULL OUTER JOIN d ON a.account_id = d.account_id AND a.date = d.date
"""

FILLS_CSV_ROUNDTRIP_SQL = NORMALIZED_FILLS_SQL

ACTIVE_ACCOUNTS_EXACT_SQL = f"""
SELECT CAST(Timestamp AS DATE) AS date, count(*) AS fills, count(DISTINCT account_id) AS accounts,
       count(DISTINCT Contract) AS contracts
FROM ({NORMALIZED_FILLS_SQL}) WHERE Timestamp IS NOT NULL GROUP BY ALL
"""
