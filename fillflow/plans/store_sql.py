"""Reference SQL (DuckDB dialect) stating what the store jobs return.

Tests compare each job with its statement over the same Parquet tables,
registered as views under their names. The statements use plain windows over
whole groups: simple to read, and the blocked running sums of the jobs must
give the same rows.
"""

_BY_SIDE = """
       round_even(CAST(sum(Price * 100) FILTER (Side = 'Sell') AS DOUBLE)
                  / count(*) FILTER (Side = 'Sell'), 0) / 100 AS sell_mean,
       round_even(CAST(sum(Price * 100) FILTER (Side = 'Buy') AS DOUBLE)
                  / count(*) FILTER (Side = 'Buy'), 0) / 100 AS buy_mean"""


def trips_sql(source: str, by: list[str], order: list[str]) -> str:
    """Trip summary rows of ``source`` per ``by`` group, ordered by ``order``; helper columns kept."""
    part = ", ".join(by)
    ords = ", ".join(order)
    contract = "" if "Contract" in by else f"arg_max(Contract, ({ords})) AS Contract,"
    return f"""
WITH src AS ({source}),
pos AS (
  SELECT *, sum(CASE WHEN Side = 'Buy' THEN Volume ELSE -Volume END) OVER (
              PARTITION BY {part} ORDER BY {ords}
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS position
  FROM src
),
seg AS (
  SELECT *,
         1 + sum(CASE WHEN position = 0 THEN 1 ELSE 0 END) OVER (
               PARTITION BY {part} ORDER BY {ords}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - CASE WHEN position = 0 THEN 1 ELSE 0 END AS trip,
         sum(CASE WHEN position = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY {part}) AS flats
  FROM pos
),
trips AS (
  SELECT {part}, CAST(trip AS BIGINT) AS trip, {contract}
         CASE WHEN arg_min(Side, ({ords})) = 'Sell' THEN 'Short' ELSE 'Long' END AS Type,
         strftime(min(Timestamp), '%m/%d/%Y %H:%M:%S') AS EnteredAt,
         strftime(max(Timestamp), '%m/%d/%Y %H:%M:%S') AS ExitedAt,
         CAST(sum(Volume) AS BIGINT) AS Size,
         {_BY_SIDE},
         CAST(round_even(sum(PnL) - sum(Fees), 2) AS DOUBLE) AS PnL,
         count(*) AS fills,
         min(Timestamp) AS first_ts, max(Timestamp) AS last_ts,
         min(date) AS first_date,
         list_sort(list(DISTINCT Contract)) AS contract_list
  FROM seg
  WHERE trip <= flats
  GROUP BY {part}, trip
)
"""


STORE = "SELECT * FROM daily_store"
DAY_ORDER = ["Timestamp", "Contract", "Side", "Price"]
CONTRACT_ORDER = ["Timestamp", "Side", "Price"]
TRIP_COLS = "Contract, Type, EnteredAt, ExitedAt, Size, sell_mean AS EntryPrice, buy_mean AS ExitPrice, PnL"

ROUND_TRIPS_SQL = (
    trips_sql(STORE, ["account_id", "date"], DAY_ORDER)
    + f"SELECT account_id, date, trip, {TRIP_COLS} FROM trips"
)

ROUND_TRIPS_BY_DIRECTION_SQL = (
    trips_sql(STORE, ["account_id", "date"], DAY_ORDER)
    + """SELECT account_id, date, trip, Contract, Type, EnteredAt, ExitedAt, Size,
       CASE WHEN Type = 'Long' THEN buy_mean ELSE sell_mean END AS EntryPrice,
       CASE WHEN Type = 'Long' THEN sell_mean ELSE buy_mean END AS ExitPrice, PnL
FROM trips"""
)

ROUND_TRIPS_BY_CONTRACT_SQL = (
    trips_sql(STORE, ["account_id", "Contract"], CONTRACT_ORDER)
    + """SELECT account_id, Contract, trip, Type, EnteredAt, ExitedAt, Size,
       sell_mean AS EntryPrice, buy_mean AS ExitPrice, PnL FROM trips"""
)

ROUND_TRIPS_BY_CONTRACT_DAY_SQL = (
    trips_sql(STORE, ["account_id", "date", "Contract"], CONTRACT_ORDER)
    + """SELECT account_id, date, Contract, trip, Type, EnteredAt, ExitedAt, Size,
       sell_mean AS EntryPrice, buy_mean AS ExitPrice, PnL FROM trips"""
)

OVERNIGHT_ROUND_TRIPS_SQL = (
    trips_sql(STORE, ["account_id"], DAY_ORDER)
    + f"SELECT account_id, trip, first_date AS date, {TRIP_COLS} FROM trips"
)

_LATEST = """SELECT s.* FROM daily_store s
JOIN (SELECT account_id, max(date) AS date FROM daily_store GROUP BY account_id) m
  USING (account_id, date)"""

LATEST_DAY_ROUND_TRIPS_SQL = (
    trips_sql(_LATEST, ["account_id", "date"], DAY_ORDER)
    + f"SELECT account_id, date, trip, {TRIP_COLS} FROM trips"
)

LATEST_DAY_SCAN_SQL = f"""
SELECT account_id, max(date) AS latest_date, count(*) AS rows FROM ({_LATEST}) GROUP BY account_id
"""

TRIP_DURATIONS_SQL = (
    trips_sql(STORE, ["account_id", "date"], DAY_ORDER)
    + """SELECT account_id, date, trip, CAST(fills AS BIGINT) AS fills,
       CAST(epoch_us(last_ts) - epoch_us(first_ts) AS BIGINT) AS held_us, Type FROM trips"""
)

MIXED_CONTRACT_TRIPS_SQL = (
    trips_sql(STORE, ["account_id", "date"], DAY_ORDER)
    + """SELECT account_id, date, trip, CAST(len(contract_list) AS BIGINT) AS contracts,
       contract_list, Contract FROM trips WHERE len(contract_list) >= 2"""
)

_DAY_TRIPS = trips_sql(STORE, ["account_id", "date"], DAY_ORDER)

RUNNING_POSITION_SQL = (
    _DAY_TRIPS
    + "SELECT account_id, Timestamp, Contract, Side, Price, CAST(position AS BIGINT) AS position FROM pos"
)

TRIP_SEGMENTS_SQL = (
    _DAY_TRIPS
    + """SELECT account_id, Timestamp, Contract, Side, Price, CAST(trip AS BIGINT) AS trip,
       trip <= flats AS closed FROM seg"""
)

OPEN_TAILS_SQL = (
    _DAY_TRIPS
    + """SELECT account_id, date, count(*) AS rows, CAST(sum(Volume) AS BIGINT) AS volume,
       CAST(arg_max(position, (Timestamp, Contract, Side, Price)) AS BIGINT) AS end_position,
       min(Timestamp) AS first_at
FROM seg WHERE trip > flats GROUP BY account_id, date"""
)

TRIP_FILL_DETAIL_SQL = (
    _DAY_TRIPS
    + """SELECT s.account_id, s.Timestamp, s.Contract, s.Side, s.Price, s.Volume, s.date,
       CAST(s.trip AS BIGINT) AS trip, t.Type, t.Size, t.PnL AS trip_pnl
FROM seg s JOIN trips t ON s.account_id = t.account_id AND s.date = t.date AND s.trip = t.trip"""
)

VOLUME_RECONCILIATION_SQL = (
    _DAY_TRIPS
    + """SELECT account_id, date, CAST(sum(Volume) AS BIGINT) AS volume,
       CAST(coalesce(sum(Volume) FILTER (trip <= flats), 0) AS BIGINT) AS trip_size,
       CAST(coalesce(sum(Volume) FILTER (trip > flats), 0) AS BIGINT) AS tail_volume,
       sum(Volume) = coalesce(sum(Volume) FILTER (trip <= flats), 0)
                     + coalesce(sum(Volume) FILTER (trip > flats), 0) AS balanced
FROM seg GROUP BY account_id, date"""
)

END_OF_DAY_POSITIONS_SQL = """
SELECT account_id, date, Contract,
       CAST(sum(CASE WHEN Side = 'Buy' THEN Volume ELSE -Volume END) AS BIGINT) AS net,
       max(Timestamp) AS last_at
FROM daily_store GROUP BY account_id, date, Contract
HAVING sum(CASE WHEN Side = 'Buy' THEN Volume ELSE -Volume END) <> 0
"""

DAILY_ACCOUNT_PNL_SQL = (
    _DAY_TRIPS
    + """SELECT account_id, date, count(*) AS trips,
       count(*) FILTER (Type = 'Long') AS long_trips, count(*) FILTER (Type = 'Short') AS short_trips,
       count(*) FILTER (PnL > 0) AS winners, count(*) FILTER (PnL < 0) AS losers,
       CAST(sum(Size) AS BIGINT) AS size, CAST(sum(CAST(PnL AS DECIMAL(20,2))) AS DOUBLE) AS net_pnl
FROM trips GROUP BY account_id, date"""
)

ACCOUNT_PERFORMANCE_SQL = (
    _DAY_TRIPS
    + """SELECT account_id, count(*) AS trips, count(DISTINCT date) AS days,
       count(*) FILTER (PnL > 0) AS winners,
       count(*) FILTER (PnL > 0) / count(*) AS win_rate,
       CAST(sum(CAST(PnL AS DECIMAL(20,2))) AS DOUBLE) AS net_pnl,
       CAST(sum(CAST(PnL AS DECIMAL(20,2))) AS DOUBLE) / count(*) AS avg_pnl,
       max(PnL) AS best_pnl, min(PnL) AS worst_pnl, CAST(sum(Size) AS BIGINT) AS size
FROM trips GROUP BY account_id"""
)

CONTRACT_TRIP_STATS_SQL = (
    _DAY_TRIPS
    + """SELECT Contract, count(*) AS trips, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (Type = 'Long') AS long_trips, count(*) FILTER (Type = 'Short') AS short_trips,
       CAST(sum(Size) AS BIGINT) AS size, CAST(sum(CAST(PnL AS DECIMAL(20,2))) AS DOUBLE) AS net_pnl
FROM trips GROUP BY Contract"""
)

WEEKLY_ACCOUNT_PNL_SQL = (
    _DAY_TRIPS
    + """SELECT account_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS trips,
       count(DISTINCT date) AS days, CAST(sum(Size) AS BIGINT) AS size,
       CAST(sum(CAST(PnL AS DECIMAL(20,2))) AS DOUBLE) AS net_pnl
FROM trips GROUP BY ALL"""
)

MONTHLY_ACCOUNT_PNL_SQL = (
    _DAY_TRIPS
    + """, m AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS trips,
         sum(CAST(PnL AS DECIMAL(20,2))) AS net
  FROM trips GROUP BY ALL
), f AS (
  SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS fills,
         CAST(sum(Volume) AS BIGINT) AS volume, CAST(sum(Fees) AS DECIMAL(28,4)) AS fees
  FROM daily_store GROUP BY ALL
)
SELECT f.account_id, f.month, coalesce(m.trips, 0) AS trips,
       coalesce(CAST(m.net AS DOUBLE), 0.0) AS net_pnl, f.fills, f.volume, f.fees
FROM f LEFT JOIN m USING (account_id, month)"""
)

TOP_ACCOUNTS_BY_MONTH_SQL = f"""
WITH monthly AS ({MONTHLY_ACCOUNT_PNL_SQL})
SELECT month, CAST(rank AS INTEGER) AS rank, account_id, trips, net_pnl FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY net_pnl DESC, account_id) AS rank
  FROM monthly WHERE trips > 0
) WHERE rank <= 10
"""

DAILY_FILL_ACTIVITY_SQL = """
SELECT account_id, date, count(*) AS rows, count(DISTINCT Contract) AS contracts,
       CAST(coalesce(sum(Volume) FILTER (Side = 'Buy'), 0) AS BIGINT) AS buy_volume,
       CAST(coalesce(sum(Volume) FILTER (Side = 'Sell'), 0) AS BIGINT) AS sell_volume,
       CAST(coalesce(sum(Volume) FILTER (Side NOT IN ('Buy', 'Sell')), 0) AS BIGINT) AS other_volume,
       CAST(sum(PnL) AS DECIMAL(28,4)) AS gross_pnl, CAST(sum(Fees) AS DECIMAL(28,4)) AS fees,
       min(Timestamp) AS first_at, max(Timestamp) AS last_at
FROM daily_store GROUP BY account_id, date
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT account_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days,
       count(DISTINCT Contract) AS contracts, count(*) AS rows, CAST(sum(Volume) AS BIGINT) AS volume
FROM daily_store GROUP BY account_id
"""
