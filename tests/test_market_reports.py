"""Position values and price excursions against plain Python over the stored fills."""

from collections import defaultdict, deque

import pytest

from fillflow.operators import segments
from fillflow.plans import market_reports


@pytest.fixture(params=["whole groups", "blocks"])
def both_ways(request, monkeypatch):
    if request.param == "blocks":
        monkeypatch.setattr(segments, "GROUP_ROWS", 3)
        monkeypatch.setattr(market_reports, "LOTS_IN_BLOCK", 5)


def stored(spark, folder):
    fills = [r.asDict() for r in spark.read.parquet(f"{folder}/swing_store.parquet").collect()]
    return sorted(fills, key=lambda f: (f["Timestamp"], f["Side"], f["Price"]))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected_values(fills):
    """Queues of single lots, looked at after each day."""
    fills = [f for f in fills if f["Volume"] > 0]
    days = defaultdict(list)
    for f in fills:
        days[f["Timestamp"].date()].append(f)
    queues, prices, out = defaultdict(deque), {}, []
    for day in sorted(days):
        for f in days[day]:
            queue, sign = queues[f["account_id"], f["Contract"]], 1 if f["Side"] == "Buy" else -1
            for _ in range(f["Volume"]):
                if queue and queue[0][0] != sign:
                    queue.popleft()
                else:
                    queue.append((sign, f["Timestamp"], f["Price"]))
            at = (f["Timestamp"], f["Price"])
            prices[f["Contract"]] = max(at, prices.get(f["Contract"], at))
        for (account, contract), queue in queues.items():
            if queue:
                sign, opened, _ = queue[0]
                price, cost = prices[contract][1], sum(p for _, _, p in queue)
                points = sign * (len(queue) * price - cost)
                out.append((account, contract, day, sign * len(queue), opened, cost, price, points))
    return sorted(out, key=repr)


def test_open_lots_are_valued_on_every_day(spark, sf0001, both_ways):
    want = expected_values(stored(spark, sf0001))
    assert len(want) > 100 and {r[3] > 0 for r in want} == {True, False}
    assert rows(market_reports.open_position_values(spark, sf0001)) == want


def expected_excursions(fills):
    market, groups = defaultdict(list), defaultdict(list)
    for f in fills:
        market[f["Contract"]].append((f["Timestamp"], f["Price"]))
        groups[f["account_id"], f["Contract"]].append(f)
    out = []
    for (account, contract), group in groups.items():
        position, trip, held = 0, 1, []
        for f in group:
            position += f["Volume"] if f["Side"] == "Buy" else -f["Volume"]
            held.append(f)
            if position == 0:
                entry, first, last = held[0]["Price"], held[0]["Timestamp"], f["Timestamp"]
                seen = [(t, p) for t, p in market[contract] if first <= t <= last]
                high, low = max(p for _, p in seen), min(p for _, p in seen)
                kind = "Short" if held[0]["Side"] == "Sell" else "Long"
                up, down = high - entry, entry - low
                for_it, against, worst = (up, down, low) if kind == "Long" else (down, up, high)
                at = min(t for t, p in seen if p == worst)
                out.append((account, contract, trip, kind, entry, high, low, for_it, against, at))
                trip, held = trip + 1, []
    return sorted(out, key=repr)


def test_excursions_cover_all_prices_of_the_contract(spark, sf001, both_ways):
    want = expected_excursions(stored(spark, sf001))
    assert len(want) > 100 and any(r[8] > 0 for r in want)
    assert rows(market_reports.trip_excursions(spark, sf001)) == want


def test_empty_store(spark, sf0001):
    none = spark.read.parquet(f"{sf0001}/swing_store.parquet").limit(0)
    assert market_reports.value_positions(none).count() == 0
    assert market_reports.price_excursions(none).count() == 0
