"""Lot matches, rolls, drawdowns and fee shares against plain Python over the stored fills."""

from collections import defaultdict, deque
from decimal import Decimal

import pytest

from fillflow.operators import segments
from fillflow.plans import position_reports, store_trips


@pytest.fixture(params=["whole groups", "blocks"])
def both_ways(request, monkeypatch):
    if request.param == "blocks":
        monkeypatch.setattr(segments, "GROUP_ROWS", 3)
        monkeypatch.setattr(position_reports, "LOTS_IN_BLOCK", 5)


def stored(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def queue_matches(fills):
    """First in, first out with a queue of open fills for each side."""
    groups = defaultdict(list)
    for f in fills:
        if f["Volume"] > 0:
            groups[f["account_id"], f["Contract"]].append(f)
    out = []
    for key, group in groups.items():
        group.sort(key=lambda f: (f["Timestamp"], f["Side"], f["Price"]))
        queues = {True: deque(), False: deque()}
        for place, f in enumerate(group):
            mine, left = f["Side"] == "Buy", f["Volume"]
            while left and queues[not mine]:
                first = queues[not mine][0]
                lots = min(left, first[2])
                buy, sell = (f, first[1]) if mine else (first[1], f)
                points = sell["Price"] - buy["Price"]
                kind = "Short" if mine else "Long"
                ends = (buy["Timestamp"], buy["Price"], sell["Timestamp"], sell["Side"], sell["Price"])
                out.append((*key, *ends, lots, kind, points))
                left -= lots
                first[2] -= lots
                if not first[2]:
                    queues[not mine].popleft()
            if left:
                queues[mine].append([place, f, left])
    return sorted(out, key=repr)


@pytest.mark.parametrize("table", ["daily_store", "swing_store"])
def test_lots_match_like_a_queue(spark, sf0001, both_ways, table):
    found = position_reports.match_lots(spark.read.parquet(f"{sf0001}/{table}.parquet"))
    assert rows(found) == queue_matches(stored(spark, sf0001, table))


def test_drawdowns_follow_the_trips(spark, sf0001, both_ways):
    trips = defaultdict(list)
    for r in store_trips.store_round_trips(spark, sf0001).collect():
        trips[r.account_id].append((r.date, r.trip, Decimal(str(r.PnL)).quantize(Decimal("0.01"))))
    want = []
    for account, held in trips.items():
        result = high = worst = Decimal("0.00")
        low = (None, None)
        for date, trip, earned in sorted(held):
            result += earned
            high = max(high, result)
            if high - result > worst:
                worst, low = high - result, (date, trip)
        want.append((account, len(held), result, high, worst, *low))
    assert rows(position_reports.account_drawdowns(spark, sf0001)) == sorted(want, key=repr)


def expected_rolls(fills, held):
    letters = "FGHJKMNQUVXZ"
    net = defaultdict(int)
    for f in fills:
        net[f["account_id"], f["Contract"], f["date"]] += f["Volume"] if f["Side"] == "Buy" else -f["Volume"]
    position, moves = defaultdict(int), defaultdict(list)
    for (account, contract, date), change in sorted(net.items(), key=lambda i: i[0][2]):
        before = position[account, contract]
        after = position[account, contract] = before + change
        if len(contract) > 2 and contract[-2] in letters and contract[-1] in "0123456789":
            for kind, sign in (("Long", 1), ("Short", -1)):
                moved = max(sign * after, 0) - max(sign * before, 0)
                moves[account, date, contract[:-2], kind].append((contract, moved))
    out = []
    for (account, date, _, kind), changes in moves.items():
        for old, fall in changes:
            for new, rise in changes:
                months = (int(new[-1]) - int(old[-1])) * 12 + letters.index(new[-2]) - letters.index(old[-2])
                if fall < 0 < rise and 1 <= months % 120 <= 59:
                    mixed = any({old, new} <= c for c in held[account, date].values())
                    out.append((account, date, old, new, kind, min(-fall, rise), mixed))
    return sorted(out, key=repr)


def test_rolls_follow_positions_over_days_without_fills(spark, sf0001):
    fills = stored(spark, sf0001, "swing_store")
    held, groups = defaultdict(lambda: defaultdict(set)), defaultdict(list)
    for f in fills:
        groups[f["account_id"], f["date"]].append(f)
    for day, group in groups.items():
        position, contracts = 0, set()
        for trip, f in enumerate(sorted(group, key=lambda f: (f["Timestamp"], f["Contract"], f["Side"], f["Price"]))):
            position += f["Volume"] if f["Side"] == "Buy" else -f["Volume"]
            contracts.add(f["Contract"])
            if position == 0:
                held[day][trip], contracts = contracts, set()
    want = expected_rolls(fills, held)
    assert len(want) > 10 and {r[-1] for r in want} == {True, False}
    assert rows(position_reports.contract_roll_gaps(spark, sf0001)) == want


def test_fee_share_covers_closed_trips_only(spark, sf0001):
    sums = defaultdict(lambda: [set(), Decimal(0), Decimal(0)])
    for r in store_trips.labelled_store(spark, sf0001).where("closed").collect():
        month = sums[r.account_id, r.date.replace(day=1)]
        month[0].add((r.date, r.trip))
        month[1] += r.PnL
        month[2] += r.Fees
    want = {k: (len(t), p, f, float(f) / float(p) if p else None) for k, (t, p, f) in sums.items()}
    found = {(r[0], r[1]): tuple(r[2:]) for r in position_reports.trip_fee_share(spark, sf0001).collect()}
    assert found == want
