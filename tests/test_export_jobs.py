"""Jobs over exported files against plain Python over the same lines."""

import csv
import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from fillflow.plans import export_jobs
from fillflow.schemas import FILL_NAMES

REQUIRED = ["Timestamp", "Contract", "Side", "Volume", "Price"]


def number(text):
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def time_of(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", text):
        try:
            return dt.datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def errors_of(fields, n_fields, n_names):
    found = ["field_count"] if n_fields != n_names else []
    found += [f"missing_{n}" for n in REQUIRED if fields[n] is None]
    if fields["Timestamp"] and not time_of(fields["Timestamp"]):
        found.append("bad_timestamp")
    if fields["Volume"] and (number(fields["Volume"]) is None or number(fields["Volume"]) % 1):
        found.append("bad_volume")
    return found + [f"bad_{n.lower()}" for n in ("Price", "PnL", "Fees") if fields[n] and number(fields[n]) is None]


@pytest.fixture(scope="module")
def files(spark, sf0001):
    """Per file, its lines by number."""
    held = defaultdict(dict)
    for r in spark.read.parquet(f"{sf0001}/export_lines.parquet").collect():
        held[r.file_name][r.line_no] = r.line
    return held


@pytest.fixture(scope="module")
def scanned(files):
    """Per data line: number of fields, fields by name, and errors."""
    out = {}
    for name, lines in files.items():
        names = [n.strip(" ") for n in next(csv.reader([lines[1].removeprefix("\ufeff").removesuffix("\r")]))]
        for line_no, line in lines.items():
            text = line.removesuffix("\r")
            if line_no > 1 and text:
                values = next(csv.reader([text]))
                fields = {n: dict(zip(names, values)).get(n) or None for n in FILL_NAMES}
                out[name, line_no] = len(values), fields, errors_of(fields, len(values), len(names))
    return out


@pytest.fixture(scope="module")
def valid(scanned):
    """Account and time of each valid line."""
    out = {}
    for (name, line_no), (_, fields, errors) in scanned.items():
        if not errors:
            account = re.match(r"fills_(\d+)_", name.rsplit("/", 1)[-1])
            out[name, line_no] = account and account[1], time_of(fields["Timestamp"]), fields
    return out


def test_scan_and_errors_of_every_line(spark, sf0001, scanned):
    found = {(r[0], r[1]): tuple(r[2:]) for r in export_jobs.export_csv_scan(spark, sf0001).collect()}
    assert found == {k: (n, *fields.values()) for k, (n, fields, _) in scanned.items()}
    found = {(r[0], r[1]): r[2] for r in export_jobs.validate_required(spark, sf0001).collect()}
    assert found == {k: errors for k, (*_, errors) in scanned.items()}
    assert len({e for errors in found.values() for e in errors}) > 3


def test_valid_lines_and_their_periods(spark, sf0001, valid):
    found = {(r.file_name, r.line_no): r for r in export_jobs.split_valid_rows(spark, sf0001).collect()}
    assert found.keys() == valid.keys()
    for key, (account, time, fields) in valid.items():
        r = found[key]
        assert (r.account_id, r.Timestamp, r.Contract, r.Side) == (account, time, fields["Contract"], fields["Side"])
        assert (r.Volume, r.Price) == (number(fields["Volume"]), number(fields["Price"]))
        assert (r.PnL, r.Fees) == tuple(fields[n] and number(fields[n]) for n in ("PnL", "Fees"))
    for r in export_jobs.fill_periods(spark, sf0001).collect():
        day = valid[r.file_name, r.line_no][1].date()
        assert (r.day, r.week, r.month) == (day, day - dt.timedelta(day.weekday()), day.replace(day=1))


def test_saved_groups_hold_every_valid_line(spark, sf0001, valid):
    want = Counter((account, time.date()) for account, time, _ in valid.values())
    assert {(r.account_id, r.period_start): r.rows for r in export_jobs.period_sink(spark, sf0001).collect()} == want


def test_inventory_and_copied_files(spark, sf0001, files, scanned, valid):
    rows, good = Counter(k[0] for k in scanned), Counter(k[0] for k in valid)
    for r in export_jobs.export_file_inventory(spark, sf0001).collect():
        lines = files[r.file_name]
        assert (r.lines, r.valid_rows, r.rejected_rows) == (len(lines), good[r.file_name], rows[r.file_name] - good[r.file_name])
        assert r.has_bom == lines[1].startswith("\ufeff") and r.crlf == any(x.endswith("\r") for x in lines.values())
    same = defaultdict(list)
    for name, lines in files.items():
        same[tuple(sorted(lines.items()))].append(name)
    found = sorted(r.files for r in export_jobs.duplicate_export_files(spark, sf0001).collect())
    assert found == sorted(sorted(names) for names in same.values() if len(names) > 1)


def test_merged_exports_keep_volumes(spark, sf0001, valid):
    want = Counter()
    for account, time, fields in valid.values():
        if account:
            want[account, time, fields["Contract"], fields["Side"], number(fields["Price"])] += int(number(fields["Volume"]))
    found = {tuple(r)[:5]: r.Volume for r in export_jobs.export_daily_merge(spark, sf0001).collect()}
    assert found == dict(want)


def test_fills_come_from_lines_that_were_checked_once(spark):
    texts = ["Timestamp,Contract,Side,Volume,Price", "2024-07-04 19:20:28,ES,Buy,2,1.5", "never,ES,Buy,2,1.5"]
    lines = spark.createDataFrame([("fills_7_a.csv", n, t) for n, t in enumerate(texts, 1)], "file_name string, line_no int, line string")
    fills = export_jobs.split_valid(spark, lines)
    assert [(r.account_id, r.line_no, r.Volume) for r in fills.collect()] == [("7", 2, 2)]
    assert fills.inputFiles() and all("/validated_lines/" in f for f in fills.inputFiles())
