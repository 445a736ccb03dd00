"""Rearranged texts against the same rules in plain Python, and their way back."""

import hashlib
import re

from fillflow.llm.fill_in_middle import rearrange, restored

SCHEMA = "doc_id long, text string, form string, output string"


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def key(row):
    return repr(row)


def test_every_kind_of_text(spark):
    odd = [None, "", " ", "one", "a<P>b", "<M>", "<S", "ends in <", "\r\n \x00  ", "naïve 😀 café\n", "$1 \\E \\Q {2}", "P>x<S"]
    odd += ["word " * 60_000, "x" * 300_000, "😀" * 50_000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(odd * 8)] + [(None, "no id", "", ""), (3, "same id", "", "")] * 2
    found = rearrange(spark.createDataFrame(rows, SCHEMA)).withColumn("text", restored()).collect()
    assert sorted(map(tuple, found), key=key) == sorted((expected(r[0], r[1]) for r in rows), key=key)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert rearrange(spark.createDataFrame([], SCHEMA)).count() == 0
