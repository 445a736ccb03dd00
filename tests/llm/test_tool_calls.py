"""Tool calls linked, ordered and checked; all calls here are made up for the test."""

import json

from fillflow.llm.tool_calls import link

CALLS = "conv_id long, turn long, call_id string, tool string, arguments string"
RESULTS = "conv_id long, turn long, call_id string, content string"
TOOLS = [("add", "x", "integer", True), ("add", "y", "number", True), ("add", "note", "string", False)]


def linked(spark, calls, results):
    tools = spark.createDataFrame(TOOLS, "tool string, name string, type string, required boolean")
    rows = link(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), tools).collect()
    return {(r.conv_id, r.call_id): r for r in rows}


def test_calls_meet_their_results_in_canonical_json(spark):
    got = linked(
        spark,
        [(1, 1, "a", "add", '{ "y": 2.5, "x": 1 }'), (1, 2, "b", "add", '{"x": 3, "y": 4, "note": "$a"}')],
        [(1, 3, "b", "7"), (1, 2, "a", "3.5"), (1, 9, "a", "late")],
    )
    assert got[1, "a"].json == '{"arguments":{"x":1,"y":2.5},"id":"a","name":"add","result":"3.5"}'
    assert [got[1, c].level for c in "ab"] == [0, 1]
    assert got[1, "a"].problems == got[1, "b"].problems == []


def test_broken_calls_are_kept_and_marked(spark):
    got = linked(
        spark,
        [
            (1, 1, "type", "add", '{"x": "one", "y": 1}'),
            (1, 1, "keys", "add", '{"x": 1, "z": 1}'),
            (1, 1, "cut", "add", '{"x": 1,'),
            (1, 1, "tool", "drop", "{}"),
            (1, 1, "lost", "add", '{"x": 1, "y": 1, "note": "$nowhere"}'),
            (2, 1, "p", "add", '{"x": 1, "y": 1, "note": "$q"}'),
            (2, 2, "q", "add", '{"x": 1, "y": 1, "note": "$p"}'),
            (3, 1, "twice", "add", '{"x": 1, "y": 1}'),
            (3, 1, "twice", "add", '{"x": 1, "y": 1}'),
            (None, None, None, None, None),
        ],
        [(9, 1, "orphan", "text")],
    )
    problems = {k[1]: set(r.problems) - {"no result"} for k, r in got.items()}
    assert problems["type"] == {"wrong type of x"}
    assert problems["keys"] == {"missing y", "unknown z"}
    assert problems["cut"] == {"arguments are not an object"}
    assert problems["tool"] == {"unknown tool"}
    assert problems["lost"] == {"uses an unknown call"}
    assert problems["p"] == problems["q"] == {"uses itself"} and got[2, "p"].level is None
    assert problems["twice"] == set()
    assert problems["orphan"] == {"no call"} and json.loads(got[9, "orphan"].json)["result"] == "text"


def test_every_result_has_a_row(spark):
    calls = spark.createDataFrame([(1, 1, "a", "add", '{"x": 1, "y": 1}')], CALLS)
    results = [(1, 2, "a", "first"), (1, 3, "a", "again"), (1, 4, "b", "p"), (1, 5, "b", "q"), (1, 6, None, "r"), (1, 6, None, "r")]
    tools = spark.createDataFrame(TOOLS, "tool string, name string, type string, required boolean")
    rows = link(calls, spark.createDataFrame(results, RESULTS), tools).collect()
    assert sorted((json.loads(r.json)["result"], r.problems) for r in rows) == [
        ("again", ["repeated result"]),
        ("first", []),
        ("p", ["no call"]),
        ("q", ["no call", "repeated result"]),
        ("r", ["no call"]),
        ("r", ["no call"]),
    ]


def test_no_rows(spark):
    assert linked(spark, [], []) == {}
