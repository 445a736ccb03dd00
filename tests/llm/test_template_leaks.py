"""Benchmark questions found in documents; questions and documents are made up for the test."""

from fillflow.llm.template_leaks import leaks

QUESTION = "Yesterday Alice bought 12 red apples for 3 dollars at the old market, then Alice ate 12 of them at home."
DOCS = {
    1: f"Some words before. {QUESTION} And some after.",
    2: "Yesterday Robert bought 45 red apples for 7 dollars at the old market, then Robert ate 45 of them at home.",
    3: "Yesterday Robert bought 45 red apples for 7 dollars at the old market, then Karen ate 99 of them at home.",
    4: "At the old market they sold apples, and then nothing else of note happened at home that day.",
    5: QUESTION.upper().lower().replace("12", "12").replace("alice", "Alice"),
    6: None,
    7: "",
    8: "Alice Bob Carol Dave Erin Frank Grace Heidi Ivan Judy " * 200,
}


def found(spark, docs, items):
    rows = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, window string")
    return {
        (r.doc_id, r.item_id): r.changed_slots
        for r in leaks(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    }


def test_questions_with_new_values_are_found(spark):
    got = found(spark, DOCS.items(), [(1, QUESTION), (2, None), (3, "Too short."), (None, QUESTION)])
    assert got == {(1, 1): 0, (2, 1): 3, (5, 1): 0}


def test_items_without_a_template_window_are_found_verbatim(spark):
    capital, sum_of = "What is the capital of France?", "Compute 12 + 7 - 3 * 4 + 18 / 6"
    docs = [
        (1, f"Quiz. **{capital}** Paris, of course."),
        (2, f"Now {sum_of}, please."),
        (3, "What is the capital of Spain? Compute 12 - 7 + 3 * 4 + 18 / 6"),
        (4, "the capital of France"),
    ]
    assert found(spark, docs, [(1, capital), (2, sum_of), (3, ""), (4, "?")]) == {(1, 1): 0, (2, 2): 0}


COWS = (
    "On the farm near our village there are 5 cows and 5 goats that eat grass every morning before the farmer "
    "brings them back into the old barn for the night, how many animals?"
)
PEARS = "Tom has 5 apples and 3 pears. Tom gives 2 apples to his sister and eats one. Tom then buys 4 pears, how many are left?"


def test_one_odd_value_costs_only_its_own_windows(spark):
    docs = [
        (1, COWS.replace("5 goats", "6 goats")),
        (2, COWS.replace("5 cows", "7 cows").replace("5 goats", "9 goats")),
        (3, PEARS.replace("Tom", "Ben").replace("5", "8").replace("3", "6").replace("2", "7").replace("4", "9")),
    ]
    assert found(spark, docs, [(1, COWS), (2, PEARS)]) == {(1, 1): 1, (2, 1): 1, (3, 2): 5}


def test_no_rows(spark):
    assert found(spark, [], [(1, QUESTION)]) == found(spark, DOCS.items(), []) == {}
