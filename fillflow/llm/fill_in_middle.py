"""Rearranges texts so that a left-to-right model learns to fill in their middle.

A text is cut into ``n`` units: runs of letters A-Z, and single characters of
any other kind. Two cuts between units split it into prefix, middle and suffix,
which are written behind markers with the middle last. ``psm`` puts the prefix
before the suffix, ``spm`` the suffix before the prefix. Some texts stay plain.

The cuts are counts of units. A row's own pattern asks for exactly so many units
in its prefix and middle, so one match captures all three parts. The counts are
possessive: the match never gives a unit back, and its stack does not grow with
the text.

Cuts and form follow from a hash of ``doc_id``, so a rerun gives the same rows.
A row without ``doc_id`` is cut as if its id were empty text. A null text counts
as empty. Empty texts, and texts that hold a marker already, stay plain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "[A-Za-z]+|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WRITTEN = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}
READ = {
    "psm": rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)\z",
    "spm": rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)\z",
}
REBUILT = {"psm": "$1$3$2", "spm": "$2$3$1"}


def _by_form(values: dict[str, str]) -> Column:
    return F.when(F.col("form") == "psm", F.lit(values["psm"])).otherwise(F.lit(values["spm"]))


def _between(start: str, end: str) -> Column:
    """Characters of ``output`` between two markers."""
    return F.instr("output", end) - F.instr("output", start) - len(start)


def rearrange(docs: DataFrame, seed: str = "1", plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``plain_percent`` of the rows stay plain, and ``spm_percent`` of the others put the suffix first.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_digest", 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    first, second, plain, suffix_first = draws
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("_text"), digest.alias("_digest")).select(
        "*", F.regexp_count("_text", F.lit(UNIT)).cast("long").alias("n")
    )
    stays = (
        (F.col("_text") == "")
        | F.contains("_text", F.lit(PREFIX))
        | F.contains("_text", F.lit(SUFFIX))
        | F.contains("_text", F.lit(MIDDLE))
        | (plain % 100 >= 100 - plain_percent)
    )
    form = F.when(stays, "plain").when(suffix_first % 100 < spm_percent, "spm").otherwise("psm")
    cuts = F.array_sort(F.array(first % (F.col("n") + 1), second % (F.col("n") + 1)))
    rows = rows.select("*", form.alias("form"), cuts.alias("_cuts"))
    units = F.format_string(
        rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*)\z", F.col("_cuts")[0], F.col("_cuts")[1] - F.col("_cuts")[0]
    )
    moved = F.regexp_replace("_text", units, _by_form(WRITTEN))
    rows = rows.select("doc_id", "n", "form", F.when(F.col("form") == "plain", F.col("_text")).otherwise(moved).alias("output"))
    prefix_end = F.when(F.col("form") == "psm", _between(PREFIX, SUFFIX)).when(F.col("form") == "spm", _between(PREFIX, MIDDLE))
    middle = F.length("output") - F.instr("output", MIDDLE) - len(MIDDLE) + 1
    return rows.select(
        "doc_id",
        "n",
        "form",
        prefix_end.cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", middle).cast("long").alias("middle_chars"),
        "output",
    )


def restored() -> Column:
    """The text that ``output`` was made from, by ``form``."""
    return F.when(F.col("form") == "plain", F.col("output")).otherwise(
        F.regexp_replace("output", _by_form(READ), _by_form(REBUILT))
    )
