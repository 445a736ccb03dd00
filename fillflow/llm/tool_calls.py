"""Tool calls of chat logs, linked to their results and written as canonical JSON.

Calls and results meet in a hash join by conversation and identifier. An argument
whose text is ``$`` and an identifier uses that call's result, so the calls of a
conversation form a graph. ``level`` orders it: every call comes after all calls
it uses. Arguments are checked against the tool's parameters. All of it is
DataFrame and SQL functions, with JSON held as variants, whose objects keep their
keys sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillflow.storage import written_back

# Prefix of variant type names that each parameter type allows.
_TYPES = {
    "integer": "BIGINT",
    "number": "BIGINT|DECIMAL|DOUBLE|FLOAT",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "object": "OBJECT",
    "array": "ARRAY",
}


def _parameters(tools: DataFrame) -> DataFrame:
    """Per tool: the types its parameters allow, and which of them are required."""
    allowed = F.create_map(*(F.lit(x) for pair in _TYPES.items() for x in pair))
    distinct = tools.dropDuplicates(["tool", "name"])
    kinds = F.map_from_entries(F.collect_list(F.struct("name", F.concat(F.lit("^("), allowed[F.col("type")], F.lit(")")))))
    return distinct.groupBy("tool").agg(
        kinds.alias("kinds"), F.collect_list(F.when(F.col("required"), F.col("name"))).alias("required")
    )


def call_levels(uses: DataFrame) -> DataFrame:
    """``conv_id, call_id, level`` of calls that use others; calls in or behind a cycle are left out.

    ``uses`` has a row ``conv_id, call_id, used_id`` for each use of a call that
    exists. Each round places the calls whose used calls all have a level.
    """
    key = ["conv_id", "call_id"]
    waiting = written_back(uses.distinct(), "call_uses")
    first = waiting.select("conv_id", F.col("used_id").alias("call_id")).join(waiting, key, "left_anti").distinct()
    newest = written_back(first.withColumn("level", F.lit(0)), "call_levels")
    placed, level = newest, 0
    while newest.head(1):
        level += 1
        known = placed.select("conv_id", F.col("call_id").alias("used_id"), F.lit(True).alias("known"))
        ready = waiting.join(known, ["conv_id", "used_id"], "left").groupBy(*key).agg(F.count_if(F.col("known").isNull()).alias("open"))
        fresh = ready.where("open = 0").join(placed, key, "left_anti").select(*key, F.lit(level).alias("level"))
        newest = written_back(fresh, "call_levels")
        placed = placed.union(newest)
    return placed


def link(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result that is not linked to a call.

    ``calls`` has ``conv_id, turn, call_id, tool, arguments`` (JSON text),
    ``results`` has ``conv_id, turn, call_id, content``, and ``tools`` has
    ``tool, name, type, required`` for each parameter. Returned are ``conv_id``,
    ``call_id``, ``tool``, ``level`` (null in a cycle and without a call),
    ``problems`` (sorted, empty when there are none) and ``json``.

    Exact repeats of a row count once, except for results without ``conv_id`` or
    ``call_id``, which may be different ones. Of several results with one
    identifier, the earliest is linked, and the others get rows of their own.
    Calls that share an identifier are all kept and marked. Rows without
    ``conv_id`` or ``call_id`` link with nothing.
    """
    calls = calls.select("conv_id", "turn", "call_id", "tool", "arguments").distinct()
    key = ["conv_id", "call_id"]
    object_map = F.expr("try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')")
    parsed = calls.join(_parameters(tools), "tool", "left").withColumn("given", object_map)
    parsed = written_back(
        parsed.select(
            *key,
            "turn",
            "tool",
            "arguments",
            F.expr(
                """filter(transform(map_values(given), v -> regexp_extract(try_variant_get(v, '$', 'string'), '^[$](.+)$', 1)),
                   id -> id <> '')"""
            ).alias("used"),
            F.expr(
                """flatten(array_compact(array(
                    if(kinds is null, array('unknown tool'), null),
                    if(given is null, array('arguments are not an object'), null),
                    transform(array_except(required, map_keys(given)), k -> concat('missing ', k)),
                    transform(filter(map_keys(given), k -> kinds is not null and kinds[k] is null), k -> concat('unknown ', k)),
                    transform(filter(map_keys(given), k -> not schema_of_variant(given[k]) rlike kinds[k]),
                              k -> concat('wrong type of ', k)))))"""
            ).alias("problems"),
        ),
        "tool_calls",
    )
    ids = parsed.groupBy(*key).agg(F.count(F.lit(1)).alias("same_id"))
    used = parsed.select(*key, F.explode("used").alias("used_id")).distinct()
    exists = ids.select("conv_id", F.col("call_id").alias("used_id"), F.lit(True).alias("exists"))
    uses = written_back(used.join(exists, ["conv_id", "used_id"], "left"), "call_uses")
    levels = call_levels(uses.where("exists").drop("exists"))
    use_state = uses.groupBy(*key).agg(
        F.count_if(F.col("exists").isNull()).alias("lost"), F.count_if("exists").alias("kept_uses")
    )
    results = results.select(*key, F.struct("turn", "content").alias("answer"))
    named = results.where("conv_id is not null and call_id is not null").distinct()
    answer = named.groupBy(*key).agg(F.min("answer").alias("answer"), F.lit(True).alias("answered"))
    # ``called`` is false, not null, where the identifier has a call.
    repeated = (
        named.join(answer.select(*key, F.col("answer").alias("linked")), key)
        .where("not answer <=> linked")
        .join(ids, key, "left")
        .select(
            *key,
            "answer",
            F.when(F.col("same_id").isNotNull(), False).alias("called"),
            F.array(F.lit("repeated result")).alias("problems"),
        )
    )
    nameless = results.where("conv_id is null or call_id is null")
    linked = (
        parsed.withColumn("called", F.lit(True))
        .join(ids, key, "left")
        .join(use_state, key, "left")
        .join(levels, key, "left")
        .join(answer, key, "full")
    )
    linked = repeated.unionByName(nameless, allowMissingColumns=True).unionByName(linked, allowMissingColumns=True)
    level = F.coalesce("level", F.when(F.col("called") & (F.coalesce("kept_uses", F.lit(0)) == 0), 0))
    more = F.expr(
        """array_compact(array(
            if(called is null, 'no call', null),
            if(called and answered is null, 'no result', null),
            if(same_id > 1, 'repeated identifier', null),
            if(lost > 0, 'uses an unknown call', null),
            if(called and level is null, 'uses itself', null)))"""
    )
    canonical = F.to_json(
        F.struct(
            F.expr("try_parse_json(arguments)").alias("arguments"),
            F.col("call_id").alias("id"),
            F.col("tool").alias("name"),
            F.col("answer.content").alias("result"),
        )
    )
    return linked.withColumn("level", level).select(
        *key,
        "tool",
        "level",
        F.array_sort(F.concat(F.coalesce("problems", F.array().cast("array<string>")), more)).alias("problems"),
        canonical.alias("json"),
    )
