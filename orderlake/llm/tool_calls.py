"""Tool calls of chats, linked with their results and written as canonical JSON.

Calls and results are matched by conversation and call id with a hash join. Where a
conversation uses an id again, a result belongs to the last call with its id up to its
own turn. A call can name others that have to come first, as a graph. A call's step is
the length of the longest chain of calls before it. Every round lets calls that wait for
a single other one point past it, so a chain of n calls takes log2(n) rounds, also where
calls name more of the calls before them. Other graphs take a round per step at most.
Arguments are checked against the tools' schemas. Each call becomes one line of
JSON without spaces and with keys in order, so equal calls are equal as text.

Rules for odd rows: every row is part of the result. Rows that are equal in all columns
are one row, and ``copies`` tells how many there were. Rows without conversation or call
id link with nothing. Results without a call, further results of a call, and calls without
a result stay, with that status. Of calls with equal id and turn, the first by name and
arguments gets the results. An id to wait for means its last use in an earlier turn or
else its first use. A call that waits for itself, by way of others or not, has no step and
status ``cycle``, and so have calls that wait for it; unknown ids aren't waited for. A row
without turn comes before all others. Arguments that are null or aren't a JSON object are
invalid. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import stored
from orderlake.operators.joins import attach

KEY = ["conv_id", "call_id"]

# Field types of a schema, as the start of the type that Spark gives a JSON value.
_TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "array": "ARRAY",
          "object": "OBJECT"}

_FAR = 1 << 40   # no chain is as long; keeps the lengths within a cycle from growing for ever


def _numbered(rows: DataFrame, columns: list[str], number: str) -> DataFrame:
    """Distinct rows with the count of their copies and a number, stored so that it stays."""
    return stored(rows.groupBy(*KEY, "turn", *columns).agg(F.count("*").alias("copies")).withColumn(
        number, F.monotonically_increasing_id()), number)


def _place(after_turn: int) -> Column:
    """Place of a row among those of its call id; calls have even places."""
    return F.coalesce(2 * F.col("turn"), F.lit(-_FAR)) + after_turn


def _find(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """rows with found, the last call with their id before their place, and first, its first call.

    Both are structs of the call's place and number.
    """
    uses = calls.dropna(subset=KEY).groupBy(*KEY, _place(0).alias("place")).agg(
        F.min_by("call", F.struct("name", "arguments", "after")).alias("call")).select(
        *KEY, "place", F.struct("place", "call").alias("found"))
    # One row per id and place, however many rows there are.
    places = uses.union(rows.dropna(subset=KEY).select(*KEY, "place", F.lit(None)).distinct())
    before = Window.partitionBy(*KEY).orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = places.withColumn("found", F.last("found", ignorenulls=True).over(before)).where(
        "place % 2 <> 0")
    first = uses.groupBy(*KEY).agg(F.min_by("found", "place").alias("first"))
    return attach(attach(rows, found, [*KEY, "place"], "left"), first, KEY, "left")


def steps(calls: DataFrame) -> DataFrame:
    """The longest chain of calls before each: call, step (null within or after a cycle)."""
    named = calls.select("conv_id", F.explode("after").alias("call_id"), _place(-1).alias("place"),
                         F.col("call").alias("waiting"))
    waits = stored(_find(named, calls), "call-waits")
    waits = _not_implied(waits.where("found is not null")).union(
        waits.where("found is null and first is not null").select("waiting", "first.call"))
    state = _gathered(calls.select("call", F.lit(None).cast("long").alias("on")).union(waits).select(
        "call", F.lit(0).cast("long").alias("step"), "on", F.lit(1).cast("long").alias("ahead")))
    waiting, before = state.where(F.size("waits") > 0).count(), -1
    while waiting and waiting != before:
        other = state.select(
            F.col("call").alias("on"), F.col("step").alias("_step"), F.size("waits").alias("_open"),
            F.get("waits", F.lit(0)).alias("_next"))
        links = state.select("call", "step", F.inline("waits"))
        past = F.col("_open") == 1
        moved = attach(links, other, ["on"]).select(
            "call", F.least(F.greatest("step", F.col("ahead") + F.col("_step")), F.lit(_FAR)).alias("step"),
            F.when(past, F.col("_next.on")).when(F.col("_open") > 1, F.col("on")).alias("on"),
            F.when(past, F.least(F.col("ahead") + F.col("_next.ahead"), F.lit(_FAR)))
            .otherwise(F.col("ahead")).alias("ahead"))
        done = state.where(F.size("waits") == 0).select(
            "call", "step", F.lit(None).cast("long").alias("on"), F.lit(0).cast("long").alias("ahead"))
        state = _gathered(moved.union(done))
        waiting, before = state.where(F.size("waits") > 0).count(), waiting
    return state.select("call", F.when(F.size("waits") == 0, F.col("step")).alias("step"))


def _not_implied(waits: DataFrame) -> DataFrame:
    """Waits for earlier calls (call, on), without those that the latest of them has to wait for itself.

    Where every call waits for several or all before it, this leaves a plain chain. As
    only waits for earlier turns go, no cycle is lost.
    """
    earlier = waits.groupBy("waiting").agg(F.collect_set("found.call").alias("on"),
                                           F.max("found").getField("call").alias("latest"))
    implied = earlier.select(F.col("waiting").alias("latest"), F.col("on").alias("implied"))
    return attach(earlier, implied, ["latest"], "left").select("waiting", F.explode(
        F.array_except("on", F.coalesce("implied", F.array().cast("array<long>")))))


def _gathered(links: DataFrame) -> DataFrame:
    """Per call its step so far and the calls it still waits for, with the chain's length up to them."""
    return stored(links.groupBy("call", "on").agg(
        F.max("step").alias("step"), F.max("ahead").alias("ahead")).groupBy("call").agg(
        F.max("step").alias("step"),
        F.collect_list(F.when(F.col("on").isNotNull(), F.struct("on", "ahead"))).alias("waits")),
        "call-steps")


def problems(arguments: Column, name: Column, tools: dict[str, dict[str, str]]) -> Column:
    """What is wrong with parsed arguments; ``tools`` has each tool's fields and their types.

    A type that ends in "?" marks an optional field.
    """
    fields = F.coalesce(F.try_variant_get(arguments, "$", "map<string,variant>"),
                        F.create_map().cast("map<string,variant>"))
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))
    found = F.when(name.isNull() | ~name.isin(*tools), F.array(F.lit("unknown tool")))
    for tool, schema in tools.items():
        wrong = [F.when(~F.map_contains_key(fields, field), F.lit(
            None if kind.endswith("?") else f"{field} is missing")).when(
            ~F.schema_of_variant(fields[field]).startswith(_TYPES[kind.rstrip("?")]),
            F.lit(f"{field} is not of type {kind.rstrip('?')}")) for field, kind in schema.items()]
        extra = F.transform(F.array_except(F.map_keys(fields), F.array(*map(F.lit, schema))),
                            lambda field: F.concat(field, F.lit(" is not known")))
        found = found.when(name == tool, F.when(~is_object, F.array(
            F.lit("arguments are not an object"))).otherwise(
            F.concat(F.array_compact(F.array(*wrong)), F.array_sort(extra))))
    return found


def link_tool_calls(calls: DataFrame, results: DataFrame,
                    tools: dict[str, dict[str, str]]) -> DataFrame:
    """Calls (conv_id, call_id, turn, name, arguments, after) with results (..., content).

    ``after`` is an array of call ids. Returns a row per call, result without a call and
    further result, sorted so that calls follow those they wait for: conv_id, call_id,
    turn, step, copies, status, problems and line, the canonical JSON.
    """
    calls = _numbered(calls, ["name", "arguments", "after"], "call")
    answers = _numbered(results, ["content"], "answer").withColumn("place", _place(1))
    answers = stored(_find(answers, calls).select(
        *KEY, "turn", "content", "copies", "answer", F.col("found.call").alias("call")), "answers")
    first = answers.where("call is not null").groupBy("call").agg(
        F.min(F.struct("turn", "content", "answer")).alias("first"))
    others = attach(answers, first, ["call"], "left").where(
        "first is null or answer <> first.answer").select(
        *KEY, "turn", "copies", "content",
        F.when(F.col("call").isNull(), "no call").otherwise("further result").alias("status"))

    linked = calls.join(steps(calls), "call").join(first.hint("shuffle_hash"), "call", "left") \
        .withColumn("_arguments", F.try_parse_json("arguments")) \
        .withColumn("problems", problems(F.col("_arguments"), F.col("name"), tools)) \
        .withColumn("content", F.col("first.content")) \
        .withColumn("status", F.when(F.col("step").isNull(), "cycle")
                    .when(F.size("problems") > 0, "invalid")
                    .when(F.col("first").isNull(), "no result").otherwise("linked"))
    return linked.unionByName(others, allowMissingColumns=True).select(
        *KEY, "turn", "step", "copies", "status", "problems",
        F.to_json(F.struct(
            F.col("_arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
            F.col("content").alias("result"))).alias("line")) \
        .orderBy("conv_id", F.col("step").asc_nulls_last(), "turn", "call_id", "line")
