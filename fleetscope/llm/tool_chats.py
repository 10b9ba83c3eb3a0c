"""Chats with tool calls as canonical JSON messages.

Calls and results find each other by conversation and call id. A call may use the results of
others, so calls are put in an order that respects this: a call's step is the length of the longest
path of calls before it. Arguments are checked against the tools' parameters. Everything is
built-in functions: joins on ids and expressions on single rows. No conversation is ever
gathered in one place, however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import saved
from fleetscope.llm.tables import read_corpus_table

# JSON types that each declared parameter type accepts, as Spark names the types of parsed JSON.
ACCEPTED = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}
CALL = ["conv_id", "call_id"]


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*(F.col(c).alias(prefix + c) for c in df.columns))


def _same(prefix: str) -> Column:
    """The call that the columns with ``prefix`` name is the row's own; conversations may be null."""
    return F.col("conv_id").eqNullSafe(F.col(prefix + "conv_id")) & (F.col("call_id") == F.col(prefix + "call_id"))


def _packed(df: DataFrame) -> DataFrame:
    """``df``, saved, in partitions of about 200,000 rows: these tables are narrow and often small, and read in many rounds."""
    df = saved(df)
    return df.coalesce(max(1, -(-df.count() // 200_000)))


def call_steps(calls: DataFrame, dependencies: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of every call: the longest path of calls before it.

    ``dependencies`` has ``conv_id, call_id, after``, a row for each call of the same conversation whose
    result a call uses; unknown ones are ignored. In a circle of calls, and after one, the step is null.

    Runs of calls with one predecessor each are skipped by doubling, so only calls that bring
    several paths together take a round each, one after the other.
    """
    known = _packed(calls.select(*CALL).where("call_id IS NOT NULL").distinct())
    edges = dependencies.select(*CALL, "after").distinct()
    before = _renamed(known, "b_")
    edges = _packed(edges.join(known, (edges["conv_id"].eqNullSafe(known["conv_id"])) & (edges["call_id"] == known["call_id"]), "left_semi")
                  .join(before, F.col("conv_id").eqNullSafe(F.col("b_conv_id")) & (F.col("after") == F.col("b_call_id")), "left_semi"))
    single = _renamed(edges.groupBy(*CALL).agg(F.count("*").alias("n"), F.min("after").alias("after")), "e_")
    runs = known.join(single, _same("e_"), "left").select(
        *CALL, F.coalesce("e_n", F.lit(0)).alias("n"), F.when(F.col("e_n") == 1, F.col("e_after")).otherwise(F.col("call_id")).alias("root"),
        F.when(F.col("e_n") == 1, 1).otherwise(0).cast("long").alias("distance"), F.coalesce(F.col("e_n") != 1, F.lit(True)).alias("found"))
    waiting = None
    while True:
        runs = _packed(runs)
        still = runs.where("NOT found").count()
        if still in (0, waiting):
            break
        waiting = still
        back = _renamed(runs, "r_")
        runs = (runs.join(back, F.col("conv_id").eqNullSafe(F.col("r_conv_id")) & (F.col("root") == F.col("r_call_id")))
                .select(*CALL, "n", F.when(F.col("found"), F.col("root")).otherwise(F.col("r_root")).alias("root"),
                        F.when(F.col("found"), F.col("distance")).otherwise(F.col("distance") + F.col("r_distance")).alias("distance"), (F.col("found") | F.col("r_found")).alias("found")))
    runs = runs.where("found")
    ends = _renamed(runs, "r_")
    joints = _packed(edges.join(runs.where("n > 1").select(*(F.col(c).alias("j_" + c) for c in (*CALL, "n"))), _same("j_"))
                   .join(ends, F.col("conv_id").eqNullSafe(F.col("r_conv_id")) & (F.col("after") == F.col("r_call_id")))
                   .select(*CALL, F.col("j_n").alias("n"), F.col("r_root").alias("root"), (F.col("r_distance") + 1).alias("distance")))
    placed = _packed(runs.where("n = 0").select(*CALL, F.lit(0).cast("long").alias("step")))
    while True:
        done = _renamed(placed, "p_")
        ready = (joints.join(done, F.col("conv_id").eqNullSafe(F.col("p_conv_id")) & (F.col("root") == F.col("p_call_id"))).groupBy(*CALL, "n")
                 .agg(F.count("*").alias("paths"), F.max(F.col("p_step") + F.col("distance")).alias("step")).where("paths = n").select(*CALL, "step"))
        new = _packed(ready.join(done, _same("p_"), "left_anti"))
        if new.isEmpty():
            break
        placed = _packed(placed.unionByName(new))
    at = _renamed(placed, "p_")
    steps = _renamed(runs.join(at, F.col("conv_id").eqNullSafe(F.col("p_conv_id")) & (F.col("root") == F.col("p_call_id")))
                     .select(*CALL, (F.col("p_step") + F.col("distance")).alias("step")), "s_")
    return known.join(steps, _same("s_"), "left").select(*CALL, F.col("s_step").alias("step"))


def argument_problem() -> Column:
    """What is wrong with ``parsed`` arguments under the tool's ``parameters``; null if nothing is."""
    pattern = F.create_map(*(F.lit(x) for pair in ACCEPTED.items() for x in pair))
    found = F.expr("map_entries(cast(parsed AS map<string, variant>))")
    missing = F.filter("parameters", lambda p: p["required"] & ~F.exists(found, lambda e: e["key"] == p["parameter"]))
    unknown = F.filter(found, lambda e: ~F.exists(F.col("parameters"), lambda p: p["parameter"] == e["key"]))
    wrong = F.filter("parameters", lambda p: F.exists(found, lambda e: (e["key"] == p["parameter"])
                                                      & ~F.coalesce(F.rlike(F.schema_of_variant(e["value"]), F.concat(F.lit("^("), pattern[p["type"]], F.lit(")$"))), F.lit(False))))
    return (F.when(F.col("parameters").isNull(), "unknown tool")
            .when(F.col("parsed").isNull() | ~F.schema_of_variant("parsed").startswith("OBJECT"), "arguments are not a JSON object")
            .when(F.size(missing) > 0, F.concat(F.lit("missing "), missing[0]["parameter"]))
            .when(F.size(unknown) > 0, F.concat(F.lit("unknown "), unknown[0]["key"]))
            .when(F.size(wrong) > 0, F.concat(F.lit("wrong type of "), wrong[0]["parameter"])))


def used_parameters(calls: DataFrame, required_share: float = 0.9) -> DataFrame:
    """Parameters of tools that are declared nowhere, from how they are called: ``name, parameter, type, required``.

    Each parameter has its most frequent type, and is required if ``required_share`` of the tool's calls
    with readable arguments have it.
    """
    found = calls.select("name", F.expr("try_parse_json(arguments)").alias("parsed")).where("schema_of_variant(parsed) LIKE 'OBJECT%'")
    totals = found.groupBy(F.col("name").alias("tool")).agg(F.count("*").alias("calls"))
    given = found.select("name", F.explode(F.expr("cast(parsed AS map<string, variant>)")).alias("parameter", "value"))
    kind = F.schema_of_variant("value")
    declared = F.coalesce(*(F.when(kind.rlike(f"^({pattern})$"), name) for name, pattern in ACCEPTED.items()))
    kinds = given.groupBy("name", "parameter", declared.alias("type")).agg(F.count("*").alias("n"))
    return (kinds.groupBy("name", "parameter").agg(F.max_by("type", F.struct(F.col("type").isNotNull(), "n", "type")).alias("type"), F.sum("n").alias("n"))
            .join(totals, F.col("name") == F.col("tool")).where("type IS NOT NULL").select("name", "parameter", "type", (F.col("n") >= required_share * F.col("calls")).alias("required")))


def format_chats(messages: DataFrame, calls: DataFrame, dependencies: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Serialise messages, tool calls and tool results.

    ``messages`` has ``conv_id, turn, role, text``; ``calls`` has ``conv_id, turn, call_id, name, arguments``
    (JSON text); ``dependencies`` has ``conv_id, call_id, after``; ``results`` has ``conv_id, call_id, content``;
    ``tools`` has ``name, parameter, type, required``, one row per parameter.

    Returns ``conv_id``, ``turn``, ``step``, ``call_id``, ``part``, ``json`` and ``problem``. Sorted by the first five
    columns, null turns last, the rows of a conversation are its messages: a turn's text (part 0), then its
    calls, each (1) followed by its result (2). Calls of unknown turn follow all turns. The JSON has
    sorted keys and no spaces. ``problem`` tells why a call should not be used: its arguments, an id that
    other calls of the conversation have too, a missing result, or a circle of calls. Ids only count within
    their conversation. Results whose call is unknown are told as such. Null texts are empty ones. Calls
    and results repeated in full count once; calls without an id cannot be linked and have no result.
    """
    nobody = F.lit(None).cast("string")
    said = messages.select("conv_id", "turn", F.lit(0).cast("long").alias("step"), nobody.alias("call_id"), F.lit(0).alias("part"),
                           F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), F.coalesce("role", F.lit("user")).alias("role"))).alias("json"), nobody.alias("problem"))
    calls = saved(calls.select("conv_id", "turn", "call_id", "name", "arguments").distinct())
    answers = results.where("call_id IS NOT NULL").select(*CALL, F.coalesce("content", F.lit("")).alias("content")).distinct()
    answered = _renamed(answers.select(*CALL).distinct(), "a_")
    placed = saved(call_steps(calls, dependencies))
    uses = calls.where("call_id IS NOT NULL").groupBy(*CALL).agg(F.count("*").alias("uses"), F.min("turn").alias("turn"))
    steps = _renamed(placed.join(_renamed(uses, "u_"), _same("u_")).select(*CALL, "step", F.col("u_uses").alias("uses"), F.col("u_turn").alias("turn")), "s_")
    parameters = tools.groupBy(F.col("name").alias("tool")).agg(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    linked = (calls.join(steps, _same("s_"), "left").join(answered, _same("a_"), "left").join(parameters, F.col("name") == F.col("tool"), "left")
              .withColumn("parsed", F.expr("try_parse_json(arguments)")))
    problem = F.coalesce(argument_problem(), F.when(F.col("s_uses") > 1, "id of several calls"), F.when(F.col("a_call_id").isNull(), "no result"), F.when(F.col("s_step").isNull(), "circle of calls"))
    call = F.struct(F.lit("").alias("content"), F.lit("assistant").alias("role"),
                    F.array(F.struct(F.coalesce("parsed", F.expr("to_variant_object(named_struct('text', arguments))")).alias("arguments"), F.col("call_id").alias("id"), "name")).alias("tool_calls"))
    asked = linked.select("conv_id", "turn", F.coalesce("s_step", F.lit(0)).alias("step"), "call_id", F.lit(1).alias("part"), F.to_json(call).alias("json"), problem.alias("problem"))
    result = F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id"))
    told = answers.join(steps, _same("s_"), "left").select(
        "conv_id", F.col("s_turn").alias("turn"), F.coalesce("s_step", F.lit(0)).alias("step"), "call_id", F.lit(2).alias("part"), F.to_json(result).alias("json"),
        F.when(F.col("s_call_id").isNull(), "no call").alias("problem"))
    return said.unionByName(asked).unionByName(told)


def conversations_with_tool_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with their tool calls (``tool_calls``) as JSON messages, checked against how the tools are used."""
    made = read_corpus_table(spark, tables_dir, "tool_calls").withColumnRenamed("tool", "name")
    calls = made.withColumn("turn", F.lit(None).cast("long"))
    return format_chats(read_corpus_table(spark, tables_dir, "conversations"), calls, made.select(*CALL, F.explode("depends_on").alias("after")),
                        made.where("result IS NOT NULL").select(*CALL, F.col("result").alias("content")), used_parameters(made))
