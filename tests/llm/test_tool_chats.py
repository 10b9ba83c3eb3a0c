import json
import random

from pyspark.sql import functions as F

from fleetscope.llm import tool_chats

# The chats, calls and results below are made up for the tests.
TOOLS = [("search", "query", "string", True), ("search", "limit", "integer", False), ("plot", "points", "array", True), ("plot", "scale", "number", None)]
OK = '{"query": "x"}'


def formatted(spark, messages=(), calls=(), after=(), results=(), tools=TOOLS):
    frames = [spark.createDataFrame(list(rows), schema) for rows, schema in (
        (messages, "conv_id long, turn long, role string, text string"), (calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        (after, "conv_id long, call_id string, after string"), (results, "conv_id long, call_id string, content string"),
        (tools, "name string, parameter string, type string, required boolean"))]
    return tool_chats.format_chats(*(f.repartition(2).withColumns({"step": F.lit("clash"), "part": F.lit(0)}) for f in frames))


def longest_paths(calls, after):
    """The step of each call by a plain sort: a call is placed once all calls before it are."""
    before = {c: {(c[0], a) for conv, call, a in after if (conv, call) == c and (conv, a) in calls} for c in calls}
    steps = {}
    while ready := [c for c in calls if c not in steps and before[c] <= set(steps)]:
        steps |= {c: max([steps[b] + 1 for b in before[c]], default=0) for c in ready}
    return {c: steps.get(c) for c in calls}


def test_steps_are_longest_paths(spark):
    rng = random.Random(6)
    calls = {(conv, f"c{i}") for conv in range(6) for i in range(25)} | {(9, f"c{i}") for i in range(60)} | {(None, "c1"), (None, "c2")}
    after = [(conv, f"c{i}", f"c{j}") for conv in range(6) for i in range(25) for j in rng.sample(range(30), rng.randint(0, 3)) if j < i or rng.random() < 0.02]
    after += [(9, f"c{i + 1}", f"c{i}") for i in range(59)] + [(9, "c50", "c3"), (None, "c2", "c1"), (0, "c1", "c1"), (0, "c1", "c1"), (77, "c1", "c2")]
    found = tool_chats.call_steps(spark.createDataFrame(list(calls), "conv_id long, call_id string"), spark.createDataFrame(after, "conv_id long, call_id string, after string"))
    got = {(r.conv_id, r.call_id): r.step for r in found.collect()}
    want = longest_paths(calls, after)
    assert got == want and None in want.values() and max(s for s in want.values() if s) == 59


def test_calls_follow_all_that_they_use_and_reused_ids_stay(spark):
    calls = [(c, 5, f"call_{i}", "search", '{"query": "q"}') for c in (1, 2, 3) for i in range(4)]
    after = [(c, "call_0", "call_2") for c in (1, 2, 3)] + [(1, "call_0", "call_3"), (1, "call_3", "call_1")]
    rows = formatted(spark, [(1, 5, "assistant", 'Let "me" see'), (1, 6, "user", None)], calls, after, [(c, f"call_{i}", f"r{c}{i}") for c in (1, 2, 3) for i in range(4)]).collect()
    ordered = [json.loads(r.json) for r in sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.turn, r.step, r.call_id or "", r.part))]
    assert ordered[0] == {"content": 'Let "me" see', "role": "assistant"} and ordered[-1] == {"content": "", "role": "user"}
    assert [m["tool_calls"][0]["id"] if "tool_calls" in m else (m["tool_call_id"], m["content"]) for m in ordered[1:-1]] == [
        x for i in (1, 2, 3, 0) for x in (f"call_{i}", (f"call_{i}", f"r1{i}"))]
    assert len(rows) == 2 + 24 and all(r.problem is None for r in rows)


def test_arguments_are_checked_and_canonical(spark):
    cases = {
        '{"query":"é","limit":3}': None, ' {"limit": 3 , "query": "x"} ': None, '{"limit": 3}': "missing query", '{"query": 5}': "wrong type of query",
        '{"query": null}': "wrong type of query", '{"query": "x", "size": 1}': "unknown size", '{"query": "x"': "arguments are not a JSON object",
        '["query"]': "arguments are not a JSON object", "": "arguments are not a JSON object", None: "arguments are not a JSON object",
        '{"query": "a", "query": "b"}': "arguments are not a JSON object", '{"query": "x", "limit": 1.5}': "wrong type of limit", f'{{"query": "{"long " * 100_000}"}}': None}
    calls = [(1, i, f"c{i}", "search", text) for i, text in enumerate(cases)]
    calls += [(1, 50, "p1", "plot", '{"scale": 1.5, "points": [{"y": 1, "x": [2, 1]}]}'), (1, 51, "p2", "paint", "{}")]
    rows = [r for r in formatted(spark, (), calls, (), [(1, c[2], "ok") for c in calls]).collect() if r.part == 1]
    found = {r.turn: r for r in rows}
    assert {text: found[i].problem for i, text in enumerate(cases)} == cases
    assert found[51].problem == "unknown tool" and found[50].problem is None
    assert found[50].json == '{"content":"","role":"assistant","tool_calls":[{"arguments":{"points":[{"x":[2,1],"y":1}],"scale":1.5},"id":"p1","name":"plot"}]}'
    assert '"arguments":{"limit":3,"query":"x"}' in found[1].json


def test_missing_partners_circles_and_repeats(spark):
    calls = [(1, 1, "alone", "search", OK), (1, 2, "a", "search", OK), (1, 2, "b", "search", OK), (1, 3, "late", "search", OK), (1, 3, "late", "search", OK),
             (1, 4, None, "search", OK), (None, None, "bare", None, None), (2, 1, "twice", "search", OK), (2, 2, "twice", "search", OK)]
    after = [(1, "a", "b"), (1, "b", "a"), (1, "late", "nowhere"), (1, "late", None)]
    results = [(1, "a", "1"), (1, "b", "2"), (1, "late", "3"), (1, "late", "3"), (1, "stray", "4"), (1, None, "5"), (None, "bare", None), (2, "twice", "6")]
    rows = formatted(spark, [(1, 1, None, None)], calls, after, results).collect()
    assert sorted((str(r.conv_id), r.turn or 0, r.part, r.problem or "") for r in rows) == sorted([
        ("1", 1, 0, ""), ("1", 1, 1, "no result"), ("1", 2, 1, "circle of calls"), ("1", 2, 1, "circle of calls"), ("1", 2, 2, ""), ("1", 2, 2, ""),
        ("1", 3, 1, ""), ("1", 3, 2, ""), ("1", 4, 1, "no result"), ("1", 0, 2, "no call"), ("None", 0, 1, "unknown tool"), ("None", 0, 2, ""),
        ("2", 1, 1, "id of several calls"), ("2", 2, 1, "id of several calls"), ("2", 1, 2, "")])
    assert formatted(spark).count() == 0


def test_parameters_are_learned_from_use(spark):
    calls = [("search", json.dumps({"query": "q", "limit": i} if i % 2 else {"query": "q"})) for i in range(20)] + [("search", '{"query": 5}'), ("search", "no json"), (None, "{}"), ("none", "{}")]
    found = tool_chats.used_parameters(spark.createDataFrame(calls, "name string, arguments string")).collect()
    assert sorted(map(tuple, found)) == [("search", "limit", "integer", False), ("search", "query", "string", True)]


def test_every_turn_and_call_of_the_tables_is_told(spark, sf001):
    rows = tool_chats.conversations_with_tool_calls(spark, sf001)
    turns, made = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("conversations", "tool_calls"))
    assert rows.where("part = 0").count() == turns.count()
    assert rows.where("part = 1").count() == made.select("conv_id", "call_id", "tool", "arguments").distinct().count()
    assert rows.where("part = 1 AND problem IS NULL").count() > rows.where("part = 1").count() / 2
