import hashlib
import random

import pytest

from fleetscope.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def by_hand(rows, members=()):
    """The trie's nodes from the set of all beginnings."""
    conversations = {c: [] for c in [*members, *(r[0] for r in rows)] if c is not None}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv_id is not None:
            conversations[conv_id].append((role or "", text or ""))
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    below = {path: [other for other in nodes if other[:len(path)] == path] for path in nodes}
    return sorted((min(convs), len(path), min(nodes[path[:-1]]) if path else None, len(convs), sum(len(other) == len(path) + 1 for other in below[path]),
                   sum(len(below[other]) == 1 for other in below[path]), sum((len(nodes[other]) - 1) * len(other[-1][1]) for other in below[path] if other),
                   hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path)).encode()).hexdigest())
                  for path, convs in nodes.items())


def made_up_chats(seed):
    """Chats that branch at every turn, a hundred equal ones, beginnings of others, and a long one."""
    random.seed(seed)
    said = lambda: (random.choice(["user", "assistant", None]), random.choice(["yes", "no", "é" * 3, "", None]))
    chats = [[said() for _ in range(random.randint(1, 6))] for _ in range(150)]
    chats += [[("user", "hello"), ("assistant", "good day")]] * 100 + [[("user", "hello"), ("assistant", "good day"), ("user", f"{i % 3}")] for i in range(20)]
    chats += [[("user", "hello")] + [("user", str(i)) for i in range(300)]]
    random.shuffle(chats)
    return [(c, t, *turn) for c, chat in enumerate(chats) for t, turn in enumerate(chat)]


@pytest.mark.parametrize("partitions", [1, 8, 60])
def test_equals_the_set_of_beginnings(spark, partitions):
    rows = made_up_chats(partitions) + [(500, None, "user", "hello"), (500, 3, "user", "x"), (500, 3, "user", "x"), (None, 1, "user", "x"), (-7, 0, "user", "hello")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "'clash' AS depth", "1 AS path", "2 AS key")
    members = spark.createDataFrame([(600,), (601,), (3,), (3,), (None,)], "conv_id long")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        found = sorted((tuple(r) for r in conversation_trie.prefix_trie(table, members).collect()), key=lambda r: (r[0], r[1]))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == by_hand(rows, [600, 601, 3])


def test_no_conversations(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
