from collections import defaultdict
from hashlib import sha256

from kegline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, level string"


def trie_of(conversations):
    """The same trie from plain prefixes: conversations is {conv_id: [(role, text)]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    out = []
    for node, convs in members.items():
        inside = [n for n in members if n[: len(node)] == node]
        children = [n for n in inside if len(n) == len(node) + 1]
        leaves = [n for n in inside if not any(m[:-1] == n for m in inside if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in inside if n)
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved,
                    sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie_equals_plain_prefixes(spark):
    # Conversations made up for the test: short and long ones that part at, before and behind a block's end.
    long = [("user" if k % 2 else "assistant", f"turn {k} é") for k in range(40)]
    chats = {1: long[:3], 2: long[:3], 3: long[:8], 4: long[:9], 5: long, 6: long[:16] + [("user", "other")] * 3, 7: long[:24],
             8: [("user", "")], 9: [("us", "er")], 10: long[:39] + [("user", "last")], 12: long[:7] + [("user", "other")] * 20, -4: long[:16]}
    rows = [(c, k, r, t, "extra", "extra") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    rows += [(20, None, "user", "first"), (20, 3, None, None), (20, 3, None, None), (None, 1, "user", "lost")]
    chats |= {20: [("user", "first"), ("", ""), ("", "")], 21: [], 22: []}
    turns = spark.createDataFrame([(*r, None, None)[:6] for r in rows], SCHEMA).repartition(5)
    found = prefix_trie(turns, spark.createDataFrame([(21,), (22,), (21,), (1,), (None,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == trie_of(chats)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
