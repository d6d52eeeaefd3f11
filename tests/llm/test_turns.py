"""Repairs equal the best of all edit strings. All messages are made up for the tests."""

import random
from collections import defaultdict

from tests.llm.plain_turns import audit, cheapest_edits
from zonecast.llm.turns import EditStream, conversation_audit

SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def edits_of(messages, first_check=64):
    stream, found = EditStream(first_check), []
    for i, (role, _, fault) in enumerate(messages):
        found += stream.add(role[:1], fault, i)
    found += stream.finish()
    assert [m for _, m in found if m is not None] == list(range(len(messages)))
    return "".join(e for e, _ in found)


def test_random_conversations_against_all_edits():
    random.seed(8)
    for _ in range(1_500):
        messages = [(random.choice(["user", "assistant", "system", "tool"]), "x", random.choice([0, 0, 0, 1, 2, 3])) for _ in range(random.randrange(6))]
        want = cheapest_edits(messages)[1]
        assert edits_of(messages) == edits_of(messages, 1) == want, messages


def test_long_conversations_give_out_edits_early():
    random.seed(2)
    for roles in (["user", "assistant"], ["user", "assistant", "system"], ["user"]):
        messages = [(random.choice(roles), "x", random.choice([0, 0, 3, 1])) for _ in range(5_000)]
        assert edits_of(messages, 1) == edits_of(messages, 10_000)
    stream, most = EditStream(), 0
    for i in range(20_000):
        stream.add("ua"[i % 2], 0, i)
        most = max(most, stream.open)
    assert most <= 200


def test_audit_of_odd_tables(spark):
    random.seed(5)
    texts = ["Yes.", "No!", "cut", " \n", "", None, "Ends in blanks. \n", "é?", "…", "Yes. And\tno"]
    rows = [
        (random.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 9]), turn if turn % 4 else None if turn else 0, random.choice(["user", "assistant", "system", None, "other"]), random.choice(texts), 1)
        for turn in range(9) for _ in range(4)
    ]
    # One order for messages of one turn: keep only one of each conversation.
    rows = list({(c, t): (c, t, r, x, e) for c, t, r, x, e in rows}.values())
    rows += [(20, 3, "user", "Hi.", 0), (20, 3, "user", "Hi.", 0), (20, 5, "assistant", "Hello.", 0)]
    groups = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        groups[conv].append((turn, role or "", text or ""))
    want = {conv: audit(sorted(g, key=lambda r: (r[0] is not None, r[0] or 0))) for conv, g in groups.items()}
    found = conversation_audit(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == want


def test_empty_table(spark):
    assert conversation_audit(spark.createDataFrame([], SCHEMA)).count() == 0
