"""Threads rebuilt from quotes. All messages are made up for the tests."""

from zonecast.llm.quotes import reply_conversations

SCHEMA = "message_id string, sent int, box string, text string, depth int"


def linked(spark, rows, scope=("box",)):
    found = reply_conversations(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA), scope)
    assert found.columns == ["conversation_id", "depth", "sent", "message_id", "parent_id", "quote_levels", "reply"]
    return sorted(found.collect(), key=lambda r: (r.message_id or "", r.sent or 0))


def test_nested_quotes_build_one_thread(spark):
    rows = [
        ("a", 1, "x", "Shall we meet?\nMonday suits me."),
        ("b", 2, "x", "Yes, Monday.\n\nA wrote:\n> Shall we  MEET?\n> Monday suits me."),
        ("c", 3, "x", "> > Monday suits me.\r\n> Yes, Monday.\r\nGood, see you."),
        ("d", 4, "x", "Me too!\n>> Monday suits me.\n> A line nobody wrote"),
        ("e", 5, "y", "Other box\n> Yes, Monday."),
        ("f", 6, "x", "Late answer\n> Good, see you."),
    ]
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.quote_levels, r.reply) for r in linked(spark, rows)}
    assert got == {
        "a": ("a", None, 0, 0, "Shall we meet?\nMonday suits me."),
        "b": ("a", "a", 1, 1, "Yes, Monday."),
        "c": ("a", "b", 2, 2, "Good, see you."),
        "d": ("a", "a", 1, 2, "Me too!"),
        "e": ("e", None, 0, 1, "Other box"),
        "f": ("a", "c", 3, 1, "Late answer"),
    }


def test_repeated_lines_do_not_hide_the_quoted_message(spark):
    signature = "\n-- \nMara Kade, harbour office, second floor, open from nine to five"
    quoted = lambda text: "\n> " + text.replace("\n", "\n> ")
    rows = [
        ("a", 1, "x", "Is the harbour open?" + signature),
        ("b", 2, "x", "Yes."),
        ("c", 3, "x", "Hello" + signature),
        ("d", 4, "x", "Yes." + signature),
        ("e", 5, "x", "Thanks" + quoted("Yes." + signature)),
        ("f", 5, "x", "Yes." + signature),
        ("g", 6, "x", "Fine\nB wrote:" + quoted("Thanks\nA wrote:" + quoted("Yes." + signature))),
        ("h", 7, "x", "Only a part" + quoted("Is the harbour open?\n" + signature.splitlines()[-1])),
        ("i", 8, "x", "Wrapped" + quoted("Hello -- Mara Kade, harbour office,\nsecond floor, open from nine to five")),
    ]
    parents = {r.message_id: r.parent_id for r in linked(spark, rows)}
    assert parents == {"a": None, "b": None, "c": None, "d": None, "e": "d", "f": None, "g": "e", "h": "a", "i": "c"}


def test_frequent_passage_over_many_ranges(spark):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    rows = [(f"m{i:04}", i, "x", "Yes." if i % 2 else "Noted\n> Yes.") for i in range(3_000)]
    try:
        parents = {r.message_id: r.parent_id for r in linked(spark, rows)}
    finally:
        spark.conf.set(merging, before)
    assert parents == {f"m{i:04}": f"m{i - 1:04}" if i and i % 2 == 0 else None for i in range(3_000)}


def test_long_thread_and_shared_first_line(spark):
    rows = [("m000", 0, None, "hello")] + [(f"m{i:03}", i, None, f"answer {i}\n> " + (f"answer {i - 1}" if i > 1 else "hello")) for i in range(1, 70)]
    rows += [(f"n{i:03}", 100 + i, None, "hello") for i in range(20)]
    got = {r.message_id: r for r in linked(spark, rows)}
    assert all(got[f"m{i:03}"].depth == i and got[f"m{i:03}"].conversation_id == "m000" for i in range(70))
    assert all(got[f"n{i:03}"].parent_id is None for i in range(20))


def test_odd_rows(spark):
    rows = [("a", 1, "x", None), ("b", None, "x", "> one"), (None, 3, "x", "one"), ("c", 4, "x", ""), ("c", 4, "x", ""), ("d", 5, "x", ">" * 50), ("e", 6, "x", "long " * 50_000)]
    got = linked(spark, rows)
    assert len(got) == 7 and all(r.parent_id is None and r.depth == 0 and r.conversation_id == r.message_id for r in got)
    assert linked(spark, [], scope=()) == []
