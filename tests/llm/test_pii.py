"""Pattern spans against the plain patterns, and further mentions by the field.

All addresses and numbers here are made up for the tests.
"""

import random
import re
import time

import pytest

from tests.llm.tables import documents
from zonecast.llm.pii import find_personal_data, fit_field, open_mentions, pattern_spans, settle

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PHONE, CARD, MAIL = "+1 (372) 555-0950", "4111 1111 1111 1111", "mara.k77@mail.example"


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and total % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((number, *m.span()))
    return found


def test_patterns_match_plain_search_on_random_text():
    random.seed(6)
    pieces = ["@", "a", "b-_", ".", "..", "+", " ", "-", "1", "255", "300", "000", "(", ")", CARD, PHONE, MAIL, "é", "x" * 300, "\n"]
    for _ in range(3_000):
        text = "".join(random.choices(pieces, k=random.randrange(25)))
        assert pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", [
    "3" * 1_000_000, "a" * 1_000_000 + " " + "b" * 300_000 + "@", "1." * 300_000, "a@" * 300_000, "+1 " * 300_000, "+1" + " " * 500_000,
    ("7" * 999 + ".") * 1_000, "1 2-" * 200_000,
])
def test_long_runs_take_no_longer_than_other_text(text):
    start = time.process_time()
    pattern_spans(text)
    open_mentions(text, [(3, 0, 1)])
    assert time.process_time() - start < 10


@pytest.fixture(scope="module")
def weights(spark):
    return fit_field(documents(spark, [f"call {PHONE} or {MAIL}", f"card {CARD}", "number 123456789012", None] * 3))


def test_repeated_mentions_get_the_label_of_their_match(spark, weights):
    texts = [
        f"Call {PHONE}. Later: 1-372-555-0950, or just 372 555 0950, not 999 555 0951.",
        f"Write to {MAIL}; mara.k77 answers. So does someone else.",
        "Only 372 555 0950 here.",
        f"{CARD} and 4111/1111/1111/1111",
        None,
        "",
        "word " * 100_000 + PHONE,
    ]
    rows = {r.doc_id: r for r in find_personal_data(documents(spark, texts), weights).collect()}

    def said(i):
        return [(s.kind, texts[i][s.start : s.end], s.matched) for s in rows[i].spans]

    assert said(0) == [("phone", PHONE, True), ("phone", "1-372-555-0950", False), ("phone", "372 555 0950", False)]
    assert said(1) == [("email", MAIL, True), ("email", "mara.k77", False)]
    assert rows[2].spans == rows[4].spans == rows[5].spans == []
    assert said(3) == [("card", CARD, True), ("card", "4111/1111/1111/1111", False)]
    assert said(6) == [("phone", PHONE, True)]


def test_further_mentions_are_found_in_a_large_corpus(spark):
    """Thousands of short forms and unrelated numbers do not hide a repeated number."""
    text = f"372 555 0950 or 372 555 0950, in full {PHONE}, 1-372-555-0950, 1/372/555/0950. Not 999 555 0950 or 13725550951. Short: 555 0950."
    short = [f"+1 (372) 555-{i:04} or 372 555 {i:04}" for i in range(3_000)]
    unrelated = [" ".join(f"order {10**10 + 977 * (50 * i + j)}," for j in range(50)) for i in range(400)]
    addresses = [" ".join(f"192.168.{100 + j}.{100 + i % 100} 92.168.{100 + j}.{100 + i % 100}" for j in range(50)) for i in range(400)]
    weights = fit_field(documents(spark, [text, *short, *unrelated, *addresses]))
    [row] = find_personal_data(documents(spark, [text]), weights).collect()
    assert [(s.kind, text[s.start : s.end]) for s in row.spans] == [
        ("phone", said) for said in ("372 555 0950", "372 555 0950", PHONE, "1-372-555-0950", "1/372/555/0950", "555 0950")
    ]


def test_messages_agree_with_enumeration_on_a_tree():
    import itertools

    import numpy as np

    rng = np.random.default_rng(3)
    unary, links = rng.normal(size=(4, 3)), [(0, 1, 1.0), (1, 2, 0.5), (1, 3, 2.0)]
    chance = np.zeros((4, 3))
    for labels in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(unary[i, x] for i, x in enumerate(labels)) + sum(w for a, b, w in links if labels[a] == labels[b]))
        for i, x in enumerate(labels):
            chance[i, x] += weight
    assert settle(unary, links, 60).tolist() == chance.argmax(1).tolist()


def test_empty_table(spark):
    assert find_personal_data(documents(spark, []), fit_field(documents(spark, []))).count() == 0
