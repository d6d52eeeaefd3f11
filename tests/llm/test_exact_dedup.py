"""Exact groups against a plain dictionary, and the trie's spilling."""

import hashlib
import random
from collections import defaultdict

from tests.llm.tables import documents
from zonecast.llm.exact_dedup import OwnerTrie, exact_groups

TEXTS = ["One two", "one TWO", "", None, "É", "é", "one two ", "x" * 200_000, "X" * 200_000, "one two", "y"]


def test_groups_match_a_dictionary(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[(text or "").encode().lower()].append(i)
    for keep, pick in (("first", min), ("last", max)):
        rows = exact_groups(documents(spark, TEXTS), keep).collect()
        assert len(rows) == len(TEXTS)
        for r in rows:
            content = (TEXTS[r.doc_id] or "").encode().lower()
            members = groups[content]
            assert (r.keep_id, r.group_size, r.kept) == (pick(members), len(members), r.doc_id == pick(members))
            assert r.text_sha256 == hashlib.sha256(content).hexdigest() and r.n_bytes == len(content)


def test_null_and_repeated_ids(spark):
    rows = exact_groups(documents(spark, ["a", "a", "b", "c", "c"], [None, 5, None, 7, 7])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 5, 2, False), (5, 5, 2, True), (7, 7, 2, True), (7, 7, 2, True)
    ]


def test_empty_table(spark):
    assert exact_groups(documents(spark, [])).count() == 0


def test_trie_spills_subtrees_and_keeps_every_string():
    random.seed(3)
    trie, expected = OwnerTrie(min, memory=5_000), {}
    for i in range(3_000):
        text = b"shared start " + bytes(random.choices(b"ab", k=random.randrange(12)))
        owner, copies = expected.get(text, (i, 0))
        expected[text] = min(owner, i), copies + 1
        trie.insert(text, i, 1, text)
    assert trie.spilled
    assert {digest: (owner, copies) for owner, copies, digest in trie.items()} == expected
