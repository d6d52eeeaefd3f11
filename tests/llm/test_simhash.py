"""SimHash components against all pairs compared directly."""

import random

import xxhash
from pyspark.sql import functions as F

from tests.llm.tables import documents
from zonecast.llm.components import _large_star, _small_star, connected_components
from zonecast.llm.simhash import _crowd_links, fingerprint_links, near_duplicates, shared_lists, simhash


def plain_simhash(text, words):
    parts = (text or "").encode().lower().split()
    shingles = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_components_match_all_pairs(spark):
    random.seed(5)
    base = [random.choice("red green blue grey pink".split()) + str(random.randrange(50)) for _ in range(300)]
    texts = [None, "", "one", "One two", "a b c d", " ".join(base)]
    for i in range(25):
        words = list(base)
        for _ in range(i % 4):
            words[random.randrange(len(words))] = "new"
        texts.append(" ".join(words))
    texts += [" ".join(random.sample(base, 30)) for _ in range(10)]
    prints = {i: plain_simhash(t, 3) for i, t in enumerate(texts)}
    want = plain_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(texts) - 10


def test_links_find_every_close_pair(spark):
    random.seed(8)
    values = {random.getrandbits(64) for _ in range(20)}
    for v in list(values):
        for k in range(1, 6):
            values.add(v ^ sum(1 << b for b in random.sample(range(64), k)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_crowds_are_connected_without_all_pairs(spark):
    """Every list counts as crowded, then a cluster of 7,000 fingerprints and one apart."""
    random.seed(3)
    values = {random.getrandbits(63) for _ in range(12)}
    for v in list(values):
        for k in (1, 2, 3, 3, 4, 5):
            values.add(v ^ sum(1 << b for b in random.sample(range(63), k)))
    want = plain_components(sorted(values), lambda a, b: (a ^ b).bit_count() <= 3)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowd=1)
    assert all(0 < (r.a ^ r.b).bit_count() <= 3 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == want

    center = random.getrandbits(63)
    near = {center ^ sum(1 << b for b in random.sample(range(14), random.randrange(15))) for _ in range(20_000)}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in near] + [(~center,)], "fingerprint long"), crowd=500).distinct()
    links = spark.createDataFrame(links.collect(), links.schema)
    assert len(near) > 7_000
    assert connected_components(links).agg(F.max("component"), F.count("node")).first()[:] == (min(near), len(near) - 1)


def test_lists_are_never_broadcast(spark):
    """Spark takes the lists for as small as their input, though they are many times larger."""
    prints = spark.createDataFrame([(5,), (7,), (1 << 40,)], "fingerprint long")
    lists = shared_lists(prints, 5)
    assert {r.fingerprint for r in lists.collect()} == {5, 7, 1 << 40}
    assert "Broadcast" not in lists._jdf.queryExecution().toString()
    assert "Broadcast" not in _crowd_links(prints, 3)._jdf.queryExecution().toString()


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_empty_table_and_wordless_texts(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert simhash(b" \n", 3) == 0


def test_links_are_never_broadcast(spark):
    links = spark.createDataFrame([(2, 1), (3, 2)], "u long, v long")
    joined = _small_star(_large_star(links))
    assert {tuple(r) for r in joined.collect()} == {(2, 1), (3, 1)}
    assert "Broadcast" not in joined._jdf.queryExecution().toString()
