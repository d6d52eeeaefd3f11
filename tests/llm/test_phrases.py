"""Phrases against their DuckDB statement and a plain count of every phrase."""

import os
import re
from collections import Counter
from importlib import resources

import duckdb
import pytest

from tests.compare import assert_same
from tests.llm.tables import documents
from zonecast.llm import jobs
from zonecast.llm.phrases import collocations

# Made-up texts: repeats, ties, phrases at ends of pieces, and words that hold others' bytes.
TEXTS = [
    "New York is big. New York, new york! York new\nnew york city\tnew york city", "a a a a a a", None, "", " \t ", "..,;",
    "ÉCOLE école É x. É x É x", "red fox red fox red fox; fox red", "one", "new york city hall " * 3, "a\x0bb a\x0cb a b",
]
LANGS = ["en", "en", "en", None, "fr", "fr", "fr", "en", None, "en", "und"]


def plain(texts, langs, longest, least, contained):
    counts, totals = Counter(), Counter()
    for text, lang in zip(texts, langs):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + longest, len(words)) + 1))
    found = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    rows = {}
    for (lang, *words), a in found.items():
        inside = any(
            p[0] == lang and len(p) > len(words) + 1 and 100 * n >= contained * a and any(list(p[i : i + len(words)]) == words for i in range(1, len(p)))
            for p, n in found.items()
        )
        if not inside:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in rows.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found), 1)
    }


@pytest.mark.parametrize("longest, least, contained", [(3, 2, 50), (2, 1, 50), (4, 2, 80), (5, 1, 101)])
def test_plain_count(spark, longest, least, contained):
    docs = documents(spark, TEXTS * 2, langs=LANGS * 2).repartition(3)
    found = collocations(docs, longest, least, contained, top=None)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain(TEXTS * 2, LANGS * 2, longest, least, contained)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_statement(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    assert_same(jobs.phrase_collocations(spark, path), con, resources.files("zonecast.llm").joinpath("collocations.sql").read_text())


def test_top_and_empty_tables(spark):
    assert collocations(documents(spark, TEXTS, langs=LANGS), least=1, top=1).count() == 3
    assert collocations(documents(spark, [])).count() == collocations(documents(spark, [None, ""])).count() == 0
