"""The quality score on made-up clean and junk texts, and held-out accuracy."""

import os
import random

import pytest

from tests.llm.tables import documents
from zonecast.llm.quality import fit_quality, score_quality

WORDS = "river stone cloud garden window table music paper winter forest".split()


def texts(count):
    """Clean sentences, then the same with marks, then one word over and over."""
    random.seed(count)
    clean = [" ".join(random.choices(WORDS, k=40)) for _ in range(count)]
    return clean, [t.replace(" ", "## ") for t in clean] + [f"{w}{i} " * 40 for i, w in enumerate(WORDS)]


def test_learns_marks_and_repeats(spark):
    clean, junk = texts(60)
    docs = documents(spark, clean + junk)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(len(clean + junk))] + [(None, 1), (3, None), (9_999, 0)], "doc_id long, label int")
    model = fit_quality(docs, labels)
    clean, junk = texts(20)
    rows = {r.doc_id: r.score for r in score_quality(documents(spark, [*clean, *junk, None, "", "x" * 300_000]), model).collect()}
    assert all(rows[i] > 0.5 for i in range(20)) and all(rows[i] < 0.5 for i in range(20, 50))
    assert rows[50] == rows[51] and 0 < rows[52] < 1
    assert (fit_quality(docs.repartition(5), labels) == model).all()


def test_empty_tables(spark):
    model = fit_quality(documents(spark, []), spark.createDataFrame([], "doc_id long, label int"))
    assert score_quality(documents(spark, ["a"]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).selectExpr("doc_id", "quality AS label")
    scored = score_quality(docs, fit_quality(docs, labels.where("doc_id % 5 != 0")))
    rows = scored.join(labels.where("doc_id % 5 = 0"), "doc_id").collect()
    assert len(rows) > 50 and sum((r.score >= 0.5) == (r.label == 1) for r in rows) >= 0.95 * len(rows)


@pytest.mark.parametrize("content", ["", " ", "\n\n"])
def test_wordless_text_scores(spark, content):
    clean, junk = texts(10)
    labels = spark.createDataFrame([(i, int(i < 10)) for i in range(30)], "doc_id long, label int")
    model = fit_quality(documents(spark, clean + junk), labels)
    assert 0 <= score_quality(documents(spark, [content]), model).first().score <= 1
