"""Language labels of mixed text, the Viterbi pass and held-out accuracy."""

import itertools
import os
import random

import numpy as np

from tests.llm.tables import documents
from zonecast.llm.language import fit_languages, identify_languages, viterbi

SENTENCES = {
    "en": "the weather is nice and we will walk through the old town this evening with our friends",
    "de": "das wetter ist schön und wir gehen heute abend mit unseren freunden durch die alte stadt",
    "ru": "погода хорошая и мы пойдём сегодня вечером гулять по старому городу вместе с друзьями",
}


def model(spark):
    random.seed(1)
    texts, langs = [], []
    for lang, sentence in SENTENCES.items():
        for _ in range(20):
            texts.append(" ".join(random.choices(sentence.split(), k=30)))
            langs.append(lang)
    return fit_languages(documents(spark, [*texts, None, "no label"], langs=[*langs, "en", None]))


def test_mixed_text_gets_spans(spark):
    fitted = model(spark)
    assert fitted.languages == ["de", "en", "ru"]
    mixed = SENTENCES["en"] + ". " + SENTENCES["de"] * 3 + "\n" + SENTENCES["ru"]
    texts = [mixed, None, "", "12 + 3 !!", SENTENCES["ru"], "漢字だけ", " the town" * 20_000]
    rows = {r.doc_id: r for r in identify_languages(documents(spark, texts), fitted).collect()}
    assert [rows[i].lang_pred for i in range(7) if i != 5] == ["de", "und", "und", "und", "ru", "en"]
    assert rows[5].lang_pred in fitted.languages
    spans = rows[0].spans
    assert [s.lang for s in spans] == ["en", "de", "ru"]
    assert spans[0].start == 0 and spans[-1].end == len(mixed) and spans[2].start == mixed.index("\n") + 1
    assert all(a.end == b.start for a, b in itertools.pairwise(spans))
    assert 0.5 < rows[0].score < 1 and rows[1].score == 0 and rows[1].spans == []


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(2)
    sizes = np.array([5, 0, 1, 6])
    scores = rng.normal(size=(sizes.sum(), 3)) * 3
    starts = np.cumsum(sizes) - sizes
    labels = viterbi(scores, starts, sizes, 2.0)

    def value(part, path):
        return sum(part[i, p] for i, p in enumerate(path)) - 2.0 * sum(a != b for a, b in itertools.pairwise(path))

    for start, size in zip(starts, sizes):
        part = scores[start : start + size]
        best = max((value(part, p) for p in itertools.product(range(3), repeat=int(size))), default=0)
        assert np.isclose(value(part, labels[start : start + size]), best)


def test_empty_tables(spark):
    nothing = fit_languages(documents(spark, []))
    assert nothing.languages == []
    assert identify_languages(documents(spark, ["text"]), nothing).first().lang_pred == "und"
    assert identify_languages(documents(spark, []), model(spark)).count() == 0


def test_held_out_accuracy(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    found = identify_languages(docs.where("doc_id % 4 = 0"), fit_languages(docs.where("doc_id % 4 != 0")))
    rows = found.join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
