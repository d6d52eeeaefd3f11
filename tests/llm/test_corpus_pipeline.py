"""The stages one after the other, on made-up documents with known faults."""

import corpus_pipeline
from tests.llm.tables import documents

WORDS = "the quick brown fox jumps over a lazy dog while seven other animals watch from behind the old wooden fence".split()


def test_stages_drop_what_they_should(spark, tmp_path):
    texts = [f"{w} " + " ".join(WORDS[i:] + WORDS[:i]) for i, w in enumerate(WORDS)]
    bad = [None, "", "123 !!", texts[0].upper()]
    docs = documents(spark, texts + bad).selectExpr("*", "'x' AS score", "1 AS dropped_id")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["language", "exact_dedup", "near_dedup", "source_mix", "packing"]
    n = len(texts)
    known = stages["language"](spark, docs, str(tmp_path))
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == {*range(n), n + 3}
    distinct = stages["exact_dedup"](spark, known, str(tmp_path))
    assert distinct.columns == docs.columns and {r.doc_id for r in distinct.collect()} == {*range(1, n), n + 3}
    assert stages["near_dedup"](spark, distinct, str(tmp_path)).columns == docs.columns


def test_missing_languages_are_filled_in(spark, tmp_path):
    english, german = " ".join(WORDS), "der schnelle braune Fuchs springt über einen faulen Hund und sieben andere Tiere schauen zu"
    texts = [english] * 5 + [german] * 5 + [german, english, german, "12", None]
    langs = ["en"] * 5 + ["de"] * 5 + [None, None, "en", "en", None]
    docs = documents(spark, texts, langs=langs).selectExpr("*", "'x' AS told", "1 AS told_id", "'y' AS lang_pred")
    rows = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert rows.columns == docs.columns and rows.schema["lang"].dataType == docs.schema["lang"].dataType
    assert {r.doc_id: (r.lang, r.told) for r in rows.collect()} == {i: (l, "x") for i, l in enumerate([*langs[:10], "de", "en", "en"])}
    assert corpus_pipeline.known_language(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_run_packs_what_remains(spark, tmp_path):
    documents(spark, [" ".join(WORDS) + f" {w}" * 5 for w in WORDS]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and sum(r.length for r in rows) == sum({r.sequence_id: r.window for r in rows}.values())
