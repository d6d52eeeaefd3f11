"""Small hand-made document tables. All texts are made up for the tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, ids=None, langs=None, sources=None):
    """A documents table from texts; ids count from 0 unless given."""
    n = len(texts)
    ids = list(range(n)) if ids is None else ids
    langs = langs or ["en"] * n
    sources = sources or ["a"] * n
    rows = [(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in zip(ids, texts, langs, sources)]
    return spark.createDataFrame(rows, DOCUMENTS)
