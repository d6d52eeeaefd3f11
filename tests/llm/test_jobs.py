"""The jobs' own rules, on small made-up tables: columns, hold-outs, thresholds, digests.

Every table has an extra column and rows with the same text, and its texts include
null, empty and long ones.
"""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.tables import documents
from tests.llm.test_pii import plain_spans
from zonecast.llm import jobs

# Made-up contact data.
CONTACT = "mail mara.k77@mail.example or call +1 (372) 555-0950, host 10.0.0.7, card 4111 1111 1111 1111"
SHARED = "this passage of more than fifty bytes stands in several documents of the table"
TEXTS = [
    None, "", " \n", "One two three four", "one TWO three four", f"first {SHARED} end", f"{SHARED}", f"other {SHARED}{SHARED}", CONTACT, CONTACT,
    "long words " * 4_000, "ÉTÉ été", "Été été", f"naïve {SHARED[:49]}", f"é {SHARED[:50]}",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    ids = [3 * i + 1 for i in range(len(TEXTS))]
    docs = documents(spark, TEXTS, ids=ids, sources=[None if i % 5 == 0 else "bca"[i % 3] for i in range(len(TEXTS))])
    docs.withColumn("ids", F.lit("clash")).withColumn("kept", F.lit("clash")).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def rows_of(found, columns):
    assert found.columns[: len(columns)] == columns
    rows = {r.doc_id: tuple(r)[1 : len(columns)] for r in found.collect()}
    assert set(rows) == {3 * i + 1 for i in range(len(TEXTS))}
    return [rows[3 * i + 1] for i in range(len(TEXTS))]


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(spark, folder):
    rows = rows_of(jobs.exact_copies(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in TEXTS]
    for i, text in enumerate(lowered):
        last = max(j for j, other in enumerate(lowered) if other == text)
        assert rows[i] == (3 * last + 1, lowered.count(text), i == last, sha(text.encode()))


def test_repeated_passages(spark, folder):
    rows = rows_of(jobs.repeated_passages(spark, folder), ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    seen = set()
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        grams = [data[j : j + 50] for j in range(len(data) - 49)]
        removed = np.zeros(len(data) + 1, bool)
        for j, gram in enumerate(grams):
            if gram in seen:
                removed[j : j + 50] = True
        seen.update(grams)
        spans = int((removed[:-1] & ~np.r_[False, removed[:-2]]).sum()) if len(data) else 0
        assert rows[i] == (len(data), int(removed.sum()), spans, sha(bytes(b for b, gone in zip(data, removed) if not gone)))


def test_personal_data(spark, folder):
    columns = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows, kinds = rows_of(jobs.personal_data(spark, folder), columns), ["email", "ip", "card", "phone"]
    for text, row in zip(TEXTS, rows):
        spans = plain_spans(text or "")
        listed = [f"{kinds[k]}:{start}:{end}" for k, start, end in spans]
        assert row[:4] == tuple(sum(k == i for k, *_ in spans) for i in range(4)) and row[4] == sha(",".join(listed).encode())
        assert set(listed) <= set(row[5].split(","))


def test_packed_windows(spark, folder):
    pieces = jobs.packed_windows(spark, folder)
    assert "ids" not in pieces.columns
    tokenizer, found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}
    for r in pieces.collect():
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
    for i, text in enumerate(TEXTS):
        ids, place = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for start, length, crc, total in sorted(found[3 * i + 1]):
            assert (start, crc, total) == (place, zlib.crc32(ids[start : start + length].tobytes()), len(ids))
            place += length
        assert place == len(ids)


def test_source_mix(spark, folder):
    rows = rows_of(jobs.source_mix(spark, folder), ["doc_id", "size", "source_size", "target", "taken"])
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in TEXTS]
    assert [r[0] for r in rows] == sizes and all(r[3] <= 3 * r[0] and r[2] <= 3 * r[1] for r in rows)
    assert rows == rows_of(jobs.source_mix(spark, folder), ["doc_id", "size", "source_size", "target", "taken"])


def test_held_out_documents_teach_nothing(spark, tmp_path):
    """Only held-out documents have the label 'xx' and the quality 1 words, so neither can be learned."""
    ids = list(range(400))
    held = {"lang": [zlib.crc32(str(i).encode()) % 4 == 2 for i in ids], "quality": [zlib.crc32(str(i).encode()) % 5 == 0 for i in ids]}
    texts = [None if i == 7 else "123" if i == 8 else "the rain in spain falls" if i % 2 else "la lluvia cae en todas partes" for i in ids]
    langs = ["xx" if out else "en" if i % 2 else "es" for i, out in zip(ids, held["lang"])]
    docs = documents(spark, texts, langs=langs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, (i % 2) ^ out, 0) for i, out in zip(ids, held["quality"])]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    for r in jobs.document_languages(spark, str(tmp_path)).collect():
        assert r.held_out == held["lang"][r.doc_id] and 0 <= r.score <= 1
        assert r.lang_pred == ("und" if r.doc_id in (7, 8) else "en" if r.doc_id % 2 else "es")
    scored = jobs.document_quality(spark, str(tmp_path))
    assert scored.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    for r in scored.collect():
        assert r.held_out == held["quality"][r.doc_id] and r.predicted == (r.score >= 0.3)
        assert r.doc_id in (7, 8) or (r.score > 0.5) == (r.doc_id % 2 == 1)


def test_embedding_neighbours_asks_for_every_fiftieth(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(120, 8))
    spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, rank int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.embedding_neighbours(spark, str(tmp_path)).collect()
    assert {(r.query_id, r.rank) for r in rows} == {(q, rank) for q in (0, 50, 100) for rank in range(1, 6)}
    for r in rows:
        a, b = (np.array(vectors[i], np.float32).astype(float) for i in (r.query_id, r.vec_id))
        assert r.score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), rel=1e-12)


def test_near_copies(spark, folder):
    rows = rows_of(jobs.near_copies(spark, folder), ["doc_id", "fingerprint", "component_id"])
    assert rows[0] == rows[1] == rows[2] == ("0" * 16, 1) and rows[3] == rows[4] and rows[3][1] == 10 and rows[8] == rows[9]
