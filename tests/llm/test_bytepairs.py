"""Byte-pair ids equal those of the tokenizer library and decode to the text."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.tables import documents
from zonecast.llm import jobs
from zonecast.llm.bytepairs import PairMerger, code_point_classes, decode_documents, encode_batch, encode_documents, parse_ranks

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with every kind of piece end.
TEXTS = [
    None, "", "a", " ", "don't we'll they've 'sup ''s !'s 's's 1's \t's  's", "ends in blanks \n\n ", "\n\nx   y z",
    "naïve 漢字 🙂 ²³ 4 5½ é", "DON'T 'S", "word " * 3_000, "x" * 20_000, "=" * 5_000 + "\n" * 5_000 + "a", "<|endoftext|>", "nul\0",
]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path):
    with open(path, "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="module")
def plain(ranks_path):
    return tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_random_batches_equal_the_library(ranks_path, plain):
    random.seed(4)
    merger, classes = PairMerger(read_ranks(ranks_path)), code_point_classes()
    parts = [*"''strevldm  \n\t a1²é漢🙂.!=\0 ", "the ", "'ll", "x" * 70, "isation", "straße", "ab" * 40]
    for _ in range(400):
        texts = ["".join(random.choices(parts, k=random.randrange(15))) for _ in range(random.randrange(1, 7))]
        ids, _, tokens = encode_batch([t.encode() for t in texts], merger, classes)
        assert [part.tolist() for part in np.split(ids, np.cumsum(tokens)[:-1])] == [plain.encode_ordinary(t) for t in texts]


def test_every_code_point(ranks_path, plain):
    text = "".join(f"a{chr(c)}{chr(c)} {chr(c)}1 " for c in [*range(0x3000), *range(0x3000, 0x110000, 37)] if not 0xD800 <= c < 0xE000)
    ids, _, _ = encode_batch([text.encode()], PairMerger(read_ranks(ranks_path)), code_point_classes())
    assert ids.tolist() == plain.encode_ordinary(text)


def test_round_trip_and_parts_of_documents(spark, ranks_path, plain):
    encoded = encode_documents(documents(spark, TEXTS).repartition(3), ranks_path)
    rows = decode_documents(encoded, ranks_path).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    # Tokens 3 to 10 alone decode to the bytes at their offsets.
    part = encoded.where("octet_length(ids) > 44").select("doc_id", *[F.substring(c, 9, 32).alias(c) for c in ("ids", "offsets")])
    for r in decode_documents(part, ranks_path).collect():
        start = int(np.frombuffer(r.offsets, "<u4")[0])
        assert bytes(r.decoded) == TEXTS[r.doc_id].encode()[start : start + len(r.decoded)] != b""


def test_job_columns_and_repeated_rows(spark, plain, tmp_path):
    texts = ["It's 5 o'clock", "It's 5 o'clock", None]
    documents(spark, texts).withColumn("ids", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in jobs.byte_pair_round_trip(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = np.array(plain.encode_ordinary(text or ""), "<u4")
        assert rows[i] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_empty_table(spark, ranks_path):
    assert decode_documents(encode_documents(documents(spark, []), ranks_path), ranks_path).count() == 0
