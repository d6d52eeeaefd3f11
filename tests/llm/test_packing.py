"""Packed windows hold every token once and need no padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.tables import documents
from zonecast.llm.packing import TokenEncoder, pack_documents

TEXTS = [
    None, "", "a", "Two  spaces, \n newline \n\n ends ", "tab\there it's <|endoftext|>  x 　 y", "trailing ",
    "naïve café 漢字 🙂 don't 123 456", "long word " * 3_000, "x" * 5_000, " lead", "\n", "nul \0 in\0 words \0", "a" * 200 + " b" * 300,
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(path, text):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, 0]


def test_word_by_word_encoding_equals_whole_texts(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        encode = TokenEncoder(file.read())
    assert encode.by_word
    for text in TEXTS:
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == plain_ids(tokenizer_path, text)[:-1]


def test_every_kind_of_character_and_long_runs(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        encode = TokenEncoder(file.read())
    assert encode.ranked
    characters = [chr(c) for c in [*range(0x3000), *range(0x3000, 0x110000, 211)] if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c} {c} {c}1{c} .{c}" for c in characters), "a b" + "\n" * 300_000 + "c " + "^" * 300_000 + " d"]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain_ids(tokenizer_path, text)[:-1]


def test_round_trip_without_padding(spark, tokenizer_path):
    rows = pack_documents(documents(spark, TEXTS).repartition(3), tokenizer_path).collect()
    pieces, windows, groups = defaultdict(list), defaultdict(list), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length, r.window))
        groups[r.step_group][r.sequence_id] = r.window
    for i, text in enumerate(TEXTS):
        found = [token for _, ids, _ in sorted(pieces[i]) for token in ids]
        assert found == plain_ids(tokenizer_path, text) and {p[2] for p in pieces[i]} == {len(found)}
    for parts in windows.values():
        total = 0
        for offset, length, window in sorted(parts):
            assert offset == total
            total += length
        assert total == window <= 1024 and window & (window - 1) == 0
    assert all(len(set(g.values())) == 1 and sum(g.values()) <= 16_384 for g in groups.values())


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path).count() == 0
