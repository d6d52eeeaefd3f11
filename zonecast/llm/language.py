"""Language identification of mixed-language text.

The script of a word narrows its candidate languages. Each word then gets one
score per candidate from hashed letter trigrams, and a Viterbi pass with a
penalty for switching labels spans of words. The document's language is the one
with the most letters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.letters import SCRIPTS, bucket, code_points, combined, letter_table
from zonecast.llm.texts import bounded_slices, map_texts

GRAM_BITS = 16
SWITCH_PENALTY = 12.0
SCRIPT_SHARE = 0.01
SLICE_BYTES = 2 << 20
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of letter trigrams, and the scripts each language uses."""

    languages: list[str]
    grams: np.ndarray  # language x hashed trigram
    scripts: np.ndarray  # language x script, whether the language is a candidate


def _words(texts: list[str]):
    """Letter trigrams, the word starts among them, word scripts and positions."""
    points, text_starts = code_points([t.lower() if len(t.lower()) == len(t) else t for t in texts])
    scripts = letter_table()[points]
    kept = np.zeros(len(points) + 2, np.uint32)
    np.multiply(points, scripts > 0, out=kept[1:-1])
    at = np.flatnonzero(scripts).astype(np.int32)
    grams = bucket(combined(combined(combined(np.uint32(1), kept[at]), kept[at + 1]), kept[at + 2]), GRAM_BITS)
    first = np.flatnonzero(kept[at] == 0)
    starts = at[first].astype(np.int64)
    return grams, first, scripts[starts] - 1, starts, text_starts


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count letter trigrams and scripts per ``lang`` over all rows of ``docs``.

    Rows without a language or without letters teach nothing. The driver gets
    at most one count per language and hashed trigram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in bounded_slices(batch, "text", SLICE_BYTES):
                langs = np.array(part.column("lang").to_pylist(), object)
                texts = np.array(part.column("text").to_pylist(), object)
                for lang in set(langs.tolist()):
                    grams, first, scripts, _, _ = _words(texts[langs == lang].tolist())
                    letters = np.diff(np.append(first, len(grams)))
                    found = np.concatenate([
                        np.bincount(grams, minlength=1 << GRAM_BITS),
                        np.bincount(scripts, letters, len(SCRIPTS)).astype(np.int64),
                    ])
                    totals[lang] = totals.get(lang, 0) + found
            if len(totals) > 64:
                yield from _counts(totals)
                totals = {}
        yield from _counts(totals)

    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counted = rows.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted.column("lang").to_pylist()))
    table = np.zeros((len(languages), (1 << GRAM_BITS) + len(SCRIPTS)))
    place = {lang: i for i, lang in enumerate(languages)}
    table[[place[x] for x in counted.column("lang").to_pylist()], counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    grams, scripts = np.split(table, [1 << GRAM_BITS], axis=1)
    grams = np.log((grams + 0.1) / (grams + 0.1).sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, grams, scripts > SCRIPT_SHARE * scripts.sum(1, keepdims=True))


def _counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, found in totals.items():
        slots = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slots), pa.string()), pa.array(slots.astype(np.int32)), pa.array(found[slots].astype(np.int64))], ["lang", "slot", "n"]
        )


def word_scores(model: LanguageModel, grams: np.ndarray, first: np.ndarray, scripts: np.ndarray) -> np.ndarray:
    """Score of every word under every language. A language whose texts don't use
    the word's script is out; a script that no language uses decides nothing."""
    scores = np.stack([np.add.reduceat(table[grams], first) for table in model.grams], axis=1)
    allowed = model.scripts[:, scripts].T
    known = allowed.any(1, keepdims=True)
    return np.where(known, np.where(allowed, scores, scores.min(1, keepdims=True) - 1_000), 0)


def viterbi(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word, when each switch costs ``penalty``.

    All texts advance together, one word a step, longest texts first.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), side="left")
    best = np.zeros((len(starts), scores.shape[1]))
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(steps):
        n = active[step]
        at, now = starts[:n] + step, best[:n]
        lead = now.argmax(1)
        switched = now[np.arange(n), lead][:, None] - penalty
        stay = now >= switched
        back[at] = np.where(stay, own, lead[:, None])
        best[:n] = np.where(stay, now, switched) + scores[at]
    state = best.argmax(1)
    labels = np.zeros(len(scores), np.int16)
    for step in range(steps - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = state[:n]
        state[:n] = back[at, state[:n]]
    return labels


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY, keep: Sequence[str] = ()
) -> DataFrame:
    """Label the language of every text.

    Returns one row per input row: doc_id, lang_pred, score (the share of
    letters in that language) and spans (lang, start and end in code points, end
    exclusive) from the first word of each run to the next run. A text that is null or has no letter gets ``und``, score 0
    and no spans; so does every text if the model knows no language. The columns in
    ``keep`` follow unchanged.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in part.column("text").to_pylist()]
        winner, share = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        offsets, langs, begins, ends = np.zeros(len(texts) + 1, np.int32), [], [], []
        grams, first, scripts, at, text_starts = _words(texts)
        if len(first) and model.languages:
            text = np.searchsorted(text_starts, at, side="right") - 1
            sizes = np.bincount(text, minlength=len(texts))
            labels = viterbi(word_scores(model, grams, first, scripts), np.cumsum(sizes) - sizes, sizes, penalty)
            letters = np.diff(np.append(first, len(grams)))
            count = len(model.languages)
            votes = np.bincount(text * count + labels, letters, len(texts) * count).reshape(-1, count)
            some = votes.sum(1) > 0
            winner[some] = votes[some].argmax(1)
            share[some] = votes[some].max(1) / votes[some].sum(1)
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (labels[1:] != labels[:-1])]))
            text_ends = np.append(text_starts[1:], text_starts[-1] + len(texts[-1]) + 1) - 1
            following = np.append(at[new[1:]], text_ends[-1])
            langs, begins = names[labels[new]], at[new] - text_starts[text[new]]
            ends = np.minimum(following, text_ends[text[new]]) - text_starts[text[new]]
            offsets[1:] = np.cumsum(np.bincount(text[new], minlength=len(texts)))
        spans = pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())], ["lang", "start", "end"]
        )
        return pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"), pa.array(names[winner], pa.string()), pa.array(share),
                pa.ListArray.from_arrays(pa.array(offsets), spans), *[part.column(c) for c in keep],
            ],
            ["doc_id", "lang_pred", "score", "spans", *keep],
        )

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
    kept = "".join(f", {c} {dict(docs.dtypes)[c]}" for c in keep)
    return map_texts(docs.select("doc_id", "text", *keep), work, schema + kept, limit=SLICE_BYTES)
