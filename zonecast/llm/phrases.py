"""Phrases whose words occur together far more often than apart.

The text is read once. Every word starts one window: the word and its lead words,
padded where its piece of text ends. Only these longest windows are counted. A
shorter phrase occurs wherever a window begins with it, so a rollup over the window
columns sums all shorter counts from the same table.

A window that is too rare to hold a phrase first loses its last word. That changes no
count of a frequent phrase, and leaves few rows for the rollup.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.texts import map_texts, utf8
from zonecast.session import run_folder

UNKNOWN = "und"
BATCH_TEXT = 4 << 20
SLOTS = 16
SCORE_UNIT = 1_000_000
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(_BREAKS)] = 2


def count_windows(texts: list[bytes], longest: int) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Distinct windows of some texts: first word, slot, and all that follows.

    A row holds the windows that share the first word and a slot, which is a hash of
    the second word, so a frequent first word is spread over several rows. Each line
    of the last column names the lead words (empty where padded) and the count.
    """
    data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(np.r_[True, kind != 0, True]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return pa.array([], pa.string()), np.zeros(0, np.int64), pa.array([], pa.string())
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
    offsets = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])])
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(1, len(order) + 1)
    lead = np.zeros((longest, len(starts)), np.int64)
    lead[0] = place[coded.indices.to_numpy()]
    for i in range(1, min(longest, len(starts))):
        lead[i, :-i] = np.where(piece[i:] == piece[:-i], lead[0, i:], 0)
    code, codes = lead[0], len(order) + 1
    for column in lead[1:]:
        if codes * (len(order) + 1) >= 1 << 63:
            distinct, code = np.unique(code, return_inverse=True)
            codes = len(distinct)
        code, codes = code * (len(order) + 1) + column, codes * (len(order) + 1)
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    lead = lead[:, first]
    spelled = pa.concat_arrays([pa.array([""], pa.large_string()), coded.dictionary.take(pa.array(order))])
    slot_of = np.array([zlib.crc32(w) % SLOTS for w in spelled.cast(pa.large_binary()).to_numpy(zero_copy_only=False)])
    slot = slot_of[lead[1]]
    by_row = np.lexsort((slot, lead[0]))
    lead, slot, counts = lead[:, by_row], slot[by_row], counts[by_row]
    begins = np.flatnonzero(np.r_[True, (lead[0, 1:] != lead[0, :-1]) | (slot[1:] != slot[:-1])])
    lines = pc.binary_join_element_wise(*[spelled.take(pa.array(c)) for c in lead[1:]], pa.array(counts).cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
    grouped = pa.LargeListArray.from_arrays(pa.array(np.r_[begins, len(counts)]), lines)
    return spelled.take(pa.array(lead[0, begins])).cast(pa.string()), slot[begins], pc.binary_join(grouped, pa.scalar("\n", pa.large_string())).cast(pa.string())


def longest_windows(docs: DataFrame, longest: int) -> DataFrame:
    """Windows of all texts by language, counted per batch: lang, w1 to wN and n.

    Windows that share their first two words meet in one task.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        langs = pc.fill_null(part.column("lang"), UNKNOWN).dictionary_encode()
        texts, kinds = utf8(part.column("text")), langs.indices.to_numpy()
        batches = []
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            words, slots, leads = count_windows([texts[row] for row in np.flatnonzero(kinds == i).tolist()], longest)
            batches.append(pa.record_batch([pa.array([lang] * len(words), pa.string()), words, pa.array(slots, pa.int32()), leads], names))
        return pa.concat_batches(batches)

    names = ["lang", "w1", "slot", "leads"]
    docs = docs.select(F.col("lang").cast("string").alias("lang"), "text")
    packed = map_texts(docs, work, "lang string, w1 string, slot int, leads string", BATCH_TEXT).repartition("lang", "w1", "slot")
    window = packed.select("lang", "w1", "slot", F.explode(F.split("leads", "\n")).alias("lead")).withColumn("lead", F.split("lead", " "))
    words = [F.col("lead")[i].alias(f"w{i + 2}") for i in range(longest - 1)]
    return window.select("lang", "w1", "slot", *words, F.col("lead")[longest - 1].cast("long").alias("n"))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Returns lang, words (an array) and count. The row without words counts all
    word occurrences of the language, however few they are.
    """
    names = [f"w{i + 1}" for i in range(longest)]
    place = ["lang", "w1", "slot"]
    counted = longest_windows(docs, longest).groupBy(*place, *names[1:]).agg(F.sum("n").alias("n"))
    for size in range(2, longest):
        counted = counted.withColumn(f"n{size}", F.sum("n").over(Window.partitionBy(*place, *names[1:size])))
    counted = counted.withColumn(f"n{longest}", F.col("n"))
    kept = [F.when(F.col(f"n{size}") >= least, F.col(f"w{size}")).otherwise("").alias(f"w{size}") for size in range(2, longest + 1)]
    frequent = counted.select("lang", "w1", *kept, "n").groupBy("lang", *names).agg(F.sum("n").alias("n"))

    rolled = frequent.rollup("lang", *names).agg(F.sum("n").alias("count"), F.grouping_id().alias("summed"))
    sizes = reduce(lambda c, size: c.when(F.col("summed") == (1 << longest - size) - 1, size), range(1, longest + 1), F.when(F.col("summed") == (1 << longest) - 1, 0))
    words = F.slice(F.array(*names), F.lit(1), F.col("size"))
    return (
        rolled.withColumn("size", sizes).where("size IS NOT NULL").select("lang", words.alias("words"), "count")
        .where((F.size("words") == 0) | ((F.element_at("words", -1) != "") & (F.col("count") >= least)))
    )


def _inner_phrases(found: DataFrame, width: int) -> DataFrame:
    """The phrases of ``width`` words inside longer ones, with the count of the longer one."""
    starts = F.sequence(F.lit(1), F.size("words") - width + 1)
    parts = F.transform(starts, lambda at: _joined(F.slice("words", at, F.lit(width))))
    return found.where(F.size("words") > width).select("lang", F.explode(parts).alias("phrase"), F.col("a").alias("around"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int | None = 2000) -> DataFrame:
    """Each language's phrases of two words or more, by how strongly they stick together.

    A-Z are lower-cased; words end at spaces and tabs, and no phrase crosses one of
    ``.,;:!?`` or a line end. A phrase that occurs ``a`` times (``least`` or more) and
    is cut into parts that occur ``l`` and ``r`` times scores ``a * a / (l * r)`` in
    whole millionths, all products exact; the weakest cut counts. A phrase is left out
    if one longer phrase around it has at least ``contained`` percent of its count.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score, the
    ``top`` best of each language. Null texts are empty, rows without a language form
    the language ``und``, and repeated rows count as often as they occur.
    """
    path = f"{run_folder(docs.sparkSession, 'phrases')}/counts"
    phrase_counts(docs, longest, least).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    size = F.size("words")
    known = counts.where(size > 0).select("lang", _joined(F.col("words")).alias("part"), F.col("count"))
    found = counts.where(size > 1).select("lang", "words", F.col("count").alias("a"))

    cut = found.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    first, rest = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, size)
    cut = cut.select("lang", _joined(F.col("words")).alias("phrase"), "a", "k", _joined(first).alias("first"), _joined(rest).alias("rest"))
    cut = cut.join(known.select("lang", F.col("part").alias("first"), F.col("count").alias("l")), ["lang", "first"])
    cut = cut.join(known.select("lang", F.col("part").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cut = cut.withColumn("top", F.lit(SCORE_UNIT).cast("decimal(7,0)") * (a * a)).withColumn("bottom", l * r)
    weakest = F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.groupBy("lang", "phrase", "a").agg(weakest)

    if longest > 2:
        inside = reduce(DataFrame.unionByName, [_inner_phrases(found, width) for width in range(2, longest)])
        scored = scored.join(inside.groupBy("lang", "phrase").agg(F.max("around").alias("around")), ["lang", "phrase"], "left")
        scored = scored.where(F.col("around").isNull() | (100 * F.col("around") < contained * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    total = counts.where(size == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
