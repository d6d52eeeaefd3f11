"""SimHash near-duplicates with a byte-position inverted index and count filtering.

A fingerprint has eight bytes. Two fingerprints that differ in at most three bits
share at least five bytes in place. The index lists every fingerprint under each
choice of four byte positions. Such a pair meets in at least five lists, so the lists
in which two fingerprints meet are tallied, pairs that reach this number are kept,
and these are verified bit by bit. Equal fingerprints are merged first, so copies
never form pairs.

Where very many different fingerprints share a list, they are not paired. Each is
filed under the values one bit away, and looked for under those two bits away; all
that meet at a value are linked to one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.components import connected_components
from zonecast.llm.texts import map_texts, utf8
from zonecast.session import run_folder

SEED = 42
CROWD = 2_000
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, words: int) -> int:
    """64-bit fingerprint: a bit is set if over half of the shingle hashes have it.

    ASCII letters are lower-cased and words are split at ASCII white space. A
    text with fewer words than a shingle is one shingle; no words give zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    width = min(words, len(parts))
    starts = (ends - sizes)[: len(parts) - width + 1].tolist()
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1 :].tolist())], np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and SimHash (as a signed long) of every row."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([simhash(t, words) for t in utf8(batch.column("text"))], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(positions: int) -> list[int]:
    """Signed 64-bit masks of every choice of that many byte positions."""
    return [_signed(sum(0xFF << 8 * i for i in chosen)) for chosen in combinations(range(8), positions)]


def _flips(most: int) -> list[int]:
    """Signed 64-bit values with at most ``most`` bits set."""
    return [_signed(sum(1 << i for i in chosen)) for size in range(most + 1) for chosen in combinations(range(64), size)]


def _differ(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _crowd_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all given fingerprints within ``distance`` bits, but not each pair.

    Two that are so close meet at a value no more than half the distance, rounded
    down, from one and half of it, rounded up, from the other. All that meet at a value
    are linked to the smallest on the nearer side, which is within the distance of each.
    """

    def around(most: int, name: str) -> DataFrame:
        flips = F.explode(F.array(*[F.lit(f) for f in _flips(most)])).alias("flip")
        return prints.select(F.col("fingerprint").alias(name), flips).select(F.col(name).bitwiseXOR(F.col("flip")).alias("value"), name)

    owners = around(distance // 2, "b").groupBy("value").agg(F.min("b").alias("b")).hint("merge")
    return around(distance - distance // 2, "a").join(owners, "value").where("a != b").select("a", "b").distinct()


def shared_lists(prints: DataFrame, least: int) -> DataFrame:
    """(slot, shared, fingerprint, size): the index lists that hold more than one fingerprint.

    There are up to 70 lists for each fingerprint, which Spark doesn't foresee from the
    size of its input. So the lists' sizes are merged in, never sent to every executor.
    """
    masks = F.array(*[F.lit(m) for m in _masks(least - 1)])
    entries = prints.select("fingerprint", F.posexplode(masks).alias("slot", "mask")).select(
        "slot", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"), "fingerprint"
    )
    sizes = entries.groupBy("slot", "shared").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return entries.join(sizes.hint("merge"), ["slot", "shared"])


def fingerprint_links(prints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``distance`` bits.

    Every such pair is connected by the links. Where more than ``crowd`` fingerprints
    share a list, this may be over others instead of directly.
    """
    if not 0 < distance < 7:
        raise ValueError("distance must be 1 to 6 bits")
    least = 8 - distance
    folder = run_folder(prints.sparkSession, "fingerprint-lists")
    shared_lists(prints, least).write.parquet(folder)
    lists = prints.sparkSession.read.parquet(folder)

    short = lists.where(F.col("size") <= crowd)
    a, b = (short.select("slot", "shared", F.col("fingerprint").alias(name)) for name in "ab")
    tally = a.join(b.hint("merge"), ["slot", "shared"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("lists"))
    crowded = lists.where(F.col("size") > crowd).select("fingerprint").distinct()
    close = tally.where((F.col("lists") >= least) & (_differ("a", "b") <= distance)).select("a", "b")
    # A pair that shares a crowded list lacks it in its tally, but both are in the crowd.
    return close if crowded.isEmpty() else close.unionByName(_crowd_links(crowded, distance))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Components of documents linked by near-equal fingerprints.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most
    ``distance`` bits. Null and empty texts have fingerprint zero and are
    linked like any other. Only a component without any doc_id has a null id.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "simhash")
    fingerprints(docs, words).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    parts = connected_components(fingerprint_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = placed.select("fingerprint", "component").join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
