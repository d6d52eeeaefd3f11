"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns
a unit vector, and its nearest signed axis is a hash. Each table joins the axes of
several rotations into one key. The more vectors there are, the more axes the keys
tell apart, so the share of all pairs that is compared falls as a table grows. A
query looks into its nearest buckets in every table, those that lose least against
its best key, and the candidates found there are ranked by their exact cosine. A
query whose buckets hold too few candidates is compared with all vectors. Equal
vectors are filed once, however many rows share them, and large buckets are cut into
blocks that are searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.session import run_folder

TABLES = 8
PROBES = 16
ROWS_PER_AXIS = 750
BLOCK_ROWS = 20_000
HASHED_ROWS = 1_000
SEED = 42


def pseudo_rotation(vectors: np.ndarray, table: int, seed: int = SEED) -> np.ndarray:
    """Rotate rows in O(d log d), padded with zeros to a power of two."""
    size = 1 << max(0, int(vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng((seed, table)).choice((-1.0, 1.0), (3, size))
    for flips in signs:
        out *= flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), size)
            step *= 2
        out /= size**0.5
    return out


def key_axes(rows: int, size: int) -> list[int]:
    """How many axes each rotation of a key has, for a table of ``rows`` vectors.

    The first rotation has all ``size`` axes. The others add as many in product as the
    square root of the rows asks for; nearer neighbours in larger tables make up for it.
    """
    axes, wanted = [size], int((rows / ROWS_PER_AXIS) ** 0.5)
    while wanted > 1:
        axes.append(min(size, 1 << wanted.bit_length() - 1))
        wanted //= size
    return axes


def nearest_keys(vectors: np.ndarray, table: int, axes: list[int], count: int) -> np.ndarray:
    """The ``count`` nearest keys of each row in a table, in no order.

    A key numbers one signed axis of every rotation. Its distance is how much shorter
    the vector is along these axes than along its nearest ones.
    """
    keys, lost = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
    for number, width in enumerate(axes):
        turned = pseudo_rotation(vectors, table * 16 + number)[:, :width]
        along = np.concatenate([turned, -turned], 1)
        best = min(count, along.shape[1])
        near = np.argpartition(-along, best - 1, 1)[:, :best]
        loss = along.max(1, keepdims=True) - np.take_along_axis(along, near, 1)
        keys = (keys[:, :, None] * along.shape[1] + near[:, None, :]).reshape(len(vectors), -1)
        lost = (lost[:, :, None] + loss[:, None, :]).reshape(len(vectors), -1)
        if keys.shape[1] > count:
            kept = np.argpartition(lost, count - 1, 1)[:, :count]
            keys, lost = np.take_along_axis(keys, kept, 1), np.take_along_axis(lost, kept, 1)
    return keys


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _filed(rows: DataFrame, size: int, tables: int, axes: list[int], probes: int, kept: list[str]) -> DataFrame:
    """One row per table and bucket in which each vector is filed or looked for."""
    schema = ", ".join(["table_no int", "bucket long", *[f"{c} {rows.schema[c].dataType.simpleString()}" for c in kept]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, HASHED_ROWS):
                part = batch.slice(start, HASHED_ROWS)
                vectors = _unit(_matrix(part.column("embedding"), size))
                for table in range(tables):
                    keys = nearest_keys(vectors, table, axes, probes)
                    row = pa.array(np.repeat(np.arange(len(vectors)), keys.shape[1]))
                    fixed = [pa.array(np.full(keys.size, table, np.int32)), pa.array(keys.ravel())]
                    yield pa.RecordBatch.from_arrays([*fixed, *[part.column(c).take(row) for c in kept]], ["table_no", "bucket", *kept])

    return rows.select(*dict.fromkeys([*kept, "embedding"])).mapInArrow(run, schema)


def bucket_blocks(filed: DataFrame, looked: DataFrame, block_rows: int) -> DataFrame:
    """Into how many blocks each bucket's vectors and queries are cut, by its own counts.

    Both tables have table_no and bucket. Buckets without vectors or queries are left out.
    """
    bucket = ["table_no", "bucket"]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*bucket).agg((1 + F.floor(F.count(F.lit(1)) / block_rows)).cast("int").alias(name))

    return blocks(filed, "filed_blocks").join(blocks(looked, "asked_blocks"), bucket)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, tables: int = TABLES, probes: int = PROBES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` nearest rows found for every row that meets ``queries``, or all
    other rows if there are fewer.

    ``probes`` is the number of buckets that a query looks into in each table, four
    times as many if keys join several rotations. ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id
    and score, the cosine in double precision; ties go to the smaller vec_id and a
    row is never its own neighbour. Rows without a vec_id, and vectors that are
    null, zero, not finite, or of another length than most, take no part. A row
    that repeats a vec_id and vector counts once.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "neighbours")
    rows = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asks")
    )
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    rows = rows.where(F.size("embedding") == size)

    copies = Window.partitionBy("embedding").orderBy("vec_id")
    first = rows.select("vec_id", "embedding").distinct().withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    grouped = first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    grouped.select(F.col("ids")[0].alias("first_id"), "ids", "embedding").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    asking = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    asking.join(distinct, "embedding").select("query_id", "first_id").write.parquet(f"{folder}/queries")
    asking = spark.read.parquet(f"{folder}/queries")
    asked = asking.select("first_id").distinct().join(distinct, "first_id").select("first_id", "embedding")

    def block(count: Column, salt: str) -> Column:
        return F.pmod(F.xxhash64("first_id", F.lit(salt)), count).cast("int")

    def every(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    axes = key_axes(distinct.count(), 1 << max(0, size - 1).bit_length())
    probes = probes if len(axes) == 1 else 4 * probes
    blocks = bucket_blocks(_filed(distinct, size, tables, axes, 1, []), _filed(asked, size, tables, axes, probes, []), block_rows)
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    filed_blocks, asked_blocks = F.col("filed_blocks"), F.col("asked_blocks")
    filed = _filed(distinct, size, tables, axes, 1, ["first_id", "ids", "embedding"]).join(blocks, ["table_no", "bucket"])
    filed = filed.withColumn("filed_block", block(filed_blocks, "filed")).withColumn("asked_block", every(asked_blocks))
    looked = _filed(asked, size, tables, axes, probes, ["first_id", "embedding"]).join(blocks, ["table_no", "bucket"])
    looked = looked.withColumn("asked_block", block(asked_blocks, "asked")).withColumn("filed_block", every(filed_blocks))
    filed, looked = filed.drop("filed_blocks", "asked_blocks"), looked.drop("filed_blocks", "asked_blocks")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found_queries, found_rows, found_scores = [], [], []
        if left.num_rows and right.num_rows:
            right = right.sort_by("first_id")
            candidates = _unit(_matrix(right.column("embedding"), size))
            asked_ids, wanted = left.column("first_id").to_numpy(), _unit(_matrix(left.column("embedding"), size))
            step = max(1, 2_000_000 // len(candidates))
            for start in range(0, len(wanted), step):
                scores = wanted[start : start + step] @ candidates.T
                best = np.argsort(-scores, 1, kind="stable")[:, : k + 1]
                found_queries.append(np.repeat(asked_ids[start : start + step], best.shape[1]))
                found_rows.append(best.ravel())
                found_scores.append(np.take_along_axis(scores, best, 1).ravel())
        chosen = np.concatenate(found_rows) if found_rows else np.zeros(0, np.int64)
        return pa.table({
            "asked_id": pa.array(np.concatenate(found_queries) if found_queries else chosen, pa.int64()),
            "ids": right.column("ids").take(pa.array(chosen)),
            "score": pa.array(np.concatenate(found_scores) if found_scores else np.zeros(0)),
        })

    def nearest(looked: DataFrame, filed: DataFrame, keys: list[str]) -> DataFrame:
        found = looked.groupBy(*keys).cogroup(filed.groupBy(*keys)).applyInArrow(compare, "asked_id long, ids array<long>, score double")
        found = found.groupBy("asked_id", "ids").agg(F.max("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("asked_id").orderBy(F.desc("score"), F.col("ids")[0]))
        return found.withColumn("place", place).where(F.col("place") <= k + 1).drop("place")

    nearest(looked, filed, ["table_no", "bucket", "filed_block", "asked_block"]).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    enough = found.groupBy("asked_id").agg(F.sum(F.size("ids")).alias("rows")).where(F.col("rows") > k)
    asked.join(enough, asked["first_id"] == enough["asked_id"], "left_anti").write.parquet(f"{folder}/short")
    short = spark.read.parquet(f"{folder}/short")
    if missing := short.count():
        filed_blocks, asked_blocks = F.lit(1 + distinct.count() // block_rows), F.lit(1 + missing // block_rows)
        looked = short.withColumn("asked_block", block(asked_blocks, "asked")).withColumn("filed_block", every(filed_blocks))
        filed = distinct.withColumn("filed_block", block(filed_blocks, "filed")).withColumn("asked_block", every(asked_blocks))
        known = found.join(short, found["asked_id"] == short["first_id"], "left_anti")
        found = known.unionByName(nearest(looked, filed, ["filed_block", "asked_block"]))

    found = found.select("asked_id", F.explode("ids").alias("vec_id"), "score")
    order = [F.desc("score"), F.asc("vec_id")]
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("asked_id").orderBy(*order))).where(F.col("place") <= k + 1)
    pairs = asking.join(best, asking["first_id"] == best["asked_id"]).where("vec_id != query_id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
