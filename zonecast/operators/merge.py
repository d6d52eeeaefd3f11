"""Key-based merge of arriving player lines into a player table.

The table is a Parquet folder partitioned by a hash bucket of ``Id``. A merge reads
only the buckets its incoming Ids hash to (partition pruning), decides per Id which
version wins, and writes just those buckets. Each row carries the arrival version of
the line it came from (received_at, upload_id, line_no); rows of the original table
have none. An incoming line replaces a player's rows only when its version is higher,
so applying the same or an older batch again changes nothing: merges are idempotent
and independent of arrival order.

Every bucket has two sides. A merge writes the side that is not in use and then
switches to it with one small file, the manifest. The manifest has two sides as well.
So a merge that stops at any moment leaves the table as it was before, and the next
one simply starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.schema import TRAINING_COLUMNS

VERSION = "_version"
BUCKET = "bucket"
SIDE = "side"
VERSION_TYPE = "struct<received_at:timestamp,upload_id:bigint,line_no:bigint>"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def latest_per_player(incoming: DataFrame) -> DataFrame:
    """The latest line per Id: highest (received_at, upload_id, line_no).

    ``max`` over a struct is a partial aggregate, so an Id with very many
    lines is reduced map-side instead of in one task.
    """
    packed = F.struct(
        F.struct("received_at", "upload_id", "line_no").alias(VERSION),
        *[F.col(c) for c in TRAINING_COLUMNS],
    )
    return incoming.groupBy("Id").agg(F.max(packed).alias("w")).select(
        *[F.col(f"w.{c}").alias(c) for c in TRAINING_COLUMNS], F.col(f"w.{VERSION}").alias(VERSION)
    )


class PlayerTable:
    """A bucketed Parquet player table that supports idempotent merges.

    One writer at a time. A reader sees the table as it was when ``read`` was called,
    as long as no more than one merge starts before it is done.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, files_per_bucket: int = 1):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self.files_per_bucket = files_per_bucket

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, players: DataFrame, buckets: int = 64, files_per_bucket: int = 1
    ) -> PlayerTable:
        """Start a table from the distinct rows of a player table.

        ``buckets`` sets how finely merges are confined; ``files_per_bucket``
        spreads one bucket's rewrite over that many tasks and files, for
        buckets too large for one task.
        """
        table = cls(spark, path, buckets, files_per_bucket)
        # Copies of a row share its bucket, so they are dropped after the only shuffle.
        rows = table._by_bucket(players.select(*TRAINING_COLUMNS, bucket_of("Id", buckets).alias(BUCKET))).distinct()
        rows = rows.withColumn(VERSION, F.lit(None).cast(VERSION_TYPE)).withColumn(SIDE, F.lit(0))
        table._write(rows, "errorifexists")
        table._switch(0, dict.fromkeys(range(buckets), 0))
        return table

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """One shuffle on the bucket and the file within it; an Id is never split."""
        file = F.pmod(F.xxhash64(F.col("Id"), F.lit("file")), F.lit(self.files_per_bucket))
        rows = rows.withColumn("_file", file)
        if self.files_per_bucket > 1:
            return rows.repartition(self.buckets * self.files_per_bucket, BUCKET, "_file")
        return rows.repartition(BUCKET)

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write rows; only the sides of buckets that occur among them are replaced."""
        rows.drop("_file").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(SIDE, BUCKET).parquet(f"{self.path}/rows")

    def _switch(self, merge: int, sides: dict[int, int]) -> None:
        """Make these sides the live ones. A single file holds all of them, so it takes effect as a whole."""
        listed = self.spark.createDataFrame([(merge, bucket, side) for bucket, side in sides.items()], "merge long, bucket int, side int")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/manifest/side={merge % 2}")

    def _live(self) -> tuple[int, dict[int, int]]:
        """Number of the last finished merge and the live side of every bucket."""
        listed = self.spark.read.schema("merge long, bucket int, side int").option("recursiveFileLookup", "true").parquet(f"{self.path}/manifest")
        rows = listed.collect()
        last = max(r["merge"] for r in rows)
        return last, {r["bucket"]: r["side"] for r in rows if r["merge"] == last}

    def _rows(self, sides: dict[int, int]) -> DataFrame:
        """Rows of the given sides; partition pruning leaves out all other files."""
        chosen = F.lit(False)
        for side in (0, 1):
            chosen = chosen | ((F.col(SIDE) == side) & F.col(BUCKET).isin([b for b, s in sides.items() if s == side]))
        return self.spark.read.parquet(f"{self.path}/rows").where(chosen)

    def read(self) -> DataFrame:
        return self._rows(self._live()[1]).drop(SIDE)

    def read_training_columns(self) -> DataFrame:
        return self.read().select(*TRAINING_COLUMNS)

    def merge(self, incoming: DataFrame) -> None:
        """Merge typed incoming lines (29 columns plus arrival keys).

        The touched buckets and the new lines meet in one shuffle, which also
        arranges the rows for writing.
        """
        winners = latest_per_player(incoming).withColumn(BUCKET, bucket_of("Id", self.buckets)).persist()
        touched = [r[BUCKET] for r in winners.select(BUCKET).distinct().collect()]
        if touched:
            last, live = self._live()
            current = self._rows({b: live[b] for b in touched}).drop(SIDE).withColumn("_new", F.lit(False))
            both = self._by_bucket(current.unionByName(winners.withColumn("_new", F.lit(True))))
            player = Window.partitionBy(BUCKET, "_file", "Id") if self.files_per_bucket > 1 else Window.partitionBy(BUCKET, "Id")
            held = F.max(F.when(~F.col("_new"), F.col(VERSION))).over(player)
            offered = F.max(F.when(F.col("_new"), F.col(VERSION))).over(player)
            replaced = F.coalesce(offered > held, offered.isNotNull())
            rows = both.withColumn("_replaced", replaced).where(F.col("_new") == F.col("_replaced")).drop("_new", "_replaced")
            turned = {b: 1 - live[b] for b in touched}
            self._write(rows.withColumn(SIDE, F.col(BUCKET).isin([b for b in touched if turned[b]]).cast("int")), "overwrite")
            self._switch(last + 1, live | turned)
        winners.unpersist()
