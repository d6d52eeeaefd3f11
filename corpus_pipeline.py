"""A corpus of raw documents turned into packed training windows.

Each stage takes ``(spark, docs, data_dir)`` and returns a table. ``run`` writes
every stage's result to the shared work folder and hands it to the next one, so
a lost executor or a restart never repeats more than one stage. All stages but
the last keep the columns of ``documents``, where doc_id identifies a document;
a document without a doc_id is never filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.exact_dedup import exact_groups
from zonecast.llm.jobs import default_tokenizer, documents
from zonecast.llm.language import UNKNOWN, fit_languages, identify_languages
from zonecast.llm.mixing import mixed_documents
from zonecast.llm.packing import pack_documents
from zonecast.llm.simhash import near_duplicates
from zonecast.session import run_folder


def _without(spark: SparkSession, docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` minus the given ids. The ids are written first, so Spark knows
    their size and shuffles the texts only if they are many."""
    path = run_folder(spark, "dropped")
    dropped.select(F.col("doc_id").alias("dropped_id")).write.parquet(path)
    gone = spark.read.parquet(path)
    return docs.join(gone, docs["doc_id"] == gone["dropped_id"], "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fill in missing languages, and drop documents in which none can be told.

    The latter have no letters. A language that is given stays as it is. Only the ids
    of documents that change are written and joined.
    """
    found = identify_languages(docs, fit_languages(docs), keep=["lang"])
    changed = found.where((F.col("lang_pred") == UNKNOWN) | F.col("lang").isNull())
    path = run_folder(spark, "languages")
    changed.groupBy(F.col("doc_id").alias("told_id")).agg(F.min("lang_pred").alias("told")).write.parquet(path)
    told = spark.read.parquet(path)
    lang = F.coalesce(docs["lang"], told["told"]).alias("lang")
    joined = docs.join(told, docs["doc_id"] == told["told_id"], "left").where(told["told"].isNull() | (told["told"] != UNKNOWN))
    return joined.select(*[lang if c == "lang" else docs[c] for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest of equal texts."""
    return _without(spark, docs, exact_groups(docs, keep="last").where("NOT kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate component."""
    return _without(spark, docs, near_duplicates(docs, words=3, distance=3).where("doc_id != component_id"))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight allows, up to three times."""
    return mixed_documents(docs)


def training_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' token ids into windows of at most 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("source_mix", weighted_sources),
    ("packing", training_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``: the pieces of the packed windows."""
    folder = run_folder(spark, "corpus")
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
