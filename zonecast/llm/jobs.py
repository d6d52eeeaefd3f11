"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.bytepairs import decode_documents, encode_documents
from zonecast.llm.exact_dedup import exact_groups
from zonecast.llm.language import fit_languages, identify_languages
from zonecast.llm.mixing import mix_sources
from zonecast.llm.neighbours import nearest_neighbours
from zonecast.llm.packing import pack_documents
from zonecast.llm.phrases import collocations
from zonecast.llm.pii import KINDS, find_personal_data, fit_field
from zonecast.llm.quality import fit_quality, score_quality
from zonecast.llm.repeats import remove_repeats
from zonecast.llm.simhash import near_duplicates
from zonecast.session import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents; the newest (largest doc_id) of each stays."""
    return exact_groups(documents(spark, data_dir), keep="last")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components over three-word shingles and three bits."""
    return near_duplicates(documents(spark, data_dir), words=3, distance=3)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    mixed = mix_sources(documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed corpus, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, data_dir), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the pattern matches, and all spans."""
    docs = documents(spark, data_dir)
    found = find_personal_data(docs, fit_field(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    matched = F.filter("spans", lambda s: s.matched)
    kinds = F.transform(matched, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(matched), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows found for every fiftieth embedding."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    cut = remove_repeats(documents(spark, data_dir), length=50)
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under the multilingual vocabulary, and what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = decode_documents(encode_documents(documents(spark, data_dir), ranks), ranks)
    return rows.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thousand strongest phrases of two or three words in each language."""
    return collocations(documents(spark, data_dir))
