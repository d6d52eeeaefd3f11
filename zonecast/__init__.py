"""zonecast: regression analytics for battle-royale match statistics on Spark.

The library loads end-of-match player statistics, cleans and audits them,
explores features, splits rows reproducibly, fits and tunes ridge, tree and
forest regressors with Spark MLlib, explains and evaluates them as tables, and
scores new players in batch or as a stream. Every function takes and returns
Spark DataFrames; only fitted models and small summaries reach the driver.

Layout:
  sources/    reading tables, CSV text and raw uploaded lines; views; previews
  functions/  reusable Column expressions (hashing, number parsing, modes)
  operators/  DataFrame -> DataFrame building blocks
  plans/      the named jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming ingest, scoring and upsert
"""

__all__ = ["schema", "session"]
