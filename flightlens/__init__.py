"""Spark-native flight-delay analytics.

The package reads a flights fact table with its carrier and airport lookup
lists, enriches and cleans it, derives delay features, fits a persisted ML
pipeline (indexing, one-hot encoding, bucketing, assembly, scaling), trains
delay classifiers and regressors, analyses how departure delays carry over to
arrivals, and scores new flights in batch or as a Structured Streaming job.

Sub-packages:

* ``sources``   -- explicit schemas and readers for every input table.
* ``functions`` -- column expressions (delay patterns, haversine, hours...).
* ``operators`` -- DataFrame-to-DataFrame building blocks (enrich, clean,
  profile, encode, evaluate).
* ``plans``     -- whole jobs that take a SparkSession and a table folder.
* ``streaming`` -- Structured Streaming jobs over the status feed.
"""

__version__ = "0.1.0"
