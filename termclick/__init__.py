"""Batch analytics on archives of compressed documents and on search click logs, on Spark.

Two families of jobs:

* documents: read indexed archives of zlib-compressed documents in parallel,
  split text into Unicode terms, and count in how many documents each term
  occurs (plus term weights, rankings and per-crawl statistics);
* clicks: parse tab-separated click logs and find each host's most-clicked
  query (plus rankings, time series, quality reports and related hosts).

Modules: ``sources`` (readers and writers), ``functions`` (column
expressions), ``operators`` (DataFrame to DataFrame steps), ``plans`` (whole
jobs and table-level entry points), ``streaming`` (continuous versions).
"""
