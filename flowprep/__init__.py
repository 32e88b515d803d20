"""flowprep: data-preparation, movement and reconciliation jobs on Spark.

Every operator is a plain function from DataFrames (and parameters) to a
DataFrame, built on the public DataFrame / Spark SQL / Structured Streaming
APIs so that Catalyst plans, prunes and pushes down the work.

Subpackages:
    sources    readers, writers, schema conforming, copies and incremental loads
    operators  recipe operators (join, group, pivot, window, sort, prepare, ...),
               keyed updates, reconciliation checks, graph and matching jobs
    functions  Column-level helpers (NVL, DECODE, date parsing, JSON, ...)
    streaming  file-arrival ingestion with Structured Streaming
    plans      the project's end-to-end jobs over its datasets
"""

__version__ = "0.1.0"
