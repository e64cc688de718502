"""Film analytics warehouse on Apache Spark.

Landed film metadata, critic scores, trailer statistics, audience buzz and
database change events flow through Bronze, Silver and Gold layers built with
DataFrames and Structured Streaming.  The subpackages are:

``sources``    input schemas, table readers, decoders of landed API responses
               and transport records, and versioned snapshot storage;
``functions``  reusable column expressions (rounding, parsing, dedup);
``operators``  the DataFrame -> DataFrame transformations (Silver, Gold,
               dashboard queries, change capture, buzz, sentiment,
               newsletter, data quality);
``plans``      end-to-end jobs and entry points that read a folder of tables;
``streaming``  checkpointed stream landings and incrementally kept marts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
