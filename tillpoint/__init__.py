"""tillpoint: point-of-sale analytics on Spark.

Validates and decodes transaction event envelopes, keeps hourly and per-product
rollups current, archives history as partitioned Parquet, and answers live
dashboard KPIs and shared semantic metrics over recent (hot) and historical
(cold) data. Everything is expressed with DataFrames, Spark SQL and Structured
Streaming.

Layout:

* ``tillpoint.schema``      canonical schemas, enum domains, the wire envelope
* ``tillpoint.session``     session settings and shared work folders
* ``tillpoint.functions``   column expressions (time, money, JSON fields)
* ``tillpoint.sources``     readers and writers of tables, envelopes, the hot
                            table, archive and history, range scans, exports
* ``tillpoint.operators``   DataFrame -> DataFrame transformations: quality,
                            filters, rollups, KPIs, tiers, metrics, audits
* ``tillpoint.streaming``   Structured Streaming sinks, compaction, ready jobs
* ``tillpoint.plans``       runnable jobs that read tables from a folder, the
                            dashboard refresh, SQL views and reference SQL
"""

__version__ = "0.1.0"
