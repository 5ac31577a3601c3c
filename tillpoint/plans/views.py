"""Tables and the semantic union as temporary views, for SQL users.

Analysts who write SQL get the same tables the jobs read, plus
``pos_transactions``: the hot tier and the conformed cold tier as one bag
(eleven columns, exact money), which is what the semantic metrics aggregate.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillpoint.operators import tiers
from tillpoint.schema import TABLES
from tillpoint.sources.tables import read_table


def register_views(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Register every table of ``folder`` and the union view; return the names."""
    names = []
    for table in TABLES:
        read_table(spark, folder, table).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    union = tiers.union_tiers(read_table(spark, folder, "pos_hot"), read_table(spark, folder, "pos_history"))
    union.createOrReplaceTempView(prefix + "pos_transactions")
    names.append(prefix + "pos_transactions")
    return names
