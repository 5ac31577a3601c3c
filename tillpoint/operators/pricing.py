"""Till lines: price snapping, catalog enrichment and validation for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.schema import MONEY

# Prices are quoted in steps of 500 VND.
PRICE_TICK = 500


def price_lines(lines: DataFrame, tick: int = PRICE_TICK) -> DataFrame:
    """Snap ``list_price`` to the nearest tick (halves to even) and derive totals.

    A null price gives a null unit price and total; a null quantity a null total;
    so do amounts too large for the column.
    """
    unit = (F.bround(F.col("list_price") / F.lit(float(tick)), 0) * F.lit(tick)).try_cast(MONEY)
    return lines.withColumn("unit_price", unit).withColumn(
        "total_amount", (F.col("quantity") * F.col("unit_price")).try_cast(MONEY)
    )


def enrich_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach name, category and price band by exact product id; keep every line."""
    cat = catalog.select("product_id", "product_name", "category", "min_price", "max_price")
    return lines.join(cat, "product_id", "left")


def publish_checks(priced: DataFrame) -> DataFrame:
    """Priced, enriched lines with ``reasons``: why a line may not be published.

    A line needs a catalog match, a quantity and a list price. Region and store
    type are passed on as given.
    """
    reasons = F.array_compact(
        F.array(
            F.when(F.col("product_name").isNull(), F.lit("unknown product_id")),
            F.when(F.col("quantity").isNull(), F.lit("missing quantity")),
            F.when(F.col("list_price").isNull(), F.lit("missing list_price")),
        )
    )
    return priced.withColumn("reasons", reasons)


def sale_transactions(checked: DataFrame) -> DataFrame:
    """Publishable lines as transactions in the canonical schema.

    The transaction id is derived from the line id, so a replayed publish sends
    the same ids again.
    """
    ok = checked.where(F.size("reasons") == 0)
    return ok.select(
        F.concat(F.lit("SR-"), F.col("line_id").cast("string")).alias("transaction_id"),
        "pos_id",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "total_amount",
        "region",
        "store_type",
        F.col("requested_at").alias("timestamp"),
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The error output: lines that may not be published, with reasons."""
    return checked.where(F.size("reasons") > 0)
