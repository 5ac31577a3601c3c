"""Reference SQL (DuckDB dialect) stating what the batch reports return.

Each constant answers one report of :mod:`tillpoint.plans.batch` over the same
tables, registered as views under their table names, with the same default
parameters. The test suite runs both and compares the results; the SQL is a
specification, not an execution path.

DuckDB reads the tables' timestamps as ``TIMESTAMPTZ``; ``timezone('UTC', ts)``
turns them into UTC wall-clock timestamps regardless of the session zone.
"""

from __future__ import annotations

import sys

# Eleven shared columns of the hot tier, with UTC event time.
_HOT11 = """
    SELECT transaction_id, pos_id, product_id, product_name, category, quantity,
           unit_price, total_amount, region, store_type,
           timezone('UTC', "timestamp") AS ts
    FROM pos_hot
"""

# The cold tier conformed to hot-tier types.
_COLD11 = """
    SELECT transaction_id, pos_id, product_id, product_name, category, quantity,
           CAST(unit_price AS DECIMAL(15,2)) AS unit_price,
           CAST(total_amount AS DECIMAL(15,2)) AS total_amount,
           region, store_type, timezone('UTC', "timestamp") AS ts
    FROM pos_history
"""

_CUBE = f"({_HOT11} UNION ALL {_COLD11})"

# Hot rows with UTC event and arrival times.
_HOT = """
    (SELECT * EXCLUDE ("timestamp", insert_time),
            timezone('UTC', "timestamp") AS ts, timezone('UTC', insert_time) AS it
     FROM pos_hot)
"""

_DAY = "ts >= TIMESTAMP '2026-12-31 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'"

_BOUNDED = f"""
    (SELECT * FROM ({_HOT11}) WHERE ts >= TIMESTAMP '2026-12-30 23:59:59'
     UNION ALL
     SELECT * FROM ({_COLD11})
     WHERE ts < TIMESTAMP '2026-12-30 23:59:59' AND ts >= TIMESTAMP '2026-12-01 23:59:59')
"""

HOURLY_ROLLUP = f"""
SELECT date_trunc('hour', ts) AS hour, region, category,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS tx_count
FROM {_HOT} GROUP BY ALL
"""

PRODUCT_DAILY_ROLLUP = f"""
SELECT CAST(ts AS DATE) AS date, product_id, product_name, category,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS tx_count
FROM {_HOT} GROUP BY ALL
"""

COUNT_TRANSACTIONS = "SELECT count(*) AS tx_count FROM pos_hot"

COUNT_FROM_ROLLUP = (
    "SELECT CAST(coalesce(sum(tx_count), 0) AS BIGINT) AS tx_count FROM hourly_partials"
)

REVENUE_BY_REGION = """
SELECT region, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM pos_hot GROUP BY region ORDER BY revenue DESC, region
"""

REVENUE_BY_REGION_ROLLUP = """
SELECT region, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM hourly_partials GROUP BY region ORDER BY revenue DESC, region
"""

SALES_BY_CATEGORY = """
SELECT category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM pos_hot GROUP BY category ORDER BY revenue DESC, category
"""

SALES_BY_CATEGORY_ROLLUP = """
SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units_sold
FROM hourly_partials GROUP BY category ORDER BY revenue DESC, category
"""

FILTER_DAY = f"""
SELECT * FROM pos_hot
WHERE timezone('UTC', "timestamp") >= TIMESTAMP '2026-12-31 00:00:00'
  AND timezone('UTC', "timestamp") < TIMESTAMP '2027-01-01 00:00:00'
"""

FILTER_SINCE_DAY_START = """
SELECT * FROM hourly_partials WHERE timezone('UTC', hour) >= TIMESTAMP '2026-12-31 00:00:00'
"""

FILTER_TIME_RANGE = """
SELECT * FROM pos_hot
WHERE timezone('UTC', "timestamp") BETWEEN TIMESTAMP '2026-12-31 22:59:59'
                                        AND TIMESTAMP '2026-12-31 23:59:59'
"""

REVENUE_TODAY = """
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS value FROM hourly_partials
WHERE timezone('UTC', hour) >= TIMESTAMP '2026-12-31 00:00:00'
"""

TRANSACTIONS_TODAY = f"SELECT count(*) AS value FROM {_HOT} WHERE {_DAY}"

AVG_BASKET_TODAY = f"""
SELECT CAST(round_even(sum(total_amount) / count(total_amount), 0) AS DOUBLE) AS value
FROM {_HOT} WHERE {_DAY}
"""

UNITS_TODAY = (
    f"SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS value FROM {_HOT} WHERE {_DAY}"
)

REVENUE_PER_MINUTE_BY_REGION = f"""
SELECT date_trunc('minute', ts) AS time, region,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
FROM {_HOT}
WHERE ts BETWEEN TIMESTAMP '2026-12-31 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
GROUP BY ALL ORDER BY time, region
"""

REVENUE_BY_CATEGORY_TODAY = f"""
SELECT category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
FROM {_HOT} WHERE {_DAY} GROUP BY category ORDER BY value DESC, category
"""

TRANSACTIONS_PER_MINUTE = f"""
SELECT date_trunc('minute', ts) AS time, count(*) AS value
FROM {_HOT}
WHERE ts BETWEEN TIMESTAMP '2026-12-31 00:00:00' AND TIMESTAMP '2026-12-31 23:59:59'
GROUP BY ALL ORDER BY time
"""

TRANSACTIONS_PER_SECOND = f"""
SELECT CAST(count(*) AS DOUBLE) / 3600.0 AS tps FROM {_HOT}
WHERE ts BETWEEN TIMESTAMP '2026-12-31 00:00:00' AND TIMESTAMP '2026-12-31 01:00:00'
"""

TOP_PRODUCTS_BY_REVENUE = f"""
SELECT product_name, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM {_HOT} WHERE {_DAY}
GROUP BY product_name ORDER BY revenue DESC, product_name LIMIT 10
"""

LATEST_TRANSACTIONS = """
SELECT * FROM pos_hot ORDER BY "timestamp" DESC, transaction_id, insert_time LIMIT 5
"""

TOP_PRODUCTS = """
SELECT product_id, CAST(sum(units_sold) AS BIGINT) AS units_sold,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM product_partials
WHERE date BETWEEN DATE '2026-12-02' AND DATE '2026-12-31'
GROUP BY product_id ORDER BY units_sold DESC, product_id LIMIT 10
"""

REVENUE_SHARE = """
SELECT category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS value,
       100.0 * CAST(sum(total_amount) AS DOUBLE)
             / CAST(sum(sum(total_amount)) OVER () AS DOUBLE) AS percent
FROM pos_hot GROUP BY category ORDER BY value DESC, category
"""

_LAGGED = f"""
    (SELECT date_trunc('minute', it) AS time,
            epoch_ms(it) - epoch_ms(ts) AS lag_ms
     FROM {_HOT})
"""

INGEST_LAG = f"""
SELECT time, CAST(avg(lag_ms) AS DOUBLE) AS avg_lag_ms, CAST(max(lag_ms) AS BIGINT) AS max_lag_ms
FROM {_LAGGED} GROUP BY time ORDER BY time
"""

LAG_BREACHES = f"""
SELECT time, count(*) FILTER (WHERE lag_ms > 30000) AS breaches, count(*) AS tx_count
FROM {_LAGGED} GROUP BY time
HAVING count(*) FILTER (WHERE lag_ms > 30000) > 0 ORDER BY time
"""

RECONCILE_ROLLUPS = f"""
WITH raw AS (
    SELECT date_trunc('hour', ts) AS hour, region, category,
           CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS n
    FROM {_HOT} GROUP BY ALL),
roll AS (
    SELECT timezone('UTC', hour) AS hour, region, category,
           CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(tx_count) AS BIGINT) AS n
    FROM hourly_partials GROUP BY ALL)
SELECT coalesce(raw.hour, roll.hour) AS hour,
       coalesce(raw.region, roll.region) AS region,
       coalesce(raw.category, roll.category) AS category,
       coalesce(raw.revenue, 0)::DECIMAL(38,2) AS raw_revenue,
       coalesce(roll.revenue, 0)::DECIMAL(38,2) AS rollup_revenue,
       coalesce(raw.n, 0)::BIGINT AS raw_tx_count,
       coalesce(roll.n, 0)::BIGINT AS rollup_tx_count,
       (coalesce(roll.revenue, 0) - coalesce(raw.revenue, 0))::DECIMAL(38,2) AS diff_revenue,
       (coalesce(roll.n, 0) - coalesce(raw.n, 0))::BIGINT AS diff_tx_count
FROM raw FULL OUTER JOIN roll
  ON raw.hour = roll.hour AND raw.region = roll.region AND raw.category = roll.category
"""

CONSUMER_BACKLOG = """
WITH produced AS (
    SELECT msg_partition, max(msg_offset) + 1 AS produced FROM pos_messages GROUP BY ALL),
grid AS (
    SELECT unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id,
           msg_partition, produced
    FROM produced),
committed AS (
    SELECT group_id, msg_partition, max(committed_offset) AS committed
    FROM consumer_commits GROUP BY ALL)
SELECT g.group_id, g.msg_partition,
       CAST(g.produced - coalesce(c.committed, 0) AS BIGINT) AS backlog,
       g.produced - coalesce(c.committed, 0) > 10000 AS breach
FROM grid g
LEFT JOIN committed c ON c.group_id = g.group_id AND c.msg_partition = g.msg_partition
"""

CONFORM_TIER = f"SELECT * EXCLUDE (ts), ts AS \"timestamp\" FROM ({_COLD11})"

UNION_TIERS = f"SELECT * EXCLUDE (ts), ts AS \"timestamp\" FROM {_CUBE}"

UNION_TIERS_BOUNDED = f"SELECT * EXCLUDE (ts), ts AS \"timestamp\" FROM {_BOUNDED}"

TIER_TOTALS = f"""
SELECT 'hot' AS tier, region, category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) AS tx_count
FROM ({_HOT11}) GROUP BY ALL
UNION ALL
SELECT 'cold' AS tier, region, category, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) AS tx_count
FROM ({_COLD11}) GROUP BY ALL
"""

_FEDERATED = f"""
WITH h AS (SELECT region, category, sum(total_amount) AS revenue, count(*) AS n
           FROM ({_HOT11}) GROUP BY ALL),
     c AS (SELECT region, category, sum(total_amount) AS revenue, count(*) AS n
           FROM ({_COLD11}) GROUP BY ALL)
SELECT CASE WHEN h.n IS NOT NULL THEN h.region ELSE c.region END AS region,
       CASE WHEN h.n IS NOT NULL THEN h.category ELSE c.category END AS category,
       CAST(coalesce(h.revenue, 0) AS DECIMAL(38,2)) AS revenue_realtime,
       CAST(coalesce(c.revenue, 0) AS DECIMAL(38,2)) AS revenue_historical,
       CAST(coalesce(h.revenue, 0) + coalesce(c.revenue, 0) AS DECIMAL(38,2)) AS total_revenue,
       CAST(coalesce(h.n, 0) + coalesce(c.n, 0) AS BIGINT) AS total_transactions
FROM h FULL OUTER JOIN c ON h.region = c.region AND h.category = c.category
"""

FEDERATED_REVENUE = f"""
SELECT * FROM ({_FEDERATED})
ORDER BY total_revenue DESC, region NULLS LAST, category NULLS LAST
"""

FEDERATED_TOTAL_REVENUE = f"""
SELECT region, category, total_revenue FROM ({_FEDERATED})
ORDER BY total_revenue DESC, region NULLS LAST, category NULLS LAST
"""

TIERED_REVENUE_BY_REGION = f"""
SELECT region, CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_revenue,
       count(*) AS total_transactions
FROM {_BOUNDED} GROUP BY region ORDER BY total_revenue DESC, region NULLS LAST
"""

REVENUE_TREND = f"""
SELECT CAST(ts AS DATE) AS date, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM {_BOUNDED} GROUP BY ALL ORDER BY date
"""

METRIC_QUERY = f"""
SELECT region, store_type, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS transaction_count,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_basket_size
FROM {_CUBE} WHERE category = 'dairy' GROUP BY ALL
"""

METRIC_REVENUE = f"""
SELECT TIMESTAMP '2026-12-31 23:59:59' AS time,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS value FROM {_CUBE}
"""

METRIC_TRANSACTIONS = (
    f"SELECT TIMESTAMP '2026-12-31 23:59:59' AS time, count(*) AS value FROM {_CUBE}"
)

METRIC_AVG_BASKET = f"""
SELECT TIMESTAMP '2026-12-31 23:59:59' AS time,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS value FROM {_CUBE}
"""

METRIC_UNITS = f"""
SELECT TIMESTAMP '2026-12-31 23:59:59' AS time,
       CAST(sum(quantity) AS BIGINT) AS value FROM {_CUBE}
"""

METRIC_REVENUE_BY_CATEGORY = f"""
SELECT category AS metric, CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
FROM {_CUBE} GROUP BY ALL ORDER BY value DESC, metric NULLS LAST
"""

METRIC_REVENUE_BY_REGION = f"""
SELECT region AS metric, CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
FROM {_CUBE} GROUP BY ALL ORDER BY value DESC, metric NULLS LAST
"""

METRIC_BY_TIME = f"""
SELECT date_trunc('day', ts) AS time, category,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue, count(*) AS transaction_count
FROM {_CUBE} GROUP BY ALL
"""

METRIC_RATIO = f"""
SELECT region, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) AS transaction_count,
       CAST(sum(total_amount) AS DOUBLE) / nullif(count(*), 0) AS avg_basket
FROM {_CUBE} GROUP BY ALL
"""

PRICE_LINES = """
SELECT line_id, quantity,
       CAST(round_even(list_price / 500.0, 0) * 500 AS DECIMAL(15,2)) AS unit_price,
       CAST(quantity * CAST(round_even(list_price / 500.0, 0) * 500 AS DECIMAL(15,2))
            AS DECIMAL(15,2)) AS total_amount
FROM sale_requests
"""

ENRICH_PRODUCTS = """
SELECT s.line_id, s.product_id, c.product_name, c.category, c.min_price, c.max_price
FROM sale_requests s LEFT JOIN product_catalog c ON s.product_id = c.product_id
"""

STAMP_INSERT_TIME = f"""
SELECT * EXCLUDE (ts, it), ts AS "timestamp", TIMESTAMP '2027-01-01 00:00:00' AS insert_time
FROM {_HOT}
"""

# Message-level reports.

_MSG = """
    (SELECT msg_partition, msg_offset, raw, json_valid(raw) AS ok FROM pos_messages)
"""

SPLIT_BROKEN = f"SELECT msg_partition, msg_offset, NOT ok AS broken FROM {_MSG}"

_TEXT = "transaction_id pos_id product_id product_name category region store_type".split()


def _lenient(name: str) -> str:
    path = f"'$.payload.{name}'"
    kind = f"json_type(raw, {path})"
    numeric = f"{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if name in _TEXT:
        return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(raw, {path}) ELSE '' END"
    if name in ("unit_price", "total_amount"):
        return (
            f"CASE WHEN {numeric} THEN CAST(json_extract_string(raw, {path}) AS DECIMAL(15,2))"
            " ELSE CAST(0 AS DECIMAL(15,2)) END"
        )
    if name == "quantity":
        return f"CASE WHEN {numeric} THEN CAST(json_extract_string(raw, {path}) AS INTEGER) ELSE 0 END"
    return (
        f"CASE WHEN {numeric} THEN epoch_ms(CAST(json_extract_string(raw, {path}) AS BIGINT))"
        " ELSE TIMESTAMP '1970-01-01 00:00:00' END"
    )


_FIELDS = (
    "transaction_id pos_id product_id product_name category quantity unit_price "
    "total_amount region store_type timestamp"
).split()

DECODE_ENVELOPE = (
    "SELECT msg_partition, msg_offset, "
    + ", ".join(f'{_lenient(f)} AS "{f}"' for f in _FIELDS)
    + f" FROM {_MSG} WHERE ok"
)


DUPLICATE_TRANSACTIONS = """
SELECT transaction_id, count(*) AS copies,
       timezone('UTC', min(insert_time)) AS first_insert_time,
       timezone('UTC', max(insert_time)) AS last_insert_time
FROM pos_hot GROUP BY transaction_id HAVING count(*) > 1
ORDER BY copies DESC, transaction_id
"""

TIER_OVERLAP = f"""
WITH h AS (SELECT DISTINCT CAST(ts AS DATE) AS date, transaction_id FROM {_HOT}),
     c AS (SELECT DISTINCT transaction_id FROM pos_history WHERE transaction_id IS NOT NULL)
SELECT date, count(*) AS hot_ids, count(c.transaction_id) AS also_cold,
       count(c.transaction_id) / count(*) AS overlap_share
FROM h LEFT JOIN c USING (transaction_id) GROUP BY date ORDER BY date
"""

METRIC_REVENUE_BY_STORE_TYPE = f"""
SELECT store_type AS metric, CAST(sum(total_amount) AS DECIMAL(38,2)) AS value
FROM {_CUBE} GROUP BY ALL ORDER BY value DESC, metric NULLS LAST
"""

_TX11 = (
    "pos_id, product_id, product_name, category, quantity, unit_price, "
    "total_amount, region, store_type, ts"
)

UNIQUE_TRANSACTIONS = f"""
WITH a AS (
    SELECT *, 'hot' AS tier, it AS arrival FROM
        (SELECT h.*, timezone('UTC', insert_time) AS it FROM (
            SELECT transaction_id, {_TX11.replace(", ts", "")}, timezone('UTC', "timestamp") AS ts, insert_time
            FROM pos_hot) h)
), b AS (
    SELECT transaction_id, {_TX11}, tier, arrival FROM a
    UNION ALL
    SELECT transaction_id, pos_id, product_id, product_name, category, quantity,
           TRY_CAST(unit_price AS DECIMAL(15,2)), TRY_CAST(total_amount AS DECIMAL(15,2)),
           region, store_type, timezone('UTC', "timestamp"), 'cold', timezone('UTC', committed_at)
    FROM pos_history
), r AS (
    SELECT *, coalesce(transaction_id, '') = '' AS unnamed,
           row_number() OVER (PARTITION BY transaction_id ORDER BY tier DESC, arrival,
               {", ".join(f"{c.strip()} NULLS LAST" for c in _TX11.split(","))}) AS turn,
           count(*) OVER (PARTITION BY transaction_id) AS n
    FROM b
)
SELECT transaction_id, {_TX11}, tier, CASE WHEN unnamed THEN 1 ELSE n END AS copies
FROM r WHERE unnamed OR turn = 1
"""

AUDIT_TILL_PRICES = """
SELECT pos_id, count(*) AS lines,
       count(*) FILTER (total_amount <> quantity * unit_price) AS wrong_totals,
       CAST(sum(total_amount - quantity * unit_price) AS DECIMAL(38,2)) AS overcharged,
       count(*) FILTER (c.product_id IS NULL) AS unknown_products,
       count(*) FILTER (unit_price < min_price OR unit_price > max_price) AS off_band
FROM pos_hot h LEFT JOIN product_catalog c ON c.product_id = h.product_id GROUP BY pos_id
"""

CONSUMER_DELAY = """
WITH w AS (
    SELECT g.group_id, date_trunc('hour', timezone('UTC', m.published_at)) AS hour,
           (SELECT min(epoch_us(c.committed_at)) FROM consumer_commits c
            WHERE c.group_id = g.group_id AND c.msg_partition = m.msg_partition
              AND c.committed_offset > m.msg_offset) - epoch_us(m.published_at) AS wait
    FROM pos_messages m, (SELECT DISTINCT group_id FROM consumer_commits) g
)
SELECT group_id, hour, count(*) AS messages, count(*) - count(wait) AS pending,
       count(*) FILTER (wait > 60000000) AS late, avg(wait) / 1e6 AS avg_delay, max(wait) / 1e6 AS max_delay
FROM w GROUP BY ALL
"""


def all_sql() -> dict[str, str]:
    """Every reference query, keyed by report name."""
    module = sys.modules[__name__]
    return {
        name.lower(): value
        for name, value in vars(module).items()
        if name.isupper() and not name.startswith("_") and isinstance(value, str)
    }
