"""Pieces of reference SQL (DuckDB) shared by several queries' checks."""

from __future__ import annotations

# Current version of every non-NULL order_id in the change feed: greatest
# updated_at, then greatest status, then greatest amount, NULLs lowest.
CURRENT_ORDERS_CTE = """
current_orders AS (
    SELECT order_id, customer_id, order_ts, order_status, order_amount, currency_code,
           country_code, updated_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY updated_at DESC, order_status DESC NULLS LAST, order_amount DESC NULLS LAST,
                     customer_id DESC NULLS LAST, order_ts DESC NULLS LAST,
                     currency_code DESC NULLS LAST, country_code DESC NULLS LAST) AS rn
        FROM order_feed
        WHERE order_id IS NOT NULL {extra_filter}
    ) WHERE rn = 1
    {null_rows}
)"""


def current_orders_cte(with_null_ids: bool, before: str | None = None) -> str:
    """The CTE ``current_orders``; optionally only versions updated before a time."""
    extra = f"AND updated_at < TIMESTAMP '{before}'" if before else ""
    null_filter = f" AND updated_at < TIMESTAMP '{before}'" if before else ""
    null_rows = ("UNION ALL SELECT order_id, customer_id, order_ts, order_status, order_amount, currency_code, "
                 f"country_code, updated_at FROM order_feed WHERE order_id IS NULL{null_filter}"
                 if with_null_ids else "")
    return CURRENT_ORDERS_CTE.format(extra_filter=extra, null_rows=null_rows)
