"""DuckDB reference queries for the fraud review jobs, mostly implemented by brute force."""

from cupel.plans.shared_sql import TOTAL_AMOUNT

RISKY_PAYMENTS = """
    SELECT transaction_id, transaction_date, amount, f.card_id, customer_id, client_id AS owner_id,
           coalesce(card_on_dark_web, false) AS leaked,
           coalesce(transaction_date::DATE > last_day(expires), false) AS expired,
           coalesce(client_id <> customer_id, false) AS not_owner
    FROM fact_transactions f JOIN dim_cards ON surrogate_key = card_sk
    WHERE leaked OR expired OR not_owner
"""

_ROLLING_AGGREGATES = ", ".join(
    f"""(SELECT {aggregate} FROM fact_transactions earlier
         WHERE earlier.card_id = f.card_id AND earlier.transaction_date <= f.transaction_date
           AND earlier.transaction_date > f.transaction_date - INTERVAL {hours} HOURS)
        AS {metric}_{window_name}"""
    for window_name, hours in (("24h", 24), ("30d", 720))
    for metric, aggregate in (("rows", "count(*)"), ("amount", TOTAL_AMOUNT))
)
ROLLING_TOTALS = f"""
    SELECT transaction_id, card_id, transaction_date, amount, {_ROLLING_AGGREGATES}
    FROM fact_transactions f WHERE transaction_date IS NOT NULL
"""

REFUNDS_WITH_PURCHASES = """
    SELECT transaction_id, transaction_date, card_id, merchant_id, amount, purchase_id,
           purchase_date
    FROM fact_transactions r
    LEFT JOIN LATERAL (
        SELECT p.transaction_id AS purchase_id, p.transaction_date AS purchase_date
        FROM fact_transactions p
        WHERE p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount = -r.amount
          AND p.transaction_date <= r.transaction_date
        ORDER BY purchase_date DESC, purchase_id DESC LIMIT 1) ON true
    WHERE amount < 0
"""

CUSTOMER_GROUPS = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT client_id AS customer_id, card_id FROM bronze_transactions
        WHERE client_id IS NOT NULL AND card_id IS NOT NULL),
    reach(customer_id, other) AS (
        SELECT customer_id, customer_id FROM uses
        UNION
        SELECT reach.customer_id, b.customer_id
        FROM reach JOIN uses a ON a.customer_id = other JOIN uses b ON b.card_id = a.card_id),
    members AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id),
    sizes AS (
        SELECT group_id, count(DISTINCT customer_id) AS group_customers,
               count(DISTINCT card_id) AS group_cards
        FROM members JOIN uses USING (customer_id) GROUP BY group_id)
    SELECT customer_id, group_id, group_customers, group_cards
    FROM members JOIN sizes USING (group_id)
"""

HOPS_FROM_COMPROMISED_CARDS = """
    WITH RECURSIVE uses AS (SELECT DISTINCT customer_id, card_id FROM fact_transactions),
    reached(customer_id, hops, leaked_card_id) USING KEY (customer_id) AS (
        SELECT customer_id, 0, min(card_id) FROM uses
        WHERE card_id IN (SELECT card_id FROM dim_cards WHERE is_active AND card_on_dark_web)
        GROUP BY customer_id
        UNION ALL
        SELECT b.customer_id, min(hops) + 1, min(leaked_card_id)
        FROM reached JOIN uses a USING (customer_id) JOIN uses b ON b.card_id = a.card_id
        WHERE b.customer_id NOT IN (SELECT customer_id FROM recurring.reached)
        GROUP BY b.customer_id)
    SELECT DISTINCT customer_id, hops, leaked_card_id
    FROM uses LEFT JOIN reached USING (customer_id)
"""
