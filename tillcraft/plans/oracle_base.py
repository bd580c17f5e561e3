"""Shared SQL text for the DuckDB statements that restate jobs as plain SQL.

Each job module keeps, beside its job, a constant holding a DuckDB
statement over the raw tables (registered as views named shoppers,
products, transactions, reviews, lexicon) that computes the same result.
The statements serve as independent checks of the Spark jobs.
"""

# Latest row per sale, validated and typed: the valid sales.
VALID_SALES_CTE = r"""
latest AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
),
trimmed AS (
  SELECT *,
    regexp_replace(date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS d_t,
    regexp_replace(discount_applied, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS p_t
  FROM latest
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_t, '\d{4}-\d{2}-\d{2}') AND substr(d_t, 1, 4) <> '0000'
         THEN CAST(try_strptime(d_t, '%Y-%m-%d') AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(p_t, '\d+(\.\d+)?[\s\p{Z}]*%')
         THEN TRY_CAST(regexp_extract(p_t, '^(\d+(\.\d+)?)', 1) AS DECIMAL(12,6)) END AS pnum
  FROM trimmed
),
checked AS (
  SELECT *,
    CASE WHEN customer_id IS NULL THEN 'null_customer_id'
         WHEN product_id IS NULL THEN 'null_product_id'
         WHEN sale_date IS NULL THEN 'bad_date'
         WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
         WHEN total_amount_paid IS NULL THEN 'null_amount'
         WHEN pnum IS NULL OR pnum > 100 THEN 'bad_discount' END AS reason
  FROM typed
),
valid AS (
  SELECT transaction_id, customer_id, product_id, sale_date, time, quantity,
         total_amount_paid AS unit_paid,
         CAST(pnum * 0.01 AS DECIMAL(7,4)) AS discount,
         CAST(quantity * total_amount_paid AS DECIMAL(18,2)) AS revenue
  FROM checked WHERE reason IS NULL
)"""

JOINED_SALES_CTE = VALID_SALES_CTE + r""",
master AS (
  SELECT v.transaction_id, v.customer_id, v.product_id, v.sale_date, v.quantity, v.unit_paid,
         v.discount, v.revenue, s.age, s.gender, s.city, s.persona,
         p.category, p.style_tag, p.base_price
  FROM valid v JOIN shoppers s USING (customer_id) JOIN products p USING (product_id)
)"""


def with_valid(body: str) -> str:
    return "WITH " + VALID_SALES_CTE + "\n" + body


def with_joined(body: str) -> str:
    return "WITH " + JOINED_SALES_CTE + "\n" + body
