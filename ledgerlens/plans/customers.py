"""Jobs on the habits of single customers: transactions to review, and merchants to suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.config import CUSTOMER_KEY
from ledgerlens.operators.habits import suggested_categories, unusual_amounts
from ledgerlens.plans.ledger import cleaned_ledger
from ledgerlens.plans.sqlparts import with_cleaned
from ledgerlens.session import work_path
from ledgerlens.sources.tables import read_table, write_table

_REVIEWED = (CUSTOMER_KEY, "txn_date", "amount", "merchant_group", "merchant_category", "txn_country")


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far larger than their customer's usual ones, for risk review."""
    out = work_path(spark, "amounts")
    write_table(cleaned_ledger(spark, data_dir, columns=_REVIEWED), out)
    return unusual_amounts(read_table(spark, out)).select(*_REVIEWED, "typical_amount", "limit_amount")


def merchant_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five merchant categories to suggest to each customer, for merchant-specific offers."""
    return suggested_categories(cleaned_ledger(spark, data_dir))


UNUSUAL_TRANSACTIONS_SQL = with_cleaned("""
, kept AS (SELECT * FROM cleaned WHERE customer_id_mask IS NOT NULL AND amount > 0 AND isfinite(amount)),
usual AS (
  SELECT customer_id_mask, median(amount) AS typical_amount,
    quantile_cont(log10(amount), 0.25) AS q1, quantile_cont(log10(amount), 0.75) AS q3
  FROM kept GROUP BY customer_id_mask)
SELECT customer_id_mask, txn_date, amount, merchant_group, merchant_category, txn_country, typical_amount,
  pow(10, q3 + 1.5 * (q3 - q1)) AS limit_amount
FROM kept JOIN usual USING (customer_id_mask) WHERE amount > pow(10, q3 + 1.5 * (q3 - q1)) * (1 + 1e-12)
""")

MERCHANT_CROSS_SELL_SQL = with_cleaned("""
, used AS (SELECT DISTINCT customer_id_mask AS c, merchant_category AS m FROM cleaned WHERE customer_id_mask IS NOT NULL AND merchant_category IS NOT NULL),
users AS (SELECT m, count(*) AS n FROM used GROUP BY m),
alike AS (
  SELECT a.m AS a, b.m AS b, count(*) / sqrt(any_value(ua.n) * any_value(ub.n)) AS s
  FROM used a JOIN used b ON a.c = b.c AND a.m <> b.m JOIN users ua ON ua.m = a.m JOIN users ub ON ub.m = b.m GROUP BY a.m, b.m),
scores AS (
  SELECT u.c, b AS m, round(sum(s) / any_value(k.n), 6) AS score
  FROM used u JOIN alike ON a = u.m JOIN (SELECT c, count(*) AS n FROM used GROUP BY c) k ON k.c = u.c
  WHERE NOT EXISTS (SELECT 1 FROM used x WHERE x.c = u.c AND x.m = b) GROUP BY u.c, b)
SELECT c AS customer_id_mask, CAST(row_number() OVER (PARTITION BY c ORDER BY score DESC, m) AS INTEGER) AS suggestion_rank, m AS merchant_category, score
FROM scores WHERE score > 0 QUALIFY suggestion_rank <= 5
""")
