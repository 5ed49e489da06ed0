"""SQL fragments (DuckDB dialect) that state the cleaning and feature rules.

They are the independent statement of what the Spark jobs compute, used by
the tests as an oracle over the same Parquet tables.
"""

from __future__ import annotations

from ledgerlens.config import LEDGER_COLUMNS, LEDGER_MISSING_TOKENS, STATIC_COLUMNS


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def ordinal_date_sql(col: str) -> str:
    number = f"NULLIF(regexp_extract(trim({col}), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'), '')"
    n = f"TRY_CAST(trunc(TRY_CAST({number} AS DOUBLE)) AS BIGINT)"
    return (
        f"CASE WHEN {n} BETWEEN 1000000 AND 9999999 AND {n} % 1000 BETWEEN 1 AND 366 "
        f"THEN CAST(make_date(CAST({n} // 1000 AS BIGINT), 1, 1) + CAST({n} % 1000 - 1 AS INTEGER) AS DATE) END"
    )


def token_null_sql(col: str) -> str:
    return f"CASE WHEN trim({col}) IN ({_quote(LEDGER_MISSING_TOKENS)}) THEN NULL ELSE {col} END"


def _converted_columns() -> str:
    parts = []
    for name, typ in LEDGER_COLUMNS:
        if typ == "date":
            parts.append(f"{ordinal_date_sql(name)} AS {name}")
        elif typ == "string":
            parts.append(f"{token_null_sql(name)} AS {name}")
        else:
            parts.append(name)
    return ",\n  ".join(parts)


CONVERTED_LEDGER_SQL = f"SELECT\n  {_converted_columns()}\nFROM card_ledger"

CLEANED_LEDGER_SQL = f"SELECT DISTINCT * FROM ({CONVERTED_LEDGER_SQL}) WHERE age <= 120"

_STATIC = ",\n    ".join(f"min({c}) AS {c}" for c in STATIC_COLUMNS)

CUSTOMER_FEATURES_SQL = f"""
WITH cl AS ({CLEANED_LEDGER_SQL}),
m AS (SELECT max(txn_date) AS as_of FROM cl),
agg AS (
  SELECT customer_id_mask,
    {_STATIC},
    CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS total_spend,
    count(amount) AS txn_count,
    avg(amount) AS avg_txn_amount,
    max(amount) AS max_txn_amount,
    count(DISTINCT merchant_group) AS n_merchant_groups,
    count(DISTINCT txn_country) AS n_countries,
    max(txn_date) AS last_txn_date
  FROM cl WHERE customer_id_mask IS NOT NULL GROUP BY customer_id_mask
)
SELECT agg.*,
  CASE WHEN credit_limit <> 0 THEN month_end_bal / credit_limit END AS credit_utilisation,
  CASE WHEN month_end_bal <> 0 THEN monthly_payment / month_end_bal END AS payment_ratio,
  CAST(date_diff('day', date_opened, as_of) AS INTEGER) AS account_age_days,
  CAST(date_diff('day', last_txn_date, as_of) AS INTEGER) AS recency_days,
  CASE WHEN last_txn_date < CAST(as_of - INTERVAL 1 MONTH AS DATE) THEN 1 ELSE 0 END AS churn_risk
FROM agg, m
"""


def with_cleaned(body: str) -> str:
    """Wrap a query over `cleaned` with the cleaned-ledger definition."""
    return f"WITH cleaned AS ({CLEANED_LEDGER_SQL})\n{body}"


def with_features(body: str) -> str:
    """Wrap a query over `features` (and `cleaned`) with both definitions."""
    return f"WITH cleaned AS ({CLEANED_LEDGER_SQL}), features AS ({CUSTOMER_FEATURES_SQL})\n{body}"
