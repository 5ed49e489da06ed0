"""Column roles, feature lists and defaults shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass, field

CUSTOMER_KEY = "customer_id_mask"

# Ordinal-date columns of the ledger; their raw form is YYYYDDD text.
LEDGER_DATE_COLUMNS = ("txn_date", "posting_date", "date_opened")

# Text the cleaning stage reads as missing once a value is trimmed.
LEDGER_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan")

# Text the CSV export parser reads as missing (fields compared as written).
EXPORT_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A")

# Ledger columns in their stored order, with the Spark type after cleaning.
LEDGER_COLUMNS = (
    ("customer_id_mask", "bigint"),
    ("txn_id", "int"),
    ("txn_date", "date"),
    ("posting_date", "date"),
    ("amount", "double"),
    ("merchant_group", "string"),
    ("merchant_category", "string"),
    ("mall_group", "string"),
    ("txn_country", "string"),
    ("channel", "string"),
    ("credit_limit", "double"),
    ("month_end_bal", "double"),
    ("monthly_payment", "double"),
    ("age", "int"),
    ("total_cards", "int"),
    ("card_type", "string"),
    ("relationship", "string"),
    ("gender", "string"),
    ("race", "int"),
    ("customer_postcode", "string"),
    ("date_opened", "date"),
    ("extract_ts", "timestamp_ntz"),
)

# Account attributes that repeat on every ledger row of a customer.
STATIC_COLUMNS = (
    "credit_limit",
    "month_end_bal",
    "monthly_payment",
    "age",
    "total_cards",
    "card_type",
    "relationship",
    "gender",
    "customer_postcode",
    "date_opened",
)

CATEGORICAL_PROFILE_COLUMNS = (
    "merchant_group",
    "merchant_category",
    "mall_group",
    "txn_country",
    "channel",
    "card_type",
    "relationship",
    "gender",
    "customer_postcode",
)

SEGMENTATION_FEATURES = (
    "credit_limit",
    "month_end_bal",
    "total_spend",
    "txn_count",
    "avg_txn_amount",
    "credit_utilisation",
    "payment_ratio",
    "account_age_days",
    "n_merchant_groups",
)

CLTV_NUMERIC = (
    "credit_limit",
    "month_end_bal",
    "monthly_payment",
    "age",
    "total_cards",
    "credit_utilisation",
    "payment_ratio",
    "account_age_days",
    "n_merchant_groups",
    "n_countries",
    "recency_days",
)

CHURN_NUMERIC = (
    "credit_limit",
    "month_end_bal",
    "monthly_payment",
    "age",
    "total_cards",
    "total_spend",
    "txn_count",
    "avg_txn_amount",
    "max_txn_amount",
    "n_merchant_groups",
    "n_countries",
    "credit_utilisation",
    "payment_ratio",
    "account_age_days",
)

MODEL_CATEGORICAL = ("relationship",)

# Columns that must never feed a model: protected attributes everywhere, the
# spend columns that define the value target, and the recency columns that
# define the inactivity label.
ALWAYS_FORBIDDEN = ("gender", "race")
CLTV_FORBIDDEN = ALWAYS_FORBIDDEN + ("total_spend", "txn_count", "avg_txn_amount", "max_txn_amount", "cltv")
CHURN_FORBIDDEN = ALWAYS_FORBIDDEN + ("recency_days", "last_txn_date", "churn_risk")

CORRELATION_FEATURES = CHURN_NUMERIC + ("recency_days",)

DESCRIBE_FEATURES = (
    "credit_limit",
    "month_end_bal",
    "monthly_payment",
    "age",
    "total_spend",
    "txn_count",
    "avg_txn_amount",
    "max_txn_amount",
    "credit_utilisation",
    "payment_ratio",
    "account_age_days",
    "recency_days",
)

# Right-closed age bands: edges and labels, in order.
AGE_BAND_EDGES = (0, 25, 35, 45, 55, 65, 200)
AGE_BAND_LABELS = ("<25", "25-34", "35-44", "45-54", "55-64", "65+")


@dataclass(frozen=True)
class CleaningConfig:
    """Parameters of the cleaning stage."""

    max_age: int | None = 120
    drop_duplicates: bool = True
    date_columns: tuple[str, ...] = LEDGER_DATE_COLUMNS
    missing_tokens: tuple[str, ...] = LEDGER_MISSING_TOKENS


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters of the customer feature stage."""

    churn_window_months: int = 1
    revenue_rate: float = 0.02


@dataclass(frozen=True)
class ForecastConfig:
    """Parameters of the monthly spend forecast."""

    min_share: float = 0.6
    test_months: int = 3
    window: int = 3
    horizon: int = 3
    min_fit_months: int = 6


@dataclass(frozen=True)
class SegmentationConfig:
    """Parameters of the segmentation stage."""

    features: tuple[str, ...] = SEGMENTATION_FEATURES
    winsor_low: float = 0.01
    winsor_high: float = 0.99
    n_components: int = 2
    k_min: int = 2
    k_max: int = 8
    n_init: int = 20
    max_iter: int = 300
    seed: int = 42


@dataclass(frozen=True)
class ModelConfig:
    """Parameters shared by the supervised tracks."""

    test_size: float = 0.2
    seed: int = 42
    trees: int = 300
    max_depth: int = 12
    gbt_iter: int = 100
    gbt_depth: int = 3
    gbt_step: float = 0.1
    extra: dict = field(default_factory=dict)
