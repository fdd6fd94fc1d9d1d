"""Banking preset: column roles, canonical labels, bin specs and default thresholds.

Every operator in the library takes column names and limits as parameters;
this module holds the values that the banking jobs pass to them.
"""

from __future__ import annotations

from dataclasses import dataclass

# Raw record table: personal data, keys and date text columns.
PII_COLUMNS = ("first_name", "last_name", "address", "contact_number", "email")
KEY_COLUMNS = ("customer_id", "loan_id", "card_id", "feedback_id", "branch_id")
DATE_COLUMNS = (
    "date_of_account_opening",
    "last_transaction_date",
    "transaction_date",
    "approval_rejection_date",
    "payment_due_date",
    "last_credit_card_payment_date",
    "feedback_date",
    "resolution_date",
)

# The eleven raw numeric columns profiled by describe, histogram and friends.
RAW_NUMERICS = (
    "age",
    "account_balance",
    "transaction_amount",
    "account_balance_after_transaction",
    "loan_amount",
    "interest_rate",
    "loan_term",
    "credit_limit",
    "credit_card_balance",
    "minimum_payment_due",
    "rewards_points",
)

# Canonical labels of the categorical columns, in the order they are listed.
CANONICAL_LABELS = {
    "gender": ("Female", "Male", "Other"),
    "account_type": ("Current", "Savings"),
    "transaction_type": ("Deposit", "Transfer", "Withdrawal"),
    "loan_type": ("Auto", "Mortgage", "Personal"),
    "loan_status": ("Approved", "Closed", "Rejected"),
    "card_type": ("AMEX", "MasterCard", "Visa"),
    "feedback_type": ("Complaint", "Praise", "Suggestion"),
    "resolution_status": ("Pending", "Resolved"),
    "channel": ("ATM", "Branch", "Mobile", "Online"),
}
NATIVE_CATEGORIES = (
    "gender",
    "account_type",
    "transaction_type",
    "loan_type",
    "loan_status",
    "card_type",
    "feedback_type",
    "resolution_status",
)

RATIOS = ("cc_utilization", "transaction_to_balance_ratio", "loan_to_balance_ratio")
RATIO_INPUTS = {
    "cc_utilization": ("credit_card_balance", "credit_limit"),
    "transaction_to_balance_ratio": ("transaction_amount", "account_balance"),
    "loan_to_balance_ratio": ("loan_amount", "account_balance"),
}


@dataclass(frozen=True)
class BinSpec:
    """Right-closed bins: label i covers (edges[i-1], edges[i]]; the last label is open above.

    ``floor`` is a value at or below which the result is null (age 17 or less).
    """

    output: str
    source: str
    edges: tuple
    labels: tuple
    floor: float | None = None


# Business binnings; a value equal to an edge falls in the lower bin.
BIN_SPECS = (
    BinSpec("age_group", "age", (24, 34, 49, 64),
            ("Young Adult", "Early Career", "Established", "Pre-Retirement", "Senior"), floor=17),
    BinSpec("balance_bucket", "account_balance", (1500, 5000),
            ("Below-Minimum", "Mass-Market", "Comfortable")),
    BinSpec("transaction_size", "transaction_amount", (1000, 3000),
            ("Everyday", "Large", "Very Large")),
    BinSpec("loan_size", "loan_amount", (5000, 20000, 35000),
            ("Small", "Medium", "Large", "Very Large")),
    BinSpec("rate_category", "interest_rate", (4, 7),
            ("Low", "Moderate", "High")),
    BinSpec("cc_utilization_category", "cc_utilization", (0.30, 0.70, 1.00),
            ("Low", "Moderate", "High", "Over-Limit")),
)

# Basket attributes, in basket order.
BASKET_COLUMNS = (
    "age_group",
    "gender",
    "account_type",
    "balance_bucket",
    "transaction_size",
    "transaction_type",
    "loan_size",
    "loan_type",
    "loan_status",
    "rate_category",
    "card_type",
    "cc_utilization_category",
    "feedback_type",
    "resolution_status",
)

# Categories attached to the segment table.
SEGMENT_CATEGORIES = ("gender", "age_group", "account_type", "loan_type", "loan_status", "card_type")

# Features screened for scaling advice.
SCALER_FEATURES = (
    "account_balance",
    "transaction_amount",
    "loan_amount",
    "credit_limit",
    "credit_card_balance",
    "rewards_points",
    "cc_utilization",
    "transaction_to_balance_ratio",
    "loan_to_balance_ratio",
    "age",
    "interest_rate",
    "loan_term",
    "account_age_years",
    "days_since_last_transaction",
)

# Raw features for PCA and the subset search.
PCA_FEATURES = (
    "age",
    "account_balance",
    "transaction_amount",
    "loan_amount",
    "interest_rate",
    "loan_term",
    "credit_limit",
    "credit_card_balance",
    "rewards_points",
    "account_age_years",
    "days_since_last_transaction",
)

# Features ranked by mutual information with the label.
MI_FEATURES = RAW_NUMERICS + RATIOS + ("account_age_years", "days_since_last_transaction")

# Columns of the numeric feature table written by the preprocessing phase.
FEATURE_TABLE_COLUMNS = (
    "transaction_id",
    "cc_utilization",
    "transaction_to_balance_ratio",
    "loan_to_balance_ratio",
    "account_age_years",
    "days_since_last_transaction",
    "account_balance",
    "credit_limit",
    "credit_card_balance",
    "loan_amount",
    "transaction_amount",
    "interest_rate",
    "account_balance_after_transaction",
    "age",
    "rewards_points",
    "anomaly",
    "transaction_type",
)

# Defaults of the mining, clustering and detection steps.
SEED = 42
KMEANS_K = 3
KMEANS_RESTARTS = 10
KMEANS_MAX_ITER = 300
WINSOR_LIMIT = 0.02
MIN_SAMPLES = 10
EPS_GRID = tuple(round(0.20 + 0.05 * i, 2) for i in range(37))
MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.5
MIN_LIFT = 1.4
SUPPORT_GRID = tuple(round(0.05 - 0.0025 * i, 4) for i in range(19))
TARGET_RULES = 10
FOREST_TREES = 200
FOREST_SAMPLE = 256
ANOMALY_LABEL = -1

# Rule themes: first theme with an item on either side wins.
RULE_THEMES = (
    ("Risk", ("cc_utilization_category=High", "cc_utilization_category=Over-Limit",
              "rate_category=High", "transaction_size=Very Large", "loan_status=Rejected")),
    ("Service", ("feedback_type=Complaint", "resolution_status=Pending")),
    ("Value", ("balance_bucket=Comfortable", "loan_status=Approved", "cc_utilization_category=Low")),
)

# Segment names.
LIQUIDITY_NAME = "Liquidity-Stressed / High-Leverage"
CREDIT_NAME = "Credit-Stressed / Over-Limit"
MAINSTREAM_NAME = "Mainstream / Balanced"

# Anomaly classes in report order.
CLASS_ORDER = ("Risk Signal", "Data Error / Quality", "Rare but Valid", "Normal")
