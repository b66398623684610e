"""Banking domain constants: model feature columns and shared job defaults."""

from datetime import UTC, date, datetime, time

# Default business date for a run.
RUN_DATE = date(2024, 5, 31)

# A customer has churned after more than this many calendar months without contact.
CHURN_INACTIVITY_MONTHS = 3

# All randomness derives from this seed.
SEED = 42
TRAIN_PERCENT = 80
NUM_FOLDS = 3

# Churn model features, in feature vector order.
CATEGORY_COLUMNS = (
    "job",
    "marital",
    "education",
    "credit_default",
    "has_loan",
    "has_credit_card",
)
NUMERIC_COLUMNS = (
    "age",
    "balance",
    "transaction_count",
    "total_withdrawals",
    "total_deposits",
)
CHURN_FEATURES = CATEGORY_COLUMNS + NUMERIC_COLUMNS

# Credit-default model features.
CARD_FEATURES = (
    "x6",
    "x7",
    "x8",
    "x9",
    "fico_range_low",
    "dti",
    "pub_rec",
    "total_acc",
)
LOAN_FEATURES = (
    "credit_score",
    "income",
    "employment_years",
    "debt_ratio",
    "loan_amount",
)

# Bin widths for charts, in years and currency units respectively.
AGE_BIN_WIDTH = 10
BALANCE_BIN_WIDTH = 1000


def end_of_day(day: date) -> datetime:
    """Return 23:59:59 UTC on a business date, used to timestamp that day's predictions."""
    return datetime.combine(day, time(23, 59, 59), UTC)


RUN_TIME = end_of_day(RUN_DATE)
