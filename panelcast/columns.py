"""Column names and related constants for the credit data."""

CLIENT = "client_nr"
MONTH = "month_start"
KEYS = (CLIENT, MONTH)

# Feed row index (higher means delivered later) and month in YYYYMM format.
ROW_NR = "row_nr"
YEARMONTH = "yearmonth"

# The client's risk code, and the default used when it is missing.
RISK_CODE = "crg"
DEFAULT_RISK_CODE = 3

ACCOUNT_MEASURES = (
    "total_nr_trx",
    "nr_debit_trx",
    "volume_debit_trx",
    "nr_credit_trx",
    "volume_credit_trx",
    "min_balance",
    "max_balance",
)

APPLIED = "credit_application"
APPLICATION_COUNT = "nr_credit_applications"
APPLICATION_MEASURES = (APPLIED, APPLICATION_COUNT)

DERIVED_MEASURES = (
    "total_volume_trx",
    "balance_change",
    "balance_range",
    "average_credit_trx",
    "average_debit_trx",
)

FEED_MEASURES = ACCOUNT_MEASURES + APPLICATION_MEASURES
MEASURES = FEED_MEASURES + DERIVED_MEASURES

# Account usage measures, excluding the credit application measures.
BEHAVIOUR_MEASURES = ACCOUNT_MEASURES + DERIVED_MEASURES

CALENDAR_MONTH = "month"
APPLICATION_RATE = "bernoulli_p"
LABEL = "label"
SCORE = "score"

# Both targets depend on future data, so they are excluded from the features to prevent leakage.
TIME_TO_APPLICATION = "time_till_application"
TARGETS = (LABEL, TIME_TO_APPLICATION)

# Scores and metrics are tagged with their model and split (holdout or ``fold_<nr>``).
MODEL = "model_name"
SPLIT = "split_name"
HOLDOUT = "holdout"
FOLD_PREFIX = "fold_"

# Default seed for all random operations.
DEFAULT_SEED = 42


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark SQL treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"
