"""Business parameters. Operators take them as keyword arguments and default to these values."""

from datetime import date

# Date range of the observed billing history.
HISTORY_START = date(2015, 1, 1)
HISTORY_END = date(2017, 3, 31)

# As-of dates of the two churn windows, each with the label file for the following month.
CUTOFF = date(2017, 2, 28)
LABEL_FILE = "train_v2.csv"
PREVIOUS_CUTOFF = date(2017, 1, 31)
PREVIOUS_LABEL_FILE = "train.csv"

# Source CSV files for each staging table.
SOURCE_FILES = {
    "raw_members": ("members_v3.csv",),
    "raw_transactions": ("transactions.csv", "transactions_v2.csv"),
    "raw_train": (PREVIOUS_LABEL_FILE, LABEL_FILE),
}

# Valid values, with inclusive bounds. Anything else is a placeholder or a data entry error.
EXPIRY_RANGE = (date(2015, 1, 1), date(2018, 12, 31))
AGE_RANGE = (1, 100)
GENDERS = ("male", "female")

# Revenue and retention.
CURRENCY = "NTD"
DAYS_PER_MONTH = 30
GRACE_PERIOD_DAYS = 30
MAX_COHORT_OFFSET = 18

# Scoring.
SEED = 42
DECISION_THRESHOLD = 0.5
HIGH_RISK_SCORE = 80
