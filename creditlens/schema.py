"""Roles of the survey columns and the declared validation rules.

These values define the questionnaire: which answers are numeric or categorical, their
allowed ranges and codes, the label threshold and the tokens that mean "missing" in
uploaded files.  Operators take column names as arguments; only the jobs in ``plans``
bind them to these survey roles.
"""

from __future__ import annotations

# The ten numeric answers, in questionnaire order.
NUMERIC_ANSWERS = (
    "age",
    "years_experience",
    "years_location",
    "weekday_hours",
    "weekend_hours",
    "total_inventory",
    "monthly_purchases",
    "daily_sales",
    "monthly_revenue",
    "total_employees",
)

# The seven categorical answers, in questionnaire order.
CATEGORICAL_ANSWERS = (
    "business_type",
    "location_type",
    "ownership_type",
    "education_level",
    "customer_segment",
    "payment_methods",
    "business_registration",
)

ANSWERS = NUMERIC_ANSWERS + CATEGORICAL_ANSWERS

# Inclusive allowed ranges of the numeric answers (min, max).
NUMERIC_RANGES = {
    "age": (18, 100),
    "years_experience": (0, 50),
    "years_location": (0, 50),
    "weekday_hours": (0, 24),
    "weekend_hours": (0, 24),
    "total_inventory": (0, 1_000_000),
    "monthly_purchases": (0, 1_000_000),
    "daily_sales": (0, 100_000),
    "monthly_revenue": (0, 1_000_000),
    "total_employees": (0, 1_000),
}

# Allowed codes of the categorical answers (case-sensitive).
ALLOWED_CODES = {
    "business_type": ("retail", "service", "wholesale"),
    "location_type": ("mall", "street", "standalone", "market"),
    "ownership_type": ("sole_proprietor", "partnership", "limited_company"),
    "education_level": ("certificate", "diploma", "bachelors", "masters", "phd"),
    "customer_segment": ("low_income", "middle_income", "high_income"),
    "payment_methods": ("cash_only", "cash_mobile", "all_methods"),
    "business_registration": ("registered", "not_registered"),
}

# Label: a business qualifies when its daily sales reach this value.
LABEL_COLUMN = "qualified_status"
LABEL_SOURCE = "daily_sales"
QUALIFY_THRESHOLD = 5000
# The alternative target of the feature-engineering stage: strictly above this value.
TARGET_THRESHOLD = 100_000

# Features used for training: the answers without the label's source.
MODEL_FEATURES = tuple(c for c in ANSWERS if c != LABEL_SOURCE)

# Placeholder category that replaces a missing categorical answer.
MISSING_CATEGORY = "missing"

# Text that uploaded CSV files use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "null", "None", "NaN", "nan", "-", "#N/A", "n/a")

# Columns an uploaded survey file is expected to carry after alias mapping.
UPLOAD_ID_COLUMNS = ("response_ref", "agent_code", "collected_on")
UPLOAD_EXPECTED_COLUMNS = UPLOAD_ID_COLUMNS + ANSWERS

# Fixed reference date for ages and tenures (never the wall clock).
AS_OF_DATE = "2025-03-27"

# Customer segments of business profiles, and the normalised sales payment methods.
PROFILE_SEGMENTS = ("retail", "service", "wholesale")

# Lateness buckets for arrival monitoring: (name, lower bound in seconds, inclusive).
LATENESS_BUCKETS = (
    ("under_1h", 0),
    ("1h_to_1d", 3600),
    ("1d_to_7d", 86400),
    ("7d_to_30d", 7 * 86400),
    ("over_30d", 30 * 86400),
)
