"""Column names and the default credit policy shared by every job.

The policy values (band edges, scorecard points, thresholds) are plain data so
that a team can change them in one place; the operators turn them into Spark
column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

# Identity and timing columns of a delivered loan record.
LOAN_ID = "loan_id"
ORIGINATOR = "originator_code"
APPLICATION_TS = "application_ts"
RECEIVED_AT = "received_at"

# The twelve borrower and loan fields, in their delivered order.
LOAN_FIELDS = (
    "person_age",
    "person_income",
    "person_home_ownership",
    "person_emp_length",
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_status",
    "loan_percent_income",
    "cb_person_default_on_file",
    "cb_person_cred_hist_length",
)

BOOK_COLUMNS = (LOAN_ID, ORIGINATOR, APPLICATION_TS, RECEIVED_AT) + LOAN_FIELDS

# Spark SQL types of the twelve fields.
FIELD_TYPES = {
    "person_age": "bigint",
    "person_income": "bigint",
    "person_home_ownership": "string",
    "person_emp_length": "double",
    "loan_intent": "string",
    "loan_grade": "string",
    "loan_amnt": "bigint",
    "loan_int_rate": "double",
    "loan_status": "bigint",
    "loan_percent_income": "double",
    "cb_person_default_on_file": "string",
    "cb_person_cred_hist_length": "bigint",
}

CATEGORY_FIELDS = (
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "cb_person_default_on_file",
)
NUMERIC_FIELDS = tuple(c for c in LOAN_FIELDS if FIELD_TYPES[c] != "string")

# Columns the cleaning stage appends, in order.
CLEANED_ADDED = (
    "person_income_capped",
    "loan_amnt_capped",
    "income_band",
    "age_band",
    "loan_amount_band",
    "interest_rate_band",
    "default_flag",
    "high_loan_to_income_flag",
    "previous_default_flag",
    "high_interest_flag",
)
CLEANED_COLUMNS = (LOAN_ID, ORIGINATOR, APPLICATION_TS) + LOAN_FIELDS + CLEANED_ADDED

BAND_COLUMNS = ("income_band", "age_band", "loan_amount_band", "interest_rate_band")

# Columns the segmentation stage appends, in order.
SCORE_COLUMNS = (
    "loan_grade_score",
    "home_ownership_score",
    "loan_to_income_score",
    "interest_rate_score",
    "previous_default_score",
    "employment_length_score",
    "credit_history_score",
)
SEGMENT_ADDED = SCORE_COLUMNS + (
    "credit_risk_score",
    "credit_risk_level",
    "high_risk_borrower_flag",
    "watchlist_flag",
    "model_priority",
)
SEGMENTED_COLUMNS = CLEANED_COLUMNS + SEGMENT_ADDED

# Columns the scoring step appends (model_priority is replaced in place).
SCORED_ADDED = ("predicted_default_probability", "predicted_default_flag", "model_risk_band")

# Spellings that mean "no value" in a text category, compared after stripping
# and upper-casing.
MISSING_TEXT_TOKENS = ("", "NA", "N/A", "NAN", "NULL", "NONE", "#N/A", "<NA>")
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class BandSpec:
    """Right-closed bands: [edges[0], edges[1]] is labels[0], then (edges[i], edges[i+1]].

    A value below the first edge, above the last edge, or null gets no band.
    ``None`` as the last edge means no upper limit.
    """

    column: str
    edges: tuple
    labels: tuple


INCOME_BANDS = BandSpec(
    "person_income_capped",
    (0, 30000, 50000, 75000, 100000, None),
    ("<30k", "30k-50k", "50k-75k", "75k-100k", "100k+"),
)
AGE_BANDS = BandSpec(
    "person_age",
    (17, 25, 35, 45, 60, 100),
    ("18-25", "26-35", "36-45", "46-60", "60+"),
)
LOAN_AMOUNT_BANDS = BandSpec(
    "loan_amnt_capped",
    (0, 5000, 10000, 15000, 25000, None),
    ("<5k", "5k-10k", "10k-15k", "15k-25k", "25k+"),
)
INTEREST_RATE_BANDS = BandSpec(
    "loan_int_rate",
    (0, 8, 12, 16, 20, None),
    ("<8%", "8%-12%", "12%-16%", "16%-20%", "20%+"),
)
PROBABILITY_BANDS = BandSpec(
    "predicted_default_probability",
    (0.0, 0.10, 0.25, 0.50, 0.75, 1.0),
    ("<10%", "10%-25%", "25%-50%", "50%-75%", "75%+"),
)


@dataclass(frozen=True)
class LookupPoints:
    """Points by exact label; any other value, null included, scores ``default``."""

    column: str
    points: tuple  # ((label, points), ...)
    default: int


@dataclass(frozen=True)
class StepPoints:
    """Left-closed steps over a number.

    ``steps`` is ((lower_bound, points), ...) from the highest bound down; a value
    below every bound scores ``below``, and a null scores ``missing``.
    """

    column: str
    steps: tuple
    below: int
    missing: int


# Scorecard points: grade A..G, then home ownership.
LOAN_GRADE_POINTS = LookupPoints(
    "loan_grade", (("A", 0), ("B", 1), ("C", 2), ("D", 4), ("E", 5), ("F", 6), ("G", 7)), 3
)
HOME_OWNERSHIP_POINTS = LookupPoints(
    "person_home_ownership", (("OWN", 0), ("MORTGAGE", 1), ("RENT", 3), ("OTHER", 3)), 2
)
# Loan-to-income ratio (a fraction): <0.10 -> 0, [0.10, 0.20) -> 1, [0.20, 0.30) -> 2, >=0.30 -> 4.
LOAN_TO_INCOME_POINTS = StepPoints("loan_percent_income", ((0.30, 4), (0.20, 2), (0.10, 1)), 0, 2)
# Interest rate in percent: <8 -> 0, [8, 12) -> 1, [12, 16) -> 2, >=16 -> 4.
INTEREST_RATE_POINTS = StepPoints("loan_int_rate", ((16.0, 4), (12.0, 2), (8.0, 1)), 0, 2)
# Years employed: >=5 -> 0, [2, 5) -> 1, <2 -> 2.
EMPLOYMENT_LENGTH_POINTS = StepPoints("person_emp_length", ((5.0, 0), (2.0, 1)), 2, 1)
# Years of credit history: >=8 -> 0, [3, 8) -> 1, <3 -> 2.
CREDIT_HISTORY_POINTS = StepPoints("cb_person_cred_hist_length", ((8, 0), (3, 1)), 2, 1)
PREVIOUS_DEFAULT_POINTS = 4

# Risk levels from the total score, highest cut first.
RISK_LEVEL_CUTS = ((15, "Very High"), (10, "High"), (6, "Medium"))
RISK_LEVEL_FLOOR = "Low"
HIGH_RISK_LEVELS = ("High", "Very High")
# Declared severity of each level (upper-case spellings map alike).
RISK_ORDER = (("Low", 1), ("Medium", 2), ("High", 3), ("Very High", 4))

# Risk indicator thresholds.
HIGH_LOAN_TO_INCOME = 0.30
HIGH_INTEREST_RATE = 16.0

# Cleaning rules.
AGE_RANGE = (18, 100)
CAP_QUANTILE = 0.99

# Model inputs.
NUMERIC_FEATURES = (
    "person_age",
    "person_income_capped",
    "person_emp_length",
    "loan_amnt_capped",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
    "credit_risk_score",
)
CATEGORICAL_FEATURES = (
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "cb_person_default_on_file",
    "credit_risk_level",
)
TARGET = "default_flag"
MODEL_NAME = "Logistic Regression"
TEST_FRACTION = 0.25
SPLIT_SEED = 42

# Probability thresholds used by the model stage and the dashboards.
PREDICTED_DEFAULT_ABOVE = 0.5
PRIORITY_REVIEW_FROM = 0.75
ENHANCED_MONITORING_FROM = 0.50
HIGH_PROBABILITY_FROM = 0.75
CRITICAL_REVIEW_FROM = 0.90
