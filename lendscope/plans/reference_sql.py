"""Reference SQL (DuckDB dialect) for the jobs whose results the tables fix.

Each constant states what one named job returns, written independently of the
Spark plans over views named after the tables (``loan_book``,
``loan_outcomes``). Timestamps come out as UTC wall-clock ``TIMESTAMP``
values, as Spark returns them in a UTC session. The tests run both and compare. Jobs that depend on the
fitted model have no entry here; they are tested against a brute-force solve
and their laws instead.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip() understands it, in RE2 syntax.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_MISSING = "('', 'NA', 'N/A', 'NAN', 'NULL', 'NONE', '#N/A', '<NA>')"


def _norm(col: str) -> str:
    return f"upper(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


_FIELDS = (
    "person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade, "
    "loan_amnt, loan_int_rate, loan_status, loan_percent_income, cb_person_default_on_file, "
    "cb_person_cred_hist_length"
)

# The current book and every cleaning step, as a chain of common table expressions.
CLEANING_STEPS_SQL = f"""
current_loans AS (
  SELECT loan_id, originator_code, application_ts AT TIME ZONE 'UTC' AS application_ts,
         received_at AT TIME ZONE 'UTC' AS received_at, person_age, person_income,
         person_home_ownership, {_nan('person_emp_length')} AS person_emp_length, loan_intent, loan_grade,
         loan_amnt, {_nan('loan_int_rate')} AS loan_int_rate, loan_status,
         {_nan('loan_percent_income')} AS loan_percent_income, cb_person_default_on_file,
         cb_person_cred_hist_length
  FROM loan_book
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC) = 1
),
deduped AS (
  SELECT * FROM current_loans
  QUALIFY row_number() OVER (PARTITION BY {_FIELDS} ORDER BY loan_id) = 1
),
normalized AS (
  SELECT * REPLACE (
    {_norm('person_home_ownership')} AS person_home_ownership,
    {_norm('loan_intent')} AS loan_intent,
    {_norm('loan_grade')} AS loan_grade,
    {_norm('cb_person_default_on_file')} AS cb_person_default_on_file)
  FROM deduped
),
grade_keyed AS (
  SELECT *, CASE WHEN loan_grade IS NULL OR loan_grade IN {_MISSING} THEN NULL ELSE loan_grade END AS grade_key
  FROM normalized
),
group_filled AS (
  SELECT * EXCLUDE (grade_key) REPLACE (
    coalesce(person_emp_length, median(person_emp_length) OVER (PARTITION BY grade_key)) AS person_emp_length,
    coalesce(loan_int_rate, median(loan_int_rate) OVER (PARTITION BY grade_key)) AS loan_int_rate)
  FROM grade_keyed
),
imputed AS (
  SELECT * REPLACE (
    coalesce(person_emp_length, median(person_emp_length) OVER ()) AS person_emp_length,
    coalesce(loan_int_rate, median(loan_int_rate) OVER ()) AS loan_int_rate)
  FROM group_filled
),
filled AS (
  SELECT * REPLACE (
    CASE WHEN person_home_ownership IS NULL OR person_home_ownership IN {_MISSING} THEN 'UNKNOWN' ELSE person_home_ownership END AS person_home_ownership,
    CASE WHEN loan_intent IS NULL OR loan_intent IN {_MISSING} THEN 'UNKNOWN' ELSE loan_intent END AS loan_intent,
    CASE WHEN loan_grade IS NULL OR loan_grade IN {_MISSING} THEN 'UNKNOWN' ELSE loan_grade END AS loan_grade,
    CASE WHEN cb_person_default_on_file IS NULL OR cb_person_default_on_file IN {_MISSING} THEN 'UNKNOWN' ELSE cb_person_default_on_file END AS cb_person_default_on_file)
  FROM imputed
),
aged AS (
  SELECT * FROM filled WHERE person_age BETWEEN 18 AND 100
),
capped AS (
  SELECT *,
    quantile_cont(person_income, 0.99) OVER () AS income_cap,
    quantile_cont(loan_amnt, 0.99) OVER () AS amount_cap
  FROM aged
),
capped_values AS (
  SELECT *,
    CASE WHEN person_income > income_cap THEN income_cap ELSE CAST(person_income AS DOUBLE) END AS person_income_capped,
    CASE WHEN loan_amnt > amount_cap THEN amount_cap ELSE CAST(loan_amnt AS DOUBLE) END AS loan_amnt_capped
  FROM capped
),
cleaned_loans AS (
  SELECT loan_id, originator_code, application_ts, {_FIELDS},
    person_income_capped, loan_amnt_capped,
    CASE WHEN person_income_capped IS NULL OR person_income_capped < 0 THEN NULL
         WHEN person_income_capped <= 30000 THEN '<30k' WHEN person_income_capped <= 50000 THEN '30k-50k'
         WHEN person_income_capped <= 75000 THEN '50k-75k' WHEN person_income_capped <= 100000 THEN '75k-100k'
         ELSE '100k+' END AS income_band,
    CASE WHEN person_age < 17 OR person_age > 100 THEN NULL
         WHEN person_age <= 25 THEN '18-25' WHEN person_age <= 35 THEN '26-35' WHEN person_age <= 45 THEN '36-45'
         WHEN person_age <= 60 THEN '46-60' ELSE '60+' END AS age_band,
    CASE WHEN loan_amnt_capped IS NULL OR loan_amnt_capped < 0 THEN NULL
         WHEN loan_amnt_capped <= 5000 THEN '<5k' WHEN loan_amnt_capped <= 10000 THEN '5k-10k'
         WHEN loan_amnt_capped <= 15000 THEN '10k-15k' WHEN loan_amnt_capped <= 25000 THEN '15k-25k'
         ELSE '25k+' END AS loan_amount_band,
    CASE WHEN loan_int_rate IS NULL OR loan_int_rate < 0 THEN NULL
         WHEN loan_int_rate <= 8 THEN '<8%' WHEN loan_int_rate <= 12 THEN '8%-12%'
         WHEN loan_int_rate <= 16 THEN '12%-16%' WHEN loan_int_rate <= 20 THEN '16%-20%'
         ELSE '20%+' END AS interest_rate_band,
    loan_status AS default_flag,
    CASE WHEN loan_percent_income >= 0.30::DOUBLE THEN 1 ELSE 0 END::BIGINT AS high_loan_to_income_flag,
    CASE WHEN cb_person_default_on_file = 'Y' THEN 1 ELSE 0 END::BIGINT AS previous_default_flag,
    CASE WHEN loan_int_rate >= 16::DOUBLE THEN 1 ELSE 0 END::BIGINT AS high_interest_flag
  FROM capped_values
),
segmented_loans AS (
  SELECT * REPLACE (upper(income_band) AS income_band, upper(age_band) AS age_band,
                    upper(loan_amount_band) AS loan_amount_band, upper(interest_rate_band) AS interest_rate_band),
    CASE loan_grade WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 4 WHEN 'E' THEN 5
         WHEN 'F' THEN 6 WHEN 'G' THEN 7 ELSE 3 END::BIGINT AS loan_grade_score,
    CASE person_home_ownership WHEN 'OWN' THEN 0 WHEN 'MORTGAGE' THEN 1 WHEN 'RENT' THEN 3 WHEN 'OTHER' THEN 3
         ELSE 2 END::BIGINT AS home_ownership_score,
    CASE WHEN loan_percent_income IS NULL THEN 2 WHEN loan_percent_income >= 0.30::DOUBLE THEN 4
         WHEN loan_percent_income >= 0.20::DOUBLE THEN 2 WHEN loan_percent_income >= 0.10::DOUBLE THEN 1
         ELSE 0 END::BIGINT AS loan_to_income_score,
    CASE WHEN loan_int_rate IS NULL THEN 2 WHEN loan_int_rate >= 16 THEN 4 WHEN loan_int_rate >= 12 THEN 2
         WHEN loan_int_rate >= 8 THEN 1 ELSE 0 END::BIGINT AS interest_rate_score,
    CASE WHEN previous_default_flag = 1 THEN 4 ELSE 0 END::BIGINT AS previous_default_score,
    CASE WHEN person_emp_length IS NULL THEN 1 WHEN person_emp_length >= 5 THEN 0
         WHEN person_emp_length >= 2 THEN 1 ELSE 2 END::BIGINT AS employment_length_score,
    CASE WHEN cb_person_cred_hist_length IS NULL THEN 1 WHEN cb_person_cred_hist_length >= 8 THEN 0
         WHEN cb_person_cred_hist_length >= 3 THEN 1 ELSE 2 END::BIGINT AS credit_history_score
  FROM cleaned_loans
),
scored_rules AS (
  SELECT *, (loan_grade_score + home_ownership_score + loan_to_income_score + interest_rate_score
             + previous_default_score + employment_length_score + credit_history_score)::BIGINT AS credit_risk_score
  FROM segmented_loans
),
leveled AS (
  SELECT *, CASE WHEN credit_risk_score >= 15 THEN 'Very High' WHEN credit_risk_score >= 10 THEN 'High'
                 WHEN credit_risk_score >= 6 THEN 'Medium' ELSE 'Low' END AS credit_risk_level
  FROM scored_rules
),
segmented AS (
  SELECT *,
    CASE WHEN credit_risk_level IN ('High', 'Very High') THEN 1 ELSE 0 END::BIGINT AS high_risk_borrower_flag,
    CASE WHEN credit_risk_level IN ('High', 'Very High') OR previous_default_flag = 1
              OR high_loan_to_income_flag = 1 OR high_interest_flag = 1 THEN 1 ELSE 0 END::BIGINT AS watchlist_flag,
    CASE WHEN credit_risk_level = 'Very High' OR default_flag = 1 THEN 'Priority Review'
         WHEN credit_risk_level = 'High' THEN 'Enhanced Monitoring' ELSE 'Routine Monitoring' END AS model_priority
  FROM leveled
)"""


def _with(final: str) -> str:
    return f"WITH {CLEANING_STEPS_SQL}\n{final}"


LATEST_LOAN_VERSIONS_SQL = _with("SELECT * FROM current_loans")
DEDUPE_LOAN_ROWS_SQL = _with("SELECT * FROM deduped")
NORMALIZE_CATEGORIES_SQL = _with(
    "SELECT loan_id, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file FROM normalized"
)
IMPUTE_GRADE_MEDIANS_SQL = _with("SELECT loan_id, person_emp_length, loan_int_rate FROM imputed")
FILL_UNKNOWN_CATEGORIES_SQL = _with(
    "SELECT loan_id, person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file FROM filled"
)
FILTER_AGE_RANGE_SQL = _with("SELECT loan_id, person_age FROM aged")
CAP_INCOME_AND_AMOUNT_SQL = _with(
    "SELECT loan_id, person_income_capped, loan_amnt_capped, income_cap, amount_cap FROM capped_values"
)
CLEAN_RAW_LOANS_SQL = _with("SELECT * FROM cleaned_loans")
INCOME_BAND_SQL = _with("SELECT loan_id, income_band FROM cleaned_loans")
AGE_BAND_SQL = _with("SELECT loan_id, age_band FROM cleaned_loans")
LOAN_AMOUNT_BAND_SQL = _with("SELECT loan_id, loan_amount_band FROM cleaned_loans")
INTEREST_RATE_BAND_SQL = _with("SELECT loan_id, interest_rate_band FROM cleaned_loans")
RISK_INDICATOR_FLAGS_SQL = _with(
    "SELECT loan_id, default_flag, high_loan_to_income_flag, previous_default_flag, high_interest_flag FROM cleaned_loans"
)
QUARANTINE_REJECTED_LOANS_SQL = _with(
    """SELECT loan_id, 'duplicate' AS reason FROM current_loans WHERE loan_id NOT IN (SELECT loan_id FROM deduped)
UNION ALL
SELECT loan_id, 'age_out_of_range' AS reason FROM deduped WHERE person_age IS NULL OR person_age < 18 OR person_age > 100"""
)

_DEFAULT_RATE_MEASURES = """count(loan_status) AS total_loans,
  CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS default_loans,
  CAST(coalesce(sum(loan_amnt), 0) AS BIGINT) AS total_loan_amount,
  avg(person_income) AS average_income,
  avg(loan_amnt) AS average_loan_amount,
  avg(loan_int_rate) AS average_interest_rate,
  avg(loan_percent_income) AS average_loan_percent_income"""


def _default_rate_by(key: str) -> str:
    return _with(
        f"""SELECT *, CASE WHEN total_loans = 0 THEN NULL ELSE default_loans / total_loans END AS default_rate
FROM (SELECT {key}, {_DEFAULT_RATE_MEASURES} FROM cleaned_loans WHERE {key} IS NOT NULL GROUP BY {key})
ORDER BY default_rate DESC NULLS LAST, total_loans DESC, {key}"""
    )


DEFAULT_RATE_BY_LOAN_GRADE_SQL = _default_rate_by("loan_grade")
DEFAULT_RATE_BY_HOME_OWNERSHIP_SQL = _default_rate_by("person_home_ownership")
DEFAULT_RATE_BY_LOAN_INTENT_SQL = _default_rate_by("loan_intent")
DEFAULT_RATE_BY_INCOME_BAND_SQL = _default_rate_by("income_band")
DEFAULT_RATE_BY_AGE_BAND_SQL = _default_rate_by("age_band")
DEFAULT_RATE_BY_INTEREST_RATE_BAND_SQL = _default_rate_by("interest_rate_band")
DEFAULT_RATE_BY_LOAN_AMOUNT_BAND_SQL = _default_rate_by("loan_amount_band")
DEFAULT_RATE_BY_ORIGINATOR_SQL = _default_rate_by("originator_code")

_DIMENSIONS = (
    "loan_grade",
    "person_home_ownership",
    "loan_intent",
    "income_band",
    "age_band",
    "interest_rate_band",
    "loan_amount_band",
)
# Each branch drops its own grouping column after naming it dimension_value.
DEFAULT_RATE_ALL_DIMENSIONS_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{d}' AS dimension, {d} AS dimension_value, total_loans, default_loans, total_loan_amount,
  average_income, average_loan_amount, average_interest_rate, average_loan_percent_income,
  CASE WHEN total_loans = 0 THEN NULL ELSE default_loans / total_loans END AS default_rate
FROM (SELECT {d}, {_DEFAULT_RATE_MEASURES} FROM cleaned_loans WHERE {d} IS NOT NULL GROUP BY {d})"""
        for d in _DIMENSIONS
    )
)

MONTHLY_DEFAULT_RATE_BY_GRADE_SQL = _with(
    """SELECT *, CASE WHEN total_loans = 0 THEN NULL ELSE default_loans / total_loans END AS default_rate
FROM (
  SELECT CAST(date_trunc('month', CAST(epoch_us(application_ts) // 86400000000 AS INTEGER) + DATE '1970-01-01') AS DATE) AS application_month,
         loan_grade,
         count(loan_status) AS total_loans,
         CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS default_loans,
         count(*) FILTER (WHERE loan_status IS NULL) AS pending_loans
  FROM cleaned_loans WHERE loan_grade IS NOT NULL GROUP BY 1, 2)
ORDER BY application_month, loan_grade"""
)

SEGMENT_LOANS_SQL = _with("SELECT * FROM segmented")


def _segment_column(col: str) -> str:
    return _with(f"SELECT loan_id, {col} FROM segmented")


LOAN_GRADE_SCORE_SQL = _segment_column("loan_grade_score")
HOME_OWNERSHIP_SCORE_SQL = _segment_column("home_ownership_score")
LOAN_TO_INCOME_SCORE_SQL = _segment_column("loan_to_income_score")
INTEREST_RATE_SCORE_SQL = _segment_column("interest_rate_score")
PREVIOUS_DEFAULT_SCORE_SQL = _segment_column("previous_default_score")
EMPLOYMENT_LENGTH_SCORE_SQL = _segment_column("employment_length_score")
CREDIT_HISTORY_SCORE_SQL = _segment_column("credit_history_score")
CREDIT_RISK_SCORE_SQL = _segment_column("credit_risk_score")
CREDIT_RISK_LEVEL_SQL = _segment_column("credit_risk_score, credit_risk_level")
HIGH_RISK_BORROWER_FLAG_SQL = _segment_column("high_risk_borrower_flag")
WATCHLIST_FLAG_SQL = _segment_column("watchlist_flag")
RULE_PRIORITY_SQL = _segment_column("model_priority")

PORTFOLIO_RISK_SUMMARY_SQL = _with(
    """SELECT count(*) AS total_loans,
  CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS total_defaults,
  avg(default_flag) AS overall_default_rate,
  CAST(coalesce(sum(loan_amnt), 0) AS BIGINT) AS total_loan_amount,
  avg(loan_amnt) AS average_loan_amount,
  avg(person_income) AS average_income,
  avg(loan_int_rate) AS average_interest_rate,
  avg(loan_percent_income) AS average_loan_percent_income,
  avg(credit_risk_score) AS average_credit_risk_score,
  CAST(coalesce(sum(high_risk_borrower_flag), 0) AS BIGINT) AS high_risk_borrowers,
  CAST(coalesce(sum(watchlist_flag), 0) AS BIGINT) AS watchlist_borrowers
FROM segmented"""
)

_RISK_ORDER = """CASE WHEN credit_risk_level IN ('Low', 'LOW') THEN 1 WHEN credit_risk_level IN ('Medium', 'MEDIUM') THEN 2
  WHEN credit_risk_level IN ('High', 'HIGH') THEN 3 WHEN credit_risk_level IN ('Very High', 'VERY HIGH') THEN 4 END::BIGINT"""

RISK_LEVEL_SUMMARY_SQL = _with(
    f"""SELECT *, CASE WHEN total_loans = 0 THEN NULL ELSE default_loans / total_loans END AS default_rate,
  {_RISK_ORDER} AS risk_order
FROM (SELECT credit_risk_level, count(loan_status) AS total_loans,
    CAST(coalesce(sum(default_flag), 0) AS BIGINT) AS default_loans,
    CAST(coalesce(sum(loan_amnt), 0) AS BIGINT) AS total_loan_amount,
    avg(loan_amnt) AS average_loan_amount, avg(person_income) AS average_income,
    avg(loan_int_rate) AS average_interest_rate, avg(loan_percent_income) AS average_loan_percent_income,
    avg(credit_risk_score) AS average_credit_risk_score
  FROM segmented GROUP BY credit_risk_level)
ORDER BY risk_order DESC NULLS LAST"""
)

SORT_BY_RISK_ORDER_SQL = _with(
    f"""SELECT credit_risk_level, {_RISK_ORDER} AS risk_order, count(*) AS total_loans
FROM segmented GROUP BY credit_risk_level ORDER BY risk_order DESC NULLS LAST"""
)

WATCHLIST_BY_ORIGINATOR_SQL = _with(
    """SELECT originator_code, count(*) AS total_loans,
  CAST(coalesce(sum(high_risk_borrower_flag), 0) AS BIGINT) AS high_risk_borrowers,
  CAST(coalesce(sum(watchlist_flag), 0) AS BIGINT) AS watchlist_borrowers,
  CAST(coalesce(sum(watchlist_flag), 0) AS DOUBLE) / count(*) AS watchlist_share,
  avg(credit_risk_score) AS average_credit_risk_score
FROM segmented WHERE originator_code IS NOT NULL GROUP BY originator_code"""
)

HIGH_RISK_BORROWERS_SQL = _with(
    """SELECT loan_id, credit_risk_score, credit_risk_level, loan_amnt, loan_int_rate, model_priority
FROM segmented WHERE credit_risk_level IN ('High', 'Very High')
ORDER BY credit_risk_score DESC NULLS LAST, loan_amnt DESC NULLS LAST, loan_int_rate DESC NULLS LAST, loan_id"""
)

TOP_RISK_BORROWERS_SQL = _with(
    """SELECT loan_id, person_age, person_income, person_home_ownership, loan_grade, loan_amnt, loan_int_rate,
  loan_percent_income, cb_person_default_on_file, credit_risk_score, credit_risk_level, model_priority
FROM segmented WHERE credit_risk_level IN ('High', 'Very High')
ORDER BY credit_risk_score DESC NULLS LAST, loan_amnt DESC NULLS LAST, loan_int_rate DESC NULLS LAST, loan_id
LIMIT 10"""
)

TABLE_SHAPE_SQL = _with(
    """SELECT 'raw' AS stage, (SELECT count(*) FROM loan_book) AS row_count, 16::BIGINT AS column_count,
  ['loan_id', 'originator_code', 'application_ts', 'received_at', 'person_age', 'person_income',
   'person_home_ownership', 'person_emp_length', 'loan_intent', 'loan_grade', 'loan_amnt', 'loan_int_rate',
   'loan_status', 'loan_percent_income', 'cb_person_default_on_file', 'cb_person_cred_hist_length'] AS column_names
UNION ALL
SELECT 'current', (SELECT count(*) FROM current_loans), 16,
  ['loan_id', 'originator_code', 'application_ts', 'received_at', 'person_age', 'person_income',
   'person_home_ownership', 'person_emp_length', 'loan_intent', 'loan_grade', 'loan_amnt', 'loan_int_rate',
   'loan_status', 'loan_percent_income', 'cb_person_default_on_file', 'cb_person_cred_hist_length']
UNION ALL
SELECT 'cleaned', (SELECT count(*) FROM cleaned_loans), 25,
  ['loan_id', 'originator_code', 'application_ts', 'person_age', 'person_income', 'person_home_ownership',
   'person_emp_length', 'loan_intent', 'loan_grade', 'loan_amnt', 'loan_int_rate', 'loan_status',
   'loan_percent_income', 'cb_person_default_on_file', 'cb_person_cred_hist_length', 'person_income_capped',
   'loan_amnt_capped', 'income_band', 'age_band', 'loan_amount_band', 'interest_rate_band', 'default_flag',
   'high_loan_to_income_flag', 'previous_default_flag', 'high_interest_flag']
UNION ALL
SELECT 'segmented', (SELECT count(*) FROM segmented), 37,
  ['loan_id', 'originator_code', 'application_ts', 'person_age', 'person_income', 'person_home_ownership',
   'person_emp_length', 'loan_intent', 'loan_grade', 'loan_amnt', 'loan_int_rate', 'loan_status',
   'loan_percent_income', 'cb_person_default_on_file', 'cb_person_cred_hist_length', 'person_income_capped',
   'loan_amnt_capped', 'income_band', 'age_band', 'loan_amount_band', 'interest_rate_band', 'default_flag',
   'high_loan_to_income_flag', 'previous_default_flag', 'high_interest_flag', 'loan_grade_score',
   'home_ownership_score', 'loan_to_income_score', 'interest_rate_score', 'previous_default_score',
   'employment_length_score', 'credit_history_score', 'credit_risk_score', 'credit_risk_level',
   'high_risk_borrower_flag', 'watchlist_flag', 'model_priority']"""
)

NULL_COUNTS_SQL = _with(
    """SELECT 'before' AS stage, column_name, missing FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE loan_id IS NULL) AS loan_id,
      count(*) FILTER (WHERE originator_code IS NULL) AS originator_code,
      count(*) FILTER (WHERE application_ts IS NULL) AS application_ts,
      count(*) FILTER (WHERE received_at IS NULL) AS received_at,
      count(*) FILTER (WHERE person_age IS NULL) AS person_age,
      count(*) FILTER (WHERE person_income IS NULL) AS person_income,
      count(*) FILTER (WHERE person_home_ownership IS NULL) AS person_home_ownership,
      count(*) FILTER (WHERE person_emp_length IS NULL) AS person_emp_length,
      count(*) FILTER (WHERE loan_intent IS NULL) AS loan_intent,
      count(*) FILTER (WHERE loan_grade IS NULL) AS loan_grade,
      count(*) FILTER (WHERE loan_amnt IS NULL) AS loan_amnt,
      count(*) FILTER (WHERE loan_int_rate IS NULL) AS loan_int_rate,
      count(*) FILTER (WHERE loan_status IS NULL) AS loan_status,
      count(*) FILTER (WHERE loan_percent_income IS NULL) AS loan_percent_income,
      count(*) FILTER (WHERE cb_person_default_on_file IS NULL) AS cb_person_default_on_file,
      count(*) FILTER (WHERE cb_person_cred_hist_length IS NULL) AS cb_person_cred_hist_length
    FROM current_loans) ON COLUMNS(*) INTO NAME column_name VALUE missing)
UNION ALL
SELECT 'after' AS stage, column_name, missing FROM (
  UNPIVOT (SELECT count(*) FILTER (WHERE loan_id IS NULL) AS loan_id,
      count(*) FILTER (WHERE originator_code IS NULL) AS originator_code,
      count(*) FILTER (WHERE application_ts IS NULL) AS application_ts,
      count(*) FILTER (WHERE person_age IS NULL) AS person_age,
      count(*) FILTER (WHERE person_income IS NULL) AS person_income,
      count(*) FILTER (WHERE person_home_ownership IS NULL) AS person_home_ownership,
      count(*) FILTER (WHERE person_emp_length IS NULL) AS person_emp_length,
      count(*) FILTER (WHERE loan_intent IS NULL) AS loan_intent,
      count(*) FILTER (WHERE loan_grade IS NULL) AS loan_grade,
      count(*) FILTER (WHERE loan_amnt IS NULL) AS loan_amnt,
      count(*) FILTER (WHERE loan_int_rate IS NULL) AS loan_int_rate,
      count(*) FILTER (WHERE loan_status IS NULL) AS loan_status,
      count(*) FILTER (WHERE loan_percent_income IS NULL) AS loan_percent_income,
      count(*) FILTER (WHERE cb_person_default_on_file IS NULL) AS cb_person_default_on_file,
      count(*) FILTER (WHERE cb_person_cred_hist_length IS NULL) AS cb_person_cred_hist_length,
      count(*) FILTER (WHERE person_income_capped IS NULL) AS person_income_capped,
      count(*) FILTER (WHERE loan_amnt_capped IS NULL) AS loan_amnt_capped,
      count(*) FILTER (WHERE income_band IS NULL) AS income_band,
      count(*) FILTER (WHERE age_band IS NULL) AS age_band,
      count(*) FILTER (WHERE loan_amount_band IS NULL) AS loan_amount_band,
      count(*) FILTER (WHERE interest_rate_band IS NULL) AS interest_rate_band,
      count(*) FILTER (WHERE default_flag IS NULL) AS default_flag,
      count(*) FILTER (WHERE high_loan_to_income_flag IS NULL) AS high_loan_to_income_flag,
      count(*) FILTER (WHERE previous_default_flag IS NULL) AS previous_default_flag,
      count(*) FILTER (WHERE high_interest_flag IS NULL) AS high_interest_flag
    FROM cleaned_loans) ON COLUMNS(*) INTO NAME column_name VALUE missing)"""
)

DUPLICATE_COUNT_SQL = _with(
    f"""SELECT 'raw_rows' AS scope, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM loan_book
      GROUP BY loan_id, originator_code, application_ts, received_at, {_FIELDS})
UNION ALL
SELECT 'loan_fields' AS scope, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS n FROM current_loans GROUP BY {_FIELDS})"""
)

LOAN_STATUS_COUNTS_SQL = _with(
    """SELECT loan_status, count(*) AS loans FROM current_loans WHERE loan_status IS NOT NULL
GROUP BY loan_status ORDER BY loans DESC, loan_status"""
)

MERGE_LOAN_OUTCOMES_SQL = _with(
    """, latest AS (
  SELECT loan_id, loan_status, observed_at FROM loan_outcomes
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY observed_at DESC, loan_status DESC) = 1
)
SELECT c.loan_id,
  CASE WHEN l.loan_id IS NOT NULL THEN l.loan_status ELSE c.loan_status END AS loan_status,
  CASE WHEN l.loan_id IS NOT NULL THEN 'outcome' ELSE 'book' END AS status_source,
  l.observed_at AT TIME ZONE 'UTC' AS status_observed_at
FROM current_loans c LEFT JOIN latest l ON c.loan_id = l.loan_id"""
)

ORPHAN_OUTCOMES_SQL = """SELECT loan_id, count(*) AS messages, min(observed_at) AT TIME ZONE 'UTC' AS first_observed_at,
  max(observed_at) AT TIME ZONE 'UTC' AS last_observed_at
FROM loan_outcomes WHERE loan_id NOT IN (SELECT loan_id FROM loan_book)
GROUP BY loan_id ORDER BY loan_id"""

# Model rows, the seeded split, and the two preprocessing fits (they depend only on the split).
_MODEL_STEPS = """,
model_rows AS (
  SELECT loan_id, CAST(person_age AS DOUBLE) AS person_age, person_income_capped,
    person_emp_length, loan_amnt_capped, loan_int_rate, loan_percent_income,
    CAST(cb_person_cred_hist_length AS DOUBLE) AS cb_person_cred_hist_length,
    CAST(credit_risk_score AS DOUBLE) AS credit_risk_score,
    person_home_ownership, loan_intent, loan_grade, cb_person_default_on_file, credit_risk_level,
    default_flag
  FROM segmented
  WHERE person_age IS NOT NULL AND person_income_capped IS NOT NULL AND person_emp_length IS NOT NULL
    AND loan_amnt_capped IS NOT NULL AND loan_int_rate IS NOT NULL AND loan_percent_income IS NOT NULL
    AND cb_person_cred_hist_length IS NOT NULL AND credit_risk_score IS NOT NULL
    AND person_home_ownership IS NOT NULL AND loan_intent IS NOT NULL AND loan_grade IS NOT NULL
    AND cb_person_default_on_file IS NOT NULL AND credit_risk_level IS NOT NULL AND default_flag IS NOT NULL
),
class_rows AS (SELECT default_flag, count(*) AS k FROM model_rows GROUP BY default_flag),
test_size AS (SELECT sum(k) AS n, CAST(ceil(0.25 * sum(k)) AS BIGINT) AS t FROM class_rows),
shares AS (
  SELECT c.default_flag, CAST(t.t * c.k AS DOUBLE) / t.n AS exact, floor(CAST(t.t * c.k AS DOUBLE) / t.n) AS base
  FROM class_rows c, test_size t
),
quotas AS (
  SELECT default_flag,
    CAST(base + CASE WHEN row_number() OVER (ORDER BY exact - base DESC, default_flag)
                       <= (SELECT t FROM test_size) - (SELECT sum(base) FROM shares) THEN 1 ELSE 0 END AS BIGINT) AS quota
  FROM shares
),
split_rows AS (
  SELECT m.*, CASE WHEN row_number() OVER (PARTITION BY m.default_flag
                          ORDER BY md5('42:' || CAST(m.loan_id AS VARCHAR)), m.loan_id) <= q.quota
                   THEN 'test' ELSE 'train' END AS split
  FROM model_rows m JOIN quotas q ON m.default_flag = q.default_flag
),
train_rows AS (SELECT * EXCLUDE (split) FROM split_rows WHERE split = 'train')"""


def _model_with(final: str) -> str:
    return f"WITH {CLEANING_STEPS_SQL}{_MODEL_STEPS}\n{final}"


MODEL_FRAME_SQL = _model_with("SELECT * FROM model_rows")
STRATIFIED_SPLIT_SQL = _model_with("SELECT loan_id, default_flag, split FROM split_rows")
BALANCED_CLASS_WEIGHTS_SQL = _model_with(
    """SELECT default_flag, (SELECT count(*) FROM train_rows) AS train_rows, count(*) AS class_rows,
  CAST((SELECT count(*) FROM train_rows) AS DOUBLE)
    / ((SELECT count(DISTINCT default_flag) FROM train_rows) * count(*)) AS weight
FROM train_rows GROUP BY default_flag ORDER BY default_flag"""
)
_NUMERIC = (
    "person_age",
    "person_income_capped",
    "person_emp_length",
    "loan_amnt_capped",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
    "credit_risk_score",
)
STANDARDIZE_NUMERIC_FEATURES_SQL = _model_with(
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS feature, {i}::BIGINT AS position, avg({c}) AS mean,
  CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM train_rows"""
        for i, c in enumerate(_NUMERIC, 1)
    )
)
_CATEGORICAL = ("person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file", "credit_risk_level")
ONE_HOT_CATEGORIES_SQL = _model_with(
    "SELECT \"column\", value, \"column\" || '_' || value AS feature,\n"
    "  CAST(8 + row_number() OVER (ORDER BY block, value COLLATE \"binary\") AS BIGINT) AS slot\nFROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT DISTINCT {i} AS block, '{c}' AS \"column\", {c} AS value FROM train_rows" for i, c in enumerate(_CATEGORICAL)
    )
    + "\n)"
)

# Delivered CSV lines: headers, tokenised data lines, typed rows, reconciliation.
_LOAN_FIELD_LIST = (
    "['person_age', 'person_income', 'person_home_ownership', 'person_emp_length', 'loan_intent', 'loan_grade', "
    "'loan_amnt', 'loan_int_rate', 'loan_status', 'loan_percent_income', 'cb_person_default_on_file', "
    "'cb_person_cred_hist_length']"
)
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_FIELD_MISSING = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _parse(col: str) -> str:
    v = _strip(col)
    return (
        f"CASE WHEN {col} IN {_FIELD_MISSING} THEN NULL "
        f"WHEN regexp_full_match({v}, '{_DECIMAL}') THEN TRY_CAST({v} AS DOUBLE) END"
    )


_CSV_STEPS_SQL = f"""
headers AS (
  SELECT file_id,
    list_transform(string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), ','),
                   lambda x: replace(lower({_strip('x')}), ' ', '_')) AS header_names
  FROM loan_csv_lines WHERE line_no = 1
),
body AS (
  SELECT file_id, line_no, line, regexp_replace(line, '\\r$', '') AS text
  FROM loan_csv_lines WHERE line_no > 1
),
tokens AS (
  SELECT b.file_id, b.line_no, b.line, b.text, h.header_names,
    regexp_extract_all(',' || b.text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw_fields
  FROM body b LEFT JOIN headers h ON b.file_id = h.file_id
  WHERE b.text <> ''
),
tokenized AS (
  SELECT file_id, line_no, line, header_names,
    list_transform(raw_fields, lambda f: CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields,
    CASE WHEN header_names IS NULL THEN 'no_header'
         WHEN list_sort(header_names) <> list_sort({_LOAN_FIELD_LIST}) THEN 'header_mismatch'
         WHEN array_to_string(raw_fields, ',') <> text THEN 'malformed_quotes'
         WHEN len(raw_fields) <> 12 THEN 'field_count' END AS reason
  FROM tokens
),
raw_fields AS (
  SELECT file_id, line_no,
    fields[list_position(header_names, 'person_age')] AS person_age,
    fields[list_position(header_names, 'person_income')] AS person_income,
    fields[list_position(header_names, 'person_home_ownership')] AS person_home_ownership,
    fields[list_position(header_names, 'person_emp_length')] AS person_emp_length,
    fields[list_position(header_names, 'loan_intent')] AS loan_intent,
    fields[list_position(header_names, 'loan_grade')] AS loan_grade,
    fields[list_position(header_names, 'loan_amnt')] AS loan_amnt,
    fields[list_position(header_names, 'loan_int_rate')] AS loan_int_rate,
    fields[list_position(header_names, 'loan_status')] AS loan_status,
    fields[list_position(header_names, 'loan_percent_income')] AS loan_percent_income,
    fields[list_position(header_names, 'cb_person_default_on_file')] AS cb_person_default_on_file,
    fields[list_position(header_names, 'cb_person_cred_hist_length')] AS cb_person_cred_hist_length
  FROM tokenized WHERE reason IS NULL
)"""


def _whole(col: str) -> str:
    d = _parse(col)
    return f"CASE WHEN ({d}) = floor({d}) THEN TRY_CAST({d} AS BIGINT) END"


def _text(col: str) -> str:
    return f"CASE WHEN {col} IN {_FIELD_MISSING} THEN NULL ELSE {col} END"


NORMALIZE_HEADER_NAMES_SQL = f"""SELECT file_id, position, raw_name, replace(lower({_strip('raw_name')}), ' ', '_') AS column_name
FROM (
  SELECT file_id, unnest(parts) AS raw_name, unnest(range(1, len(parts) + 1)) AS position
  FROM (SELECT file_id, string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\\r$', ''), ',') AS parts
        FROM loan_csv_lines WHERE line_no = 1))"""

INGEST_LOAN_CSV_FILES_SQL = f"""WITH {_CSV_STEPS_SQL}
SELECT file_id, line_no,
  {_whole('person_age')} AS person_age,
  {_whole('person_income')} AS person_income,
  {_text('person_home_ownership')} AS person_home_ownership,
  {_parse('person_emp_length')} AS person_emp_length,
  {_text('loan_intent')} AS loan_intent,
  {_text('loan_grade')} AS loan_grade,
  {_whole('loan_amnt')} AS loan_amnt,
  {_parse('loan_int_rate')} AS loan_int_rate,
  {_whole('loan_status')} AS loan_status,
  {_parse('loan_percent_income')} AS loan_percent_income,
  {_text('cb_person_default_on_file')} AS cb_person_default_on_file,
  {_whole('cb_person_cred_hist_length')} AS cb_person_cred_hist_length
FROM raw_fields"""

COERCE_NUMERIC_FIELDS_SQL = f"""WITH {_CSV_STEPS_SQL}
SELECT file_id, line_no, column_name, raw_value, {_parse('raw_value')} AS parsed_value
FROM (UNPIVOT (SELECT file_id, line_no, person_age, person_income, person_emp_length, loan_amnt, loan_int_rate,
                      loan_status, loan_percent_income, cb_person_cred_hist_length FROM raw_fields)
      ON person_age, person_income, person_emp_length, loan_amnt, loan_int_rate, loan_status,
         loan_percent_income, cb_person_cred_hist_length
      INTO NAME column_name VALUE raw_value)"""

RECONCILE_FILE_ROW_COUNTS_SQL = f"""WITH {_CSV_STEPS_SQL},
per_file AS (
  SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS parsed_rows,
    count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_lines
  FROM tokenized GROUP BY file_id
)
SELECT f.file_id, f.file_name, f.declared_rows,
  coalesce(p.data_lines, 0) AS data_lines, coalesce(p.parsed_rows, 0) AS parsed_rows,
  coalesce(p.quarantined_lines, 0) AS quarantined_lines,
  CASE WHEN f.declared_rows IS NULL THEN 'no_manifest'
       WHEN coalesce(p.parsed_rows, 0) = f.declared_rows THEN 'match'
       WHEN coalesce(p.parsed_rows, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status
FROM loan_files f LEFT JOIN per_file p ON f.file_id = p.file_id
ORDER BY f.file_id"""

ROLL_RATE_MATRIX_SQL = """WITH month_end AS (
  SELECT loan_id, CAST(date_trunc('month', observed_at AT TIME ZONE 'UTC') AS DATE) AS month,
    arg_max(loan_status, observed_at) AS status
  FROM loan_outcomes GROUP BY 1, 2
), steps AS (
  SELECT status AS from_status,
    lead(status) OVER (PARTITION BY loan_id ORDER BY month) AS to_status,
    lead(month) OVER (PARTITION BY loan_id ORDER BY month) AS next_month, month
  FROM month_end
), counted AS (
  SELECT from_status, to_status, count(*) AS transitions FROM steps
  WHERE next_month = CAST(month + INTERVAL 1 MONTH AS DATE) GROUP BY 1, 2
)
SELECT from_status, to_status, transitions,
  transitions / sum(transitions) OVER (PARTITION BY from_status) AS share
FROM counted ORDER BY from_status, to_status"""

ORIGINATOR_FILE_QUALITY_SQL = f"""WITH {_CSV_STEPS_SQL},
per_file AS (
  SELECT file_id, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS parsed_rows,
    count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_lines
  FROM tokenized GROUP BY file_id
),
reconciled AS (
  SELECT f.file_id, f.file_name,
    CASE WHEN regexp_extract(f.file_name, '_or([0-9]+)_', 1) <> '' THEN 'OR-' || regexp_extract(f.file_name, '_or([0-9]+)_', 1) END AS originator_code,
    coalesce(p.data_lines, 0) AS data_lines, coalesce(p.parsed_rows, 0) AS parsed_rows,
    coalesce(p.quarantined_lines, 0) AS quarantined_lines,
    CASE WHEN f.declared_rows IS NULL THEN 'no_manifest'
         WHEN coalesce(p.parsed_rows, 0) = f.declared_rows THEN 'match'
         WHEN coalesce(p.parsed_rows, 0) < f.declared_rows THEN 'short' ELSE 'over' END AS status
  FROM loan_files f LEFT JOIN per_file p ON f.file_id = p.file_id
)
SELECT originator_code, count(*) AS files, count(*) - count(DISTINCT file_name) AS resent_files,
  CAST(sum(data_lines) AS BIGINT) AS data_lines, CAST(sum(parsed_rows) AS BIGINT) AS parsed_rows,
  CAST(sum(quarantined_lines) AS BIGINT) AS quarantined_lines,
  count(*) FILTER (WHERE status = 'short') AS short_files,
  count(*) FILTER (WHERE status = 'no_manifest') AS no_manifest_files,
  CASE WHEN sum(data_lines) = 0 THEN NULL ELSE sum(quarantined_lines) / sum(data_lines) END AS quarantine_share
FROM reconciled WHERE originator_code IS NOT NULL GROUP BY originator_code
ORDER BY quarantine_share DESC NULLS LAST, originator_code"""

OUTCOME_STATUS_HISTORY_SQL = """WITH observed AS (SELECT DISTINCT loan_id, observed_at, loan_status, days_past_due FROM loan_outcomes),
numbered AS (
  SELECT *, row_number() OVER w AS sequence_no, lag(loan_status) OVER w AS previous_status
  FROM observed WINDOW w AS (PARTITION BY loan_id ORDER BY observed_at)
)
SELECT loan_id, sequence_no, observed_at AT TIME ZONE 'UTC' AS observed_at, loan_status, days_past_due, previous_status,
  CASE WHEN sequence_no = 1 THEN 'first'
       WHEN loan_status IS NOT DISTINCT FROM 1 AND previous_status IS DISTINCT FROM 1 THEN 'default'
       WHEN previous_status IS NOT DISTINCT FROM 1 AND loan_status IS DISTINCT FROM 1 THEN 'cure'
       ELSE 'unchanged' END AS transition
FROM numbered"""

VINTAGE_DEFAULT_CURVES_SQL = """WITH serviced AS (
  SELECT b.loan_id, date_trunc('month', arg_max(b.application_ts, b.received_at) AT TIME ZONE 'UTC') AS application_month,
    any_value(o.last_seen) AS last_seen, any_value(o.defaulted) AS defaulted
  FROM loan_book b JOIN (
    SELECT loan_id, date_trunc('month', max(observed_at) AT TIME ZONE 'UTC') AS last_seen,
      date_trunc('month', min(observed_at) FILTER (WHERE loan_status = 1) AT TIME ZONE 'UTC') AS defaulted
    FROM loan_outcomes GROUP BY loan_id) o ON b.loan_id = o.loan_id
  GROUP BY b.loan_id
), grid AS (
  SELECT application_month, serviced_loans,
    unnest(range(0, greatest(date_diff('month', application_month, (SELECT max(last_seen) FROM serviced)), 0) + 1)) AS age
  FROM (SELECT application_month, count(*) AS serviced_loans FROM serviced GROUP BY 1)
), counted AS (
  SELECT g.application_month, g.age, g.serviced_loans,
    count(*) FILTER (WHERE greatest(date_diff('month', s.application_month, s.defaulted), 0) = g.age AND s.defaulted IS NOT NULL) AS new_defaults,
    count(*) FILTER (WHERE greatest(date_diff('month', s.application_month, s.defaulted), 0) <= g.age AND s.defaulted IS NOT NULL) AS cumulative
  FROM grid g JOIN serviced s ON g.application_month = s.application_month GROUP BY ALL
)
SELECT CAST(application_month AS DATE) AS application_month, age AS months_on_book, serviced_loans, new_defaults,
  cumulative AS cumulative_defaults, cumulative / serviced_loans AS cumulative_default_rate
FROM counted ORDER BY 1, 2"""

DEFAULT_RATE_AS_KNOWN_SQL = """WITH months AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(received_at) AT TIME ZONE 'UTC') FROM loan_book),
    (SELECT date_trunc('month', max(r) AT TIME ZONE 'UTC') FROM (SELECT received_at AS r FROM loan_book UNION ALL SELECT received_at FROM loan_outcomes)),
    INTERVAL 1 MONTH)) AS m
), booked AS (
  SELECT m, loan_id, max({'at': received_at, 'status': loan_status}).status AS status
  FROM months JOIN loan_book ON received_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH GROUP BY ALL
), observed AS (
  SELECT m, loan_id, max({'at': observed_at, 'status': loan_status}).status AS status
  FROM months JOIN loan_outcomes ON received_at AT TIME ZONE 'UTC' < m + INTERVAL 1 MONTH GROUP BY ALL
), merged AS (
  SELECT b.m, CASE WHEN o.loan_id IS NULL THEN b.status ELSE o.status END AS status
  FROM booked b LEFT JOIN observed o ON b.m = o.m AND b.loan_id = o.loan_id
)
SELECT CAST(m AS DATE) AS as_of_month, count(*) AS known_loans, count(status) AS labelled_loans,
  count(*) FILTER (WHERE status = 1) AS default_loans,
  CASE WHEN count(status) > 0 THEN count(*) FILTER (WHERE status = 1) / count(status) END AS default_rate
FROM merged GROUP BY m ORDER BY m"""


DEFAULT_SURVIVAL_CURVES_SQL = f"""WITH grades AS (
  SELECT loan_id, CASE WHEN g IS NULL OR g IN {_MISSING} THEN 'UNKNOWN' ELSE g END AS loan_grade, month
  FROM (SELECT loan_id, {_norm('loan_grade')} AS g, date_trunc('month', application_ts AT TIME ZONE 'UTC') AS month FROM loan_book
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC) = 1)
), loans AS (
  SELECT loan_grade, any_value(defaulted IS NOT NULL) AS defaulted,
    any_value(greatest(date_diff('month', month, date_trunc('month', coalesce(defaulted, last_seen))), 0)) AS age
  FROM grades JOIN (
    SELECT loan_id, max(observed_at) AT TIME ZONE 'UTC' AS last_seen, min(observed_at) FILTER (WHERE loan_status = 1) AT TIME ZONE 'UTC' AS defaulted
    FROM loan_outcomes GROUP BY loan_id) USING (loan_id)
  GROUP BY loan_id, loan_grade
), ages AS (SELECT loan_grade, unnest(range(0, max(age) + 1)) AS months_on_book FROM loans GROUP BY loan_grade),
counted AS (
  SELECT a.loan_grade, months_on_book, count(*) AS loans_at_risk, count(*) FILTER (WHERE defaulted AND age = months_on_book) AS new_defaults
  FROM ages a JOIN loans l ON a.loan_grade = l.loan_grade AND l.age >= months_on_book GROUP BY ALL
)
SELECT *, product(1 - new_defaults / loans_at_risk) OVER (PARTITION BY loan_grade ORDER BY months_on_book) AS survival_rate FROM counted"""

_OTHER_FIELDS = ", ".join(["originator_code", "application_ts", _FIELDS])
LOAN_RECORD_INTERVALS_SQL = f"""WITH records AS (
  SELECT DISTINCT * REPLACE ({_nan('person_emp_length')} AS person_emp_length, {_nan('loan_int_rate')} AS loan_int_rate,
    {_nan('loan_percent_income')} AS loan_percent_income) FROM loan_book
), marked AS (
  SELECT *, row({_OTHER_FIELDS}) IS DISTINCT FROM lag(row({_OTHER_FIELDS})) OVER (PARTITION BY loan_id ORDER BY received_at) AS changed FROM records
)
SELECT loan_id, row_number() OVER w AS version_no, received_at AT TIME ZONE 'UTC' AS valid_from,
  lead(received_at) OVER w AT TIME ZONE 'UTC' AS valid_to, originator_code, application_ts AT TIME ZONE 'UTC' AS application_ts, {_FIELDS}
FROM marked WHERE changed WINDOW w AS (PARTITION BY loan_id ORDER BY received_at)"""

# For every loan, all others of its originator are looked up in the periods between arrivals.
ORIGINATOR_RATE_AT_APPLICATION_SQL = """WITH arrivals AS (
  SELECT loan_id, received_at FROM loan_book UNION SELECT loan_id, received_at FROM loan_outcomes
), booked AS (
  SELECT a.loan_id, a.received_at, arg_max({'o': originator_code, 's': loan_status}, b.received_at) AS r
  FROM arrivals a JOIN loan_book b ON a.loan_id = b.loan_id AND b.received_at <= a.received_at GROUP BY ALL
), observed AS (
  SELECT a.loan_id, a.received_at, arg_max(loan_status, observed_at) AS status
  FROM arrivals a JOIN loan_outcomes m ON a.loan_id = m.loan_id AND m.received_at <= a.received_at GROUP BY ALL
), states AS (
  SELECT b.loan_id, b.r.o AS originator_code, CASE WHEN o.loan_id IS NULL THEN b.r.s ELSE o.status END AS status, b.received_at AS begins,
    lead(b.received_at) OVER (PARTITION BY b.loan_id ORDER BY b.received_at) AS ends
  FROM booked b LEFT JOIN observed o ON b.loan_id = o.loan_id AND b.received_at = o.received_at
), loans AS (
  SELECT loan_id, originator_code, application_ts FROM loan_book QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY received_at DESC) = 1
)
SELECT l.loan_id, l.originator_code, l.application_ts AT TIME ZONE 'UTC' AS application_ts, count(s.loan_id) AS known_loans,
  count(s.status) AS labelled_loans, count(*) FILTER (WHERE s.status = 1) AS default_loans,
  CASE WHEN count(s.status) > 0 THEN count(*) FILTER (WHERE s.status = 1) / count(s.status) END AS originator_default_rate
FROM loans l LEFT JOIN states s ON l.originator_code = s.originator_code AND l.loan_id <> s.loan_id
  AND s.begins < l.application_ts AND (s.ends IS NULL OR s.ends >= l.application_ts)
GROUP BY ALL"""

_FIELD_NAMES = _FIELDS.split(", ")
_DIFFERENCES = " + ".join(f"CAST(a.{c} IS DISTINCT FROM b.{c} AS INTEGER)" for c in _FIELD_NAMES)
_UNTIDY = ("person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file")
_TIDIED = ", ".join(f"CASE WHEN {c} IS NULL OR {c} IN {_MISSING} THEN 'UNKNOWN' ELSE {c} END AS {c}" for c in _UNTIDY)
# All pairs within 30 days are compared field by field.
SUSPECTED_REPEAT_APPLICATIONS_SQL = _with(
    f"""SELECT least(a.loan_id, b.loan_id) AS loan_id, greatest(a.loan_id, b.loan_id) AS repeat_loan_id,
  CASE {' '.join(f"WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}'" for c in _FIELD_NAMES)} END AS differing_field
FROM (SELECT * REPLACE ({_TIDIED}) FROM normalized) a JOIN (SELECT * REPLACE ({_TIDIED}) FROM normalized) b
  ON a.loan_id < b.loan_id AND {_DIFFERENCES} <= 1
WHERE abs(epoch_us(a.application_ts) - epoch_us(b.application_ts)) <= 30 * 86400000000"""
)

_TRAITS = _UNTIDY + ("income_band", "age_band", "loan_amount_band", "interest_rate_band")
DEFAULT_TRAIT_COMBINATIONS_SQL = _with(
    f"""SELECT {', '.join(_TRAITS)}, {len(_TRAITS)} - bit_count(g) AS trait_count, total_loans, default_loans,
  default_loans / total_loans AS default_rate, default_loans / total_loans / (SELECT avg(default_flag) FROM segmented) AS lift
FROM (SELECT {', '.join(_TRAITS)}, grouping({', '.join(_TRAITS)}) AS g, count(*) AS total_loans, CAST(sum(default_flag) AS BIGINT) AS default_loans
      FROM segmented WHERE default_flag IS NOT NULL GROUP BY CUBE ({', '.join(_TRAITS)}))
WHERE bit_count(g) < {len(_TRAITS)} AND default_loans > 0 AND 100 * default_loans >= (SELECT sum(default_flag) FROM segmented)
  AND {' AND '.join(f"({c} IS NOT NULL OR (g >> {len(_TRAITS) - 1 - i}) & 1 = 1)" for i, c in enumerate(_TRAITS))}"""
)


def _drift_of(feature: str) -> str:
    """One feature's rows: shares at or below every value of either population, or shares of categories."""
    rows = f"SELECT CAST(date_trunc('month', application_ts) AS DATE) AS m, {feature} AS v FROM segmented"
    grid = f"(SELECT DISTINCT m FROM ({rows})) CROSS JOIN (SELECT DISTINCT {feature} AS x FROM segmented WHERE {feature} IS NOT NULL)"
    same, total = ("<=", "max(abs(p - q))") if feature not in _CATEGORICAL else ("=", "sum(abs(p - q)) / 2")
    return f"""SELECT m AS application_month, '{feature}' AS feature, coalesce(any_value(n), 0) AS loans, {total} AS distance
FROM (SELECT g.m, g.x, s.n, (SELECT count(*) FROM ({rows}) r WHERE r.m = g.m AND r.v {same} g.x) / nullif(s.n, 0) AS p,
        (SELECT count(*) FROM model_rows r WHERE r.{feature} {same} g.x) / nullif((SELECT count(*) FROM model_rows), 0) AS q
      FROM (SELECT * FROM {grid}) g JOIN (SELECT m, count(v) AS n FROM ({rows}) GROUP BY m) s ON g.m = s.m)
GROUP BY m"""


FEATURE_DRIFT_BY_MONTH_SQL = _model_with(" UNION ALL ".join(_drift_of(c) for c in (*_NUMERIC, *_CATEGORICAL)))
