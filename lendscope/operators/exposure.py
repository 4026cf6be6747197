"""What the portfolio could lose: shocks to incomes and rates, and the balance expected to default."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.columns import LOAN_ID
from lendscope.functions import nan_to_null
from lendscope.operators.calibration import CALIBRATED, PREDICTED
from lendscope.operators.model import probability_of_default
from lendscope.operators.scorecard import add_scorecard

#: Per scenario, the share of income that remains and the percentage points added to the interest rate.
SCENARIOS = {"base": (1.0, 0.0), "income_down": (0.8, 0.0), "rates_up": (1.0, 3.0), "combined": (0.8, 3.0)}


def stress_test(cleaned: DataFrame, model: PipelineModel, scenarios: dict = SCENARIOS) -> DataFrame:
    """Loans, amounts and mean predicted probability per scenario and risk level, with the model as it is."""
    shocks = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(i).alias("income"), F.lit(r).alias("rate")) for n, (i, r) in scenarios.items()])
    ratio = F.col("loan_percent_income")
    shocked = cleaned.select("*", F.explode(shocks).alias("_shock")).select("*", "_shock.*").withColumns(
        {
            "person_income_capped": F.col("person_income_capped") * F.col("income"),
            "loan_percent_income": F.when(F.col("income") == 1, ratio).otherwise(F.round(ratio / F.col("income"), 4)),
            "loan_int_rate": F.col("loan_int_rate") + F.col("rate"),
        }
    )
    scored = probability_of_default(model, add_scorecard(shocked))
    return scored.groupBy("scenario", "credit_risk_level").agg(
        F.count("*").alias("total_loans"),
        F.coalesce(F.sum("loan_amnt"), F.lit(0)).alias("total_loan_amount"),
        F.avg(PREDICTED).alias("average_predicted_default_probability"),
    )


def expected_default_exposure(calibrated: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Balances of performing and defaulted loans per risk level, and how much of the former is expected to default.

    A loan's status and balance are the last observed ones. Without a message they are the book's status and the amount lent.
    """
    balance = nan_to_null("outstanding_balance")
    observed = outcomes.groupBy(LOAN_ID).agg(
        F.max(F.struct("observed_at", "loan_status")).alias("_last"),
        F.max(F.when(balance.isNotNull(), F.struct("observed_at", balance.alias("balance")))).alias("_owed"),
    )
    status = F.when(F.col("_last").isNotNull(), F.col("_last.loan_status")).otherwise(F.col("loan_status"))
    loans = calibrated.join(observed, LOAN_ID, "left").select(
        "credit_risk_level", CALIBRATED, status.eqNullSafe(F.lit(1)).alias("defaulted"), F.coalesce("_owed.balance", F.col("loan_amnt").cast("double")).alias("balance")
    )

    def total(of, where):
        return F.coalesce(F.sum(F.when(where, of)), F.lit(0.0))

    defaulted = F.col("defaulted")
    return loans.groupBy("credit_risk_level").agg(
        F.count_if(~defaulted).alias("performing_loans"),
        total(F.col("balance"), ~defaulted).alias("performing_balance"),
        F.count_if(defaulted).alias("defaulted_loans"),
        total(F.col("balance"), defaulted).alias("defaulted_balance"),
        total(F.col("balance") * F.col(CALIBRATED), ~defaulted).alias("expected_default_balance"),
    )
