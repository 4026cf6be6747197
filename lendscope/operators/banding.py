"""Right-closed bands of the cleaned loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendscope.columns import AGE_BANDS, INCOME_BANDS, INTEREST_RATE_BANDS, LOAN_AMOUNT_BANDS
from lendscope.functions import band

LOAN_BANDS = (
    ("income_band", INCOME_BANDS),
    ("age_band", AGE_BANDS),
    ("loan_amount_band", LOAN_AMOUNT_BANDS),
    ("interest_rate_band", INTEREST_RATE_BANDS),
)


def add_loan_bands(df: DataFrame) -> DataFrame:
    """Income, age, amount and rate bands, in that order."""
    return df.withColumns({name: band(spec) for name, spec in LOAN_BANDS})
