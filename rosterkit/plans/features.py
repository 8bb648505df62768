"""Feature columns over cleaned employee records.

All six features are row-local expressions: the whole job is one projection
with no shuffle, fused into a single generated-code stage with the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit import schema as S
from rosterkit.functions import bin_values, elapsed_years, floor_decimals, row_sum, safe_share
from rosterkit.operators import derive


def tenure_years(as_of: dt.date = S.AS_OF) -> Column:
    """Whole years from hiring to ``as_of``: floor(days / 365.25)."""
    return elapsed_years(F.col("Hire_Date"), as_of)


def never_promoted() -> Column:
    """True when there is no promotion date."""
    return F.col("Last_Promotion_Date").isNull()


def promotion_wait_years(as_of: dt.date = S.AS_OF) -> Column:
    """Whole years since the last promotion, or since hiring if never promoted."""
    return elapsed_years(F.coalesce(F.col("Last_Promotion_Date"), F.col("Hire_Date")), as_of)


def overtime_share() -> Column:
    """Overtime / (working + overtime), 0 for a non-positive or null total,
    rounded down to two decimals; a fraction, not a percentage."""
    return floor_decimals(safe_share(F.col("Overtime_Hours"), F.col("Working_Hours")), 2)


def age_group() -> Column:
    """Age band from left-closed bands; 65 and out-of-range ages give null."""
    return bin_values(F.col("Age"), S.AGE_BANDS)


def total_workload() -> Column:
    """Working + overtime + training hours, nulls skipped, 0.0 when all null."""
    return row_sum([F.col(c) for c in S.WORKLOAD_COLUMNS])


def feature_columns(as_of: dt.date = S.AS_OF) -> dict[str, Column]:
    """The six feature columns, in table order."""
    return {
        "Tenure_Years": tenure_years(as_of),
        "Never_Promoted": never_promoted(),
        "Promotion_Waiting_Time": promotion_wait_years(as_of),
        "Overtime_Percentage": overtime_share(),
        "Age_Group": age_group(),
        "Total_Workload": total_workload(),
    }


def derive_features(clean: DataFrame, as_of: dt.date = S.AS_OF) -> DataFrame:
    """The 19 cleaned columns unchanged, then the six features: 25 columns."""
    return (
        clean.select(*S.RECORD_COLUMNS)
        .transform(derive.elapsed_years, "Hire_Date", as_of, "Tenure_Years")
        .transform(derive.null_flag, "Last_Promotion_Date", "Never_Promoted")
        .transform(derive.elapsed_years_fallback, ["Last_Promotion_Date", "Hire_Date"], as_of, "Promotion_Waiting_Time")
        .transform(derive.safe_share, "Overtime_Hours", "Working_Hours", "Overtime_Percentage")
        .transform(derive.floor_decimals, "Overtime_Percentage", 2)
        .transform(derive.bin_values, "Age", S.AGE_BANDS, "Age_Group")
        .transform(derive.row_sum, S.WORKLOAD_COLUMNS, "Total_Workload")
    )
