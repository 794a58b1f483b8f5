"""Prepare stored report rows for analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import nan_to_null
from skyledger.schemas import STATION


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column so that aggregates ignore it."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})


def prepare_daily_history(daily_df: DataFrame) -> DataFrame:
    """Add ``obs_date`` to the daily report and replace NaN with null."""
    return without_nan(daily_df).withColumn(
        "obs_date", F.make_date("year", "month", "day")
    )


def filter_valid_monthly_means(temp_monthly_df: DataFrame) -> DataFrame:
    """Return the monthly temperature rows whose ``temp_avg`` is neither null nor NaN."""
    valid_df = without_nan(temp_monthly_df).filter(F.col("temp_avg").isNotNull())
    return valid_df.select(STATION, "year_month", "month", "temp_avg")
