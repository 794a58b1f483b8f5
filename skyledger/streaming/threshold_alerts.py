"""Frost, heat, rain and record-high alerts, each raised at most once per station and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.periods import month_key
from skyledger.operators.joins import join_lookup
from skyledger.plans.reports import report_dates
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import (
    DATE,
    INT,
    LONG,
    STATION,
    STATION_DAY,
    STATION_MONTH,
    STRING,
    TIME,
    struct,
)
from skyledger.sources.amendments import AmendableTable
from skyledger.sources.history import without_nan
from skyledger.streaming.job import StreamingJob
from skyledger.streaming.state import merge_batch_aggregates

_ALERT_KEY = [*STATION_DAY, "alert"]
_ALERTS_SCHEMA = struct(
    station_id=LONG,
    obs_date=DATE,
    alert=STRING,
    first_ts=TIME,
    n_readings=LONG,
    batch_id=LONG,
    year_month=INT,
)


class ThresholdAlerts(StreamingJob):
    """Tracks each alert's earliest trigger time and its number of triggering readings.

    An arbitrarily late reading can still change an alert, so no watermark could safely evict
    streaming state. Each batch is merged into the table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        temp_monthly: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, root)
        self.alerts = AmendableTable(
            spark, f"{root}/threshold_alerts", _ALERTS_SCHEMA, _ALERT_KEY
        )
        self.temp_monthly = temp_monthly
        self.rules = rules

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        merge_functions = {"first_ts": F.min, "n_readings": F.sum}
        merge_batch_aggregates(
            self.alerts, self._triggered(batch), merge_functions, batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("batch_id", "year_month")

    def _triggered(self, readings: DataFrame) -> DataFrame:
        """Return the alerts triggered by this batch alone."""
        temp = F.col("temp_c")
        conditions = {
            "frost": temp < self.rules.freezing,
            "hot": temp >= self.rules.hot_day,
            "desert": temp >= self.rules.desert_day,
            "rain": F.col("rain_day") > self.rules.rainy_day,
            "record": temp > F.col("record_high"),
        }
        agg_exprs = [
            F.struct(
                F.min(F.when(condition, F.col("ts"))).alias("first_ts"),
                F.count_if(condition).alias("n_readings"),
            ).alias(alert)
            for alert, condition in conditions.items()
        ]
        return (
            join_lookup(
                readings, self._records(readings), STATION_MONTH, "ts", how="left"
            )
            .groupBy(*STATION_DAY)
            .agg(*agg_exprs)
            .unpivot(STATION_DAY, list(conditions), "alert", "tally")
            .select(*_ALERT_KEY, "tally.*")
            .filter(F.col("n_readings") > 0)
            .withColumn("year_month", month_key(F.col("obs_date")))
        )

    def _records(self, readings: DataFrame) -> DataFrame:
        """Return the stored record high from earlier years for each station-month in the batch."""
        history = without_nan(self.temp_monthly).select(
            STATION, "month", F.col("year").alias("stored_year"), "temp_max"
        )
        return (
            history.join(report_dates(readings), [STATION, "month"])
            .filter(F.col("stored_year") < F.col("year"))
            .groupBy(*STATION_MONTH)
            .agg(F.max("temp_max").alias("record_high"))
        )
