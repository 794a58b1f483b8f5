"""Full rebuild of a report over all history, for example after a rule change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.plans import reports
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.sources.store import ReportStore

REPORTS = {
    "daily_stats": reports.daily_stats,
    "temp_stats_monthly": reports.temp_stats_monthly,
    "rain_stats_monthly": reports.rain_stats_monthly,
    "sun_stats_monthly": reports.sun_stats_monthly,
}


def rebuild_report(
    name: str,
    readings: DataFrame,
    store: ReportStore,
    rules: Rules = DEFAULT_RULES,
    dense: Sequence[int] | None = None,
) -> DataFrame:
    """Recompute the named report, overwrite its table in the store and read it back.

    Stored periods not covered by ``readings`` are dropped. ``dense`` is forwarded to the daily
    report.
    """
    table = store.table(name)
    report_kwargs = {"dense": dense} if name == "daily_stats" else {}
    table.replace(REPORTS[name](readings, rules, **report_kwargs))
    return table.read()
