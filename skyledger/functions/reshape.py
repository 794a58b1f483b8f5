"""Generator expressions that unpivot one wide row into multiple labelled rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGHEST, LOWEST = 1, -1


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Emit one row for each label whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))


def unpivot_ranking_metrics(
    label_column: str, metrics: Mapping[str, tuple[str, int]]
) -> Column:
    """Emit one row per metric, given as a column name and a direction (HIGHEST or LOWEST).

    Each row has the metric name in ``label_column``, the source column's ``value``, and a ``score``
    that is higher for better-ranked values, so one sort order works for all metrics.
    """
    structs = [
        F.struct(
            F.lit(name).alias(label_column),
            F.col(column).alias("value"),
            (F.col(column) * direction).alias("score"),
        )
        for name, (column, direction) in metrics.items()
    ]
    return F.inline(F.array(*structs))
