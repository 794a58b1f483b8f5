"""Spatiotemporal clustering of hot days at nearby stations into heat events."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import chord_length_km
from skyledger.operators import spatial
from skyledger.operators.components import connected_components, contract_edges
from skyledger.operators.joins import join_lookup
from skyledger.operators.series import consecutive_date_group
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.schemas import STATION, STATION_DAY
from skyledger.sources.history import prepare_daily_history
from skyledger.workspace import checkpoint

# ``group`` packs a date and cell as ``day * _DAY + cell``; a single numeric key joins fastest.
_DAY = 2**31
# Sentinel day number for null dates, not adjacent to any real date.
_UNDATED = 2**31 + 1
# Number of hash buckets in which cell ids are assigned independently.
_SERIES = 256


def heat_event_clusters(
    daily: DataFrame,
    stations: DataFrame,
    radius_km: float = 50.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster hot days into events, transitively linking those within ``radius_km`` and one day.

    To avoid a station self-join, stations are bucketed into cubic cells small enough that any two
    in a cell are within the radius. A cell's run of consecutive hot dates (a ``spell``) therefore
    belongs to one event. Spells in nearby cells are joined by edges, and the events are the
    connected components of that graph.
    """
    cell_size_km = 0.999 * chord_length_km(radius_km) / math.sqrt(3)
    station_cells_df = spatial.with_cartesian_coordinates(stations).withColumn(
        "cube", spatial.grid_cell(cell_size_km)
    )
    cells_df = checkpoint(_assign_cell_ids(station_cells_df))
    group_key = F.coalesce(F.unix_date("obs_date"), F.lit(_UNDATED)) * _DAY + F.col(
        "cell"
    )
    hot_days_df = checkpoint(
        prepare_daily_history(daily)
        .filter(F.col("temp_max") >= rules.hot_day)
        .join(station_cells_df.join(cells_df, "cube"), STATION)
        .select(
            *STATION_DAY, "temp_max", *spatial.AXES, "cell", group_key.alias("group")
        )
    )
    cell_days_df = checkpoint(_aggregate_cell_days(hot_days_df))

    spells_df = cell_days_df.select("group", "spell")
    edges_df = (
        spatial.filter_group_pairs_by_distance(
            hot_days_df,
            _join_nearby_cell_days(cell_days_df, cells_df, cell_size_km),
            radius_km,
        )
        .join(spells_df.toDF("group_a", "a"), "group_a")
        .join(spells_df.toDF("group_b", "b"), "group_b")
        .select("a", "b")
        .distinct()
    )
    contracted_df = checkpoint(contract_edges(checkpoint(edges_df)))
    components_df = connected_components(contracted_df).withColumnRenamed(
        "node", "spell"
    )
    labelled_df = cell_days_df.join(components_df, "spell", "left").withColumn(
        "event", F.coalesce("component", "spell")
    )
    events_df = labelled_df.groupBy("event").agg(
        F.min(F.struct("obs_date", STATION)).alias("first"),
        F.max("obs_date").alias("event_end"),
        F.sum("n_hot").alias("event_size"),
        F.max("peak").alias("event_peak"),
    )

    members_df = join_lookup(
        hot_days_df, labelled_df.select("group", "event"), ["group"], spread_by=STATION
    )
    return join_lookup(members_df, events_df, ["event"], spread_by=STATION).select(
        *STATION_DAY,
        F.col("first.obs_date").alias("event_start"),
        F.col("first.station_id").alias("event_station_id"),
        "event_end",
        "event_size",
        "event_peak",
    )


def _assign_cell_ids(station_cells_df: DataFrame) -> DataFrame:
    """Assign a compact, unique ``cell`` id to each ``cube`` that contains a station."""
    bucket = F.pmod(F.xxhash64("cube"), F.lit(_SERIES))
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("cube"))
    return (
        station_cells_df.select("cube")
        .distinct()
        .withColumn("cell", row_number * _SERIES + bucket)
    )


def _aggregate_cell_days(hot_days_df: DataFrame) -> DataFrame:
    """Aggregate to one row per cell and date, using each spell's first ``group`` as its id."""
    return (
        hot_days_df.groupBy("group", "cell", "obs_date")
        .agg(
            F.min(STATION).alias(STATION),
            F.count("*").alias("n_hot"),
            F.max("temp_max").alias("peak"),
        )
        .withColumn("run", consecutive_date_group(["cell"]))
        .withColumn("spell", F.min("group").over(Window.partitionBy("cell", "run")))
    )


def _join_nearby_cell_days(
    cell_days_df: DataFrame, cells_df: DataFrame, cell_size_km: float
) -> DataFrame:
    """Return candidate pairs of hot cell-days at most two cells and one day apart."""
    centres = {
        axis: (F.col("cube")[axis] + 0.5) * cell_size_km for axis in spatial.AXES
    }
    neighbours_df = (
        spatial.explode_cells_in_radius(
            cells_df.withColumns(centres), 2 * cell_size_km, cell_size_km, "around"
        )
        .join(cells_df.toDF("around", "neighbour"), "around")
        .filter(F.col("cell") < F.col("neighbour"))
    )
    group_key = F.col("group")
    left_df = cell_days_df.join(neighbours_df, "cell").select(
        group_key.alias("group_a"),
        (group_key - F.col("cell") + F.col("neighbour")).alias("beside"),
    )
    adjacent_keys = F.explode(F.array(group_key - _DAY, group_key, group_key + _DAY))
    right_df = cell_days_df.select(
        group_key.alias("group_b"), adjacent_keys.alias("beside")
    )
    return left_df.join(right_df, "beside").drop("beside")
