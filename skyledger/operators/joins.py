"""Null-safe joins on table keys, and a skew-tolerant lookup join for large fact tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.workspace import checkpoint

# Lookup tables have a few fixed-width columns, so this many rows take tens of megabytes.
BROADCAST_ROWS = 1_000_000
BROADCAST_ROWS_SETTING = "spark.skyledger.broadcastRows"
# A key with more rows than this is hot, and is salted into buckets of about this size.
HOT_KEY_ROWS = 2_000_000
HOT_KEY_ROWS_SETTING = "spark.skyledger.hotKeyRows"
# Caps the broadcast list of hot keys. Any key left out has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a large, possibly skewed ``df`` to a narrow ``lookup_df``.

    The lookup is checkpointed and counted. If small, it is broadcast to avoid shuffling ``df``.
    Otherwise only the hot keys are salted, using a hash of the ``spread_by`` column. Any remaining
    skew, from rows that also share that value, is left to adaptive query execution, which can
    split those partitions because both sides of the join come directly from a shuffle.
    """
    conf, join_keys = df.sparkSession.conf, list(on)
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= int(conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))):
        return df.join(F.broadcast(lookup_df), join_keys, how)

    hot_keys_df = _find_hot_keys(df, join_keys, get_hot_key_threshold(df.sparkSession))
    n_buckets = F.coalesce("_parts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(F.broadcast(hot_keys_df), join_keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_parts")

    salted_df = add_salt(df, F.pmod(F.xxhash64(spread_by), n_buckets))
    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))


def with_hot_key_flag(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``hot``: true if a key's approximate row count reaches the threshold, otherwise null."""
    # Making the count depend on every column lets Spark reuse the shuffle that produced ``df``.
    approx_count = F.sum(F.pmod(F.hash(*df.columns), F.lit(3))).alias("size")
    counts_df = (
        df.groupBy(*keys)
        .agg(approx_count)
        .filter(F.col("size") >= get_hot_key_threshold(df.sparkSession))
    )
    hot_keys_df = counts_df.orderBy(F.desc("size"), *keys).limit(_MAX_HOT_KEYS)
    flags_df = F.broadcast(hot_keys_df.select(*keys, F.lit(True).alias("hot")))
    return df.join(flags_df, list(keys), "left").select(*df.columns, "hot")


def _find_hot_keys(df: DataFrame, keys: list[str], rows_per_bucket: int) -> DataFrame:
    """Return the hot keys, each with its number of salt buckets as ``_parts``."""
    bucket_counts_df = df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_bucket).alias("_parts")
    )
    return checkpoint(
        bucket_counts_df.filter("_parts > 1")
        .orderBy(F.desc("_parts"))
        .limit(_MAX_HOT_KEYS)
    )


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` whose key is not in ``existing_df``, using a null-safe anti join."""
    return df.alias("rows").join(
        existing_df.alias("stored"), _null_safe_join_condition(keys), "left_anti"
    )


def filter_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` whose key is in ``existing_df``, using a null-safe semi join."""
    return df.alias("rows").join(
        existing_df.alias("stored"), _null_safe_join_condition(keys), "left_semi"
    )


def filter_changed_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return only new or changed rows, to avoid rewriting unchanged monthly partitions."""
    return filter_new_keys(df, existing_df, df.columns)


def _null_safe_join_condition(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"rows.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in keys]
