"""Mix sources according to target weights that vary during training, using only Spark SQL.

A source's *schedule* is a piecewise-linear function given by its weights at evenly spaced points
from the start of training to the end. The schedule's integral is the source's overall weight and
sets its target in words. The running integral is its cumulative demand. Each source's documents are
queued in a seeded random order that repeats every epoch, and each is positioned where cumulative
demand reaches its midpoint. Sorting by position gives the training order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.core import documents, running
from skyledger.operators.joins import join_lookup
from skyledger.session import shuffle_partitions
from skyledger.workspace import ScratchTables, checkpoint

Schedule = Sequence[float]

# Overall weights of 5, 2 and 1: a decaying bulk source, a constant one, and one that ramps up late.
DEFAULT_SCHEDULES = ((6.0, 5.5, 3.0), (2.0, 2.0), (0.5, 0.5, 2.5))
_HASH_RANGE = 1 << 63
_TRADED_DRAWS, _BEAM_WIDTH = 64, 16
_SLICES_PER_TASK = 16


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source, and when.

    ``schedules`` is either a mapping keyed by source, which excludes unlisted sources, or a list
    assigned round-robin to the sources in name order, null last. The total word budget is
    ``budget`` times the corpus's word count. No source is read more than ``most_epochs`` times, and
    any shortfall is redistributed to the other sources by weight. A source that is within
    ``tolerance`` of its target, as a fraction of it, is sampled in queue order with no swaps.
    """

    schedules: Sequence[Schedule] | Mapping[str | None, Schedule] = DEFAULT_SCHEDULES
    budget: float = 1.5
    most_epochs: int = 2
    seed: int = 0
    tolerance: float = 0.005

    def __post_init__(self):
        is_mapping = isinstance(self.schedules, Mapping)
        schedules = self.schedules.values() if is_mapping else self.schedules
        if not schedules or any(
            len(weights) < 2 or min(weights) < 0 for weights in schedules
        ):
            raise ValueError(
                "A schedule needs two weights or more, and none may be negative."
            )
        if self.budget < 0 or self.most_epochs < 1:
            raise ValueError(
                "The budget cannot be negative, and there must be an epoch."
            )


def plan_mix(
    docs: DataFrame,
    curriculum: Curriculum = Curriculum(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Assign training positions to each document. ``docs`` needs a ``source`` column.

    Returns one row per input row with the ``carry`` columns nested in the struct ``doc`` to avoid
    name collisions, the document's ``size`` in words, its source's ``source_size`` and ``target``,
    its ``positions`` between 0 and 1 (one per draw), and the total words ``taken``. Documents are
    never split or truncated. A source misses its target by at most half a document, and exceeds the
    curriculum's tolerance only if the search finds no swap of draws that comes closer.

    A null source is treated as a separate source. A null or blank text has size 0 and is never
    drawn. Duplicate rows are queued consecutively, and rows with a null id are queued as usual. The
    result depends on the seed but not on the partitioning. Empty input gives empty output.
    """
    slice_width = _HASH_RANGE // (2 * shuffle_partitions(docs.sparkSession))
    source = F.struct(
        F.isnull("source").alias("unnamed"), F.col("source").alias("name")
    )
    random_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(curriculum.seed), "doc_id", "text"), 1
    )
    key_exprs = [
        random_key.alias("lot"),
        F.xxhash64("source", "doc_id", "text").alias("tiebreak"),
    ]
    keys = ["lot", "tiebreak"]
    scratch = ScratchTables("mix")
    doc_sizes = scratch.write(
        docs.select(
            source.alias("source"), *key_exprs, documents.word_count().alias("size")
        )
        .groupBy("source", *keys)
        .agg(F.max("size").alias("size"), F.sum("size").alias("words"))
        .withColumn("slice", F.expr(f"lot div {slice_width}"))
    )
    slice_totals = checkpoint(running.sum_by_slice(doc_sizes, "source", ["words"]))
    queue = scratch.supersede(
        running.with_prefix_sums(doc_sizes, slice_totals, "source", keys)
    )
    sources = _with_swaps(
        checkpoint(_targets(slice_totals, curriculum)), queue, curriculum
    )

    duplicate_index = F.row_number().over(Window.partitionBy(*keys).orderBy("lot")) - 1
    queued_docs = (
        docs.select(*key_exprs, F.struct(*carry).alias("doc"))
        .join(queue, keys)
        .withColumn(
            "words_before", F.col("words_before") + duplicate_index * F.col("size")
        )
    )
    draws = F.filter(
        _candidate_draws(curriculum),
        lambda draw: (F.col("size") > 0) & _is_selected(draw),
    )
    positions = F.transform(
        F.transform(draws, _demand_fraction), _invert_schedule_integral
    )
    plan = join_lookup(queued_docs, sources, ["source"], "lot").select(
        "doc", "size", "source_size", "target", positions.alias("positions")
    )
    return plan.withColumn("taken", F.col("size") * F.size("positions"))


def build_training_order(plan: DataFrame) -> DataFrame:
    """Return one globally sorted row per draw with ``doc``, ``epoch``, ``position`` and ``sequence``.

    ``sequence`` numbers the draws from 0, so the order can be recovered however they are stored.
    Ties in position are broken by a hash of the columns in ``doc``, so they depend on which columns
    were passed through. Empty input gives empty output.
    """
    n_slices = _SLICES_PER_TASK * shuffle_partitions(plan.sparkSession)
    draws = plan.select("doc", F.posexplode("positions").alias("epoch", "position"))
    draws = draws.withColumn("slice", F.floor(F.col("position") * n_slices))
    slice_offset = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    offsets = (
        draws.groupBy("slice").count().select("slice", slice_offset.alias("earlier"))
    )
    order_cols = ["position", F.xxhash64(F.col("doc").cast("string")), "epoch"]
    index_in_slice = (
        F.row_number().over(Window.partitionBy("slice").orderBy(*order_cols)) - 1
    )
    return (
        join_lookup(draws, offsets, ["slice"], "position")
        .repartitionByRange("slice")
        .select(
            "doc",
            "epoch",
            "position",
            (F.col("earlier") + index_in_slice).alias("sequence"),
        )
    )


def _candidate_draws(curriculum: Curriculum) -> Column:
    """Return a document's candidate draws, one per epoch, as word offsets into the queue."""
    epochs = range(curriculum.most_epochs)
    return F.array(
        *[F.col("words_before") + epoch * F.col("source_size") for epoch in epochs]
    )


def _is_within_target(draw: Column) -> Column:
    return draw + F.col("size") / 2 < F.col("target")


def _is_selected(draw: Column) -> Column:
    return _is_within_target(draw) != F.array_contains("trades.draw", draw)


def _demand_fraction(draw: Column) -> Column:
    """Return the fraction of the source's sampled words that precede the draw's midpoint."""

    def add_if_earlier(acc: Column, swap: Column) -> Column:
        return acc + F.when(swap["draw"] < draw, swap["gain"]).otherwise(0)

    words_before = F.aggregate(
        "trades", F.least(draw, F.col("reached")), add_if_earlier
    )
    return (words_before + F.col("size") / 2) / F.col("source_taken")


def _with_swaps(
    targets: DataFrame, queue: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Add each source's swaps (``trades``) and word counts before and after applying them.

    ``reached`` is the word count at the queue's cutoff, and ``source_taken`` is the count after the
    swaps. A swap either adds a draw beyond the cutoff or drops one before it. A beam search over
    the draws near the cutoff, largest first, picks a few that bring the source close to its target.
    """
    draw = F.col("draw")
    size = F.col("size")
    target = F.col("target")
    distance = F.greatest(draw - target, target - draw - size)
    distance_window = Window.partitionBy("source").orderBy(distance, draw)
    last_copy = F.expr("words div size - 1")
    nearest_copy = F.least(
        F.greatest(F.floor((target - draw) / size), F.lit(0)), last_copy
    )
    nearby_copies = F.sequence(
        F.greatest(nearest_copy - _TRADED_DRAWS, F.lit(0)),
        F.least(nearest_copy + _TRADED_DRAWS, last_copy),
    )
    cutoff = F.when(_is_within_target(draw), draw + size).otherwise(draw)
    word_delta = F.when(_is_within_target(draw), -size).otherwise(size).alias("gain")
    candidates = (
        join_lookup(queue.filter(size > 0), targets, ["source"], "lot")
        .withColumn("draw", F.explode(_candidate_draws(curriculum)))
        .withColumn("copy", F.explode(nearby_copies))
        .withColumn("draw", draw + F.col("copy") * size)
        .withColumn("nearness", F.row_number().over(distance_window))
        .filter(F.col("nearness") <= _TRADED_DRAWS)
        .groupBy("source", "target")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(size, draw, word_delta)), asc=False
            ).alias("offers"),
            F.min_by(cutoff, "nearness").alias("reached"),
        )
    )

    def build_state(sampled_words: Column, swaps: Column) -> Column:
        error = F.greatest(F.abs(sampled_words - target), target * curriculum.tolerance)
        fields = {
            "miss": error,
            "n_trades": F.size(swaps),
            "source_taken": sampled_words,
            "trades": swaps,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def advance_beam(beam: Column, candidate: Column) -> Column:
        def apply_swap(state: Column) -> Column:
            swaps = F.array_append(state["trades"], candidate)
            return build_state(state["source_taken"] + candidate["gain"], swaps)

        return F.slice(
            F.sort_array(F.concat(beam, F.transform(beam, apply_swap))), 1, _BEAM_WIDTH
        )

    initial_beam = F.array(build_state(F.col("reached"), F.slice("offers", 1, 0)))
    best_swaps = candidates.withColumn(
        "best", F.aggregate("offers", initial_beam, advance_beam)[0]
    )
    return targets.join(
        best_swaps.select("source", "reached", "best.*"), "source", "left"
    )


def _targets(slice_totals: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, schedule and target.

    The unpartitioned windows are safe because they only process one row per source.
    """
    rank = F.row_number().over(Window.orderBy("source")) - 1
    sources = (
        slice_totals.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("segments", _schedule_for_source(curriculum, rank))
        .withColumn("weight", F.element_at("segments", -1)["area_after"])
        .withColumn("supply", F.col("source_size") * curriculum.most_epochs)
    )
    # Sources are exhausted in order of supply per weight. Each row computes the words-per-weight rate
    # assuming exactly the preceding sources are exhausted. Wrong assumptions are too low, so take the max.
    global_window = Window.partitionBy()
    supply_window = Window.orderBy(
        F.try_divide("supply", "weight").asc_nulls_last(), "source"
    )
    exhausted_supply = F.sum("supply").over(
        supply_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        supply_window.rowsBetween(0, Window.unboundedFollowing)
    )
    remaining_budget = F.sum("source_size").over(global_window) * float(
        curriculum.budget
    ) - F.zeroifnull(exhausted_supply)
    target = F.least(
        "supply", F.zeroifnull(F.max("rate").over(global_window)) * F.col("weight")
    )
    return sources.withColumn(
        "rate", F.try_divide(remaining_budget, remaining_weight)
    ).select("source", "source_size", "segments", "weight", target.alias("target"))


def _schedule_for_source(curriculum: Curriculum, rank: Column) -> Column:
    schedules = curriculum.schedules
    if not isinstance(schedules, Mapping):
        return F.array(*map(_integrate_schedule, schedules))[rank % len(schedules)]
    cases = [
        F.when(F.col("source.name").eqNullSafe(name), _integrate_schedule(weights))
        for name, weights in schedules.items()
    ]
    return F.coalesce(*cases, _integrate_schedule((0, 0)))


def _integrate_schedule(weights: Schedule) -> Column:
    """Return a schedule's linear segments, each with the cumulative integral at its start and end."""
    width = 1 / (len(weights) - 1)
    areas = [
        0,
        *accumulate(width * (left + right) / 2 for left, right in pairwise(weights)),
    ]
    segments = [
        {
            "start": index * width,
            "height": left,
            "slope": (right - left) / width,
            "area_before": areas[index],
            "area_after": areas[index + 1],
        }
        for index, (left, right) in enumerate(pairwise(weights))
    ]
    return F.array(
        *[
            F.struct(*[F.lit(float(x)).alias(name) for name, x in row.items()])
            for row in segments
        ]
    )


def _invert_schedule_integral(share: Column) -> Column:
    """Solve a quadratic for the position where the schedule's integral reaches ``share`` of its total."""
    area = share * F.col("weight")
    segment = F.filter("segments", lambda segment: segment["area_after"] >= area)[0]
    remaining_area = area - segment["area_before"]
    height = segment["height"]
    final_height = F.sqrt(
        F.greatest(height**2 + 2 * segment["slope"] * remaining_area, F.lit(0.0))
    )
    return segment["start"] + 2 * remaining_area / (height + final_height)
