"""Mix sources into a single training order with time-varying mixture weights.

Training progress runs from 0 to 1. A source's *schedule* lists its weight at evenly spaced knots,
with linear interpolation between them. The area under the schedule determines the source's share of
the budget, and the area up to a given progress is its cumulative word demand. A source's documents
follow a seeded order that repeats every epoch, and each is scheduled at the progress where the
demand reaches its word offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerscore.functions.columns import nested_literal
from offerscore.llm.documents import row_key, word_count
from offerscore.primitives.ordering import add_row_index, add_prefix_sum
from offerscore.primitives.staging import checkpoint
from offerscore.session import parallelism

# Hash ranges per partition that each source is split into, so no task processes a whole source.
RANGES_PER_PARTITION = 4
TRAINING_ORDER = ["progress", "draw"]


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Deal ``schedules`` out to the sources, again and again: by code point, the null one last."""
    sources = add_row_index(
        docs.select(_source()).distinct(), "turn", [F.asc_nulls_last("source")]
    )
    schedule_array = nested_literal(
        [list(weights) for weights in schedules], "array<array<double>>"
    )
    schedule = schedule_array[(F.col("turn") % len(schedules)).cast("int")]
    return sources.rows.select("source", schedule.alias("schedule"))


def schedule_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each row of ``docs`` appears in training.

    ``schedules`` has one row per ``source`` with its ``schedule``, a list of non-negative weights.
    The sources share ``budget`` times the corpus word count. Each is capped at ``max_epochs`` times
    its own word count, and any shortfall is redistributed by weight. A copy is selected if its
    midpoint lies within the target, so a source misses its target by at most half a document.

    Returns each ``row`` as a struct to avoid column name collisions, with its ``size`` in words,
    ``source_size``, ``target``, and ``moments`` (the progress of each copy). A null source is
    treated like any other. Null texts, texts without words and sources without a schedule are never
    selected. Duplicate rows and null ids are scheduled normally. The result is deterministic.
    """
    range_bits = (RANGES_PER_PARTITION * parallelism(docs.sparkSession)).bit_length()
    sort_key = F.xxhash64(row_key(), F.lit(seed))
    keyed_docs = docs.select(
        F.struct("*").alias("row"),
        F.struct(_source()).alias("line"),
        word_count().alias("size"),
        sort_key.alias("draw"),
        F.shiftright(sort_key, 64 - range_bits).alias("stretch"),
    )
    range_sizes = checkpoint(
        keyed_docs.groupBy("line", "stretch").agg(F.sum("size").alias("size"))
    )
    range_offset = _cumulative_size_before(["line"], "stretch").alias("earlier")
    range_targets = range_sizes.select("line", "stretch", range_offset).join(
        _compute_source_targets(range_sizes, schedules, budget, max_epochs), "line"
    )
    with_offsets = keyed_docs.withColumn(
        "before", _cumulative_size_before(["line", "stretch"], "draw")
    )
    midpoint = F.col("earlier") + F.col("before") + F.col("size") / 2
    epoch_midpoints = F.array(
        *[midpoint + epoch * F.col("source_size") for epoch in range(max_epochs)]
    )
    selected = F.filter(
        epoch_midpoints, lambda words: (words < F.col("target")) & (F.col("size") > 0)
    )
    return with_offsets.join(range_targets, ["line", "stretch"]).select(
        "row",
        "size",
        "source_size",
        "target",
        "draw",
        F.transform(selected, _progress_at_word_count).alias("moments"),
    )


def expand_to_training_order(scheduled: DataFrame) -> DataFrame:
    """Return one row per copy selected by ``schedule_documents``, range-sorted by ``progress``."""
    return _copies(scheduled).orderBy(*TRAINING_ORDER)


def count_scheduled_words(scheduled: DataFrame) -> DataFrame:
    """Add each row's total words in the training order (``taken``) and its ``first_position``.

    A position is a word offset in the training order. It is null if the row is not selected.
    """
    scheduled = checkpoint(
        scheduled.withColumn("number", F.monotonically_increasing_id())
    )
    copies = _copies(scheduled.select("number", "size", "draw", "moments"))
    copies_by_row = add_prefix_sum(copies, "size", "position", TRAINING_ORDER).groupBy(
        "number"
    )
    row_stats = copies_by_row.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    joined = scheduled.join(row_stats, "number", "left").fillna(0, "taken")
    return joined.drop("number", "draw", "moments")


def _copies(scheduled: DataFrame) -> DataFrame:
    return scheduled.withColumn("progress", F.explode("moments")).drop("moments")


def _source() -> Column:
    return F.col("source").cast("string").alias("source")


def _cumulative_size_before(partition_cols: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_source_targets(
    range_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's integrated schedule and target word count by water-filling.

    A target is the source's weight times a common scale factor, limited to its cap. The factor is
    increased until no additional source is capped, which takes a few small aggregations.
    """
    source_schedules = schedules.groupBy(F.struct(_source()).alias("line")).agg(
        F.max(F.col("schedule").cast("array<double>")).alias("schedule")
    )
    source_sizes = range_sizes.groupBy("line").agg(F.sum("size").alias("source_size"))
    sources = checkpoint(
        _integrate_schedules(source_sizes.join(source_schedules, "line", "left"))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def _integrate_schedules(sources: DataFrame) -> DataFrame:
    """Add the cumulative ``areas`` under the schedule at each knot, and its mean ``weight``."""
    schedule = F.col("schedule")
    constant = F.array_repeat(F.coalesce(F.get(schedule, 0), F.lit(0.0)), 2)

    def cumulative_area(weight: Column, index: Column) -> Column:
        weight_sum = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return weight_sum - (schedule[0] + weight) / 2

    return (
        sources.withColumn(
            "schedule", F.when(F.size(schedule) > 1, schedule).otherwise(constant)
        )
        .withColumn("areas", F.transform(schedule, cumulative_area))
        .withColumn("weight", F.element_at("areas", -1) / (F.size(schedule) - 1))
    )


def _progress_at_word_count(words: Column) -> Column:
    """Solve for the progress at which a source's piecewise quadratic demand reaches ``words``."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    target_area = words / F.col("target") * F.element_at(areas, -1)
    index = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    start = schedule[index]
    slope = schedule[index + 1] - schedule[index]
    residual = target_area - areas[index]
    fraction = (
        2
        * residual
        / (start + F.sqrt(F.greatest(start * start + 2 * slope * residual, F.lit(0.0))))
    )
    return (index + fraction) / (F.size(schedule) - 1)
