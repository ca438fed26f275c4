"""Sequential pattern matching and mining, with gaps allowed, over sequences of any length.

The input has one row per event, with non-null ``sequence``, ``time`` and ``item`` columns. A pattern's items
must occur at strictly increasing times.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shoptrail.operators.joins import lookup_join, skew_join
from shoptrail.workspace import materialize, run_concurrently

MAX_PATTERN_LENGTH = 4
# The maximum number of items in a projected database that PrefixSpan processes in a single task.
_ITEMS_PER_TASK = 1_000_000


def steps_reached(
    events: DataFrame, pattern: Sequence[int], slice_by: Column
) -> DataFrame:
    """Count the leading steps of ``pattern`` matched (``reached``) by each sequence containing any of its items.

    Each time slice is reduced to a transition table mapping the step reached before it to the step reached
    after it. Composing these small tables avoids collecting all events of a sequence.
    """
    steps = array(
        *[when(col("item") == item, step) for step, item in enumerate(pattern, start=1)]
    )
    # Break time ties by descending step, so simultaneous events cannot match consecutive steps.
    step_event = struct("time", (-col("step")).alias("tie"), "step")
    slices = (
        events.filter(col("item").isin(*pattern))
        .withColumn("step", explode(steps))
        .filter(col("step").isNotNull())
        .groupBy("sequence", slice_by.alias("slice"))
        .agg(sort_array(collect_set(step_event)).alias("marks"))
    )

    def advance_steps(start: Column) -> Column:
        return aggregate(
            "marks",
            start,
            lambda acc, event: when(event.step == acc + 1, event.step).otherwise(acc),
        )

    transitions = struct(
        "slice",
        transform(sequence(lit(0), lit(len(pattern))), advance_steps).alias("after"),
    )
    final_step = aggregate(
        sort_array(collect_list(transitions)), lit(0), lambda acc, x: x.after[acc]
    )
    return slices.groupBy("sequence").agg(final_step.alias("reached"))


def frequent_patterns(
    events: DataFrame, min_support: float, prune_threshold: int = 1_000
) -> DataFrame:
    """Find each ``pattern`` of up to four items that occurs in at least ``min_support`` of the sequences.

    Adds ``sequence_count`` and ``support``. Spark's PrefixSpan needs each sequence in one row, so sequences with
    more than ``prune_threshold`` events are first pruned losslessly to a size that depends only on the
    number of frequent items.
    """
    event_counts = events.groupBy("sequence", "item").agg(count("*").alias("events"))
    totals = materialize(
        event_counts.groupingSets([["sequence"], ["item"]], "sequence", "item").agg(
            count("*").alias("sequences"), F.sum("events").alias("events")
        )
    )
    sequence_lengths = totals.filter(col("sequence").isNotNull())
    num_sequences = max(sequence_lengths.count(), 1)
    min_count = max(math.ceil(Fraction(str(min_support)) * num_sequences), 1)
    frequent_items, long_sequences = run_concurrently(
        events.sparkSession,
        lambda: materialize(
            totals.filter(col("sequences") >= min_count).select("item").dropna()
        ),
        lambda: materialize(
            sequence_lengths.filter(col("events") > prune_threshold).select("sequence")
        ),
    )
    events = skew_join(events, frequent_items, "item", "left_semi")
    unpruned = skew_join(events, long_sequences, "sequence", "left_anti")
    pruned = _prune_events(skew_join(events, long_sequences, "sequence", "left_semi"))
    prefix_span = PrefixSpan(
        sequenceCol="itemsets",
        # Subtract 0.5 from the count so floating-point error cannot shift the support threshold.
        minSupport=(min_count - 0.5) / num_sequences,
        maxPatternLength=MAX_PATTERN_LENGTH,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    patterns = prefix_span.findFrequentSequentialPatterns(
        materialize(_group_into_itemsets(unpruned.unionByName(pruned)))
    )
    pattern = flatten("sequence")
    return patterns.filter(
        (size(pattern) == size("sequence")) & (col("freq") >= min_count)
    ).select(
        pattern.alias("pattern"),
        col("freq").alias("sequence_count"),
        (col("freq") / num_sequences).alias("support"),
    )


def _group_into_itemsets(events: DataFrame) -> DataFrame:
    """Collect each sequence into ``itemsets``, a time-ordered array with one itemset per distinct time."""
    timeline = sort_array(collect_set(struct("time", "item")))
    times, length = col("times"), size("times")
    bounds = F.filter(
        sequence(lit(0), length), lambda i: ~get(times, i).eqNullSafe(get(times, i - 1))
    )
    starts, ends = (F.slice("bounds", offset, size("bounds") - 1) for offset in (1, 2))
    return (
        events.groupBy("sequence")
        .agg(timeline["time"].alias("times"), timeline["item"].alias("items"))
        .withColumn("bounds", bounds)
        .select(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice("items", start + 1, end - start),
            ).alias("itemsets")
        )
    )


def _prune_events(events: DataFrame) -> DataFrame:
    """Keep only the events that determine which patterns of up to four items a sequence contains.

    Any sequence containing a, b, c, d matches it through the first a, the first b after that, the last d and
    the last c before that. The first and last times of all items therefore split the sequence into segments,
    and only each item's earliest and latest event per segment are needed.
    """
    events = materialize(events.distinct())
    time = col("time")
    boundaries = (
        events.groupBy("sequence", "item")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
        .groupBy("sequence")
        .agg(collect_list("first").alias("firsts"), collect_list("last").alias("lasts"))
    )
    segment = size(F.filter("firsts", lambda t: t < time)) + size(
        F.filter("lasts", lambda t: t <= time)
    )
    return (
        lookup_join(events, boundaries, "sequence")
        .groupBy("sequence", "item", segment)
        .agg(array_distinct(array(F.min(time), F.max(time))).alias("times"))
        .select("sequence", "item", explode("times").alias("time"))
    )
