"""Mix data sources according to a curriculum, using built-in Spark functions.

Training runs from position 0 to 1. A *schedule* gives each source's weight at a set of *knots*,
with linear interpolation between them. The area under that curve is the source's *demand*. Total
demand determines how many words the source contributes, and each fraction of those words is
scheduled at the position where cumulative demand reaches the same fraction. Only keys and sizes are
shuffled until the final order is known.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_with_cleanup
from creektally.functions.numbers import fractions, total
from creektally.llm.columns import document_key
from creektally.operators.joins import join_on, skew_safe_join
from creektally.operators.ordering import with_row_number, with_running_total

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


class MixPlan(NamedTuple):
    """The sampling plan for a training run.

    Attributes:
        documents: Every input row, with a unique ``row`` id, its ``document`` key, ``source`` and
            ``size`` in words.
        sources: One row per ``source``, with its ``source_size`` and ``target`` in words.
        draws: One row per use of a ``row``, with its zero-based ``epoch``, the number of ``words``
            sampled, the words ``drawn_before`` it from the same source, its ``position`` and its
            one-based ``step``.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame


def build_schedule(
    spark: SparkSession, weights: Mapping[str | None, Sequence[float]]
) -> DataFrame:
    """Build a schedule DataFrame from each source's weights at the knots."""
    entries = (
        F.struct(
            F.lit(source).cast("string").alias("source"),
            fractions(source_weights).alias("weights"),
        )
        for source, source_weights in weights.items()
    )
    entry_array = F.array(*entries).cast(
        "array<struct<source:string,weights:array<double>>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entry_array))


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    knots: Sequence[float] = (0, 1),
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Plan which documents a run trains on, how often and in what order.

    ``schedule`` has one row per ``source`` with its ``weights`` at the ``knots``. A total of
    ``budget`` times the corpus word count is allocated in proportion to demand. Each source is
    capped at ``max_epochs`` times its size; the excess is redistributed, or discarded once all
    sources are capped. Each source is read in a random order determined by ``seed`` and the epoch,
    and its last draw is truncated at the target.

    Words are split on ASCII whitespace. Null texts, texts without words and sources without a
    schedule are never sampled. A null source is treated like any other. Duplicate rows and rows
    with null ids count as separate documents, and other columns are ignored. The result does not
    depend on input row order.
    """
    if (
        len(knots) < 2
        or (knots[0], knots[-1]) != (0, 1)
        or any(a >= b for a, b in pairwise(knots))
    ):
        raise ValueError("The knots must rise from 0 to 1")
    if not (0 <= budget < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "The budget cannot be negative, and there must be some part of an epoch"
        )
    # Materialize so that the generated row ids are stable and can distinguish duplicate rows.
    sized = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            document_key().alias("document"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
        )
    )
    source_stats = sized.groupBy("source").agg(
        F.count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    sources = materialize(
        join_on(source_stats, _integrate_schedule(schedule, knots), ["source"], "left")
    )
    sources = _with_targets(sources, budget, max_epochs)
    return MixPlan(
        sized,
        sources,
        materialize_with_cleanup(_plan_draws, sized, sources, knots, seed),
    )


def compute_document_usage(plan: MixPlan) -> DataFrame:
    """Return each input row's total words ``taken``, draw count, and first position and step."""
    usage = plan.draws.groupBy("row").agg(
        F.sum("words").alias("taken"),
        F.count("*").alias("n_draws"),
        F.min("position").alias("first_position"),
        F.min("step").alias("first_step"),
    )
    joined = _join_sources(plan.documents.join(usage, "row", "left"), plan.sources)
    return joined.fillna(0, ["taken", "n_draws"]).select(
        "document.doc_id", "size", "source_size", "target", *usage.columns[1:], "source"
    )


def build_mixed_texts(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each draw's ``doc_id``, ``source``, ``epoch`` and sampled text, sorted by ``step``."""
    texts = documents.select(document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    leading_words = F.slice(
        F.split("text", _WORD_END_PATTERN), 1, F.col("words").cast("int")
    )
    sampled_text = F.when(
        F.expr("words < size"), F.array_join(leading_words, "")
    ).otherwise(F.col("text"))
    joined = skew_safe_join(plan.draws, texts, ["document"], spread_by="step")
    mixed_texts = joined.select(
        "step", "document.doc_id", "source", "epoch", sampled_text.alias("text")
    )
    # Steps are contiguous, so range partition boundaries are known without a sampling pass.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = (F.col("step") - 1) * n_partitions / max(1, plan.draws.count())
    return mixed_texts.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions("step")


def _integrate_schedule(schedule: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Validate the schedule and add ``demands``, the area under the weights up to each knot."""
    weights = F.col("weights")
    weights_in_range = F.forall(
        weights, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    is_valid = (
        weights_in_range & (F.array_size(weights) == len(knots)) & (F.col("count") == 1)
    )
    error_template = f"Source %s needs one schedule of {len(knots)} finite weights, none of them negative"
    validated_weights = F.when(is_valid, weights).otherwise(
        F.raise_error(F.format_string(error_template, "source"))
    )
    validated_schedule = (
        schedule.groupBy("source")
        .agg(
            F.max(weights.cast("array<double>")).alias("weights"),
            F.count("*").alias("count"),
        )
        .select("source", validated_weights.alias("weights"))
    )
    widths = fractions(end - start for start, end in pairwise(knots))
    areas = F.transform(
        widths, lambda width, i: width * (weights[i] + weights[i + 1]) / 2
    )

    def append_running_total(acc: Column, area: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + area)

    return validated_schedule.withColumn(
        "demands", F.aggregate(areas, fractions([0]), append_running_total)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of demand are increased until uncapped sources absorb the remaining budget.
    """
    demand = F.coalesce(F.element_at("demands", -1), F.lit(0.0))
    size = F.col("source_size")
    total_words, max_demand = sources.agg(total(size), F.max(demand)).first()
    share = demand / (max_demand or 1)
    cap = size * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = share * rate >= cap
        # Decimal sums are independent of row order, which keeps reruns deterministic.
        uncapped_share_sum = total(F.when(~is_capped, share.cast("decimal(26,25)")))
        capped_size, uncapped_share = sources.agg(
            total(F.when(is_capped, size)), uncapped_share_sum
        ).first()
        next_rate = (
            (budget * total_words - max_epochs * capped_size) / float(uncapped_share)
            if uncapped_share
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn("target", F.least(share * rate, cap))
        rate = next_rate


def _plan_draws(
    sized: DataFrame, sources: DataFrame, knots: Sequence[float], seed: int
) -> DataFrame:
    quota = F.col("quota")
    size = F.col("size")
    drawn_before = F.col("drawn_before")
    active_sources = sources.withColumn("quota", F.round("target").cast("long")).filter(
        quota > 0
    )
    epochs = F.sequence(F.lit(0), F.ceil(quota / F.col("source_size")).cast("int") - 1)
    candidates = _join_sources(sized.filter(size > 0), active_sources).select(
        *sized.columns, "quota", F.explode(epochs).alias("epoch")
    )
    with_sort_key = candidates.withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", "document")
    )
    draws = (
        with_running_total(
            with_sort_key, ["source"], ["epoch", "lot", "document", "row"], size
        )
        .withColumn("drawn_before", F.col("running_total") - size)
        .filter(drawn_before < quota)
        .select(
            *sized.columns,
            "epoch",
            drawn_before,
            F.least(size, quota - drawn_before).alias("words"),
        )
    )
    midpoint_demand = (
        (drawn_before + F.col("words") / 2) / quota * F.element_at("demands", -1)
    )
    positioned = _with_position(
        _join_sources(draws, active_sources).withColumn("due", midpoint_demand), knots
    )
    sort_columns = ["position", "source", "drawn_before"]
    return with_row_number(
        positioned.select(*draws.columns, "position"), sort_columns, "step"
    )


def _with_position(draws: DataFrame, knots: Sequence[float]) -> DataFrame:
    """Add the ``position`` where cumulative demand, quadratic between knots, reaches ``due``."""
    target_demand = F.col("due")
    segment = F.col("leg")
    weights = F.col("weights")
    knot_positions = fractions(knots)
    remaining_demand = target_demand - F.col("demands")[segment]
    start_weight = weights[segment]
    slope = (weights[segment + 1] - start_weight) / (
        knot_positions[segment + 1] - knot_positions[segment]
    )
    weight_at_position = F.sqrt(
        F.greatest(
            start_weight * start_weight + 2 * slope * remaining_demand, F.lit(0.0)
        )
    )
    n_preceding_knots = F.array_size(
        F.filter("demands", lambda demand: demand < target_demand)
    )
    position = knot_positions[segment] + 2 * remaining_demand / (
        start_weight + weight_at_position
    )
    return draws.withColumn("leg", n_preceding_knots - 1).withColumn(
        "position", position
    )


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    return skew_safe_join(
        df,
        sources,
        ["source"],
        spread_by="row",
        match_nulls=True,
        row_counts="source_rows",
    )
