"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame operations.

A source's target implies a fractional number of copies of each document. Rounding documents independently would miss
the target by an error that grows with the source. Pivotal sampling (Deville and Tillé, 1998) rounds them in pairs
instead: mass, measured in words, is randomly transferred between two documents until one has an integer copy count.
This preserves both expected values and the exact sum. The unresolved document carries over to the next pair.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.frames import (
    with_lookup_struct,
    uniform,
    unique_column_names,
    word_count,
)
from gaugehouse.operators.numbering import add_row_numbers
from gaugehouse.sources.scratch import stage

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*cases, F.lit(float(default_weight)))
        )

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = add_row_numbers(sources, [F.asc_nulls_last("source")], "rank")
        index = ((F.col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[index]
        ).drop("rank")

    return add_weights


def allocate_targets(sources: DataFrame, scale: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` column that allocates ``scale`` times the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_repeats`` times its source's size. The excess is redistributed until no source
    exceeds its cap, and any remainder that cannot be allocated is dropped. A null or negative weight counts as 0.
    """
    # Decimal sums are order-independent, so the targets are deterministic across runs.
    weight = F.greatest(F.col("weight"), F.lit(0)).cast("decimal(28,12)")
    capacity = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= weight * words_per_weight
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        )
        total, capped, uncapped_weight = sources.agg(*sums).first()
        if (
            not uncapped_weight
            or (updated := (scale * total - capped) / float(uncapped_weight))
            <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = updated


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 512,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the per-row sampling plan: ``doc_id, source, size, source_size, target, copies``. Sizes are in words.

    A document's expected copy count is its source's target divided by its source's size, and the actual count is the
    floor or ceiling of that. Each source misses its target by less than one document. The result depends on ``seed``
    and ``fan_in``, the number of candidates per node of the reduction tree, but not on partitioning.

    Null is a valid source or id. Null or empty texts have size 0 and are never sampled. Rows with the same id, source
    and text are sampled as one document and get the same copy count. Empty input gives empty output.
    """
    allocations = _allocate_copies(
        docs.select(doc_id, source, text), weigh, scale, max_repeats, seed, fan_in
    )
    exploded = allocations.withColumn(
        "row", F.explode(F.sequence(F.lit(1), F.col("n_rows")))
    )
    return exploded.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weigh: WeightFunction,
    scale: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 512,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the mixed corpus with the input schema, repeating each row by its copy count from `plan_mix`."""
    allocations = _allocate_copies(
        docs.select(doc_id, source, text), weigh, scale, max_repeats, seed, fan_in
    )
    selected = stage(
        allocations.filter(F.col("copies") > 0).select(
            "doc_id", "source", "content", "copies"
        )
    )
    plan_col, copy_col = unique_column_names(docs, "lot", "copy")
    df = with_lookup_struct(
        docs, [F.col(doc_id), F.col(source), F.xxhash64(text)], selected, plan_col
    )
    return df.withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), F.col(plan_col)["copies"]))
    ).drop(plan_col, copy_col)


def _allocate_copies(
    docs: DataFrame,
    weigh: WeightFunction,
    scale: float,
    max_repeats: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return one row per group of identical rows, keyed by ``lot``, with its source size, target and ``copies``."""
    sized = docs.toDF("doc_id", "source", "text").select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("content"),
        word_count(F.col("text")).alias("size"),
    )
    counted = sized.groupBy(*sized.columns).agg(F.count("*").alias("n_rows"))
    groups = stage(counted.withColumn("lot", F.monotonically_increasing_id()))
    n_words = F.col("size") * F.col("n_rows")
    sources = stage(
        groups.groupBy("source").agg(
            F.sum(n_words).alias("source_size"), F.count("*").alias("n_lots")
        )
    )
    targets = allocate_targets(stage(weigh(sources)), scale, max_repeats).select(
        "source", "source_size", "target"
    )
    joined = with_lookup_struct(groups, [F.col("source")], targets, "own").select(
        *groups.columns, "own.source_size", "own.target"
    )

    rate = F.when(n_words > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    random_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "source", "content"), 1
    )
    candidate = F.struct(
        random_key.alias("ticket"),
        "lot",
        n_words.alias("words"),
        (rate % 1 * n_words).alias("mass"),
    )
    unresolved = joined.filter(rate % 1 > 0).select(
        "source", candidate.alias("duellist")
    )
    max_candidates = sources.agg(F.max("n_lots")).first()[0] or 1
    rounded_up = _run_pivotal_sampling(unresolved, max_candidates, fan_in).withColumn(
        "extra", F.lit(1)
    )
    return joined.join(rounded_up, "lot", "left").withColumn(
        "copies", F.floor(rate) + F.coalesce("extra", F.lit(0))
    )


def _run_pivotal_sampling(
    unresolved: DataFrame, max_candidates: int, fan_in: int
) -> DataFrame:
    """Return the ``lot`` id of each candidate that is rounded up, given at most ``max_candidates`` per source.

    Each reduction tree node resolves all but one of about ``fan_in`` candidates, so a large source spans many nodes.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    rounded_up, n_nodes = [], max_candidates
    while True:
        n_nodes = math.ceil(n_nodes / fan_in)
        node = F.pmod(
            F.xxhash64("duellist.ticket", F.lit(n_nodes)), F.lit(n_nodes)
        ).alias("node")
        grouped = unresolved.groupBy("source", node).agg(
            F.sort_array(F.collect_list("duellist")).alias("duellists")
        )
        level = stage(
            grouped.select(
                "source",
                _reduce_pivotal_candidates(F.col("duellists"), n_nodes).alias(
                    "outcome"
                ),
            )
        )
        rounded_up.append(level.select(F.explode("outcome.winners").alias("lot")))
        unresolved = level.select("source", F.col("outcome.holder").alias("duellist"))
        if n_nodes == 1:
            last = unresolved.select("duellist.*").filter(
                uniform(F.col("ticket")) * F.col("words") < F.col("mass")
            )
            return reduce(DataFrame.union, rounded_up, last.select("lot"))


def _reduce_pivotal_candidates(candidates: Column, level: int) -> Column:
    """Reduce candidates to the rounded-up ids (``winners``) and one candidate with the residual mass (``holder``).

    A candidate's ``mass`` is its probability of being rounded up times its ``words``.
    """

    def round_pair(acc: Column, candidate: Column) -> Column:
        current = acc["holder"]
        total_mass = current["mass"] + candidate["mass"]
        max_gain = F.least(current["words"] - current["mass"], candidate["mass"])
        max_loss = F.least(current["mass"], candidate["words"] - candidate["mass"])

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            round_up = F.struct(
                donor.withField("mass", total_mass - recipient["words"]).alias(
                    "holder"
                ),
                F.array_append(acc["winners"], recipient["lot"]).alias("winners"),
            )
            round_down = F.struct(
                recipient.withField("mass", total_mass).alias("holder"),
                acc["winners"].alias("winners"),
            )
            return F.when(total_mass >= recipient["words"], round_up).otherwise(
                round_down
            )

        current_gains = (
            uniform(F.lit(level), current["ticket"], candidate["ticket"])
            * (max_gain + max_loss)
            < max_loss
        )
        return F.when(current_gains, transfer_mass(current, candidate)).otherwise(
            transfer_mass(candidate, current)
        )

    initial = F.struct(
        candidates[0].alias("holder"), F.array().cast("array<bigint>").alias("winners")
    )
    return F.aggregate(F.slice(candidates, 2, F.size(candidates)), initial, round_pair)
