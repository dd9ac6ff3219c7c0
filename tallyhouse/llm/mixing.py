"""Mix sources to target weights with hash-threshold sampling, using only DataFrame operations.

Every document has a deterministic position in hash order. A source whose target is 2.4 times its size contributes
every document twice, plus a third copy of those below a hash threshold. The threshold is found from a histogram of
sizes by source and hash bucket, refining only the bucket that contains the boundary until a single document remains.
Documents are never sorted, and sources of any size are summed with partial aggregation. Because the hash order is the
same for every budget, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    posexplode,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.texts import quoted, exclude_columns
from tallyhouse.operators.ordered import Ordered, row_number
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

_POSITION_BITS = 60
_BUCKET_BITS = 12
_OUTPUT_COLUMNS = (
    "size",
    "source_size",
    "target",
    "copies",
    "taken",
    "copies_by_budget",
)


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = (
        docs.select(quoted(source).alias("source"))
        .distinct()
        .withColumn("is_null", isnull("source"))
    )
    numbered = (
        Ordered.of(sources, [], ["is_null", "source"])
        .with_measures(number=row_number())
        .rows
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    source: str = "source",
    doc_id: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document the mix includes. ``weights`` has columns ``source`` and ``weight``.

    Each of ``budgets`` is a fraction of the total ``size`` of all documents, allocated to the sources by weight.
    Targets are capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other sources.
    Each source ends up within half a document of its target.

    Returns the ``keep`` columns plus ``size``, ``source_size`` and ``copies_by_budget``, and, for the last budget,
    the source's ``target`` and the document's ``copies`` and ``taken`` (copies times size).

    A null source is treated as a regular source, and sources without a positive weight get no copies. Null or negative
    sizes count as 0. Rows with the same ID and source, such as duplicates, are sampled together; rows with a null ID
    are distinguished by size. Output columns replace ``keep`` columns of the same name. Results are deterministic.
    Empty input gives empty output. Long text costs only the evaluation of ``size``, as no text is shuffled for it.
    """
    passthrough_cols = exclude_columns(keep, _OUTPUT_COLUMNS)
    doc_size = greatest(size.cast("bigint"), lit(0).cast("bigint"))
    doc_hash = xxhash64(
        lit(seed), quoted(doc_id), when(quoted(doc_id).isNull(), doc_size)
    )
    hashed_docs = docs.select(
        _key(quoted(source)).alias("key"),
        shiftrightunsigned(doc_hash, 64 - _POSITION_BITS).alias("place"),
        doc_size.alias("size"),
        *(quoted(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_cols)),
    )
    with Scratch(docs.sparkSession, "mix") as scratch:
        doc_positions = scratch.save(hashed_docs.select("key", "place", "size"))
        source_weights = weights.groupBy(_key(col("source")).alias("key")).agg(
            F.sum("weight").alias("weight")
        )
        sources = scratch.save(
            doc_positions.groupBy("key")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "key", "left")
            .withColumn(
                "weight",
                greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0)),
            )
        )
        targets = _compute_source_targets(sources, budgets, max_repeats)
        thresholds = _compute_sampling_thresholds(doc_positions, targets, scratch)
        rule = struct(
            "budget",
            "target",
            "passes",
            coalesce("threshold", lit(0)).alias("threshold"),
        )
        sampling_plan = scratch.keep(
            targets.join(thresholds, ["key", "budget"], "left")
            .groupBy("key", "source_size")
            .agg(sort_array(collect_list(rule)).alias("rules"))
        )
    copies = transform(
        "rules",
        lambda rule: rule["passes"] + (col("place") < rule["threshold"]).cast("int"),
    )
    return lookup_join(hashed_docs, sampling_plan, ["key"]).select(
        *(col(f"kept_{i}").alias(name) for i, name in enumerate(passthrough_cols)),
        "size",
        "source_size",
        element_at("rules", -1)["target"].alias("target"),
        (element_at(copies, -1) * col("size")).alias("taken"),
        element_at(copies, -1).alias("copies"),
        copies.alias("copies_by_budget"),
    )


def _key(source: Column) -> Column:
    """Return a null-safe join key that keeps null distinct from the empty string."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute the ``target`` per source and budget, split into full ``passes`` and a remaining size, ``wanted``."""
    weight = col("weight")
    source_size = col("source_size")
    cap = source_size * float(max_repeats)
    levels = [_solve_water_filling(sources, cap, budget) for budget in budgets]
    per_budget = sources.select("*", posexplode(lit(levels)).alias("budget", "level"))
    target = when(weight > 0, least(weight * col("level"), cap)).otherwise(0.0)
    passes = coalesce(floor(try_divide(target, source_size)), lit(0)).cast("int")
    return per_budget.select(
        "key",
        "budget",
        "source_size",
        target.alias("target"),
        passes.alias("passes"),
        (target - passes * source_size).alias("wanted"),
    )


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the target per unit of weight for sources below their cap. Each iteration redistributes the excess."""
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (col("weight") * level >= cap)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or n_capped == prev_n_capped:
            return level
        level = max(level, (budget * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _compute_sampling_thresholds(
    doc_positions: DataFrame, targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find, per source and budget, the hash threshold below which the total document size is closest to ``wanted``."""
    remaining = col("wanted")
    size_below = col("below")
    size = col("size")
    boundaries = targets.filter(remaining > 0).select(
        "key", "budget", "wanted", lit(0).cast("bigint").alias("prefix")
    )
    candidates = doc_positions.filter(size > 0)
    resolved = []
    for shift in range(_POSITION_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = candidates.withColumn(
            "prefix", shiftright("place", shift + _BUCKET_BITS)
        )
        if resolved:
            boundary_docs = lookup_join(
                candidates,
                boundaries.select("key", "prefix"),
                ["key", "prefix"],
                "left_semi",
            )
            candidates = scratch.save(boundary_docs)
        histogram = candidates.groupBy(
            "key", "prefix", shiftright("place", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("place").alias("first"),
            F.max("place").alias("last"),
        )
        # The window reads one row per bucket, regardless of how many documents the source has.
        bucket_window = Window.partitionBy("key", "prefix").orderBy("bucket")
        boundary_buckets = scratch.save(
            histogram.withColumn("below", F.sum("size").over(bucket_window) - size)
            .join(boundaries, ["key", "prefix"])
            .filter((size_below < remaining) & (remaining <= size_below + size))
            .select(
                "key",
                "budget",
                (remaining - size_below).alias("wanted"),
                "bucket",
                "size",
                "first",
                "last",
            )
        )
        has_single_hash = col("first") == col("last")
        threshold = col("first") + (2 * remaining >= size).cast("int")
        resolved.append(
            boundary_buckets.filter(has_single_hash).select(
                "key", "budget", threshold.alias("threshold")
            )
        )
        boundaries = boundary_buckets.filter(~has_single_hash).select(
            "key", "budget", "wanted", col("bucket").alias("prefix")
        )
        if boundaries.isEmpty():
            break
    return reduce(DataFrame.union, resolved)
