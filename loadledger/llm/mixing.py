"""Mix data sources to target weights using capped water-filling and seeded sampling.

A word budget is allocated to sources in proportion to their weights, with each source capped at a
maximum number of epochs. The shortfall from capped sources is redistributed among the rest until
every target is feasible. Each document is then emitted once per full epoch of its source. For the
remaining fractional epoch, documents are selected in a seeded random order, skipping any that
would exceed the target.

The order comes from hashing each source into 4096 buckets (the ``lot`` column), so a source's plan
reduces to an epoch count, a cutoff bucket and a few extra buckets after it. This avoids sorting
the documents or shuffling their text.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loadledger.llm.rows import broadcast_join_if_small, pack_columns, unpack_columns
from loadledger.llm.text import split_words
from loadledger.operators.ordering import with_row_number
from loadledger.workspace import materialize

_NUM_BUCKETS = 4096


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in sorted order, null last."""
    sorted_sources_df = (
        docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    weight = lit([float(value) for value in cycle])[cycle_index]
    return with_row_number(sorted_sources_df, "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies`` to emit.

    ``weights`` has one row of ``source`` and ``weight`` per source to include; null is a valid
    source. The mix contains ``budget`` times the total word count, or less if ``max_epochs`` of
    every source is not enough. Each source deviates from its target by at most half the smallest
    bucket that didn't fit. A bucket holds about 1/4096 of a source's documents, or a single
    document for small sources. Rows with the same id and text share a bucket. Null or empty text
    has size 0, and a source with no words gets no copies.
    """
    # Wrap the source in a struct to make the join key null-safe.
    group_key = struct("source")
    bucket = pmod(xxhash64(lit(seed), "doc_id", "text"), _NUM_BUCKETS)
    sized_df = pack_columns(
        docs, group=group_key, lot=bucket, size=size(split_words("text")).cast("long")
    )
    buckets_df = materialize(
        sized_df.groupBy("group", "lot").agg(F.sum("size").alias("size"))
    )
    sources_df = materialize(
        buckets_df.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(weights.select(group_key.alias("group"), "weight"), "group", "left")
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    num_sources, total_words = sources_df.agg(count("*"), F.sum("source_size")).first()
    water_level = _solve_water_filling(
        sources_df, budget * (total_words or 0), max_epochs
    )

    uncapped_target = when(col("weight") > 0, water_level * col("weight")).otherwise(
        0.0
    )
    targets_df = sources_df.withColumn(
        "target", least(uncapped_target, max_epochs * col("source_size"))
    )
    quotas_df = materialize(
        _compute_quotas(
            broadcast_join_if_small(buckets_df, targets_df, num_sources, ["group"])
        )
    )
    in_partial_epoch = (col("lot") <= col("last_lot")) | array_contains(
        "later_lots", col("lot")
    )
    copies = col("epochs") + in_partial_epoch.cast("int")
    # Count each extra bucket as a row when estimating the broadcast size.
    num_extra_buckets = quotas_df.agg(F.sum(size("later_lots"))).first()[0] or 0
    plan_df = broadcast_join_if_small(
        sized_df, quotas_df, num_sources + num_extra_buckets, ["group"]
    )
    return unpack_columns(plan_df, "size", "source_size", "target", copies=copies)


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as :func:`plan_mix` specifies."""
    packed_df = pack_columns(docs, doc_id="doc_id", text="text", source="source")
    plan_df = plan_mix(
        packed_df, weights, budget=budget, max_epochs=max_epochs, seed=seed
    )
    return unpack_columns(
        plan_df.select("doc", explode(array_repeat(lit(0), "copies")))
    )


def _solve_water_filling(
    sources_df: DataFrame, target_words: float, max_epochs: int
) -> float:
    """Return the words per unit of weight at which the capped targets sum to ``target_words``.

    Each iteration either caps at least one more source or is the last.
    """
    cap = max_epochs * col("source_size")
    water_level = 0.0
    while True:
        is_capped = cap <= water_level * col("weight")
        capped_words, uncapped_weight = (
            sources_df.filter("weight > 0")
            .agg(F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight"))))
            .first()
        )
        if uncapped_weight is None:
            return math.inf
        next_level = (target_words - (capped_words or 0)) / uncapped_weight
        if next_level <= water_level:
            return water_level
        water_level = next_level


def _compute_quotas(buckets_df: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and the buckets selected for its partial epoch."""
    epochs = floor(col("target") / greatest("source_size", lit(1))).cast("int")
    remainder = col("target") - epochs * col("source_size")
    source_cols = ["group", "source_size", "target"]
    return (
        buckets_df.groupBy(source_cols)
        .agg(sort_array(collect_list(struct("lot", "size"))).alias("lots"))
        .withColumns(
            {
                "epochs": epochs,
                "taken": _select_buckets_first_fit(col("lots"), remainder),
            }
        )
        .select(*source_cols, "epochs", "taken.last_lot", "taken.later_lots")
    )


def _select_buckets_first_fit(buckets: Column, target_words: Column) -> Column:
    """Select buckets totalling about ``target_words``: all up to ``last_lot``, plus ``later_lots``.

    Buckets are added greedily, in order, if they fit. The smallest skipped bucket is then added if
    it brings the total closer to the target.
    """

    def append_extra_bucket(acc: Column, bucket: Column) -> Column:
        return acc.withField(
            "later_lots", array_append(acc["later_lots"], bucket["lot"])
        )

    def add_if_fits(acc: Column, bucket: Column) -> Column:
        fits = (bucket["size"] <= acc["room"]) & (acc["room"] > 0)
        size_key = struct(bucket["size"].alias("size"), bucket["lot"].alias("lot"))
        updated_acc = acc.withField("room", acc["room"] - bucket["size"])
        return (
            when(~fits, acc.withField("spare", least(acc["spare"], size_key)))
            .when(
                acc["spare"].isNull(), updated_acc.withField("last_lot", bucket["lot"])
            )
            .otherwise(append_extra_bucket(updated_acc, bucket))
        )

    def round_to_nearest(acc: Column) -> Column:
        reduces_error = acc["spare"]["size"] < 2 * acc["room"]
        return when(reduces_error, append_extra_bucket(acc, acc["spare"])).otherwise(
            acc
        )

    initial_acc = struct(
        target_words.alias("room"),
        lit(-1).cast("long").alias("last_lot"),
        array().cast("array<long>").alias("later_lots"),
        lit(None).cast("struct<size: long, lot: long>").alias("spare"),
    )
    return aggregate(buckets, initial_acc, add_if_fits, round_to_nearest)
