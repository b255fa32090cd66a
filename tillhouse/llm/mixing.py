"""Mix sources to target weights by sampling whole documents to fill each source's word budget."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    unique_column_names,
    cast_to_stored_type,
    with_struct_fields,
)
from tillhouse.llm.knapsack import fit_budget
from tillhouse.llm.tasks import map_texts
from tillhouse.llm.words import WHITESPACE_TOKENIZER
from tillhouse.operators.running import running_sum
from tillhouse.sources.scratch import materialize

MAX_EPOCHS = 3


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, ordering sources by code point, nulls last."""
    ranked = running_sum(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], F.lit(1)
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("running") - 1) % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its number of `copies` in the mix.

    `weights` has `source` and `weight` columns. The word `budget`, which defaults to the corpus size, is split across
    sources by weight. Each target is capped at `max_epochs` times the source size, and the excess is redistributed to
    the other sources. Each source is repeated for as many full epochs as fit in its target. To fill the remainder,
    documents are counted by length, `fit_budget` decides how many of each length to sample, and a seeded hash selects
    which. The result does not depend on partitioning.

    Null is treated as a regular source. Sources without a positive weight get no budget, and duplicate weights are
    summed. Null and empty texts have size 0 and are included once per full epoch, so never if their source has no
    words. Duplicate rows and rows with a null id count as separate documents, and empty input gives empty output. Texts
    are never truncated, so a source may miss its target. The four columns replace input columns of the same name.
    """
    planned, plan_col = _with_mix_plan(docs, weights, budget, max_epochs, seed)
    return with_struct_fields(
        planned, F.col(plan_col), "size", "source_size", "target", "copies"
    ).drop(plan_col)


def mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents unchanged, each repeated by the number of `copies` that `plan_mix` assigns to it."""
    planned, plan_col = _with_mix_plan(docs, weights, budget, max_epochs, seed)
    return planned.withColumn(
        plan_col, F.explode(F.array_repeat(F.lit(0), F.col(plan_col)["copies"]))
    ).drop(plan_col)


def _with_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int, seed: int
) -> tuple[DataFrame, str]:
    """Add a struct column with each document's mix plan, and return the DataFrame and the column name."""
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("max_epochs must be positive and the budget not negative")
    hash_col, bucket_col, plan_col = unique_column_names(docs, "draw", "lot", "plan")
    # Bucket documents of the same source and length by the leading bits of their hash, about one bucket per shuffle
    # partition. Buckets preserve the hash order, so the bucket count does not affect which documents are sampled.
    bucket_bits = int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    size = map_texts(
        lambda texts: [WHITESPACE_TOKENIZER.count(text) for text in texts], "bigint"
    )
    key = F.struct(
        _null_safe_source_key(),
        size.alias("size"),
        F.shiftright(hash_col, 64 - bucket_bits).alias("number"),
    )
    bucketed = docs.withColumn(
        hash_col, F.xxhash64(F.lit(seed), "doc_id", "text")
    ).withColumn(bucket_col, key)

    bucket_counts = materialize(
        bucketed.groupBy(bucket_col)
        .count()
        .select(f"{bucket_col}.*", F.col("count").alias("documents"))
    )
    length_counts = materialize(
        bucket_counts.groupBy("origin", "size").agg(
            F.sum("documents").alias("documents")
        )
    )
    targets = _compute_source_targets(length_counts, weights, budget, max_epochs)
    bucket_window = Window.partitionBy("origin", "size").orderBy("number")
    remaining_quota = (
        F.col("extra") - F.sum("documents").over(bucket_window) + F.col("documents")
    )
    bucket_plans = materialize(
        bucket_counts.join(
            _allocate_remainder(length_counts.join(targets, "origin"), seed),
            ["origin", "size"],
        )
        .withColumn("extra", remaining_quota)
        .join(targets, "origin")
        .select(
            F.struct("origin", "size", "number").alias(bucket_col),
            F.struct("size", "source_size", "target", "epochs", "extra").alias(
                plan_col
            ),
        )
    )

    rank = F.row_number().over(
        Window.partitionBy(bucket_col).orderBy(hash_col, "doc_id")
    )
    copies = (
        F.col(plan_col)["epochs"] + (rank <= F.col(plan_col)["extra"]).cast("int")
    ).cast("int")
    planned = bucketed.withColumn(
        bucket_col, cast_to_stored_type(F.col(bucket_col), bucket_plans, bucket_col)
    ).join(bucket_plans, bucket_col)
    return (
        planned.withColumn(plan_col, F.col(plan_col).withField("copies", copies)).drop(
            hash_col, bucket_col
        ),
        plan_col,
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's `source_size`, `target`, number of full `epochs` and `remainder` in words."""
    weight = F.col("weight")
    size = F.col("source_size")
    valid_weights = weights.select(
        _null_safe_source_key(), weight.cast("double")
    ).filter((weight > 0) & (weight < math.inf))
    sizes = length_counts.groupBy("origin").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    sources = materialize(
        sizes.join(
            valid_weights.groupBy("origin").agg(F.sum(weight).alias("weight")),
            "origin",
            "left",
        )
    )

    # Water-filling: increase the words per unit of weight until no further source reaches its cap.
    cap, words_per_weight = size * max_epochs, 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        aggregates = (
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        corpus_size, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*aggregates).first()
        )
        remaining_budget = (corpus_size if budget is None else budget) - capped_words
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = remaining_budget / uncapped_weight

    target = F.least(
        cap.cast("double"), F.coalesce(weight, F.lit(0)) * words_per_weight
    )
    target_words = F.round(target).cast("long")
    epoch_size = F.greatest(size, F.lit(1))
    epoch_cols = F.call_function("div", target_words, epoch_size).alias("epochs"), (
        target_words % epoch_size
    ).alias("remainder")
    return sources.select("origin", size, target.alias("target"), *epoch_cols)


def _allocate_remainder(length_counts: DataFrame, seed: int) -> DataFrame:
    """Compute how many `extra` documents of each length are needed to fill each source's remainder.

    Each task holds one source's distinct lengths in memory. A source with n words has at most sqrt(2n) of them.
    """

    def allocate_for_source(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        sizes = table["size"].to_numpy()
        doc_counts = table["documents"].to_numpy()
        extra = fit_budget(
            sizes,
            doc_counts,
            table["remainder"][0].as_py(),
            np.random.default_rng(seed),
        )
        return table.select(["origin", "size"]).append_column("extra", pa.array(extra))

    return length_counts.groupBy("origin").applyInArrow(
        allocate_for_source, "origin struct<source: string>, size bigint, extra bigint"
    )
