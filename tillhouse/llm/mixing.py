"""Sample sources to target weights using hash thresholds, without sorting the documents.

Each source's target is split into full passes and a remainder. The remainder is filled by documents
whose hash is below a threshold. The threshold is found by histogram refinement: sizes are summed by
source and hash bucket, and only the bucket containing the cutoff is subdivided. Every budget uses
the same hashes, so a smaller budget's mix is a subset of a larger one's.

Histograms are partially aggregated before the shuffle, so large sources do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.corpus import word_count
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.parquet import create_local_df
from tillhouse.sources.scratch import materialize

# Takes one row per `source`, with its `source_size`, and adds a `weight` column.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 12


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_local_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_lookup(sources, weights_df, ["source"], "left")

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights to sources round-robin, in code point order with nulls last.

    The unpartitioned window runs in a single task, but only ranks source names, not documents.
    """

    def add_weights(sources: DataFrame) -> DataFrame:
        rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        weight_array = lit(list(map(float, weights)))
        return sources.withColumn("weight", get(weight_array, rank % len(weights)))

    return add_weights


class CorpusMix:
    """A sampling plan giving the number of copies of each document, for one or more budgets.

    `docs` needs `doc_id`, `source`, the `identity` columns and any columns `size` references. The
    default size is the word count of `text`. A budget is a multiple of the corpus size, allocated
    to sources by weight. Targets are capped at `max_passes` times the source size, and the excess
    is redistributed to the other sources. Documents are never split, so a source misses its target
    by at most half a document. Sampling depends only on `identity` and `seed`, not on row order or
    partitioning. With unique ids and precomputed sizes, `identity=["doc_id"]` avoids reading text.

    Null sources and ids are treated as ordinary values. A null or negative size or weight counts as
    0. Rows of a source with the same `identity` are all counted, and are included or excluded
    together. Sources of size 0 are excluded, and an empty corpus gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        *,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 2,
        size: Column | None = None,
        identity: Sequence[str] = ("doc_id", "text"),
        seed: int = 0,
    ):
        self._docs = docs
        self._budgets = sorted(set(map(float, budgets)))
        if not self._budgets or self._budgets[0] < 0 or max_passes < 1:
            raise ValueError("a mix needs budgets of 0 or more, and at least one pass")
        self._hash = shiftrightunsigned(xxhash64(lit(seed), *identity), 64 - _HASH_BITS)
        size = greatest(word_count("text") if size is None else size, lit(0)).cast(
            "bigint"
        )
        self._sized = materialize(
            docs.select(
                "doc_id", "source", size.alias("size"), self._hash.alias("hash")
            )
        )
        sources = weighting(
            self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(
            sources.withColumn("weight", greatest("weight", lit(0.0)))
        )
        self._quotas = _find_thresholds(
            self._sized,
            _compute_targets(sources, self._budgets, max_passes),
            self._budgets,
        )

    def decisions(self) -> DataFrame:
        """Return a row per document and budget, with its `copies` and their total size, `taken`."""
        doc_budgets = self._sized.withColumn("budget", explode(lit(self._budgets)))
        sampled_size = (col("copies") * col("size")).alias("taken")
        return self._with_copies(doc_budgets).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "source",
            "budget",
        )

    def documents(self, budget: float | None = None) -> DataFrame:
        """Return the sampled documents, one row per copy. Defaults to the largest budget."""
        budget = self._budgets[-1] if budget is None else float(budget)
        if budget not in self._budgets:
            raise ValueError(f"the mix was not planned for the budget {budget}")
        hashed_docs = self._docs.select(
            "source",
            self._hash.alias("hash"),
            lit(budget).alias("budget"),
            struct("*").alias("document"),
        )
        exploded_copies = explode(array_repeat(lit(0), col("copies")))
        return (
            self._with_copies(hashed_docs)
            .select("document", exploded_copies)
            .select("document.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        copies = col("passes") + (col("hash") < col("threshold")).cast("int")
        return join_lookup(df, self._quotas, ["source", "budget"]).withColumn(
            "copies", copies
        )


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute each source's `target` per `budget`, split into full `passes` and a `remainder`."""
    size = col("source_size")
    weight = col("weight")
    max_target = (max_passes * size).cast("double")

    def solve_size_per_weight(budget: float) -> float:
        """Increase the size per unit weight until no more sources are capped (water-filling)."""
        size_per_weight, prev_n_capped = 0.0, None
        while True:
            is_capped = size_per_weight * weight > max_target
            n_capped, remaining_size, uncapped_weight = sources.agg(
                count_if(is_capped),
                budget * F.sum(size)
                - F.sum(when(is_capped, max_target).otherwise(0.0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if n_capped == prev_n_capped or not uncapped_weight:
                return size_per_weight
            size_per_weight = max(size_per_weight, remaining_size / uncapped_weight)
            prev_n_capped = n_capped

    budget_levels = [
        struct(
            lit(budget).alias("budget"),
            lit(solve_size_per_weight(budget)).alias("level"),
        )
        for budget in budgets
    ]
    return (
        sources.select("*", inline(array(*budget_levels)))
        .select(
            "source",
            "budget",
            size,
            least(col("level") * weight, max_target).alias("target"),
        )
        .withColumn("passes", zeroifnull(floor(try_divide("target", size))).cast("int"))
        .withColumn("remainder", col("target") - col("passes") * size)
    )


def _find_thresholds(
    doc_sizes: DataFrame, quotas: DataFrame, budgets: Sequence[float]
) -> DataFrame:
    """Add the hash `threshold` whose sampled size is closest to each source's remainder.

    While the remainder is positive, the threshold is the start of the bucket containing the cutoff.
    """
    join_keys = ["source", "budget"]
    remainder = col("remainder")
    threshold = col("threshold")
    size = col("size")
    doc_budgets = doc_sizes.filter(size > 0).withColumn(
        "budget", explode(lit(list(budgets)))
    )
    quotas = quotas.withColumn("threshold", lit(0).cast("bigint"))
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        pending_quotas = quotas.filter(remainder > 0)
        if pending_quotas.isEmpty():
            break
        histogram = (
            join_lookup(doc_budgets, pending_quotas, join_keys)
            .filter(shiftright(col("hash") - threshold, shift + _BUCKET_BITS) == 0)
            .groupBy(*quotas.columns, shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum(size).alias("size"),
                (F.min("hash") == F.max("hash")).alias("is_single"),
            )
        )
        cumulative_size = F.sum(size).over(
            Window.partitionBy(*join_keys).orderBy("bucket")
        )
        cutoff_buckets = histogram.withColumn(
            "remainder", remainder - (cumulative_size - size)
        ).filter((remainder >= 0) & (remainder < size))
        include_bucket = (col("is_single") & (2 * remainder >= size)).cast("int")
        refined_quotas = cutoff_buckets.withColumns(
            {
                "threshold": shiftleft(col("bucket") + include_bucket, shift),
                "remainder": when(col("is_single"), 0.0).otherwise(remainder),
            }
        )
        quotas = materialize(
            quotas.filter(remainder <= 0).union(refined_quotas.select(quotas.columns))
        )
    return quotas.drop("remainder")
