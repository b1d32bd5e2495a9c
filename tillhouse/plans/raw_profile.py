"""Profile raw batches and report the data that cleaning drops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse import invoice
from tillhouse.functions.amounts import sum_counts, sum_money
from tillhouse.functions.logic import first_true_name, holds
from tillhouse.functions.text import content_digest
from tillhouse.operators.joins import join_lookup, get_shuffle_partitions
from tillhouse.operators.reshape import melt, stack
from tillhouse.plans import cleaning
from tillhouse.sources.scratch import materialize

CATEGORY_COLUMNS = ("city", "customer_type", "gender", "product_line", "payment")

# Merge sketches in two stages so that no task receives one from every input partition.
_SKETCH_GROUPS = 256

# Load pairs are generated in blocks of this many `load_a` values to spread the work across tasks.
_LOADS_PER_BLOCK = 64


def profile_field_formats(raw: DataFrame) -> DataFrame:
    """Count empty, malformed, out-of-range and parsed numbers, dates and times by load and field."""
    aggregates = [F.count("*").alias("rows")]
    metrics = {}
    for field in invoice.FIELDS_WITH_PATTERN:
        counts = struct(
            count_if(col(field.raw_name) != "").alias("filled"),
            count_if(cleaning.is_impossible(field)).alias("impossible"),
            F.count(field.name).alias("parsed"),
        )
        aggregates.append(counts.alias(field.name))
        stats = col(field.name)
        metrics[field.name] = {
            "empty_cnt": col("rows") - stats["filled"],
            "misshapen_cnt": stats["filled"] - stats["impossible"] - stats["parsed"],
            "impossible_cnt": stats["impossible"],
            "parsed_cnt": stats["parsed"],
        }
    load_stats = cleaning.with_typed_columns(raw).groupBy("load_id").agg(*aggregates)
    return stack(load_stats, ["load_id"], "column_name", metrics)


def profile_malformed_patterns(raw: DataFrame) -> DataFrame:
    """Count malformed values by field and pattern, masking digit runs as 9 and letter runs as a."""
    malformed = {
        field.name: when(
            field.conversion.is_misshapen(col(field.raw_name)), col(field.raw_name)
        )
        for field in invoice.FIELDS_WITH_PATTERN
    }
    pattern = regexp_replace(regexp_replace("text", "[0-9]+", "9"), "[A-Za-z]+", "a")
    return (
        melt(raw, ["raw_id"], "column_name", "text", malformed)
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(
            F.count("*").alias("value_cnt"),
            min_by("text", "raw_id").alias("example_text"),
        )
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, unchanged, with the first applicable `reason`."""
    duplicate_ids = (
        raw.filter(invoice.has_id())
        .groupBy("invoice_id_text")
        .agg(F.max("raw_id").alias("last_raw_id"), F.count("*").alias("row_cnt"))
        .filter(col("row_cnt") > 1)
        .drop("row_cnt")
    )
    reasons = {
        "missing_id": col("invoice_id").isNull(),
        "superseded": col("raw_id") < col("last_raw_id"),
        **{
            f"bad_{name}": ~holds(rule)
            for name, rule in invoice.validity_rules().items()
        },
    }
    joined = join_lookup(raw, materialize(duplicate_ids), ["invoice_id_text"], "left")
    return (
        cleaning.with_typed_columns(joined)
        .select(
            "raw_id", first_true_name(reasons).alias("reason"), *invoice.RAW_COLUMNS
        )
        .dropna(subset="reason")
    )


def lost_invoices(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Return invoices dropped from the batch because an invalid last row supersedes a valid one."""
    valid_raw_id = when(col("is_valid"), col("raw_id"))
    dropped = (
        cleaning.with_typed_columns(raw.filter(invoice.has_id()))
        .groupBy("invoice_id")
        .agg(
            F.max("raw_id").alias("last_raw_id"),
            F.max(valid_raw_id).alias("valid_raw_id"),
            max_by("total", valid_raw_id).alias("valid_total"),
        )
        .filter(col("valid_raw_id") < col("last_raw_id"))
    )
    existing_ids = fact.select("invoice_id", lit(True).alias("in_fact"))
    return dropped.join(existing_ids, "invoice_id", "left").fillna({"in_fact": False})


def reconcile_invoices(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Summarize invoice counts and revenue by batch state and presence in the fact table."""
    batch = cleaning.invoice_states(raw.filter(invoice.has_id()))
    stored = fact.select(
        "invoice_id", col("total").alias("stored"), lit(True).alias("in_fact")
    )
    state = when(col("is_valid"), "valid").when(~col("is_valid"), "invalid")
    return (
        batch.join(stored, "invoice_id", "full_outer")
        .fillna({"in_fact": False})
        .groupBy(state.otherwise("absent").alias("batch_state"), "in_fact")
        .agg(
            F.count("*").alias("invoice_cnt"),
            sum_counts("row_cnt").alias("raw_cnt"),
            sum_money("stored").alias("fact_revenue"),
            sum_money("total").alias("batch_revenue"),
        )
    )


def find_overlapping_loads(raw: DataFrame) -> DataFrame:
    """Return pairs of loads that share rows, with the Jaccard similarity of their contents.

    To avoid a row-level self-join, each content hash is reduced to the set of loads containing it,
    and identical sets are counted together. Load pairs are generated from those few sets.
    """
    load_sets = materialize(
        raw.groupBy(content_digest(invoice.RAW_COLUMNS))
        .agg(sort_array(collect_set("load_id")).alias("loads"))
        .groupBy("loads")
        .count()
    )
    members = load_sets.select("count", explode("loads").alias("load"))
    load_sizes = members.groupBy("load").agg(F.sum("count"))
    block_starts = sequence(lit(1), size("loads") + 1, lit(_LOADS_PER_BLOCK))
    later_loads = F.filter("loads", lambda load: load > col("load_a"))
    overlaps = (
        load_sets.withColumn("block_start", explode(block_starts))
        .repartition(get_shuffle_partitions(raw.sparkSession), "loads", "block_start")
        .withColumn(
            "load_a", explode(F.slice("loads", "block_start", _LOADS_PER_BLOCK))
        )
        .select("load_a", explode(later_loads).alias("load_b"), "count")
        .groupBy("load_a", "load_b")
        .agg(F.sum("count").alias("shared_cnt"))
    )
    shared_cnt = col("shared_cnt")
    union_cnt = col("content_cnt_a") + col("content_cnt_b") - shared_cnt
    return (
        overlaps.join(load_sizes.toDF("load_a", "content_cnt_a"), "load_a")
        .join(load_sizes.toDF("load_b", "content_cnt_b"), "load_b")
        .select("load_a", "load_b", "content_cnt_a", "content_cnt_b", "shared_cnt")
        .withColumns(
            {"overlap": shared_cnt / union_cnt, "is_resend": shared_cnt == union_cnt}
        )
    )


def category_drift(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute the total variation distance from the fact table per load and category column.

    The distance is the sum of the positive differences between each value's share in the load and
    in the fact table, so values found only in the fact table need no row per load.
    """

    def value_counts(df: DataFrame, *keys: str) -> DataFrame:
        values = df.unpivot(list(keys), list(CATEGORY_COLUMNS), "column_name", "value")
        # Wrap the value for a null-safe join: a struct containing null is not itself null.
        return values.groupBy(
            *keys, "column_name", struct("value").alias("value")
        ).count()

    def share_diff(load_cnt: Column, fact_cnt: Column) -> Column:
        return load_cnt / col("load_rows") - try_divide(fact_cnt, "fact_rows")

    load_counts = value_counts(cleaning.cast_raw_rows(raw), "load_id")
    fact_counts = value_counts(fact).withColumnRenamed("count", "fact_count")
    load_sizes = raw.groupBy("load_id").agg(F.count("*").alias("load_rows"))
    in_load_cnt = col("count")
    in_fact_cnt = zeroifnull("fact_count")
    is_overrepresented = share_diff(in_load_cnt, in_fact_cnt) > 0
    totals = [
        sum_counts(when(is_overrepresented, count))
        for count in (in_load_cnt, in_fact_cnt)
    ]
    return (
        load_counts.join(fact_counts, ["column_name", "value"], "left")
        .join(load_sizes, "load_id")
        .withColumn("fact_rows", fact.agg(F.count("*")).scalar())
        .groupBy("load_id", "column_name", "load_rows", "fact_rows")
        .agg(
            share_diff(*totals).alias("distance"),
            sum_counts(when(in_fact_cnt == 0, in_load_cnt)).alias("unseen_cnt"),
        )
        .drop("load_rows", "fact_rows")
    )


def find_frequent_ids(raw: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find ids on more than `1 / one_in_n` of the rows with an id, using a one-pass top-k sketch.

    No id below half that share is reported. The sketch tracks at least `16 * one_in_n` ids, which
    keeps its error under a quarter of the share, so the cutoff is set midway, at 75% of the share.
    """
    capacity = lit(16 * one_in_n)
    sketch = call_function("approx_top_k_accumulate", col("invoice_id_text"), capacity)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), capacity)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in_n))
    return (
        raw.filter(invoice.has_id())
        .groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Unlike a global aggregate, this yields no row to estimate from when there are no ids.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("keyed_cnt"))
        .select(inline(top_k).alias("invoice_id", "row_estimate"), "keyed_cnt")
        .filter(col("row_estimate") > 0.75 * col("keyed_cnt") / one_in_n)
    )
