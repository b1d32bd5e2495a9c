"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from tests.support import assert_same_table, get_physical_plan, session_setting
from tillhouse.functions.moments import timestamp_literal, utc_now
from tillhouse.operators.joins import BROADCAST_LIMIT_SETTING, measure
from tillhouse.plans import cleaning, merging, revenue
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import FACT, RAW, STAGING

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def read(spark, sample_dir):
    return lambda table: read_table(spark, sample_dir, table)


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_cleaning_scans_once_and_deduplicates_map_side_before_single_shuffle(read):
    plan = get_physical_plan(cleaning.staging_candidates(read(RAW)))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "PushedFilters: [IsNotNull(invoice_id_text)" in plan
    assert "Python" not in plan


def test_large_batch_merge_shuffles_once_per_side(read):
    batch_df = read(STAGING).withColumn("loaded_at", timestamp_literal(utc_now()))
    plan = get_physical_plan(merging.merge_invoices(read(FACT), batch_df))
    assert count_shuffles(plan) == 2 and "Broadcast" not in plan


def test_small_batch_merge_shuffles_only_matched_ids(spark, read):
    batch_df = read(STAGING).withColumn("loaded_at", timestamp_literal(utc_now()))
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "1000000"):
        plan = get_physical_plan(
            merging.merge_invoices(read(FACT), batch_df, measure(batch_df))
        )
    assert count_shuffles(plan) == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*\n.*Broadcast.*LeftSemi", plan
    )


def test_medium_batch_merge_filters_fact_rows_before_shuffle(spark, read):
    batch_df = (
        read(STAGING)
        .filter("branch = 'B'")
        .withColumn("loaded_at", timestamp_literal(utc_now()))
    )
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "10000"):
        merged_df = merging.merge_invoices(read(FACT), batch_df, measure(batch_df))
    plan = get_physical_plan(merged_df)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*Filter.*word_0", plan
    )
    assert_same_table(merged_df, merging.merge_invoices(read(FACT), batch_df).toArrow())


def test_layer_report_reads_one_fact_column_and_no_raw_columns(read):
    plan = get_physical_plan(revenue.layer_report(read(FACT), raw=read(RAW)))
    schemas = set(re.findall(r"ReadSchema: (\S+)", plan))
    assert schemas == {"struct<>", "struct<total:decimal(10,4)>"}


@pytest.mark.parametrize(
    "report", [revenue.daily_trend, revenue.top_product_lines, revenue.rollup]
)
def test_reports_aggregate_before_any_window_or_subtotal(read, report):
    pre_shuffle_plan = get_physical_plan(report(read(FACT))).rpartition("Exchange")[2]
    assert "partial_sum" in pre_shuffle_plan
    assert not re.search("Window|Expand", pre_shuffle_plan)
