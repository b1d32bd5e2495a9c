"""Tests for model accuracy on held-out rows and model behavior on edge cases."""

from __future__ import annotations
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_by_key, make_dataframe, read_stored_rows
from tillhouse.models.anomalies import score_invoices
from tillhouse.models.imputation import impute_product_lines, impute_ratings
from tillhouse.models.segments import segment_purchases
from tillhouse.sources.data_folder import read_table
from tillhouse.tables import FACT, RAW, STAGING

PLACEHOLDER_ID = "INV-0000-000000"


@pytest.fixture
def fact(spark, sample_dir):
    return read_table(spark, sample_dir, FACT)


def rmse(actual, predicted) -> float:
    return float(
        np.sqrt(
            np.mean((np.asarray(actual, float) - np.asarray(predicted, float)) ** 2)
        )
    )


parametrize_imputers = pytest.mark.parametrize(
    ("impute", "label", "other"),
    [
        (impute_ratings, "rating", Decimal("99.9")),
        (impute_product_lines, "product_line", "Other"),
    ],
)


@pytest.mark.parametrize(
    ("prices", "segments"), [([3, 3], [1, 1]), ([90, 3, 3], [2, 1, 1])]
)
def test_segment_count_is_limited_by_distinct_purchases(spark, prices, segments):
    rows = [
        {"invoice_id": str(n), "unit_price": Decimal(price), "quantity": 1}
        for n, price in enumerate([*prices, -1])
    ]
    assert [
        n
        for _, n in sorted(
            segment_purchases(make_dataframe(spark, FACT, rows)).collect()
        )
    ] == segments


def test_injected_anomalies_are_flagged_with_correct_reason(spark, fact, sample_dir):
    # Inject each synthetic anomaly into 100 staged invoices.
    injectors = {
        "price_for_line": lambda row: {
            "unit_price": row["unit_price"] * 30,
            "cogs": None,
        },
        "total_gap": lambda row: {"total": row["total"] + 1},
        "city": lambda row: {"city": "Atlantis"},
        "hour": lambda row: {"time": "03:00:00"},
    }
    staging_rows = read_stored_rows(sample_dir, STAGING)
    injected_reasons = {}
    complete_rows = [row for row in staging_rows if None not in row.values()]
    for row, reason in zip(complete_rows, [*injectors] * 100, strict=False):
        row.update(injectors[reason](row))
        injected_reasons[row["invoice_id"]] = reason

    scores = collect_by_key(
        score_invoices(fact, make_dataframe(spark, STAGING, staging_rows))
    )
    assert len(scores) == len(staging_rows)
    for reason in injectors:
        anomalous_rows = [
            scores[key]
            for key, injected in injected_reasons.items()
            if injected == reason
        ]
        assert (
            np.mean(
                [
                    row["is_anomaly"] and row["main_reason"] == reason
                    for row in anomalous_rows
                ]
            )
            > 0.9
        )
    unmodified_rows = [
        row for key, row in scores.items() if key not in injected_reasons
    ]
    assert np.mean([row["is_anomaly"] for row in unmodified_rows]) < 0.1


def test_ignores_case_and_whitespace_and_scores_price_for_unknown_product_line(
    spark, fact, sample_dir
):
    baseline = next(
        row for row in read_stored_rows(sample_dir, STAGING) if None not in row.values()
    )
    # Synthetic variants of one staged invoice.
    high_price = {"unit_price": Decimal(90_000), "cogs": None}
    variants = {
        "sound": {},
        "shouted": {
            name: f" {baseline[name].upper()}\t" for name in ("product_line", "gender")
        },
        "no line": high_price | {"product_line": None},
        "new line": {"product_line": "Yachts"},
        "dear new line": high_price | {"product_line": "Yachts"},
    }
    staging_rows = [
        baseline | overrides | {"invoice_id": name}
        for name, overrides in variants.items()
    ]
    scores = collect_by_key(
        score_invoices(fact, make_dataframe(spark, STAGING, staging_rows))
    )
    anomaly_scores = {name: row["anomaly_score"] for name, row in scores.items()}
    assert anomaly_scores["shouted"] == pytest.approx(anomaly_scores["sound"])
    assert (
        scores["no line"]["is_anomaly"]
        and scores["no line"]["main_reason"] == "price_for_line"
    )
    assert anomaly_scores["dear new line"] > anomaly_scores["new line"] + 8


def test_ignores_gender_and_falls_back_to_quantity_for_missing_product_line(
    spark, fact, sample_dir
):
    baseline = next(
        row for row in read_stored_rows(sample_dir, STAGING) if None not in row.values()
    )
    # Synthetic variants of one staged invoice. The price is typical, but not at a high quantity.
    no_product_line = {"product_line": None, "unit_price": Decimal(45), "cogs": None}
    variants = {
        "sound": {},
        "rare gender": {"gender": "Nonbinary"},
        "one unit": no_product_line | {"quantity": 1},
        "many units": no_product_line | {"quantity": 8},
    }
    staging_rows = [
        baseline | overrides | {"invoice_id": name}
        for name, overrides in variants.items()
    ]
    scores = collect_by_key(
        score_invoices(fact, make_dataframe(spark, STAGING, staging_rows))
    )
    assert scores["rare gender"]["anomaly_score"] == pytest.approx(
        scores["sound"]["anomaly_score"]
    )
    assert not scores["one unit"]["is_anomaly"] and scores["many units"]["is_anomaly"]
    assert scores["many units"]["main_reason"] == "price_for_quantity"
