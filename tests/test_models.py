"""Anomaly flags on planted outliers, and the trend forecast against numpy."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pyarrow.parquet as pq

from tallyspark.operators import anomalies, forecast
from tallyspark.plans import models
from tallyspark.sources.schemas import CLAIMS, INVOICES
from tests.conftest import data_dir


def test_planted_outliers_are_flagged(spark):
    # Made-up claims and transactions: ordinary amounts near 100 plus two outliers.
    d = decimal.Decimal
    claims = spark.createDataFrame(
        [(f"C{i:06d}", "P0001", dt.date(2024, 1, 1), d("500.00"), d("400.00"), "Approved",
          "Clinic A", "Ins") for i in range(40)], CLAIMS)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        v = d(f"{100 + rng.normal(0, 5):.2f}")
        rows.append((f"I{i:07d}", f"C{i % 40:06d}", "fee", v, dt.date(2024, 1, 5), "Paid",
                     "ACH", dt.datetime(2024, 1, 6)))
    rows.append(("IOUT0001", "C000001", "fee", d("5000.00"), dt.date(2024, 1, 5), "Paid", "ACH",
                 dt.datetime(2024, 1, 6)))
    rows.append(("IOUT0002", "C000002", "fee", d("-900.00"), dt.date(2024, 1, 5), "Paid", "ACH",
                 dt.datetime(2024, 1, 6)))
    flagged = anomalies.invoice_amount_anomalies(claims, spark.createDataFrame(rows, INVOICES))
    ids = {r.invoice_id for r in flagged.collect()}
    assert {"IOUT0001", "IOUT0002"} <= ids
    assert len(ids) <= 6


def test_outlier_in_a_small_claim(spark):
    # Made-up transactions: the group spreads widely, the claims hold three alike each.
    d = decimal.Decimal
    rows = [(f"I{i:07d}", f"C{i // 3:06d}", None, d(f"{100 * (i // 3 % 9)}.00") + i % 3, dt.date(2024, 1, 5), "Paid", "ACH",
             dt.datetime(2024, 1, 6)) for i in range(270)]
    rows[4] = (*rows[4][:3], d("1900.00"), *rows[4][4:])
    flagged = anomalies.invoice_amount_anomalies(spark.createDataFrame([], CLAIMS), spark.createDataFrame(rows, INVOICES))
    assert [r.invoice_id for r in flagged.collect()] == ["I0000004"]


def test_anomalies_run_on_tables(spark):
    out = models.invoice_amount_anomalies(spark, data_dir("odd"))
    n = out.count()
    total = pq.read_metadata(f"{data_dir('odd')}/invoices.parquet").num_rows
    assert 0 < n < total * 0.2


def _series(spark, series):
    """Reconciled rows with one claim per insurer and month from January 2023 on; amounts are made up for the test."""
    rows = [(name, dt.date(2023 + at // 12, at % 12 + 1, 9), decimal.Decimal(f"{value:.2f}"))
            for name, values in series.items() for at, value in enumerate(values) if value is not None]
    return spark.createDataFrame(rows, "insurance_company string, date_of_service date, variance decimal(29,2)")


def test_forecast_is_the_median_of_pairwise_slopes(spark):
    draw = np.random.default_rng(5)
    series = {None: [5.0], "gap": [100.0, None, 300.0, 450.0, 500.0], "flat": [*draw.normal(0, 9, 24)],
              "rising": [*(np.arange(20) * 7 + draw.normal(0, 9, 20))]}
    for row in forecast.variance_forecast(_series(spark, series)).collect():
        values = np.array([value or 0.0 for value in series[row.insurance_company]]).round(2)
        slopes = [(values[b] - values[a]) / (b - a) for a in range(len(values)) for b in range(a + 1, len(values))]
        low, slope, high = np.quantile(slopes, [0.25, 0.5, 0.75]) if slopes else (0, 0, 0)
        slope = slope if low * high > 0 else 0.0
        level = np.median(values - slope * np.arange(len(values)))
        assert abs(row.forecast_variance - (level + slope * (len(values) - 1 + row.step))) < 0.02, row
        assert row.history_months == len(values) and row.lower <= row.forecast_variance <= row.upper


def test_forecast_beats_the_median_month_on_held_back_months(spark):
    """The last three months are held back, and one extreme month is planted in each history."""
    draw = np.random.default_rng(6)
    series = {f"{slope}": slope * np.arange(27) + draw.normal(0, 300, 27) for slope in (-200, -50, 0, 80, 300)}
    for values in series.values():
        values[4] = 5_000_000
    found = forecast.variance_forecast(_series(spark, {name: values[:24] for name, values in series.items()})).collect()
    own = sum(abs(row.forecast_variance - series[row.insurance_company][23 + row.step]) for row in found)
    median = sum(abs(np.median(values[:24]) - value) for values in series.values() for value in values[24:])
    assert len(found) == 15 and own < 0.5 * median
    assert all(row.upper - row.lower < 5_000 for row in found)
