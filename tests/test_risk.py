"""The overpayment risk model: scores every claim, ranks held-out audits well."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import risk
from tallyspark.plans import insights, models
from tallyspark.sources.schemas import TABLES
from tallyspark.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_held_out_auc_and_coverage(spark, sf, tmp_path):
    folder = data_dir(sf)
    t = Tables(spark, folder)
    scores = models.overpayment_risk_model(spark, folder, out_dir=str(tmp_path / "m"))
    ids = t.claims.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    assert scores.count() == ids.count() == scores.select("claim_id").distinct().count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = risk.held_out_auc(scores, risk.labels(t.claims, t.claim_audits))
    assert auc >= 0.70, auc
    assert (tmp_path / "m" / "model").exists()


def test_audit_columns_are_not_features(spark):
    t = Tables(spark, data_dir("odd"))
    cols = set(risk.claim_features(t.claims, t.invoices).columns)
    assert not cols & {"finding", "auditor", "audited_on", "note", "audit_id"}


def test_jobs_on_empty_tables(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    scores = models.overpayment_risk_model(spark, str(tmp_path))
    records = insights.claims_nested_export(spark, str(tmp_path))
    assert scores.columns == ["claim_id", "score"] and records.columns[-1] == "invoices"
    assert scores.count() == records.count() == 0
