"""Model jobs: overpayment risk scoring, invoice amount anomalies, variance forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import anomalies, forecast, risk
from tallyspark.operators.reconcile import reconcile
from tallyspark.plans.storage import output_folder
from tallyspark.sources.tables import Tables


def overpayment_risk_model(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Train on past audits, store the model, write and return scores for all claims.

    Without audits to learn from there is no model and the scores are empty.
    """
    t = Tables(spark, data_dir)
    out = output_folder(spark, "overpayment_risk_model", out_dir)
    features = risk.claim_features(t.claims, t.invoices).cache()
    model = risk.train(features, risk.labels(t.claims, t.claim_audits))
    if model is not None:
        model.write().overwrite().save(f"{out}/model")
    scores = risk.score(model, features)
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    features.unpersist()
    return spark.read.schema(scores.schema).parquet(f"{out}/scores")


def invoice_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return anomalies.invoice_amount_anomalies(t.claims, t.invoices)


def variance_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    t = Tables(spark, data_dir)
    return forecast.variance_forecast(reconcile(t.claims, t.invoices), horizon)
