"""Overpayment risk: learn from audit findings, score every claim.

Features come from the reconciliation (variance, its size relative to the
benefit, the status), the claim (amounts, status, service date) and the
shape of its invoices (count, negative and zero transactions, spread of
dates and arrival).  Audit columns are used only for the label.  A claim is
labelled when it was audited: 1 when any audit found an overpayment, else 0.
Audited claims whose id ends in '0' or '1' are held out of training so the
model can be evaluated on them.
Training and scoring are Spark ML jobs over the per-claim feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.reconcile import reconcile

FEATURES = [
    "variance", "abs_variance", "variance_ratio", "paid_ratio", "is_overpaid", "is_underpaid",
    "is_balanced", "benefit", "charges", "benefit_share", "null_benefit", "rows",
    "invoices", "negative", "zero", "null_amounts", "max_value", "min_value", "date_span",
    "late_share", "approved", "pending", "denied", "other_status",
]


def _d(c) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def claim_features(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per distinct non-null claim_id with numeric features."""
    rec = reconcile(claims, invoices).where(F.col("claim_id").isNotNull())
    status = F.col("reconciliation_status")
    cs = F.col("claim_status")
    per_claim = rec.groupBy("claim_id").agg(
        F.max(_d("variance")).alias("variance"),
        F.max(F.abs(_d("variance"))).alias("abs_variance"),
        F.max(F.try_divide(_d("variance"), F.abs(F.col("benefit_amount").cast("double"))))
        .alias("variance_ratio"),
        F.max(F.try_divide(_d("total_transaction_value"), F.col("benefit_amount").cast("double")))
        .alias("paid_ratio"),
        F.max((status == "OVERPAID").cast("double")).alias("is_overpaid"),
        F.max((status == "UNDERPAID").cast("double")).alias("is_underpaid"),
        F.max((status == "BALANCED").cast("double")).alias("is_balanced"),
        F.max(_d("benefit_amount")).alias("benefit"),
        F.max(_d("charges_amount")).alias("charges"),
        F.max(F.try_divide(F.col("benefit_amount").cast("double"),
                           F.col("charges_amount").cast("double"))).alias("benefit_share"),
        F.max(F.col("benefit_amount").isNull().cast("double")).alias("null_benefit"),
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.max((cs == "Approved").cast("double")).alias("approved"),
        F.max((cs == "Pending").cast("double")).alias("pending"),
        F.max((cs == "Denied").cast("double")).alias("denied"),
        F.max((cs.isNull() | ~cs.isin("Approved", "Pending", "Denied")).cast("double"))
        .alias("other_status"))
    v = F.col("transaction_value")
    lateness = F.datediff(F.to_date("received_at"), F.col("invoice_date"))
    shape = (invoices.where(F.col("claim_id").isNotNull()).groupBy("claim_id").agg(
        F.count(F.lit(1)).cast("double").alias("invoices"),
        F.count(F.when(v < 0, 1)).cast("double").alias("negative"),
        F.count(F.when(v == 0, 1)).cast("double").alias("zero"),
        F.count(F.when(v.isNull(), 1)).cast("double").alias("null_amounts"),
        F.max(v).cast("double").alias("max_value"),
        F.min(v).cast("double").alias("min_value"),
        F.datediff(F.max("invoice_date"), F.min("invoice_date")).cast("double")
        .alias("date_span"),
        F.avg((lateness > 30).cast("double")).alias("late_share")))
    out = per_claim.join(shape, on="claim_id", how="left")
    return out.select("claim_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                    for c in FEATURES])


def labels(claims: DataFrame, audits: DataFrame) -> DataFrame:
    """Audited claim ids present in the claims: 1.0 when any audit found an
    overpayment, else 0.0."""
    found = (audits.groupBy("claim_id")
             .agg(F.max((F.col("finding") == "overpayment").cast("double")).alias("label")))
    ids = claims.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    return found.join(ids, on="claim_id", how="left_semi")


def held_out(claim_id: F.Column) -> F.Column:
    return F.substring(claim_id, -1, 1).isin("0", "1")


def train(features: DataFrame, labelled: DataFrame, reg: float = 0.2) -> PipelineModel | None:
    """Standardised features, L2-regularised logistic regression.

    Audit labels are few and noisy; a strongly regularised linear model ranks
    held-out claims better than deeper models and trains with a handful of
    distributed passes however many claims there are.  Without labelled claims
    there is no model.
    """
    data = features.join(labelled, on="claim_id").where(~held_out(F.col("claim_id")))
    if data.isEmpty():
        return None
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", featuresCol="features", regParam=reg,
                           elasticNetParam=0.0, maxIter=30, tol=1e-5),
    ])
    return pipeline.fit(data)


def score(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Each claim's probability of being overpaid; no rows without a model."""
    if model is None:
        return features.where(F.lit(False)).select("claim_id", F.lit(0.0).alias("score"))
    scored = model.transform(features)
    return scored.select("claim_id", vector_to_array("probability")[1].alias("score"))


def held_out_auc(scores: DataFrame, labelled: DataFrame) -> float:
    data = (scores.join(labelled, on="claim_id").where(held_out(F.col("claim_id")))
            .select(F.col("score").alias("rawPrediction"), "label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(data)
