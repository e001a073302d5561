"""Graph, approximate, sampling and nested-record jobs.

The ``*_SQL`` constants give exact results in portable SQL where one exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import approx, graphs, nested
from tallyspark.plans.core import reconciled
from tallyspark.plans.storage import output_folder
from tallyspark.sources.tables import Tables

APPROX_TOP_INVOICE_CLAIMS_SQL = """
SELECT claim_id, CAST(COUNT(*) AS BIGINT) AS est_rows FROM invoices
WHERE claim_id IS NOT NULL GROUP BY claim_id
HAVING COUNT(*) >= 0.001 * (SELECT COUNT(*) FROM invoices)
"""


def duplicate_claim_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.duplicate_claim_groups(Tables(spark, data_dir).claims)


def provider_patient_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.provider_patient_components(Tables(spark, data_dir).claims)


def approx_distinct_patients_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_patients_per_provider(Tables(spark, data_dir).claims)


def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_variance_quantiles(reconciled(spark, data_dir))


def approx_top_invoice_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_invoice_claims(Tables(spark, data_dir).invoices)


def audit_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                 seed: int = 7) -> DataFrame:
    return approx.audit_sample(reconciled(spark, data_dir), fraction, seed)


def patient_360(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return nested.patient_360(t.patients, reconciled(spark, data_dir))


def claims_nested_export(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write each claim with its invoices, partitioned by service month.

    Claims are gathered by month first, large months in several parts, so that
    a month has few files.
    """
    t = Tables(spark, data_dir)
    out = output_folder(spark, "claims_nested_export", out_dir)
    path = f"{out}/claims_nested"
    records = (nested.claims_with_invoices(t.claims, t.invoices)
               .withColumn("service_month", F.date_format("date_of_service", "yyyy-MM")))
    (records.hint("rebalance", F.col("service_month"))
     .write.mode("overwrite").partitionBy("service_month").parquet(path))
    return spark.read.schema(records.schema).parquet(path).drop("service_month")
