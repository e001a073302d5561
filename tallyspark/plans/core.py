"""Reconciliation jobs and their headline summaries.

Each function takes ``(spark, data_dir)``; the ``*_SQL`` constants state the
same result in portable SQL over the tables named ``claims``, ``invoices``,
``patients`` and so on, and serve as independent reference results in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reconcile as rc
from tallyspark.operators import summary as sm
from tallyspark.plans.storage import output_folder, replace_table
from tallyspark.sources.tables import Tables

RECONCILED_CTE = """
WITH totals AS (
  SELECT claim_id,
         CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS total_transaction_value
  FROM invoices GROUP BY claim_id),
joined AS (
  SELECT c.*, CAST(COALESCE(t.total_transaction_value, 0) AS DECIMAL(28,2)) AS tv
  FROM claims c LEFT JOIN totals t ON c.claim_id = t.claim_id),
rec AS (
  SELECT claim_id, patient_id, date_of_service, charges_amount, benefit_amount, claim_status,
         provider_name, insurance_company,
         tv AS total_transaction_value,
         CAST(tv - benefit_amount AS DECIMAL(29,2)) AS variance,
         CASE WHEN tv = benefit_amount THEN 'BALANCED'
              WHEN tv > benefit_amount THEN 'OVERPAID'
              ELSE 'UNDERPAID' END AS reconciliation_status
  FROM joined)
"""

RECONCILED_CLAIMS_SQL = RECONCILED_CTE + "SELECT * FROM rec"

CLAIMS_TABLE_SQL = "SELECT * FROM claims"

INVOICE_TOTALS_SQL = """
SELECT claim_id,
       CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS total_transaction_value
FROM invoices GROUP BY claim_id
"""

CLAIMS_WITH_TOTALS_SQL = RECONCILED_CTE + """
SELECT claim_id, patient_id, date_of_service, charges_amount, benefit_amount, claim_status,
       provider_name, insurance_company, total_transaction_value FROM rec"""

OVERPAID_CLAIMS_SQL = RECONCILED_CTE + "SELECT * FROM rec WHERE reconciliation_status = 'OVERPAID'"

UNDERPAID_CLAIMS_SQL = RECONCILED_CTE + "SELECT * FROM rec WHERE reconciliation_status = 'UNDERPAID'"

CLAIMS_WITHOUT_INVOICES_SQL = """
SELECT claim_id, patient_id, benefit_amount,
       CASE WHEN benefit_amount = 0 THEN 'BALANCED' ELSE 'UNDERPAID' END AS reconciliation_status
FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.claim_id = c.claim_id)
"""

ORPHAN_INVOICES_SQL = """
SELECT i.*, CASE WHEN claim_id IS NULL THEN 'null_claim_id' ELSE 'unknown_claim' END AS reason
FROM invoices i
WHERE claim_id IS NULL OR NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = i.claim_id)
"""

SUMMARY_SELECT = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_claims,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'BALANCED') AS BIGINT) AS balanced,
       COALESCE(CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'BALANCED') AS DOUBLE)
                / NULLIF(COUNT(*), 0) * 100, 0.0) AS balanced_pct,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'OVERPAID') AS BIGINT) AS overpaid,
       COALESCE(CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'OVERPAID') AS DOUBLE)
                / NULLIF(COUNT(*), 0) * 100, 0.0) AS overpaid_pct,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'UNDERPAID') AS BIGINT) AS underpaid,
       COALESCE(CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'UNDERPAID') AS DOUBLE)
                / NULLIF(COUNT(*), 0) * 100, 0.0) AS underpaid_pct,
       CAST(COALESCE(SUM(variance) FILTER (WHERE reconciliation_status = 'OVERPAID'), 0)
            AS DECIMAL(38,2)) AS total_overpaid_amount,
       CAST(ABS(COALESCE(SUM(variance) FILTER (WHERE reconciliation_status = 'UNDERPAID'), 0))
            AS DECIMAL(38,2)) AS total_underpaid_amount
FROM rec
"""

EXECUTIVE_SUMMARY_SQL = RECONCILED_CTE + SUMMARY_SELECT

STATUS_COUNTS_SQL = RECONCILED_CTE + """
SELECT reconciliation_status, CAST(COUNT(*) AS BIGINT) AS count FROM rec
GROUP BY reconciliation_status"""

CLAIM_STATUS_COUNTS_SQL = """
SELECT claim_status, CAST(COUNT(*) AS BIGINT) AS count FROM claims GROUP BY claim_status
"""

CLAIM_STATUS_SUMMARY_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE claim_status = 'Approved') AS BIGINT) AS approved,
       CAST(COUNT(*) FILTER (WHERE claim_status = 'Pending') AS BIGINT) AS pending,
       CAST(COUNT(*) FILTER (WHERE claim_status = 'Denied') AS BIGINT) AS denied
FROM claims
"""

PROVIDER_VARIANCE_SQL = RECONCILED_CTE + """
SELECT provider_name, CAST(COUNT(*) AS BIGINT) AS count,
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance
FROM rec GROUP BY provider_name"""

TOP_PROVIDERS_SQL = RECONCILED_CTE + """,
pv AS (SELECT provider_name, CAST(COUNT(*) AS BIGINT) AS count,
              CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance
       FROM rec GROUP BY provider_name),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_variance DESC,
                                           provider_name ASC NULLS LAST) AS INTEGER) AS rank,
                  provider_name, count, total_variance FROM pv)
SELECT * FROM ranked WHERE rank <= 5"""

INSURER_VARIANCE_SQL = RECONCILED_CTE + """,
iv AS (SELECT insurance_company, CAST(COUNT(*) AS BIGINT) AS count,
              CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance,
              COUNT(variance) AS n
       FROM rec GROUP BY insurance_company)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_variance DESC, insurance_company ASC NULLS LAST)
            AS INTEGER) AS rank,
       insurance_company, count, total_variance,
       CASE WHEN n = 0 THEN NULL ELSE CAST(total_variance AS DOUBLE) / n END AS avg_variance
FROM iv"""

DATASET_PROFILE_SQL = """
SELECT p.n AS patients, c.n AS claims, i.n AS invoices,
       CASE WHEN p.n = 0 THEN NULL ELSE CAST(c.n AS DOUBLE) / p.n END AS claims_per_patient,
       CASE WHEN c.n = 0 THEN NULL ELSE CAST(i.n AS DOUBLE) / c.n END AS invoices_per_claim
FROM (SELECT CAST(COUNT(*) AS BIGINT) n FROM patients) p,
     (SELECT CAST(COUNT(*) AS BIGINT) n FROM claims) c,
     (SELECT CAST(COUNT(*) AS BIGINT) n FROM invoices) i
"""


def reconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.reconcile(t.claims, t.invoices)


def reconcile_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reconcile every claim and write the reconciliation table (replacing it)."""
    path = output_folder(spark, "reconcile_claims", out_dir)
    return replace_table(reconciled(spark, data_dir), f"{path}/reconciliation")


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.invoice_totals(Tables(spark, data_dir).invoices)


def claims_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.claims_with_totals(t.claims, t.invoices)


def overpaid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.overpaid(reconciled(spark, data_dir))


def underpaid_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.underpaid(reconciled(spark, data_dir))


def claims_without_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.claims_without_invoices(t.claims, t.invoices)


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rc.orphan_invoices(t.claims, t.invoices)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.executive_summary(reconciled(spark, data_dir))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.status_counts(reconciled(spark, data_dir))


def claim_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.claim_status_counts(Tables(spark, data_dir).claims)


def claim_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.claim_status_summary(Tables(spark, data_dir).claims)


def provider_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.provider_variance(reconciled(spark, data_dir))


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.top_providers(reconciled(spark, data_dir))


def insurer_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.insurer_variance(reconciled(spark, data_dir))


def reconciliation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.statistics(reconciled(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sm.dataset_profile(t.patients, t.claims, t.invoices)

