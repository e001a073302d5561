"""Data-quality jobs: repeated rows and keys, rule checks with quarantine,
near-miss keys, provider spelling variants and deduplicated reconciliation.

The ``*_SQL`` constants give each result in portable SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import quality as q
from tallyspark.plans.storage import output_folder
from tallyspark.sources.tables import Tables

DUPLICATE_INVOICE_ROWS_SQL = """
SELECT invoice_id, claim_id, type_of_bill, transaction_value, invoice_date, payment_status,
       payment_method, CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM invoices
GROUP BY ALL HAVING COUNT(*) > 1
"""

DUPLICATE_CLAIM_KEYS_SQL = """
WITH v AS (SELECT claim_id, patient_id, date_of_service, charges_amount, benefit_amount,
                  claim_status, provider_name, insurance_company, COUNT(*) AS n
           FROM claims WHERE claim_id IS NOT NULL GROUP BY ALL)
SELECT claim_id, CAST(SUM(n) AS BIGINT) AS rows, CAST(COUNT(*) AS BIGINT) AS versions,
       COUNT(*) > 1 AS conflicting,
       CAST(COUNT(DISTINCT benefit_amount) AS BIGINT) AS distinct_benefits
FROM v GROUP BY claim_id HAVING SUM(n) >= 2
"""

CLAIM_VALIDATION_SQL = """
WITH k AS (SELECT claim_id, COUNT(*) AS n FROM claims WHERE claim_id IS NOT NULL
           GROUP BY claim_id),
p AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
checked AS (
  SELECT c.*, list_filter([
      CASE WHEN c.claim_id IS NULL THEN 'null_claim_id' END,
      CASE WHEN k.n > 1 THEN 'repeated_claim_id' END,
      CASE WHEN p.patient_id IS NULL THEN 'unknown_patient' END,
      CASE WHEN c.benefit_amount IS NULL THEN 'null_benefit' END,
      CASE WHEN c.benefit_amount > c.charges_amount THEN 'benefit_above_charges' END,
      CASE WHEN c.claim_status IS NULL OR c.claim_status NOT IN ('Approved', 'Pending', 'Denied')
           THEN 'bad_status' END,
      CASE WHEN c.date_of_service IS NULL THEN 'null_date' END], lambda x: x IS NOT NULL)
    AS issues
  FROM claims c LEFT JOIN k ON c.claim_id = k.claim_id
  LEFT JOIN p ON c.patient_id = p.patient_id)
SELECT * FROM checked WHERE len(issues) > 0
"""

INVOICE_VALIDATION_SQL = """
WITH k AS (SELECT claim_id, MAX(date_of_service) AS latest FROM claims
           WHERE claim_id IS NOT NULL GROUP BY claim_id),
checked AS (
  SELECT i.*, list_filter([
      CASE WHEN i.claim_id IS NULL THEN 'null_claim_id' END,
      CASE WHEN i.claim_id IS NOT NULL AND k.claim_id IS NULL THEN 'unknown_claim' END,
      CASE WHEN i.transaction_value IS NULL THEN 'null_amount' END,
      CASE WHEN i.invoice_date IS NULL THEN 'null_date' END,
      CASE WHEN i.invoice_date < k.latest THEN 'before_service' END,
      CASE WHEN i.type_of_bill IS NULL OR i.type_of_bill NOT IN ('fee', 'procedure payment')
           THEN 'bad_bill_type' END,
      CASE WHEN i.payment_status IS NULL
             OR i.payment_status NOT IN ('Paid', 'Pending', 'Overdue')
           THEN 'bad_payment_status' END], lambda x: x IS NOT NULL) AS issues
  FROM invoices i LEFT JOIN k ON i.claim_id = k.claim_id)
SELECT * FROM checked WHERE len(issues) > 0
"""

NEAR_MISS_CLAIM_KEYS_SQL = r"""
WITH ck AS (SELECT DISTINCT claim_id FROM claims WHERE claim_id IS NOT NULL),
norm_claims AS (
  SELECT upper_ascii AS norm, COUNT(*) AS matches, MIN(claim_id) AS claim_id FROM (
    SELECT claim_id, translate(regexp_replace(claim_id, '[\t\n\x0B\f\r\x{85}\p{Z}-]', '', 'g'),
                               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
             AS upper_ascii FROM ck) GROUP BY upper_ascii),
orphans AS (
  SELECT claim_id AS invoice_claim_id, CAST(COUNT(*) AS BIGINT) AS invoice_rows,
         CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS total_value
  FROM invoices i
  WHERE claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ck WHERE ck.claim_id = i.claim_id)
  GROUP BY claim_id)
SELECT o.invoice_claim_id, n.claim_id, o.invoice_rows, o.total_value
FROM orphans o JOIN norm_claims n
  ON n.norm = translate(regexp_replace(o.invoice_claim_id, '[\t\n\x0B\f\r\x{85}\p{Z}-]', '', 'g'),
                        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE n.matches = 1
"""

RECONCILE_DEDUPLICATED_SQL = """
WITH claims_d AS (SELECT DISTINCT * FROM claims),
inv_d AS (SELECT DISTINCT invoice_id, claim_id, type_of_bill, transaction_value, invoice_date,
                          payment_status, payment_method FROM invoices),
totals AS (SELECT claim_id,
                  CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS tv
           FROM inv_d GROUP BY claim_id),
joined AS (SELECT c.*, CAST(COALESCE(t.tv, 0) AS DECIMAL(28,2)) AS tv
           FROM claims_d c LEFT JOIN totals t ON c.claim_id = t.claim_id)
SELECT claim_id, patient_id, date_of_service, charges_amount, benefit_amount, claim_status,
       provider_name, insurance_company, tv AS total_transaction_value,
       CAST(tv - benefit_amount AS DECIMAL(29,2)) AS variance,
       CASE WHEN tv = benefit_amount THEN 'BALANCED' WHEN tv > benefit_amount THEN 'OVERPAID'
            ELSE 'UNDERPAID' END AS reconciliation_status
FROM joined
"""



def duplicate_invoice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_invoice_rows(Tables(spark, data_dir).invoices)


def duplicate_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_claim_keys(Tables(spark, data_dir).claims)


def _split_write(checked: DataFrame, out: str) -> None:
    """Passing rows to ``clean``, failing rows with their issues to ``quarantine``.

    The checked rows are persisted for the two writes so the checks (and
    their joins) run once.
    """
    checked = checked.persist()
    checked.where(F.size("issues") == 0).drop("issues").write.mode("overwrite").parquet(
        f"{out}/clean")
    checked.where(F.size("issues") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.unpersist()


def claim_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check claims; write clean and quarantined claims; return the failing rows."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, "claim_validation", out_dir)
    _split_write(q.check_claims(t.claims, t.patients), out)
    return spark.read.parquet(f"{out}/quarantine")


def invoice_validation(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Check invoices; write clean and quarantined rows; return the failing rows."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, "invoice_validation", out_dir)
    _split_write(q.check_invoices(t.invoices, t.claims), out)
    return spark.read.parquet(f"{out}/quarantine")


def near_miss_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return q.near_miss_claim_keys(t.invoices, t.claims)


def provider_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.provider_name_variants(Tables(spark, data_dir).claims)


def reconcile_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return q.reconcile_deduplicated(t.claims, t.invoices)
