"""Jobs that follow a reconciliation: recovery, explanations, month ends, open amounts and audit files.

The ``*_SQL`` constants give each exactly defined result in portable SQL over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import causes as cs
from tallyspark.operators import outstanding as os_
from tallyspark.operators import positions as ps
from tallyspark.operators import recovery as rv
from tallyspark.operators import reconcile as rc
from tallyspark.plans.core import RECONCILED_CTE, reconciled
from tallyspark.plans.history import LATEST_CTE
from tallyspark.plans.storage import output_folder, replace_table
from tallyspark.sources.schemas import CLAIM_COLUMNS
from tallyspark.sources.tables import Tables

PAYER_RECOVERY_QUEUE_SQL = RECONCILED_CTE + """,
entries AS (
  SELECT RANK() OVER (ORDER BY variance DESC) AS queue_rank, claim_id, provider_name, insurance_company,
         benefit_amount, variance AS recoverable_amount, ROW_NUMBER() OVER () AS entry
  FROM rec WHERE reconciliation_status = 'OVERPAID'),
running AS (
  SELECT *, SUM(COALESCE(transaction_value, 0)) OVER (PARTITION BY claim_id ORDER BY place) AS total
  FROM (SELECT claim_id, invoice_id, invoice_date, transaction_value,
               ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY invoice_date NULLS LAST, received_at, invoice_id,
                                  COALESCE(transaction_value, 0)) AS place
        FROM invoices)),
onward AS (
  SELECT *, MIN(total) OVER (PARTITION BY claim_id ORDER BY place ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS low
  FROM running)
SELECT e.queue_rank, e.claim_id, e.provider_name, e.insurance_company, e.benefit_amount, e.recoverable_amount,
       o.invoice_id, o.invoice_date, o.transaction_value
FROM entries e LEFT JOIN onward o ON o.claim_id = e.claim_id AND o.transaction_value > 0 AND o.low > e.benefit_amount
"""

VARIANCE_CAUSES_SQL = LATEST_CTE.format(where="") + """,
totals AS (SELECT claim_id, SUM(transaction_value) AS tv, COUNT(*) AS n FROM invoices WHERE claim_id IS NOT NULL GROUP BY claim_id),
once AS (
  SELECT claim_id, COALESCE(SUM(transaction_value), 0) AS tv
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM invoices) GROUP BY claim_id),
keys AS (
  SELECT UPPER(REGEXP_REPLACE(claim_id, '[\\s-]', '', 'g')) AS norm, MIN(claim_id) AS claim_id
  FROM (SELECT DISTINCT claim_id FROM claims WHERE claim_id IS NOT NULL) GROUP BY norm HAVING COUNT(*) = 1),
misspelt AS (
  SELECT k.claim_id, SUM(COALESCE(t.tv, 0)) AS tv
  FROM totals t JOIN keys k ON UPPER(REGEXP_REPLACE(t.claim_id, '[\\s-]', '', 'g')) = k.norm
  WHERE t.claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL) GROUP BY k.claim_id),
rec AS (
  SELECT c.claim_id, c.benefit_amount, CAST(COALESCE(t.tv, 0) AS DECIMAL(28,2)) AS total, t.n,
         l.last_change = 'DELETE' AS withdrawn, COALESCE(l.latest_benefit, c.benefit_amount) AS changed,
         o.tv AS once, m.tv AS misspelt
  FROM claims c LEFT JOIN totals t ON t.claim_id = c.claim_id LEFT JOIN latest l ON l.claim_id = c.claim_id
       LEFT JOIN once o ON o.claim_id = c.claim_id LEFT JOIN misspelt m ON m.claim_id = c.claim_id)
SELECT claim_id, benefit_amount, total AS total_transaction_value, CAST(total - benefit_amount AS DECIMAL(29,2)) AS variance,
       CASE WHEN total > benefit_amount THEN 'OVERPAID' ELSE 'UNDERPAID' END AS reconciliation_status,
       LIST_FILTER([CASE WHEN benefit_amount IS NULL THEN 'unknown_benefit' END, CASE WHEN withdrawn THEN 'withdrawn' END,
                    CASE WHEN withdrawn IS NOT TRUE AND changed = total THEN 'changed_benefit' END,
                    CASE WHEN n IS NULL THEN 'no_invoices' END, CASE WHEN once = benefit_amount THEN 'repeated_invoices' END,
                    CASE WHEN total + misspelt = benefit_amount THEN 'misspelled_key' END,
                    CASE WHEN EXISTS (SELECT 1 FROM invoices i WHERE i.claim_id = rec.claim_id
                                      AND i.transaction_value = total - benefit_amount) THEN 'one_transaction' END],
                   lambda x: x IS NOT NULL) AS causes
FROM rec WHERE total IS DISTINCT FROM benefit_amount
"""

AUDIT_CASE_FILE_SQL = RECONCILED_CTE + """
SELECT r.* EXCLUDE (total_transaction_value, variance, reconciliation_status), a.audit_id, a.audited_on, a.auditor, a.finding,
       a.note, r.total_transaction_value, r.variance, r.reconciliation_status
FROM rec r JOIN claim_audits a ON a.claim_id = r.claim_id
"""


def payer_recovery_queue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write overpaid claims with the transactions that overpaid them, the largest amounts first, and return them."""
    out = output_folder(spark, "payer_recovery_queue", out_dir)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = replace_table(rv.ranked_entries(reconciled(spark, data_dir), partitions), f"{out}/entries")
    causes = replace_table(rv.overpaying_transactions(entries, Tables(spark, data_dir).invoices), f"{out}/causes")
    return replace_table(rv.recovery_queue(entries, causes).orderBy("queue_rank", "claim_id", "invoice_date"), f"{out}/queue")


def variance_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbalanced claim with the faults and changes that explain its variance exactly."""
    t = Tables(spark, data_dir)
    return cs.variance_causes(t.claims, t.invoices, t.claim_updates)


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation figures as known at the end of every month."""
    t = Tables(spark, data_dir)
    return ps.month_end_positions(t.claims, t.claim_updates, t.invoices)


def outstanding_payments_estimate(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Per insurer and service month, how much is still to be invoiced at ``as_of``."""
    t = Tables(spark, data_dir)
    return os_.outstanding_payments(t.claims, t.invoices, as_of)


def audit_case_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited claims with their audits' columns and their reconciliation, one row per audit and claims row."""
    t = Tables(spark, data_dir)
    audited = t.claims.join(t.claim_audits, "claim_id")
    further = [c for c in t.claim_audits.columns if c != "claim_id"]
    return rc.reconcile(audited.select(*[F.col(c) for c in CLAIM_COLUMNS + further]), t.invoices)
