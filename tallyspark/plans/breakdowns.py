"""Breakdown jobs: reconciliation figures grouped by patient, state, provider,
insurer, month or status, and profiles of the raw invoice and claim tables.

The ``*_SQL`` constants give each result in portable SQL over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import breakdowns as bd
from tallyspark.plans.core import RECONCILED_CTE, reconciled
from tallyspark.sources.schemas import CLAIM_COLUMNS, INVOICE_COLUMNS
from tallyspark.sources.tables import Tables

PATIENT_RECONCILIATION_SQL = RECONCILED_CTE + """
SELECT patient_id, CAST(COUNT(*) AS BIGINT) AS claims,
       CAST(COALESCE(SUM(benefit_amount), 0) AS DECIMAL(28,2)) AS total_benefit,
       CAST(COALESCE(SUM(total_transaction_value), 0) AS DECIMAL(38,2)) AS total_paid,
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'OVERPAID') AS BIGINT) AS overpaid_claims,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'UNDERPAID') AS BIGINT) AS underpaid_claims
FROM rec WHERE patient_id IS NOT NULL GROUP BY patient_id"""

STATE_PLAN_VARIANCE_SQL = RECONCILED_CTE + """
SELECT p.state, p.insurance_plan, CAST(COUNT(*) AS BIGINT) AS claims,
       CAST(COALESCE(SUM(r.variance), 0) AS DECIMAL(38,2)) AS total_variance,
       CAST(COUNT(*) FILTER (WHERE r.reconciliation_status = 'OVERPAID') AS BIGINT) AS overpaid,
       CAST(COUNT(*) FILTER (WHERE r.reconciliation_status = 'UNDERPAID') AS BIGINT) AS underpaid
FROM rec r LEFT JOIN patients p ON r.patient_id = p.patient_id
GROUP BY p.state, p.insurance_plan"""

PROVIDER_INSURER_ROLLUP_SQL = RECONCILED_CTE + """
SELECT 'provider_insurer' AS level, provider_name, insurance_company,
       CAST(COUNT(*) AS BIGINT) AS claims,
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance
FROM rec GROUP BY provider_name, insurance_company
UNION ALL
SELECT 'provider', provider_name, NULL, CAST(COUNT(*) AS BIGINT),
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2))
FROM rec GROUP BY provider_name
UNION ALL
SELECT 'insurer', NULL, insurance_company, CAST(COUNT(*) AS BIGINT),
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2))
FROM rec GROUP BY insurance_company
UNION ALL
SELECT 'all', NULL, NULL, CAST(COUNT(*) AS BIGINT),
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2))
FROM rec"""

CLAIM_STATUS_CROSSTAB_SQL = RECONCILED_CTE + """
SELECT claim_status,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'BALANCED') AS BIGINT) AS balanced,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'OVERPAID') AS BIGINT) AS overpaid,
       CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'UNDERPAID') AS BIGINT) AS underpaid,
       CAST(COUNT(*) AS BIGINT) AS total
FROM rec GROUP BY claim_status"""

MONTHLY_VARIANCE_TREND_SQL = RECONCILED_CTE + """,
m AS (SELECT insurance_company, CAST(date_trunc('month', date_of_service) AS DATE) AS month,
             CAST(COUNT(*) AS BIGINT) AS claims,
             CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance
      FROM rec WHERE date_of_service IS NOT NULL GROUP BY 1, 2)
SELECT a.insurance_company, a.month, a.claims, a.total_variance,
       CAST(a.total_variance - b.total_variance AS DECIMAL(38,2)) AS change
FROM m a LEFT JOIN m b
  ON a.insurance_company IS NOT DISTINCT FROM b.insurance_company
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

PAYMENT_METHOD_MIX_SQL = """
SELECT payment_method, payment_status, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS total_value,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM invoices) AS share
FROM invoices GROUP BY payment_method, payment_status
"""

BILL_TYPE_BREAKDOWN_SQL = """
WITH k AS (SELECT DISTINCT claim_id FROM claims WHERE claim_id IS NOT NULL)
SELECT i.type_of_bill, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(i.transaction_value), 0) AS DECIMAL(28,2)) AS total_value,
       CAST(COUNT(*) FILTER (WHERE k.claim_id IS NOT NULL) AS BIGINT) AS matched_rows,
       CAST(COALESCE(SUM(i.transaction_value) FILTER (WHERE k.claim_id IS NOT NULL), 0)
            AS DECIMAL(28,2)) AS matched_value
FROM invoices i LEFT JOIN k ON i.claim_id = k.claim_id
GROUP BY i.type_of_bill
"""

INVOICE_LAG_STATS_SQL = """
WITH pairs AS (
  SELECT c.provider_name, CAST(i.invoice_date - c.date_of_service AS INTEGER) AS lag
  FROM claims c JOIN invoices i ON c.claim_id = i.claim_id
  WHERE c.date_of_service IS NOT NULL AND i.invoice_date IS NOT NULL),
r AS (SELECT provider_name, lag,
             ROW_NUMBER() OVER (PARTITION BY provider_name ORDER BY lag) AS rn,
             COUNT(*) OVER (PARTITION BY provider_name) AS n
      FROM pairs)
SELECT provider_name, CAST(COUNT(*) AS BIGINT) AS pairs, CAST(MIN(lag) AS INTEGER) AS min_lag,
       CAST(MIN(lag) FILTER (WHERE rn * 2 >= n) AS INTEGER) AS median_lag,
       AVG(CAST(lag AS DOUBLE)) AS mean_lag, CAST(MAX(lag) AS INTEGER) AS max_lag
FROM r GROUP BY provider_name
"""

DAILY_CLAIM_CALENDAR_SQL = """
WITH b AS (SELECT MIN(date_of_service) AS lo, MAX(date_of_service) AS hi FROM claims),
days AS (SELECT CAST(d AS DATE) AS day FROM b,
         range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY,
               INTERVAL 1 DAY) t(d) WHERE b.lo IS NOT NULL),
agg AS (SELECT date_of_service AS day, COUNT(*) AS n,
               SUM(charges_amount) AS ch, SUM(benefit_amount) AS be
        FROM claims WHERE date_of_service IS NOT NULL GROUP BY date_of_service)
SELECT days.day, CAST(COALESCE(agg.n, 0) AS BIGINT) AS claims,
       CAST(COALESCE(agg.ch, 0) AS DECIMAL(28,2)) AS total_charges,
       CAST(COALESCE(agg.be, 0) AS DECIMAL(28,2)) AS total_benefit
FROM days LEFT JOIN agg ON days.day = agg.day
"""

TOP_OVERPAID_CLAIMS_SQL = RECONCILED_CTE + """,
o AS (SELECT * FROM rec WHERE reconciliation_status = 'OVERPAID'),
t AS (SELECT variance FROM o ORDER BY variance DESC LIMIT 100)
SELECT claim_id, provider_name, insurance_company, benefit_amount, total_transaction_value,
       variance
FROM o WHERE variance >= (SELECT MIN(variance) FROM t)"""

FANOUT_HISTOGRAM_SQL = """
WITH pk AS (SELECT DISTINCT patient_id AS k FROM patients WHERE patient_id IS NOT NULL),
cp AS (SELECT pk.k, COUNT(c.patient_id) AS children
       FROM pk LEFT JOIN claims c ON c.patient_id = pk.k GROUP BY pk.k),
ck AS (SELECT DISTINCT claim_id AS k FROM claims WHERE claim_id IS NOT NULL),
ic AS (SELECT ck.k, COUNT(i.claim_id) AS children
       FROM ck LEFT JOIN invoices i ON i.claim_id = ck.k GROUP BY ck.k)
SELECT 'claims_per_patient' AS relation, CAST(children AS BIGINT) AS children,
       CAST(COUNT(*) AS BIGINT) AS parents FROM cp GROUP BY children
UNION ALL
SELECT 'invoices_per_claim', CAST(children AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM ic GROUP BY children
"""

VARIANCE_HISTOGRAM_SQL = RECONCILED_CTE + """
SELECT CAST(FLOOR(variance / 100) * 100 AS DECIMAL(38,2)) AS bucket_low,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(variance), 0) AS DECIMAL(38,2)) AS total_variance
FROM rec GROUP BY 1"""


def _profile_sql() -> str:
    parts = []
    for table, cols in (("claims", CLAIM_COLUMNS), ("invoices", INVOICE_COLUMNS)):
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(COUNT(*) AS BIGINT) AS rows, "
                f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, "
                f"CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()

LATE_INVOICES_SQL = """
SELECT invoice_id, claim_id, invoice_date, received_at,
       CAST(FLOOR((epoch_us(received_at) - epoch_us(CAST(invoice_date AS TIMESTAMP)))
                  / 86400000000.0) AS INTEGER) AS days_late
FROM invoices
WHERE invoice_date IS NOT NULL
  AND epoch_us(received_at) - epoch_us(CAST(invoice_date AS TIMESTAMP)) > 30 * 86400000000
"""

INVOICE_AGING_SQL = """
SELECT payment_status,
       CASE WHEN DATE '2026-01-01' - invoice_date <= 30 THEN '0-30'
            WHEN DATE '2026-01-01' - invoice_date <= 60 THEN '31-60'
            WHEN DATE '2026-01-01' - invoice_date <= 90 THEN '61-90'
            ELSE '91+' END AS bucket,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS total_value
FROM invoices
WHERE payment_status IN ('Pending', 'Overdue') AND invoice_date IS NOT NULL
  AND invoice_date <= DATE '2026-01-01'
GROUP BY 1, 2
"""

AUDIT_FINDINGS_BY_PROVIDER_SQL = """
WITH p AS (SELECT DISTINCT claim_id, provider_name FROM claims WHERE claim_id IS NOT NULL)
SELECT p.provider_name, CAST(COUNT(*) AS BIGINT) AS audits,
       CAST(COUNT(*) FILTER (WHERE a.finding = 'overpayment') AS BIGINT) AS overpayment,
       CAST(COUNT(*) FILTER (WHERE a.finding = 'underpayment') AS BIGINT) AS underpayment,
       CAST(COUNT(*) FILTER (WHERE a.finding = 'no_issue') AS BIGINT) AS no_issue,
       CAST(COUNT(*) FILTER (WHERE a.finding = 'inconclusive') AS BIGINT) AS inconclusive,
       CAST(COUNT(*) FILTER (WHERE a.finding IN ('overpayment', 'underpayment')) AS DOUBLE)
         / COUNT(*) AS hit_rate
FROM claim_audits a LEFT JOIN p ON a.claim_id = p.claim_id
GROUP BY p.provider_name
"""


def patient_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.patient_reconciliation(reconciled(spark, data_dir))


def state_plan_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.state_plan_variance(reconciled(spark, data_dir), Tables(spark, data_dir).patients)


def provider_insurer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.provider_insurer_rollup(reconciled(spark, data_dir))


def claim_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.claim_status_crosstab(reconciled(spark, data_dir))


def monthly_variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.monthly_variance_trend(reconciled(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.payment_method_mix(Tables(spark, data_dir).invoices)


def bill_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.bill_type_breakdown(t.invoices, t.claims)


def invoice_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.invoice_lag_stats(t.claims, t.invoices)


def daily_claim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.daily_claim_calendar(Tables(spark, data_dir).claims)


def top_overpaid_claims(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return bd.top_overpaid_claims(reconciled(spark, data_dir), k)


def fanout_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.fanout_histogram(t.patients, t.claims, t.invoices)


def variance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.variance_histogram(reconciled(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.column_profile({"claims": t.claims, "invoices": t.invoices})


def late_invoices(spark: SparkSession, data_dir: str, threshold_days: int = 30) -> DataFrame:
    return bd.late_invoices(Tables(spark, data_dir).invoices, threshold_days)


def invoice_aging(spark: SparkSession, data_dir: str,
                  as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return bd.invoice_aging(Tables(spark, data_dir).invoices, as_of)


def audit_findings_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.audit_findings_by_provider(t.claim_audits, t.claims)


AUDIT_FINDING_AGREEMENT_SQL = RECONCILED_CTE + """,
s AS (SELECT DISTINCT claim_id, reconciliation_status FROM rec WHERE claim_id IS NOT NULL),
a AS (SELECT audit_id, auditor, finding,
             MAX(CASE WHEN s.claim_id IS NOT NULL THEN 1 ELSE 0 END) AS known,
             MAX(CASE WHEN s.reconciliation_status = CASE finding
                      WHEN 'overpayment' THEN 'OVERPAID' WHEN 'underpayment' THEN 'UNDERPAID'
                      WHEN 'no_issue' THEN 'BALANCED' END THEN 1 ELSE 0 END) AS agree
      FROM claim_audits c LEFT JOIN s ON c.claim_id = s.claim_id
      GROUP BY audit_id, auditor, finding)
SELECT auditor, CAST(COUNT(*) AS BIGINT) AS audits,
       CAST(COUNT(*) FILTER (WHERE known = 1) AS BIGINT) AS matched_audits,
       CAST(COUNT(*) FILTER (WHERE finding = 'inconclusive') AS BIGINT) AS inconclusive,
       CAST(COUNT(*) FILTER (WHERE agree = 1) AS BIGINT) AS agreeing,
       CAST(COUNT(*) FILTER (WHERE agree = 1) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE known = 1 AND finding <> 'inconclusive'), 0)
         AS agreement_rate
FROM a GROUP BY auditor"""

SETTLED_RECONCILIATION_SQL = """
WITH totals AS (
  SELECT claim_id, CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS tv
  FROM invoices WHERE payment_status = 'Paid' GROUP BY claim_id),
open AS (
  SELECT claim_id, COALESCE(SUM(transaction_value), 0) AS ov FROM invoices
  WHERE claim_id IS NOT NULL AND (payment_status <> 'Paid' OR payment_status IS NULL)
  GROUP BY claim_id),
j AS (SELECT c.*, CAST(COALESCE(t.tv, 0) AS DECIMAL(28,2)) AS tv,
             CAST(COALESCE(o.ov, 0) AS DECIMAL(28,2)) AS ov
      FROM claims c LEFT JOIN totals t ON c.claim_id = t.claim_id
      LEFT JOIN open o ON c.claim_id = o.claim_id)
SELECT claim_id, patient_id, date_of_service, charges_amount, benefit_amount, claim_status,
       provider_name, insurance_company, tv AS total_transaction_value,
       CAST(tv - benefit_amount AS DECIMAL(29,2)) AS variance,
       CASE WHEN tv = benefit_amount THEN 'BALANCED' WHEN tv > benefit_amount THEN 'OVERPAID'
            ELSE 'UNDERPAID' END AS reconciliation_status,
       ov AS unsettled_value
FROM j
"""


def audit_finding_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.audit_finding_agreement(t.claim_audits, reconciled(spark, data_dir))


def settled_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bd.settled_reconciliation(t.claims, t.invoices)


PROVIDER_OVERPAYMENT_TREND_SQL = RECONCILED_CTE + """,
m AS (SELECT provider_name, CAST(date_trunc('month', date_of_service) AS DATE) AS month,
             CAST(COUNT(*) AS BIGINT) AS claims,
             CAST(COUNT(*) FILTER (WHERE reconciliation_status = 'OVERPAID') AS BIGINT) AS overpaid
      FROM rec WHERE date_of_service IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, CAST(overpaid AS DOUBLE) / claims AS overpaid_share FROM m)
SELECT a.provider_name, a.month, a.claims, a.overpaid, a.overpaid_share,
       a.overpaid_share - b.overpaid_share AS share_change
FROM s a LEFT JOIN s b
  ON a.provider_name IS NOT DISTINCT FROM b.provider_name
 AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""


def provider_overpayment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.provider_overpayment_trend(reconciled(spark, data_dir))
