"""Jobs for finance teams and researchers: offsets, corrected variances, waits and de-identified extracts.

The ``*_SQL`` constants give each exactly defined result in portable SQL over the tables.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import bridge as br
from tallyspark.operators import deidentify as di
from tallyspark.operators import offsets as of
from tallyspark.operators import waits as wt
from tallyspark.operators.quality import reconcile_deduplicated
from tallyspark.plans.history import LATEST_CTE
from tallyspark.plans.quality import NEAR_MISS_CLAIM_KEYS_SQL, RECONCILE_DEDUPLICATED_SQL
from tallyspark.plans.storage import output_folder, replace_table
from tallyspark.sources.tables import Tables

RECOUPMENT_OFFSETS_SQL = f"""
WITH rec AS ({RECONCILE_DEDUPLICATED_SQL}),
amounts AS (
  SELECT provider_name, insurance_company, claim_id, variance > 0 AS owes, ABS(variance) AS amount,
         SUM(ABS(variance)) OVER (PARTITION BY provider_name, insurance_company, variance > 0
                                  ORDER BY date_of_service NULLS LAST, claim_id) AS upto
  FROM rec
  WHERE provider_name IS NOT NULL AND insurance_company IS NOT NULL AND variance <> 0
    AND claim_id IN (SELECT claim_id FROM rec GROUP BY claim_id HAVING COUNT(*) = 1))
SELECT o.provider_name, o.insurance_company, o.claim_id AS overpaid_claim_id, u.claim_id AS underpaid_claim_id,
       CAST(LEAST(o.upto, u.upto) - GREATEST(o.upto - o.amount, u.upto - u.amount) AS DECIMAL(29,2)) AS amount
FROM amounts o JOIN amounts u USING (provider_name, insurance_company)
WHERE o.owes AND NOT u.owes AND LEAST(o.upto, u.upto) > GREATEST(o.upto - o.amount, u.upto - u.amount)
"""

VARIANCE_BRIDGE_SQL = LATEST_CTE.format(where="") + f""",
near AS ({NEAR_MISS_CLAIM_KEYS_SQL}),
contents AS (SELECT DISTINCT * EXCLUDE (received_at) FROM invoices),
recorded AS (SELECT claim_id, SUM(transaction_value) AS tv FROM invoices GROUP BY claim_id),
once AS (SELECT claim_id, SUM(transaction_value) AS tv FROM contents GROUP BY claim_id),
respelled AS (
  SELECT COALESCE(n.claim_id, c.claim_id) AS claim_id, SUM(transaction_value) AS tv
  FROM contents c LEFT JOIN near n ON n.invoice_claim_id = c.claim_id GROUP BY 1),
first_figure AS (
  SELECT insurance_company, SUM(COALESCE(r.tv, 0) - benefit_amount) AS recorded
  FROM claims LEFT JOIN recorded r USING (claim_id) GROUP BY insurance_company),
others AS (
  SELECT insurance_company, SUM(COALESCE(o.tv, 0) - benefit_amount) AS dedup, SUM(COALESCE(m.tv, 0) - benefit_amount) AS respelled,
         SUM(CASE WHEN l.last_change IS DISTINCT FROM 'DELETE'
                  THEN COALESCE(m.tv, 0) - COALESCE(l.latest_benefit, benefit_amount) END) AS corrected
  FROM (SELECT DISTINCT * FROM claims) LEFT JOIN once o USING (claim_id) LEFT JOIN respelled m USING (claim_id)
       LEFT JOIN latest l USING (claim_id)
  GROUP BY insurance_company)
SELECT f.insurance_company, COALESCE(recorded, 0) AS recorded_variance,
       COALESCE(dedup, 0) - COALESCE(recorded, 0) AS repeats_effect,
       COALESCE(respelled, 0) - COALESCE(dedup, 0) AS misspelled_keys_effect,
       COALESCE(corrected, 0) - COALESCE(respelled, 0) AS updates_effect, COALESCE(corrected, 0) AS corrected_variance
FROM first_figure f JOIN others o ON f.insurance_company IS NOT DISTINCT FROM o.insurance_company
"""

DAYS_UNTIL_PAID_SQL = """
WITH due AS (
  SELECT claim_id, insurance_company, date_of_service, benefit_amount FROM claims
  WHERE date_of_service <= DATE '2025-10-01' AND benefit_amount > 0
    AND claim_id IN (SELECT claim_id FROM claims GROUP BY claim_id HAVING COUNT(*) = 1)),
received AS (
  SELECT claim_id, CAST(received_at AS DATE) AS received_on,
         SUM(transaction_value) OVER (PARTITION BY claim_id ORDER BY CAST(received_at AS DATE)) AS total
  FROM invoices WHERE CAST(received_at AS DATE) <= DATE '2025-10-01'),
waits AS (
  SELECT insurance_company, COUNT(r.received_on) > 0 AS paid,
         GREATEST(0, COALESCE(MIN(r.received_on), DATE '2025-10-01') - date_of_service) AS days
  FROM due d LEFT JOIN received r ON r.claim_id = d.claim_id AND r.total >= d.benefit_amount
  GROUP BY d.claim_id, insurance_company, date_of_service),
counts AS (
  SELECT insurance_company, days, COUNT(*) FILTER (paid) AS paid_claims,
         CAST(SUM(COUNT(*)) OVER (PARTITION BY insurance_company ORDER BY days DESC) AS BIGINT) AS open_claims
  FROM waits GROUP BY insurance_company, days)
SELECT *, PRODUCT(1 - paid_claims / open_claims) OVER (PARTITION BY insurance_company ORDER BY days) AS share_unpaid
FROM counts WHERE paid_claims > 0
"""


def recoupment_offsets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Offsets between overpaid and underpaid claims of one provider and insurer; also writes what stays open."""
    t, out = Tables(spark, data_dir), output_folder(spark, "recoupment_offsets", out_dir)
    amounts = replace_table(of.open_amounts(reconcile_deduplicated(t.claims, t.invoices)), f"{out}/amounts")
    settled = replace_table(of.offsets(amounts, int(spark.conf.get("spark.sql.shuffle.partitions"))), f"{out}/offsets")
    replace_table(of.left_open(amounts, settled), f"{out}/left_open")
    return settled


def variance_bridge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each insurer's variance from the recorded to the corrected figure; also writes the corrected reconciliation."""
    t, out = Tables(spark, data_dir), output_folder(spark, "variance_bridge", out_dir)
    steps = replace_table(br.correction_steps(t.claims, t.invoices, t.claim_updates), f"{out}/steps")
    replace_table(br.corrected_reconciliation(steps), f"{out}/reconciliation")
    return br.variance_bridge(steps)


def days_until_paid(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """How many days claims take to be paid in full, per insurer, as known at the end of ``as_of``."""
    t = Tables(spark, data_dir)
    return wt.days_until_paid(t.claims, t.invoices, as_of)


def deidentified_extract(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Reconciled claims without identifiers.

    Extracts made with one ``secret`` can be linked with each other.  Without
    one, a new secret is drawn and not kept.
    """
    t = Tables(spark, data_dir)
    return di.deidentified(t.claims, t.invoices, t.patients, secret or secrets.token_bytes(32))
