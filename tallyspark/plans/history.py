"""Re-adjudication jobs: merged claims, history, reconciliation after updates.

The ``*_SQL`` constants give each result in portable SQL over the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import history as hs
from tallyspark.operators import timeline as tl
from tallyspark.plans.buckets import BucketStore
from tallyspark.plans.storage import output_folder
from tallyspark.sources.schemas import CLAIM_COLUMNS, CLAIM_UPDATES
from tallyspark.sources.tables import Tables

LATEST_CTE = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY claim_id ORDER BY changed_at DESC, update_id DESC) rn,
         ROW_NUMBER() OVER (PARTITION BY claim_id, new_claim_status IS NULL
                            ORDER BY changed_at DESC, update_id DESC) rs,
         ROW_NUMBER() OVER (PARTITION BY claim_id, new_benefit_amount IS NULL
                            ORDER BY changed_at DESC, update_id DESC) rb
  FROM claim_updates {where}),
latest AS (
  SELECT claim_id,
         MAX(CASE WHEN rn = 1 THEN change_type END) AS last_change,
         MAX(CASE WHEN rs = 1 AND new_claim_status IS NOT NULL THEN new_claim_status END)
           AS latest_status,
         MAX(CASE WHEN rb = 1 AND new_benefit_amount IS NOT NULL THEN new_benefit_amount END)
           AS latest_benefit
  FROM ranked GROUP BY claim_id),
updated AS (
  SELECT c.claim_id, c.patient_id, c.date_of_service, c.charges_amount,
         COALESCE(l.latest_benefit, c.benefit_amount) AS benefit_amount,
         COALESCE(l.latest_status, c.claim_status) AS claim_status,
         c.provider_name, c.insurance_company
  FROM claims c LEFT JOIN latest l ON c.claim_id = l.claim_id
  WHERE l.last_change IS DISTINCT FROM 'DELETE')
"""

_UPDATED_COLUMNS = """claim_id, patient_id, date_of_service, charges_amount, benefit_amount,
       claim_status, provider_name, insurance_company"""

APPLY_CLAIM_UPDATES_SQL = LATEST_CTE.format(where="") + f"SELECT {_UPDATED_COLUMNS} FROM updated"


def _reconciled_after(where: str, invoice_filter: str) -> str:
    return LATEST_CTE.format(where=where) + f""",
totals AS (SELECT claim_id, CAST(COALESCE(SUM(transaction_value), 0) AS DECIMAL(28,2)) AS tv
           FROM invoices {invoice_filter} GROUP BY claim_id),
rec AS (
  SELECT u.*, CAST(COALESCE(t.tv, 0) AS DECIMAL(28,2)) AS total_transaction_value
  FROM updated u LEFT JOIN totals t ON u.claim_id = t.claim_id)
SELECT {_UPDATED_COLUMNS}, total_transaction_value,
       CAST(total_transaction_value - benefit_amount AS DECIMAL(29,2)) AS variance,
       CASE WHEN total_transaction_value = benefit_amount THEN 'BALANCED'
            WHEN total_transaction_value > benefit_amount THEN 'OVERPAID'
            ELSE 'UNDERPAID' END AS reconciliation_status
FROM rec"""


RECONCILE_AFTER_UPDATES_SQL = _reconciled_after("", "")

RECONCILE_AS_OF_SQL = """
SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS as_of FROM (""" + _reconciled_after(
    "WHERE changed_at <= TIMESTAMP '2026-01-01 00:00:00'",
    "WHERE received_at <= TIMESTAMP '2026-01-01 00:00:00'") + ")"

STATUS_TRANSITIONS_SQL = """
WITH s AS (
  SELECT LAG(new_claim_status) OVER (PARTITION BY claim_id ORDER BY changed_at, update_id)
           AS from_status,
         new_claim_status AS to_status
  FROM claim_updates WHERE new_claim_status IS NOT NULL)
SELECT from_status, to_status, CAST(COUNT(*) AS BIGINT) AS transitions FROM s GROUP BY ALL
"""

CLAIM_HISTORY_VERSIONS_SQL = """
WITH single AS (SELECT claim_id, MIN(claim_status) AS claim_status,
                       MIN(benefit_amount) AS benefit_amount
                FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) = 1),
v AS (
  SELECT claim_id, 0 AS ord, CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS BIGINT) AS uid,
         claim_status AS st, benefit_amount AS be, FALSE AS is_deleted FROM single
  UNION ALL
  SELECT u.claim_id, 1, u.changed_at, u.update_id,
         CASE WHEN change_type = 'UPDATE' THEN new_claim_status END,
         CASE WHEN change_type = 'UPDATE' THEN new_benefit_amount END,
         change_type = 'DELETE'
  FROM claim_updates u JOIN single s ON u.claim_id = s.claim_id)
SELECT claim_id,
       CAST(ROW_NUMBER() OVER w - 1 AS INTEGER) AS version,
       valid_from,
       LEAD(valid_from) OVER w AS valid_to,
       LAST_VALUE(st IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS claim_status,
       LAST_VALUE(be IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS benefit_amount,
       is_deleted
FROM v
WINDOW w AS (PARTITION BY claim_id ORDER BY ord, valid_from, uid)
"""

RECONCILIATION_DIFF_SQL = """
WITH single AS (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL
                GROUP BY claim_id HAVING COUNT(*) = 1),
before AS (""" + "SELECT * FROM (" + _reconciled_after("WHERE FALSE", "") + """)
           WHERE claim_id IN (SELECT claim_id FROM single)),
after AS (SELECT * FROM (""" + _reconciled_after("", "") + """)
          WHERE claim_id IN (SELECT claim_id FROM single))
SELECT b.claim_id, b.reconciliation_status AS status_before,
       a.reconciliation_status AS status_after,
       b.variance AS variance_before, a.variance AS variance_after,
       a.claim_id IS NULL AS removed
FROM before b LEFT JOIN after a ON b.claim_id = a.claim_id
WHERE a.claim_id IS NULL
   OR b.reconciliation_status IS DISTINCT FROM a.reconciliation_status
   OR b.variance IS DISTINCT FROM a.variance
"""


def merge_updates(spark: SparkSession, claims: DataFrame, updates: DataFrame,
                  store: str) -> DataFrame:
    """Merge a batch of updates into the claims table stored under ``store``, and return the table.

    The store keeps the claims as first loaded, the reduced changes of every
    update merged so far, and the merged claims.  A batch reads and replaces
    only the buckets of the claims it names.  Because the reduced changes hold
    each field's latest value by ``(changed_at, update_id)``, batches may arrive
    in any order, a re-delivered batch changes nothing, and a claim withdrawn
    and later updated again comes back.
    """
    table = BucketStore(spark, store)
    changes = hs.reduce_changes(updates)
    base, touched = table.begin(claims.select(*CLAIM_COLUMNS), updates)
    if touched:
        changes = table.write("changes", hs.merge_changes(table.read("changes", changes.schema, touched), changes))
        table.write("claims", hs.apply_latest(base, hs.finish_changes(changes)))
        table.commit(touched)
    return table.read("claims", base.schema)


def apply_claim_updates(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Merge the update feed into the stored claims table and return it."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, "apply_claim_updates", out_dir)
    return merge_updates(spark, t.claims, t.claim_updates, out)


def append_history(spark: SparkSession, claims: DataFrame, updates: DataFrame,
                   store: str) -> DataFrame:
    """Add a batch of updates to the version history stored under ``store``, and return the history.

    The histories in the buckets that the batch touches are built again from
    their claims rows and every update seen so far, so an update arriving late
    still lands in its place, and the version it follows is closed at its
    ``valid_from``.  The first batch also records every single-row claim's
    version 0.  Re-delivered updates are recognised by ``update_id`` and change
    nothing.
    """
    table = BucketStore(spark, store)
    batch = updates.select(*[f.name for f in CLAIM_UPDATES.fields])
    single = hs.single_row_claims(claims.select("claim_id", "claim_status", "benefit_amount"))
    base, touched = table.begin(single, batch)
    if touched:
        seen = table.read("updates", batch.schema, touched).unionByName(batch).dropDuplicates(["update_id"])
        table.write("history", hs.claim_history_versions(base, table.write("updates", seen)))
        table.commit(touched)
    return table.read("history", hs.claim_history_versions(base, batch).schema)


def claim_history_versions(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Build (or extend) the stored version history from the update feed."""
    t = Tables(spark, data_dir)
    out = output_folder(spark, "claim_history_versions", out_dir)
    return append_history(spark, t.claims, t.claim_updates, out)


def reconcile_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hs.reconcile_after_updates(t.claims, t.claim_updates, t.invoices)


def reconcile_as_of(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    t = Tables(spark, data_dir)
    return hs.reconcile_as_of(t.claims, t.claim_updates, t.invoices, as_of)


def reconciliation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return hs.reconciliation_diff(t.claims, t.claim_updates, t.invoices)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.status_transitions(Tables(spark, data_dir).claim_updates)


CLAIM_RUNNING_BALANCE_SQL = """
WITH single AS (SELECT claim_id, MIN(benefit_amount) AS benefit_amount FROM claims
                WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING COUNT(*) = 1),
r AS (
  SELECT i.claim_id, i.invoice_id, i.invoice_date, i.received_at, i.transaction_value,
         s.benefit_amount,
         CAST(COALESCE(SUM(i.transaction_value) OVER (
             PARTITION BY i.claim_id
             ORDER BY i.invoice_date NULLS LAST, i.received_at, i.invoice_id
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(28,2))
           AS running_total
  FROM invoices i JOIN single s ON i.claim_id = s.claim_id)
SELECT claim_id, invoice_id, invoice_date, received_at, transaction_value, running_total,
       CASE WHEN running_total = benefit_amount THEN 'BALANCED'
            WHEN running_total > benefit_amount THEN 'OVERPAID' ELSE 'UNDERPAID' END
         AS status_after
FROM r
"""

FIRST_OVERPAYMENT_DATE_SQL = """
WITH single AS (SELECT claim_id, MIN(benefit_amount) AS benefit_amount FROM claims
                WHERE claim_id IS NOT NULL GROUP BY claim_id
                HAVING COUNT(*) = 1 AND MIN(benefit_amount) IS NOT NULL),
daily AS (SELECT claim_id, invoice_date, COALESCE(SUM(transaction_value), 0) AS d
          FROM invoices WHERE claim_id IN (SELECT claim_id FROM single)
          GROUP BY claim_id, invoice_date),
cum AS (SELECT claim_id, invoice_date,
               SUM(d) OVER (PARTITION BY claim_id ORDER BY invoice_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
        FROM daily WHERE invoice_date IS NOT NULL)
SELECT s.claim_id, s.benefit_amount,
       (SELECT MIN(invoice_date) FROM cum WHERE cum.claim_id = s.claim_id
          AND cum.c > s.benefit_amount) AS first_overpaid_on,
       CAST(COALESCE((SELECT SUM(d) FROM daily WHERE daily.claim_id = s.claim_id), 0)
            AS DECIMAL(28,2)) AS final_total
FROM single s
"""


def claim_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tl.claim_running_balance(t.claims, t.invoices)


def first_overpayment_date(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return tl.first_overpayment_date(t.claims, t.invoices)
