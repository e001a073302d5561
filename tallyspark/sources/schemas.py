"""Declared schemas of the input tables.

Money is exact ``decimal(18,2)``; comparing sums of binary floats for equality
would label exactly paid claims as overpaid or underpaid depending on the order
of addition.  Timestamps are wall-clock values without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)
VARIANCE = DecimalType(29, 2)
SUM_OF_TOTALS = DecimalType(38, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PATIENTS = _schema(
    ("patient_id", StringType()),
    ("name", StringType()),
    ("age", IntegerType()),
    ("state", StringType()),
    ("insurance_plan", StringType()),
)

CLAIMS = _schema(
    ("claim_id", StringType()),
    ("patient_id", StringType()),
    ("date_of_service", DateType()),
    ("charges_amount", MONEY),
    ("benefit_amount", MONEY),
    ("claim_status", StringType()),
    ("provider_name", StringType()),
    ("insurance_company", StringType()),
)

INVOICES = _schema(
    ("invoice_id", StringType()),
    ("claim_id", StringType()),
    ("type_of_bill", StringType()),
    ("transaction_value", MONEY),
    ("invoice_date", DateType()),
    ("payment_status", StringType()),
    ("payment_method", StringType()),
    ("received_at", TimestampType()),
)

CLAIM_UPDATES = _schema(
    ("update_id", LongType()),
    ("claim_id", StringType()),
    ("changed_at", TimestampType()),
    ("change_type", StringType()),
    ("new_claim_status", StringType()),
    ("new_benefit_amount", MONEY),
)

CLAIM_AUDITS = _schema(
    ("audit_id", LongType()),
    ("claim_id", StringType()),
    ("audited_on", DateType()),
    ("auditor", StringType()),
    ("finding", StringType()),
    ("note", StringType()),
)

LANDING_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

TABLES = {
    "patients": PATIENTS,
    "claims": CLAIMS,
    "invoices": INVOICES,
    "claim_updates": CLAIM_UPDATES,
    "claim_audits": CLAIM_AUDITS,
    "landing_lines": LANDING_LINES,
}

CLAIM_COLUMNS = CLAIMS.fieldNames()
INVOICE_COLUMNS = INVOICES.fieldNames()
# The seven invoice columns that make up a transaction's content; received_at
# only records when a copy reached us.
INVOICE_CONTENT_COLUMNS = [c for c in INVOICE_COLUMNS if c != "received_at"]
RECONCILED_COLUMNS = CLAIM_COLUMNS + [
    "total_transaction_value", "variance", "reconciliation_status"]

__all__ = ["BooleanType", "TABLES", "MONEY", "TOTAL", "VARIANCE", "SUM_OF_TOTALS"]
