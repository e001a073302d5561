"""Nested records: one row per patient or per claim with arrays of details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.schemas import CLAIM_COLUMNS

INVOICE_STRUCT = ["invoice_date", "received_at", "invoice_id", "type_of_bill",
                  "transaction_value", "payment_status", "payment_method"]


def _sorted_list(*fields: str):
    # Structs compare field by field from the left, NULL first.
    return F.sort_array(F.collect_list(F.struct(*fields)), asc=True)


def patient_360(patients: DataFrame, rec: DataFrame) -> DataFrame:
    """Per patient of the claims: registrations and reconciled claims, sorted."""
    claims = (rec.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
              .agg(_sorted_list("date_of_service", "claim_id", "benefit_amount",
                                "total_transaction_value", "reconciliation_status")
                   .alias("claims")))
    regs = (patients.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
            .agg(_sorted_list("name", "age", "state", "insurance_plan").alias("registrations")))
    empty = F.array().cast("array<struct<name:string,age:int,state:string,insurance_plan:string>>")
    return (claims.join(regs, on="patient_id", how="left")
            .select("patient_id", F.coalesce("registrations", empty).alias("registrations"),
                    "claims", F.size("claims").alias("claim_count")))


def claims_with_invoices(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each claims row with the sorted array of its invoice transactions."""
    lists = (invoices.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
             .agg(_sorted_list(*INVOICE_STRUCT).alias("invoices")))
    struct_type = lists.schema["invoices"].dataType.simpleString()
    return (claims.select(*CLAIM_COLUMNS).join(lists, on="claim_id", how="left")
            .select(*CLAIM_COLUMNS,
                    F.coalesce("invoices", F.array().cast(struct_type)).alias("invoices")))
