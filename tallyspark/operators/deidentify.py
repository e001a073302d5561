"""Reconciled claims without identifiers, for people outside the company.

Identifiers become keyed hashes (HMAC-SHA-256), which nobody can recompute from
known ids without the secret.  All dates of a patient move by the same number of
days, and the age band and state of small groups of patients are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.hot_keys import join_per_key
from tallyspark.operators.reconcile import reconcile

SMALLEST_GROUP = 11
MOST_DAYS = 182
_BLOCK = 64


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as lowercase hex; NULL stays NULL."""
    if len(secret) > _BLOCK:
        raise ValueError(f"the secret may have {_BLOCK} bytes at most")
    padded = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def _key(column: str, secret: bytes) -> Column:
    # The column's name keeps equal values of different columns apart.
    return keyed_hash(F.concat(F.lit(f"{column}:"), F.col(column)), secret)


def patient_groups(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """``age_band`` and ``state`` of the patients in ``claims`` whose group is large enough.

    Patients whose rows disagree in age or state belong to no known group.
    """
    age = F.col("age")
    decade = (F.floor(age / 10) * 10).cast("int")
    band = (F.when(age >= 90, "90+")
            .when(age >= 0, F.concat_ws("-", decade.cast("string"), (decade + 9).cast("string"))))
    known = (patients.where(F.col("patient_id").isNotNull()).select("patient_id", "age", "state").distinct()
             .groupBy("patient_id").agg(F.count(F.lit(1)).alias("versions"), F.first("age").alias("age"), F.first("state").alias("state"))
             .where("versions = 1").select("patient_id", band.alias("age_band"), "state"))
    present = known.join(claims.select("patient_id").distinct(), "patient_id", "left_semi")
    large = (present.groupBy("age_band", "state").agg(F.count(F.lit(1)).alias("patients"))
             .where(F.col("patients") >= SMALLEST_GROUP).select(F.col("age_band").alias("_band"), F.col("state").alias("_state")))
    same = F.col("age_band").eqNullSafe(F.col("_band")) & F.col("state").eqNullSafe(F.col("_state"))
    return present.join(large, same, "left_semi")


def deidentified(claims: DataFrame, invoices: DataFrame, patients: DataFrame, secret: bytes) -> DataFrame:
    """The reconciliation of every claims row without its identifiers; see the module for what is changed."""
    # Eight hexadecimal digits of a hash of their own decide the shift.
    digits = F.substring(keyed_hash(F.concat(F.lit("days:"), F.col("patient_id")), secret), 1, 8)
    shift = F.conv(digits, 16, 10).cast("long") % (2 * MOST_DAYS + 1) - MOST_DAYS
    return join_per_key(reconcile(claims, invoices), patient_groups(patients, claims), "patient_id").select(
        _key("claim_id", secret).alias("claim_key"), _key("patient_id", secret).alias("patient_key"),
        _key("provider_name", secret).alias("provider_key"),
        F.date_add("date_of_service", shift.cast("int")).alias("service_date"), "age_band", "state", "insurance_company",
        "claim_status", "benefit_amount", "total_transaction_value", "variance", "reconciliation_status")
