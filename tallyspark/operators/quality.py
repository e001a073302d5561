"""Data-quality operators: repeated deliveries, conflicting keys, rule checks.

Grouping treats NULLs as equal, which is what "the same content" means for
repeated rows.  Duplicate detection is a hash aggregate over the content
columns; partial aggregation collapses copies inside each task, so even a
group of copies holding a large share of the rows never gathers in one place
before it is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.hot_keys import join_per_key
from tallyspark.operators.reconcile import reconcile
from tallyspark.sources.schemas import CLAIM_COLUMNS, INVOICE_CONTENT_COLUMNS, TOTAL

VALID_CLAIM_STATUSES = ("Approved", "Pending", "Denied")
VALID_BILL_TYPES = ("fee", "procedure payment")
VALID_PAYMENT_STATUSES = ("Paid", "Pending", "Overdue")

# White space removed from keys before comparing near misses: the Unicode
# White_Space characters (space separators plus tab, line feed, vertical tab,
# form feed, carriage return and next line), and the hyphen.
KEY_NOISE = r"[\t\n\x0B\f\r\x{85}\p{Z}-]"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def duplicate_invoice_rows(invoices: DataFrame) -> DataFrame:
    """Invoice contents seen in more than one row, with copies and arrival span."""
    return (invoices.groupBy(*INVOICE_CONTENT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("copies") > 1))


def duplicate_claim_keys(claims: DataFrame) -> DataFrame:
    """Claim ids in two or more rows: row count, distinct versions, benefits."""
    versions = (claims.where(F.col("claim_id").isNotNull())
                .groupBy(*CLAIM_COLUMNS).agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("claim_id")
            .agg(F.sum("_n").alias("rows"),
                 F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("benefit_amount").alias("distinct_benefits"))
            .where(F.col("rows") >= 2)
            .select("claim_id", F.col("rows").cast("bigint").alias("rows"), "versions",
                    (F.col("versions") > 1).alias("conflicting"), "distinct_benefits"))


def _issues(*checks: tuple[str, Column]) -> Column:
    """Array of the names whose check holds, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def check_claims(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Every claims row with the array of rules it breaks (possibly empty)."""
    key_rows = (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
                .agg(F.count(F.lit(1)).alias("_key_rows")))
    known = (patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
             .withColumn("_known_patient", F.lit(True)))
    j = (claims.join(key_rows, on="claim_id", how="left")
         .join(known, on="patient_id", how="left"))
    benefit, charges, status = (F.col("benefit_amount"), F.col("charges_amount"),
                                F.col("claim_status"))
    issues = _issues(
        ("null_claim_id", F.col("claim_id").isNull()),
        ("repeated_claim_id", F.coalesce(F.col("_key_rows") > 1, F.lit(False))),
        ("unknown_patient", F.col("_known_patient").isNull()),
        ("null_benefit", benefit.isNull()),
        ("benefit_above_charges", F.coalesce(benefit > charges, F.lit(False))),
        ("bad_status", status.isNull() | ~status.isin(*VALID_CLAIM_STATUSES)),
        ("null_date", F.col("date_of_service").isNull()),
    )
    return j.select(*CLAIM_COLUMNS, issues.alias("issues"))


def claim_validation(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claims rows breaking at least one rule, with the rules."""
    return check_claims(claims, patients).where(F.size("issues") > 0)


def check_invoices(invoices: DataFrame, claims: DataFrame) -> DataFrame:
    """Every invoices row with the array of rules it breaks (possibly empty).

    Claims are reduced to one row per key (latest service date) before the
    join, so the join input stays one row per claim however often a key
    repeats; adaptive execution splits the hot invoice key if needed.
    """
    per_claim = (claims.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
                 .agg(F.max("date_of_service").alias("_latest_service"))
                 .withColumn("_known_claim", F.lit(True)))
    j = join_per_key(invoices, per_claim, "claim_id")
    bill, pay = F.col("type_of_bill"), F.col("payment_status")
    issues = _issues(
        ("null_claim_id", F.col("claim_id").isNull()),
        ("unknown_claim", F.col("claim_id").isNotNull() & F.col("_known_claim").isNull()),
        ("null_amount", F.col("transaction_value").isNull()),
        ("null_date", F.col("invoice_date").isNull()),
        ("before_service", F.coalesce(F.col("invoice_date") < F.col("_latest_service"),
                                      F.lit(False))),
        ("bad_bill_type", bill.isNull() | ~bill.isin(*VALID_BILL_TYPES)),
        ("bad_payment_status", pay.isNull() | ~pay.isin(*VALID_PAYMENT_STATUSES)),
    )
    return j.select(*invoices.columns, issues.alias("issues"))


def invoice_validation(invoices: DataFrame, claims: DataFrame) -> DataFrame:
    return check_invoices(invoices, claims).where(F.size("issues") > 0)


def normalise_key(key: Column) -> Column:
    """Remove white space and hyphens, upper-case ASCII letters."""
    return F.translate(F.regexp_replace(key, KEY_NOISE, ""), _ASCII_LOWER, _ASCII_UPPER)


def near_miss_claim_keys(invoices: DataFrame, claims: DataFrame) -> DataFrame:
    """Orphan invoice keys that match exactly one claim key once normalised."""
    claim_keys = claims.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()
    per_key = (invoices.where(F.col("claim_id").isNotNull()).groupBy("claim_id")
               .agg(F.count(F.lit(1)).alias("invoice_rows"),
                    F.coalesce(F.sum("transaction_value"), F.lit(0).cast(TOTAL))
                    .alias("total_value")))
    orphans = per_key.join(claim_keys, on="claim_id", how="left_anti").select(
        F.col("claim_id").alias("invoice_claim_id"), "invoice_rows", "total_value",
        normalise_key(F.col("claim_id")).alias("_norm"))
    targets = (claim_keys.select("claim_id", normalise_key(F.col("claim_id")).alias("_norm"))
               .groupBy("_norm").agg(F.count(F.lit(1)).alias("_matches"),
                                     F.min("claim_id").alias("claim_id"))
               .where(F.col("_matches") == 1))
    return (orphans.join(targets, on="_norm", how="inner")
            .select("invoice_claim_id", "claim_id", "invoice_rows", "total_value"))


def lower_each(text: Column) -> Column:
    """Unicode simple lower case: each character alone becomes one character.

    Lower-casing whole text depends on a sigma's place in its word and turns a
    dotted capital I into two characters.
    """
    return F.array_join(F.transform(F.split(text, ""), lambda one: F.substring(F.lower(one), 1, 1)), "")


def provider_name_variants(claims: DataFrame) -> DataFrame:
    """Raw provider names sharing a trimmed, lower-cased form with another."""
    raw = (claims.where(F.col("provider_name").isNotNull()).groupBy("provider_name")
           .agg(F.count(F.lit(1)).alias("rows")))
    norm = lower_each(F.regexp_replace("provider_name", r"(?U)^\s+|\s+$", ""))
    named = raw.withColumn("normalised", norm)
    shared = (named.groupBy("normalised").agg(F.count(F.lit(1)).alias("_spellings"))
              .where(F.col("_spellings") >= 2).select("normalised"))
    return named.join(shared, on="normalised", how="left_semi").select(
        "provider_name", "normalised", "rows")


def reconcile_deduplicated(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile with each repeated claim row and invoice content counted once."""
    return reconcile(claims.select(*CLAIM_COLUMNS).distinct(),
                     invoices.select(*INVOICE_CONTENT_COLUMNS).distinct())
