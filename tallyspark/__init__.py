"""tallyspark: reconcile amounts owed against amounts recorded, on Spark.

Given healthcare claims (the benefit each claim should receive) and invoice
transactions (what was actually recorded against each claim), the library
totals the transactions per claim in exact decimal arithmetic, labels each
claim BALANCED, OVERPAID or UNDERPAID, and builds the summaries, report
sections, data-quality checks, change-history views and streaming jobs around
that reconciliation.  Every job is a plain DataFrame plan, so Catalyst and
adaptive execution choose the physical strategy.
"""

from tallyspark.operators.reconcile import (
    claims_with_totals,
    invoice_totals,
    reconcile,
)

__all__ = ["claims_with_totals", "invoice_totals", "reconcile"]
