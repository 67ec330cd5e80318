"""tallyspark: financial batch processing for ledger feeds on Apache Spark.

The package turns fixed-width billing feeds into validated, balanced and posted
ledger lines, triages purchase-card errors, repairs card invoices and produces
reconciliation reports.  Every operator is a function of DataFrames that works
on whole tables at once; jobs named ``*_job`` load the tables from a folder and
call the operator.
"""

__all__ = ["session", "tables"]
