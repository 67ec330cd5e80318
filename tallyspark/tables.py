"""Loading the named input tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder below ``root``.  Reading
through ``spark.read.parquet`` keeps predicate pushdown and column pruning, so
the jobs only scan the columns and row groups they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
STAGE_CONTROLS = "stage_controls"
STAGE_DETAILS = "stage_details"
LANDING_LINES = "landing_lines"
PROJECT_TASKS = "project_tasks"
REF_VALUES = "ref_values"
FISCAL_PERIODS = "fiscal_periods"
CARD_TXNS = "card_txns"
CARD_CHANGES = "card_changes"
AP_INVOICE_LINES = "ap_invoice_lines"
AP_HOLDS = "ap_holds"
GRANT_TXNS = "grant_txns"
JOURNALS = "journals"
FUNDS = "funds"
CARD_INTERFACE_LINES = "card_interface_lines"
AWARD_HEADERS = "award_headers"

ALL_TABLES = (
    LANDING_LINES, STAGE_CONTROLS, STAGE_DETAILS, LEDGER_LINES, PROJECT_TASKS,
    REF_VALUES, FISCAL_PERIODS, CARD_TXNS, CARD_CHANGES, AP_INVOICE_LINES,
    AP_HOLDS, GRANT_TXNS, JOURNALS, FUNDS, CARD_INTERFACE_LINES, AWARD_HEADERS,
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).ledger_lines``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load(self.spark, self.root, name)
        return self._cache[name]
