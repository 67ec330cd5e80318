"""Small billing tables, made up so that every line passes unless a test changes it."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from tallyspark import tables

AS_OF = dt.date(2024, 6, 15)
JUNE = dt.date(2024, 6, 3)
LINE = dict(file_name="clean", batch_number="Q1", line_number=1, accounting_date=JUNE, tcode="050", reverse_code="1", document_ref="DOC", can="C1", can_fy=2024,
            task_number="2024.001", object_class="25101", expenditure_item_date=JUNE, record_status="N", tier="INTERFACE", last_update_date=dt.datetime(2024, 6, 3))


def rows(spark: SparkSession, root: str, name: str, made: list[dict]) -> DataFrame:
    """Rows in the layout of the table ``name``; fields not given are NULL."""
    schema = tables.load(spark, root, name).schema
    assert not {k for r in made for k in r} - set(schema.names)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in made], schema)


def line(detail_id: int, document: str, amount: int, **changes) -> dict:
    return LINE | dict(detail_id=detail_id, document_number=document, amount=Decimal(amount)) | changes


def billing_tables(spark: SparkSession, root: str, lines: list[dict]) -> SimpleNamespace:
    """All tables of a billing run: one project with a fund, codes 050 and 181, batch Q1 and one open period."""
    fund = "0752012024001"
    values = [("TCODE", "050"), ("TCODE", "181"), ("EXPENDITURE_TYPE", "25101 services"), ("FUND", fund), ("BATCH_CATEGORY", "Q1"), ("FUND", "0752012023001")]
    task = dict(task_start_date=dt.date(2023, 10, 1), task_completion_date=dt.date(2024, 9, 30), project_id=1, account_string=f"{fund}.2024.3.4.5.6.7.8.9.10.11",
                project_status="APPROVED", project_start_date=dt.date(2020, 1, 1), enabled_flag="Y", template_flag="N", organization_id=1)
    made = {
        "ledger_lines": lines, "stage_controls": [], "stage_details": [],
        "ref_values": [dict(lookup_type=t, lookup_code=c, enabled_flag="Y", attribute2="2023-09-01" if c.startswith("0752012023") else None) for t, c in values],
        "project_tasks": [task | dict(task_id=1, task_number="2024.001", project_name="C1"), task | dict(task_id=2, task_number="2023.001", project_name="C1"),
                          task | dict(task_id=3, task_number="2024.001", project_name="C2", project_id=2, account_string="0999992024001.2024.3.4.5.6.7.8.9.10.11")],
        "fiscal_periods": [dict(period_name="JUN-24", period_year=2024, period_num=9, start_date=dt.date(2024, 6, 1), end_date=dt.date(2024, 6, 30),
                                closing_status="O", adjustment_flag="N")],
    }
    return SimpleNamespace(**{name: rows(spark, root, name, some) for name, some in made.items()})
