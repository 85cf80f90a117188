"""Physical plans: no per-row Python, no cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import importlib
import os

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    ("jobs", "job_board"),
    ("jobs", "job_dossiers"),
    ("entries", "entry_durations"),
    ("entries", "overlapping_entries"),
    ("entries", "localized_timesheet"),
    ("reports", "weekly_summary"),
    ("reports", "week_breakdown"),
    ("reports", "customer_revenue_ranking"),
    ("billing", "invoice_labor_lines"),
    ("billing", "invoice_totals"),
    ("billing", "customer_statements"),
    ("billing", "invoice_headers"),
    ("customers", "customer_directory"),
    ("customers", "global_search"),
    ("timers", "late_command_report"),
    ("shares", "share_manifest"),
    ("attachments", "catalog_attachments"),
    ("changes", "clean_material_posts"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod_name,fn", QUERIES, ids=[f"{m}.{f}" for m, f in QUERIES])
def test_plan_stays_on_the_jvm_without_pair_products(spark, sf_tiny, mod_name, fn):
    df = getattr(importlib.import_module(f"jobledger.plans.{mod_name}"), fn)(spark, sf_tiny)
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES), text
    assert not any(node in text for node in PAIR_NODES), text


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    from jobledger.plans import entries

    text = plan_text(entries.job_hours(spark, sf_tiny))
    assert "ReadSchema: struct<job_id:bigint,start_time:string,end_time:string>" in text or (
        "start_time" in text and "notes" not in text.split("ReadSchema")[1].split("\n")[0]
    )


def test_filters_reach_the_scan(spark, sf_tiny):
    from pyspark.sql import functions as F

    from jobledger.sources.tables import load_table

    df = load_table(spark, sf_tiny, "jobs").where(F.col("status") == "Active").select("id")
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Active)]" in df._jdf.queryExecution().executedPlan().toString() or (
        "EqualTo(status,Active)" in df._jdf.queryExecution().executedPlan().toString()
    )


def test_only_file_writers_use_python(spark, sf_tiny, scratch):
    """Python runs only where bytes are written to files: stored uploads and share archives."""
    from jobledger.operators import attachments as A
    from jobledger.sources.tables import read_tables

    files, jobs = read_tables(spark, sf_tiny, "attachment_files", "jobs")
    text = plan_text(A.store_files(A.ingest_outcome(files, jobs), os.path.join(scratch, "store")))
    assert "MapInPandas" in text


@pytest.mark.parametrize(
    "mod_name,fn",
    [("entries", "job_hours"), ("reports", "weekly_summary"), ("billing", "invoice_totals")],
)
def test_entries_are_pre_aggregated_before_shuffles(spark, sf_tiny, mod_name, fn):
    """Map-side partial sums: a hot job sends one partial row per task, not all its entries."""
    df = getattr(importlib.import_module(f"jobledger.plans.{mod_name}"), fn)(spark, sf_tiny)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text


def test_board_joins_pre_aggregated_hours(spark, sf_tiny):
    from jobledger.operators.jobs import board_rows
    from jobledger.sources.tables import read_tables

    rows = board_rows(*read_tables(spark, sf_tiny, "jobs", "accounts", "time_entries"), "2026-01-01T00:00:00Z")
    assert "partial_sum" in rows._jdf.queryExecution().executedPlan().toString()


def test_sessionizing_shuffles_commands_once(spark, sf_tiny):
    from jobledger.operators.timers import sessionize_timer_commands
    from jobledger.sources.tables import load_table

    text = plan_text(sessionize_timer_commands(load_table(spark, sf_tiny, "timer_commands")))
    assert text.count("REPARTITION_BY_COL") >= 1
    assert "hashpartitioning(id" not in text
