"""Shape of the physical plans: single scans, pushed snapshot filters,
pruned columns and map-side limits."""

from __future__ import annotations

import re

import cooplens.jobs as jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def scans_of(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines()
            if "FileScan" in line and f"/{table}.parquet" in line]


def test_fresh_money_report_scans_movements_once_and_pushes_snapshot_filters(spark, sf001):
    plan = plan_text(jobs.fresh_money_report(spark, sf001))
    assert len(scans_of(plan, "movements")) == 1
    for table in ("accounts", "persons"):
        (scan,) = scans_of(plan, table)
        assert "EqualTo(dw_fechacarga," in scan


def test_risk_outflows_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_text(jobs.risk_outflows(spark, sf001))
    (scan,) = scans_of(plan, "movements")
    read = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1).split(",")
    assert len(read) < 13 and not any(c.startswith("dw_fechacarga") for c in read)


def test_first_outflow_pick_is_an_aggregate_not_a_window(spark, sf001):
    plan = plan_text(jobs.first_outflow_branch(spark, sf001))
    assert "Window [" not in plan and "Aggregate" in plan


def test_top_accounts_limit_runs_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.top_accounts_by_volume(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_control_totals_aggregate_partially_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.control_totals(spark, sf001))
    assert plan.count("partial_sum") >= len(jobs.TOTALS_TABLES) - 1


def _shuffles_without_adaptive(spark, df_builder) -> list[str]:
    """Hash shuffles of the final plan with adaptive execution off."""
    keep = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df_builder()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", keep)
    return re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


def test_snapshot_changes_shuffle_the_accounts_once(spark, sf001):
    keys = _shuffles_without_adaptive(spark, lambda: jobs.account_snapshot_changes(spark, sf001))
    assert keys.count("numerocuenta") == 1
    assert set(keys) <= {"numerocuenta", "dw_fechacarga"}


def test_snapshot_gaps_shuffle_each_table_once_by_key(spark, sf001):
    keys = _shuffles_without_adaptive(spark, lambda: jobs.snapshot_gaps(spark, sf001))
    assert keys.count("Clave") == 4


JOBS_WITH_TABLE_INPUT = [
    "fresh_money_report", "fresh_money_for_period", "fresh_money_rolling", "opening_balances",
    "inflow_by_account", "fresh_money_grain_audit", "repeated_fresh_accounts",
    "fresh_money_by_branch", "member_statement", "restatement_log", "apply_restatement",
    "risk_outflows", "first_outflow_branch", "outflow_totals_by_branch", "daily_disbursements",
    "mtd_average_ticket", "mtd_weighted_rate", "new_member_loan_flags", "new_member_share",
    "management_kpis", "disbursements_by_product", "instalment_settlement", "payment_loan_codes",
    "runoff_summary", "amortisation_matrix", "overdue_loans", "payment_delay_profile",
    "loan_due_months", "member_lifecycle", "resignation_status", "monthly_member_flows",
    "member_status_history", "control_totals", "control_totals_wide", "profile_tables",
    "load_completeness", "repeated_rows_audit", "orphan_movements", "late_load_report",
    "snapshot_gaps", "account_snapshot_changes", "balance_totals_by_product",
    "top_accounts_by_volume", "decoded_movements", "orphan_account_owners",
]


def _bracket_groups(text: str) -> list[str]:
    """Contents of the top-level ``[...]`` groups of a Window operator's line.

    Spark prints the window expressions, then the partition keys and the
    ordering, leaving out an empty one of the last two.
    """
    groups, depth, start = [], 0, 0
    for k, ch in enumerate(text):
        if ch in "[(":
            if depth == 0 and ch == "[":
                start = k + 1
            depth += 1
        elif ch in "])":
            depth -= 1
            if depth == 0 and ch == "]":
                groups.append(text[start:k])
    return groups


def _is_unpartitioned(window_line: str) -> bool:
    groups = _bracket_groups(window_line[window_line.index("Window [") + 7:])
    if len(groups) >= 3:
        return False
    rest = groups[1:]
    return not rest or " ASC" in rest[0] or " DESC" in rest[0]


def _unpartitioned_windows_over_raw_rows(plan: str) -> list[str]:
    """Window operators without a partition whose input reaches a table scan
    without passing an aggregate (that is, that would sort raw rows in one task)."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    bad = []
    for i, line in enumerate(lines):
        if "Window [" not in line or not _is_unpartitioned(line):
            continue
        for j in range(i + 1, len(lines)):
            if depth[j] <= depth[i]:
                break
            if "Aggregate" in lines[j]:
                break
            if "FileScan" in lines[j]:
                bad.append(line.strip()[:120])
                break
    return bad


def test_no_unpartitioned_window_runs_over_table_rows(spark, sf001):
    for name in JOBS_WITH_TABLE_INPUT:
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert _unpartitioned_windows_over_raw_rows(plan) == [], name


def test_window_check_flags_a_global_sort_of_raw_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cooplens.sources.tables import read_table

    moves = read_table(spark, sf001, "movements")
    bad = moves.select("numerocaja", F.row_number().over(Window.orderBy("numerocaja")).alias("r"))
    assert _unpartitioned_windows_over_raw_rows(plan_text(bad))
    dates = moves.groupBy("dw_fechacarga").count()
    fine = dates.select(F.row_number().over(Window.orderBy("dw_fechacarga")).alias("r"))
    assert not _unpartitioned_windows_over_raw_rows(plan_text(fine))


SNAPSHOT_JOBS = ["fresh_money_report", "fresh_money_for_period", "fresh_money_rolling",
                 "opening_balances", "risk_outflows", "outflow_totals_by_branch",
                 "first_outflow_branch", "daily_disbursements", "management_kpis",
                 "new_member_loan_flags", "member_lifecycle", "monthly_member_flows"]


def test_snapshot_scans_push_the_load_date_filter(spark, sf001):
    for name in SNAPSHOT_JOBS:
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        scans = [s for t in ("accounts", "persons", "members", "loans") for s in scans_of(plan, t)]
        assert scans, name
        for scan in scans:
            assert "EqualTo(dw_fechacarga," in scan, (name, scan[:160])


def test_batch_jobs_run_without_python_evaluation(spark, sf001):
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                    "PythonUDF")
    for name in JOBS_WITH_TABLE_INPUT:
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert not [n for n in python_nodes if n in plan], name


def test_member_status_history_shuffles_the_members_once(spark, sf001):
    keys = _shuffles_without_adaptive(spark, lambda: jobs.member_status_history(spark, sf001))
    assert keys == ["codigopersona"]


def test_overdue_loans_shuffle_the_schedule_once(spark, sf001):
    keys = _shuffles_without_adaptive(spark, lambda: jobs.overdue_loans(spark, sf001))
    assert keys == ["codigosolicitud"]
