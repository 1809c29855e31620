"""Physical plans: no Python per row, no cartesian products, map-only parsing."""

from __future__ import annotations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_is_map_only_and_jvm_only(spark, small_dir):
    from tillroll.plans import jobs

    plan = _plan(jobs.parse_statements(spark, small_dir))
    plan_text = _plan(jobs.order_lines(spark, small_dir))
    for text in (plan, plan_text):
        assert "EvalPython" not in text and "PythonUDF" not in text
    # The only exchange allowed is the round-robin spread of a narrow input: no keyed shuffle.
    lines = _plan(jobs.adjustment_lines(spark, small_dir)).lower()
    assert "hashpartitioning" not in lines and "rangepartitioning" not in lines


def test_reconciliation_has_no_cartesian_or_nested_loop(spark, small_dir):
    from tillroll.operators import reconcile as R
    from tillroll.plans import jobs
    from tillroll.sources.tables import read_table

    df = R.reconcile_periods(
        jobs.parse_statements(spark, small_dir), jobs.load_warehouse(spark, small_dir), read_table(spark, small_dir, "periods")
    )
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text


def test_top_k_limits_each_group_before_the_shuffle(spark, small_dir):
    from tillroll.plans import jobs

    text = jobs.top_variances(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_one_period_prunes_ledger_weeks_and_warehouse_days(spark, small_dir, out_dir):
    import re

    from pyspark.sql import functions as F

    from tillroll.operators import reconcile as R
    from tillroll.plans import close as C
    from tillroll.sources.tables import read_table

    out = C.run_close(spark, small_dir, out_dir, stages=("warehouse", "statements"))
    october = read_table(spark, small_dir, "periods").where(F.col("period_id") == "2025-10")
    lo = october.first()["stmt_start"]
    df = R.reconcile_periods(C.read_ledger(spark, out.statements), spark.read.parquet(out.warehouse), october)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    # The stored ledger is partitioned by week: every ledger scan lists only the span's weeks.
    ledger_scans = re.findall(r"PartitionFilters: \[([^\n]*statement_start[^\n]*)\]", text)
    assert ledger_scans and all(f">= {lo}" in f for f in ledger_scans)
    # Completed-order scans of the typed warehouse carry the day span as pushed filters.
    assert f"GreaterThanOrEqual(created_at_day,{lo})" in text


def test_file_names_are_read_before_rows_meet_their_periods(spark, small_dir):
    from tillroll.operators import reconcile as R
    from tillroll.plans import jobs
    from tillroll.sources.tables import read_table

    df = R.reported_ledger(jobs.parse_statements(spark, small_dir), read_table(spark, small_dir, "periods"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above = plan[: plan.index("Join ") + plan[plan.index("Join ") :].index("\n")]
    assert "regexp_extract" not in above


def test_stored_weeks_of_file_names_are_not_read_again(spark, small_dir, out_dir):
    from tillroll.operators import reconcile as R
    from tillroll.plans import close as C
    from tillroll.sources.tables import read_table

    out = C.run_close(spark, small_dir, out_dir, stages=("statements",))
    ledger = C.read_ledger(spark, out.statements, C.NAME_WEEK)
    rows = R.reported_ledger(ledger, read_table(spark, small_dir, "periods"))
    assert "regexp_extract" not in rows._jdf.queryExecution().optimizedPlan().toString()
    named = R.reported_ledger(ledger.drop(*C.NAME_WEEK), read_table(spark, small_dir, "periods"))
    assert rows.count() and rows.exceptAll(named).isEmpty() and named.exceptAll(rows).isEmpty()


def test_open_orders_are_told_by_their_ids_alone(spark, small_dir):
    import re

    from tillroll.plans import jobs

    for job in (jobs.missing_in_statement, jobs.accrual_orders):
        lines = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depth = [re.search(r"\w", line).start() if re.search(r"\w", line) else 0 for line in lines]
        anti = [i for i, line in enumerate(lines) if "Join LeftAnti" in line]
        assert anti
        for i in anti:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            assert not [line for line in lines[i + 1 : end] if "order_vendor" in line and "Relation" not in line]
