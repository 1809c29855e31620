"""Restartable close, stored ledger merges and exports."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tests import rendered
from tests.reference_sql import bag
from tillroll.plans import close as C
from tillroll.plans import jobs
from tillroll.plans.ledger_store import merge_into_store, read_store, replace_weeks, write_store
from tillroll.schemas import LEDGER_COLUMNS
from tillroll.sources.tables import read_table


def _mtimes(path):
    return {p: os.path.getmtime(p) for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_close_resumes_after_a_stop(spark, small_dir, out_dir):
    out = C.run_close(spark, small_dir, out_dir)
    first = bag(C.read_report(spark, out.reconciliation).collect())
    before = _mtimes(out.statements)
    # A stop before the reconciliation stage finished: its marker is missing.
    os.remove(os.path.join(out.reconciliation, "_STAGE.json"))
    out = C.run_close(spark, small_dir, out_dir)
    assert _mtimes(out.statements) == before  # finished stage not redone
    assert bag(C.read_report(spark, out.reconciliation).collect()) == first
    exports = glob.glob(os.path.join(out.reconciliation, "report_exports", "period=*", "??.??.?? - ??.??.?? - JE Reconciliation.csv"))
    assert len(exports) == read_table(spark, small_dir, "periods").count()


def test_upsert_replaces_files_and_is_idempotent(spark, small_dir, out_dir):
    docs = read_table(spark, small_dir, "statement_docs")
    store = os.path.join(out_dir, "ledger")
    write_store(jobs.build_ledger_of(docs.where(F.col("received_at") < F.lit("2025-01-01").cast("timestamp"))), store)
    batch = jobs.build_ledger_of(docs)
    merge_into_store(spark, batch, store)
    once = bag(spark.read.parquet(store).select(*LEDGER_COLUMNS).collect())
    merge_into_store(spark, batch, store)
    twice = bag(spark.read.parquet(store).select(*LEDGER_COLUMNS).collect())
    assert once == twice == bag(batch.collect())


def test_sorted_exports(spark, small_dir):
    ledger = jobs.sort_ledger(spark, small_dir).collect()
    keys = [(r["statement_start"], "" if r["je_order_id"] is None else str(r["je_order_id"])) for r in ledger]
    assert keys == sorted(keys)
    warehouse = [r["gp_order_id"] for r in jobs.sort_warehouse(spark, small_dir).collect()]
    present = [w for w in warehouse if w is not None]
    assert present == sorted(present, reverse=True) and warehouse[: len(present)] == present


def test_period_exports_are_sorted_headed_csvs(spark, small_dir, out_dir):
    import csv

    out = C.run_close(spark, small_dir, out_dir)
    report = C.read_report(spark, out.reconciliation)
    sizes = {r["period_id"]: r["count"] for r in report.groupBy("period_id").count().collect()}
    exports = sorted(glob.glob(os.path.join(out.reconciliation, "report_exports", "period=*", "*.csv")))
    seen = 0
    for folder in exports:
        rows = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
            with open(part, newline="", encoding="utf-8") as f:
                reader = csv.reader(f)
                header = next(reader)
                assert header[:3] == ["period_id", "gp_order_id", "gp_order_id_obfuscated"]
                rows.extend(reader)
        ids = [int(r[1]) for r in rows if r[1] != ""]
        # Warehouse order numbers ascend through the export; rows without one come last.
        assert ids == sorted(ids)
        assert all(r[1] == "" for r in rows[len(ids):])
        assert {f"period={r[0]}" for r in rows} <= {os.path.basename(os.path.dirname(folder))}
        if rows:
            assert len(rows) == sizes[rows[0][0]]
        seen += len(rows)
    assert seen == report.count()


def _copied(spark, small_dir, folder):
    for table in ("order_exports", "statement_docs", "periods"):
        read_table(spark, small_dir, table).write.parquet(f"{folder}/{table}.parquet")


def test_a_changed_period_redoes_no_other_stage(spark, small_dir, out_dir):
    _copied(spark, small_dir, f"{out_dir}/in")
    out = C.run_close(spark, f"{out_dir}/in", f"{out_dir}/close")
    jobs.reconcile_periods(spark, f"{out_dir}/in")
    own = os.path.join(spark.conf.get("tillroll.output.dir"))
    before = {**_mtimes(f"{out_dir}/close/warehouse"), **_mtimes(out.statements), **_mtimes(f"{own}/warehouse"), **_mtimes(f"{own}/statements")}
    periods = read_table(spark, small_dir, "periods").where("period_id <> '2024-05'")
    periods.write.mode("overwrite").parquet(f"{out_dir}/in/periods.parquet")
    C.run_close(spark, f"{out_dir}/in", f"{out_dir}/close")
    found = jobs.reconcile_periods(spark, f"{out_dir}/in")
    after = {**_mtimes(f"{out_dir}/close/warehouse"), **_mtimes(out.statements), **_mtimes(f"{own}/warehouse"), **_mtimes(f"{own}/statements")}
    assert after == before
    assert bag(C.read_report(spark, out.reconciliation).collect()) == bag(found.collect())
    assert found.where("period_id = '2024-05'").count() == 0


def test_a_second_close_equals_a_fresh_one_after_statements_are_removed(spark, small_dir, out_dir):
    _copied(spark, small_dir, f"{out_dir}/in")
    first = C.run_close(spark, f"{out_dir}/in", f"{out_dir}/close")
    weeks = spark.read.parquet(f"{first.statements}/ledger").select("statement_start").distinct().count()
    docs = read_table(spark, small_dir, "statement_docs").where("source_file not like '%/25.03.%'")
    docs.write.mode("overwrite").parquet(f"{out_dir}/in/statement_docs.parquet")
    again = C.run_close(spark, f"{out_dir}/in", f"{out_dir}/close")
    fresh = C.run_close(spark, f"{out_dir}/in", f"{out_dir}/fresh")
    for table in ("ledger", "adjustment_audit"):
        rows = [bag(spark.read.parquet(f"{run.statements}/{table}").collect()) for run in (again, fresh)]
        assert rows[0] == rows[1]
    assert spark.read.parquet(f"{again.statements}/ledger").select("statement_start").distinct().count() < weeks


def test_replaced_weeks_leave_all_others_untouched(spark, out_dir):
    weeks = [dt.date(2025, 11, 3) + dt.timedelta(days=7 * i) for i in range(4)]
    name = lambda week: f"acct_1/{week:%y.%m.%d} - JE Statement.pdf"
    ledger = lambda known: jobs.build_ledger_of(rendered.docs(spark, {name(w): rendered.statement(w, [(n, "5.00")], []) for w, n in known.items()}))
    store = f"{out_dir}/ledger"
    write_store(ledger(dict(zip(weeks, (1, 2, 3, 4)))), store)
    untouched = {p: t for p, t in _mtimes(store).items() if str(weeks[0]) in p or str(weeks[3]) in p}
    run = ledger({weeks[0]: 10, weeks[1]: 20, weeks[3]: 40})
    for _ in range(2):
        replace_weeks(spark, run, store, str(weeks[1]), str(weeks[2]))
        left = {r.statement_start: r.je_order_id for r in read_store(spark, store).where("transaction_type = 'Order'").collect()}
        assert left == {weeks[0]: 1, weeks[1]: 20, weeks[3]: 4}
    assert len(untouched) == 2 and untouched.items() <= _mtimes(store).items()


def test_restated_now_figures_are_those_of_the_report(spark, small_dir):
    keys = ["period_id", "order_category", "transaction_type"]
    report = jobs.reconcile_periods(spark, small_dir).groupBy(*keys).count()
    found = jobs.close_restatement(spark, small_dir)
    assert bag(found.where("rows_now > 0").select(*keys, "rows_now").collect()) == bag(report.collect())
    assert found.where("total_change <> 0").count() > 0


def test_each_day_of_the_typed_warehouse_is_sorted_by_one_task(spark, small_dir, out_dir):
    from pyspark.sql import functions as F

    from tillroll.plans import close as C
    from tillroll.sources.tables import read_table

    C.combine_warehouse_job(spark, read_table(spark, small_dir, "order_exports"), out_dir)
    typed = spark.read.parquet(f"{out_dir}/warehouse").withColumn("file", F.input_file_name())
    files = typed.groupBy("created_at_day").agg(F.count_distinct("file").alias("n"))
    assert files.where("n > 1").count() == 0


def test_tables_are_written_with_code_that_the_jvm_compiles(spark, out_dir):
    from tillroll.sinks.files import compiled_code, write_table

    key = "spark.sql.codegen.hugeMethodLimit"
    limits = []

    class Recorded:
        """A frame whose writer notes the session's limit when it saves."""

        sparkSession = spark
        write = property(lambda self: self)
        mode = format = lambda self, *_: self

        def save(self, path):
            limits.append(spark.conf.get(key))

    write_table(Recorded(), out_dir)
    assert limits == ["8000"] and spark.conf.get(key, None) is None
    spark.conf.set(key, "20000")
    try:
        with compiled_code(spark):
            assert spark.conf.get(key) == "20000"
    finally:
        spark.conf.unset(key)


def test_wide_joins_are_dealt_over_more_tasks_as_they_grow(spark):
    from tillroll.sinks.files import bounded_tasks

    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    now = lambda: [spark.conf.get(n, None) for n in names]
    before = now()
    for rows, partitions in ((3_000_000, "30"), (60_000_000, "600")):
        with bounded_tasks(spark, rows):
            assert now() == [partitions, "false"]
        assert now() == before
    with bounded_tasks(spark, 1000):
        assert now() == before


def test_reports_and_run_counts_tell_how_many_rows_they_join(spark, small_dir, out_dir, monkeypatch):
    from tillroll.plans import close, jobs
    from tillroll.sources.tables import read_table

    told, write = {}, close.write_table

    def watched(df, path, partition_by=None, joined_rows=0):
        told[path.rsplit("/", 1)[1]] = joined_rows
        write(df, path, partition_by, joined_rows)

    monkeypatch.setattr(jobs, "write_table", watched)
    monkeypatch.setattr(close, "write_table", watched)
    warehouse = jobs.load_warehouse(spark, small_dir)
    jobs.reconcile(spark, small_dir)
    assert told["report"] == warehouse.count()
    periods, told["report"] = read_table(spark, small_dir, "periods"), 0
    close.write_report(spark, jobs.parse_statements(spark, small_dir), warehouse, periods, out_dir)
    assert told["report"] == warehouse.count()
    close.write_run_counts(jobs.amount_variance(spark, small_dir), jobs.parse_statements(spark, small_dir), warehouse, periods, out_dir)
    assert told["run_counts"] == warehouse.count()
