"""Physical plans: filters reach the scan, helpers stay JVM expressions, no single-partition
exchanges, and the name-key UDF runs after the per-name aggregation."""

from conftest import SMALL
from pyspark.sql import functions as F

from modelwright.operators.sequence import number_rows
from modelwright.plans import name_reports, run_reports, sql_models
from modelwright.plans.sample_project.helpers import arith
from modelwright.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark):
    plan = plan_of(sql_models.sql_filter(spark, SMALL))
    assert "PushedFilters: [IsNotNull(value), GreaterThanOrEqual(value,100000), LessThanOrEqual(value,5000000)" in plan
    assert "Or(StringSta" in plan
    plan = plan_of(run_reports.late_arriving_runs(spark, SMALL))
    assert "ReadSchema: struct<run_id:bigint,node_id:bigint,completed_at:timestamp_ntz,logged_at:timestamp_ntz>" in plan


def test_helper_builds_a_jvm_expression(spark):
    df = read_table(spark, SMALL, "test_table").withColumn("value", arith.multiply(F.col("value"), 2))
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_row_numbering_moves_only_partition_counts_to_one_partition(spark):
    df = read_table(spark, SMALL, "test_table")
    numbered = number_rows(df, [F.col("id"), F.col("value").asc_nulls_first()], name="pos")
    lines = plan_of(numbered).splitlines()
    singles = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    # one row per partition (its row count) is gathered to compute offsets; rows never are
    assert all("HashAggregate(keys=[__seq_pid" in lines[i + 1] for i in singles)


def test_windows_over_ordinary_names_share_one_exchange(spark):
    lines = plan_of(sql_models.sql_window(spark, SMALL)).splitlines()
    above_scan = lines[: next(i for i, line in enumerate(lines) if "FileScan" in line)]
    assert sum(" Window " in line for line in above_scan) == 2
    assert [line.split("Exchange ")[1].split("#")[0] for line in above_scan if "Exchange " in line] == ["hashpartitioning(name"]


def test_name_key_udf_runs_on_aggregated_names(spark):
    plan = plan_of(name_reports.normalize_names(spark, SMALL))
    lines = plan.splitlines()
    udf = max(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    first_agg = max(i for i, line in enumerate(lines) if "HashAggregate" in line)
    scan = max(i for i, line in enumerate(lines) if "FileScan" in line or "Scan parquet" in line)
    assert udf < first_agg < scan
