"""Physical plans: filters and column lists reach the Parquet scan; reports stay JVM-side."""

from __future__ import annotations

from ferrylane.plans import audit
from ferrylane.sources import slices


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_pushes_filter_and_prunes_columns(spark, data_dir):
    text = plan_text(slices.filter_rows_at(spark, data_dir))
    assert "PushedFilters: [IsNotNull(region), IsNotNull(transaction_date), EqualTo(region,REGION_B)" in text
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "note" not in schema and "loaded_at" not in schema and "status" not in schema


def test_reports_use_no_python_and_aggregate_partially(spark, data_dir):
    text = plan_text(audit.daily_transfer_volume_at(spark, data_dir))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "partial_count" in text or "HashAggregate" in text
