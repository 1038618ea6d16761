"""Tests that stratified fold assignment scales by adding partitions, keeping their size bounded."""

from pyspark.sql.functions import spark_partition_id

from tabloom.operators import ordering
from tabloom.operators.splits import assign_folds


def test_row_count_hint_bounds_sort_partition_size_without_changing_folds(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "SORT_TASK_ROWS", 100)
    monkeypatch.setattr(ordering, "task_count", lambda _: 8)
    df = spark.range(6000).selectExpr(
        "id", "array(0D, double('-0.0'), 1D)[id % 3] AS y"
    )
    folds_pdf = (
        assign_folds(df, "id", stratify="y", n_rows=6000)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert folds_pdf.task.value_counts().max() <= 400
    assert dict(zip(folds_pdf.id, folds_pdf.fold)) == dict(
        assign_folds(df, "id", stratify="y").drop("y").collect()
    )
