"""Tests that the data each task reads or sorts is bounded by a row limit, not a fraction of the table."""

from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tabloom.models import ModelSpec, resolve, train
from tabloom.operators import execution
from tabloom.operators.blocks import collect_summaries
from tabloom.sources import csv_files


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_collect_summaries_runs_one_task_per_partition(spark):
    def get_partition_id(_, rows):
        return np.array([TaskContext.get().partitionId()])

    df = spark.range(400, numPartitions=40)
    assert (
        len(
            collect_summaries(
                df, "array(double(id))", [], get_partition_id, np.union1d, 40
            )[()]
        )
        == 40
    )


def test_oversized_partitions_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_TASK_ROWS", 500)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    repartitioned_df = execution.spread(
        spark.range(1000 * num_partitions, numPartitions=num_partitions),
        "id",
        1000 * num_partitions,
    )
    assert (
        repartitioned_df.count() == 1000 * num_partitions
        and max_partition_rows(repartitioned_df) <= 500
    )


def test_large_partition_is_written_as_multiple_csv_files(
    spark, monkeypatch, workspace
):
    monkeypatch.setattr(csv_files, "TASK_ROWS", 100)
    csv_files.write_csv(spark.range(250, numPartitions=1), workspace)
    assert sorted(
        len(path.read_text().splitlines()) - 1 for path in Path(workspace).glob("*.csv")
    ) == [50, 100, 100]


def test_partition_csv_lines_bounds_partition_size_for_many_datasets(
    spark, monkeypatch
):
    monkeypatch.setattr(csv_files, "TASK_ROWS", 100)
    lines_df = spark.range(4000).selectExpr(
        "id", "id % 80 AS dataset", "string(id) AS line"
    )
    headers_df = spark.range(80).selectExpr("id AS dataset", "'id' AS line")
    partitioned_df = csv_files.partition_csv_lines(
        lines_df, headers_df, ["dataset"], "id"
    ).where("line != 'id'")
    assert partitioned_df.count() == 4000 and max_partition_rows(partitioned_df) <= 150


def test_training_repartitions_skewed_input_with_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_TASK_ROWS", 500)
    monkeypatch.setattr(
        ModelSpec, "fit", lambda _, examples: max_partition_rows(examples.rows)
    )
    num_partitions = spark.sparkContext.defaultParallelism + 4
    skewed_df = spark.range(2000 * num_partitions, numPartitions=num_partitions).where(
        "id < 2000"
    )
    model = train(
        skewed_df.selectExpr("id AS row_id", "1D AS a", "2D AS y"),
        resolve("SVM", "regression"),
        ["a"],
    )
    assert model.n_rows == 2000 and model.predictor <= 500
