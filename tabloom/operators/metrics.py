"""Regression and fixed-threshold classification metrics, computed from labels and predictions without a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, explode, expr, lit

from tabloom.functions.scores import confusion_matrix_metric
from tabloom.functions.sql import (
    to_columns,
    literal,
    names,
    number,
    partition_by,
    quote_identifier,
)
from tabloom.operators.execution import attach_group_columns

DEFAULT_THRESHOLD = 0.5


def compute_regression_metrics(
    df: DataFrame,
    label: str,
    prediction: str,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Return ``n_cases``, ``r2``, ``mae`` and ``rmse`` over the rows that have both a label and a prediction.

    If the label is constant, ``constant_label`` is true, and ``r2`` is 1 when ``rmse`` is within ``tolerance``, else 0.
    """
    errors = df.selectExpr(
        *names(by),
        f"{number(label)} AS _label",
        f"{number(prediction)} - {number(label)} AS _error",
    )
    metrics = [
        "count(*) AS n_cases",
        f"""IF(min(_label) = max(_label), double(sqrt(avg(_error * _error)) <= {tolerance}),
              1 - try_divide(avg(_error * _error), var_pop(_label))) AS r2""",
        "avg(abs(_error)) AS mae",
        "sqrt(avg(_error * _error)) AS rmse",
        "min(_label) = max(_label) AS constant_label",
    ]
    return (
        errors.where("_error IS NOT NULL").groupBy(*names(by)).agg(*to_columns(metrics))
    )


def with_axis_range(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Drop rows missing a label or prediction, and add shared axis limits for a predicted-vs-actual plot."""
    points = df.where(
        f"{number(label)} IS NOT NULL AND {number(prediction)} IS NOT NULL"
    )
    value_columns = f"{quote_identifier(label)}, {quote_identifier(prediction)}"
    bounds = to_columns(
        [
            f"min(least({value_columns})) AS axis_low",
            f"max(greatest({value_columns})) AS axis_high",
        ]
    )
    return attach_group_columns(points, points.groupBy(*names(by)).agg(*bounds), by)


def select_binary_cases(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``score`` and a boolean ``positive`` column for the rows that have a score and a 0/1 label."""
    valid_df = df.where(
        f"{quote_identifier(label)} IN (0, 1) AND {number(score)} IS NOT NULL"
    )
    return valid_df.selectExpr(
        *names(by),
        f"{quote_identifier(label)} = 1 AS positive",
        f"{number(score)} AS score",
    )


def compute_confusion_counts(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn``, predicting 1 when ``score >= threshold``. Supports streaming input."""
    predicted_positive = f"score >= {literal(float(threshold))}"
    aggregates = [
        f"count_if(positive AND {predicted_positive}) AS tp",
        f"count_if(NOT positive AND {predicted_positive}) AS fp",
        f"count_if(positive AND NOT {predicted_positive}) AS fn",
        f"count_if(NOT positive AND NOT {predicted_positive}) AS tn",
    ]
    return (
        select_binary_cases(df, label, score, by)
        .groupBy(*names(by))
        .agg(*to_columns(aggregates))
    )


def unpivot_confusion_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of ``actual``, ``predicted`` and ``n_cases``."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n_cases)"
    return counts.selectExpr(*names(by), stack_expr)


def grid_search_thresholds(
    df: DataFrame,
    label: str,
    score: str,
    metrics: Sequence[str] = ("f1",),
    by: Sequence[str] = (),
    steps: int = 101,
) -> DataFrame:
    """Search ``steps`` evenly spaced thresholds on [0, 1] and return the lowest that maximises each metric.

    Each row is binned once, at the highest threshold its score meets. Cumulative sums over the bins then give the
    confusion counts at every threshold.
    """
    if steps < 2:
        raise ValueError("the grid needs at least two steps")
    last_step = steps - 1
    step_size = literal(1 / (steps - 1))

    def threshold_sql(index: str) -> str:
        return f"IF({index} = {last_step}, 1D, ({index}) * {step_size})"

    # Floating-point error can put the estimated bin off by one near a boundary, so check it against the thresholds.
    bin_index = f"_guess - int(score < {threshold_sql('_guess')}) + int(_guess < {last_step} AND score >= {threshold_sql('_guess + 1')})"
    counts = (
        select_binary_cases(df, label, score, by)
        .withColumn(
            "_guess", expr(f"int(least(greatest(score, 0D), 1D) * {last_step})")
        )
        .groupBy(*names(by), expr(f"{bin_index} AS step"))
        .agg(
            *to_columns(
                [
                    "count_if(positive) AS positives",
                    "count_if(NOT positive) AS negatives",
                ]
            )
        )
    )
    descending_window = f"{partition_by(by)} ORDER BY step DESC"
    grid = (
        counts.groupBy(*names(by))
        .agg(
            expr(
                "map_from_entries(collect_list(struct(step, struct(positives, negatives)))) AS occupied"
            )
        )
        .selectExpr("*", f"explode(sequence(-1, {last_step})) AS step")
        .selectExpr(
            "*",
            *(
                f"coalesce(occupied[step].{column}, 0) AS {column}"
                for column in ("positives", "negatives")
            ),
        )
        .selectExpr(
            *names(by),
            "step",
            f"sum(positives) OVER ({descending_window}) AS tp",
            f"sum(negatives) OVER ({descending_window}) AS fp",
            f"sum(positives) OVER ({partition_by(by)}) - sum(positives) OVER ({descending_window}) AS fn",
            f"sum(negatives) OVER ({partition_by(by)}) - sum(negatives) OVER ({descending_window}) AS tn",
        )
        .where("step >= 0")
    )
    metric_values = create_map(
        *(
            part
            for metric in metrics
            for part in (lit(metric), confusion_matrix_metric(metric))
        )
    )
    aggregates = [
        f"max_by({threshold_sql('step')}, struct(value, -step)) AS best_threshold",
        "max(value) AS best_score",
    ]
    candidates = grid.select(
        *names(by), "step", explode(metric_values).alias("metric", "value")
    )
    return candidates.groupBy(*names(by), "metric").agg(*to_columns(aggregates))
