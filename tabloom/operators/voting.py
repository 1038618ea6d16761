"""Aggregate logged model outputs, one row per case and model, into one ensemble prediction per case."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabloom.functions.sql import to_columns, number, quote_identifier


def vote(
    outputs_df: DataFrame, case_col: str, score_col: str, prediction_col: str
) -> DataFrame:
    """Return each case's soft vote over the scores and hard vote over the 0/1 predictions.

    The mean score is rounded to nine decimals before thresholding, so summation order cannot flip a label.
    A tied hard vote resolves to 0.
    """
    mean_score = f"avg({number(score_col)})"
    valid_vote = f"IF({quote_identifier(prediction_col)} IN (0, 1), {quote_identifier(prediction_col)}, NULL)"
    agg_exprs = [
        f"count({number(score_col)}) AS n_scores",
        f"{mean_score} AS soft_score",
        f"int(round({mean_score}, 9) >= 0.5) AS soft_label",
        f"count({valid_vote}) AS n_votes",
        f"int(2 * sum({valid_vote}) > count({valid_vote})) AS hard_label",
    ]
    return outputs_df.groupBy(quote_identifier(case_col)).agg(*to_columns(agg_exprs))


def average_predictions(
    outputs_df: DataFrame, case_col: str, prediction_col: str
) -> DataFrame:
    """Return each case's unweighted mean prediction and the number of contributing ensemble members."""
    agg_exprs = [
        f"count({number(prediction_col)}) AS n_members",
        f"avg({number(prediction_col)}) AS prediction",
    ]
    return outputs_df.groupBy(quote_identifier(case_col)).agg(*to_columns(agg_exprs))
