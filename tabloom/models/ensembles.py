"""Voting and stacking ensembles. Members add prediction columns to the same DataFrame, so no join is needed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.sql import array, names
from tabloom.models.predictor import Examples, Predictor
from tabloom.operators.execution import checkpoint, run_concurrently, union_all
from tabloom.operators.metrics import DEFAULT_THRESHOLD
from tabloom.operators.splits import assign_folds

Learner = Callable[[Examples], Predictor]


@dataclass(frozen=True)
class EnsemblePredictor(Predictor):
    """Combines member predictions with a ``final`` estimator, or by voting if there is none."""

    members: Sequence[Predictor]
    final: Predictor | None = None
    hard: bool = False

    @property
    def compact(self) -> bool:
        """Whether all members and the final estimator, if any, are compact."""
        return all(
            predictor.compact
            for predictor in (*self.members, self.final)
            if predictor is not None
        )

    def evaluate(self, features: np.ndarray) -> np.ndarray:
        outputs = np.column_stack(
            [member.evaluate(features) for member in self.members]
        )
        if self.final is not None:
            return self.final.evaluate(outputs)
        return (
            ((outputs >= DEFAULT_THRESHOLD).mean(axis=1) > 0.5).astype(float)
            if self.hard
            else outputs.mean(axis=1)
        )

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        scored_df, member_cols = _add_member_predictions(self.members, rows, output)
        if self.final is not None:
            backup_col = f"{output}_features"
            stacked_df = scored_df.withColumnRenamed("features", backup_col).withColumn(
                "features", expr(array(member_cols))
            )
            return (
                self.final.predict(stacked_df, output)
                .drop("features")
                .withColumnRenamed(backup_col, "features")
            )
        if self.hard:
            votes_sql = " + ".join(
                f"int({column} >= {DEFAULT_THRESHOLD})" for column in member_cols
            )
            return scored_df.withColumn(
                output, expr(f"double(2 * ({votes_sql}) > {len(member_cols)})")
            )
        return scored_df.withColumn(
            output, expr(f"({' + '.join(member_cols)}) / {len(member_cols)}")
        )

    def _save_state(self, path: str) -> dict[str, Any]:
        members = [
            member.save(f"{path}/member-{index}")
            for index, member in enumerate(self.members)
        ]
        return {
            "members": members,
            "final": self.final and self.final.save(f"{path}/final"),
            "hard": self.hard,
        }

    @classmethod
    def _load_state(
        cls, spark: SparkSession, path: str, state: Mapping[str, Any]
    ) -> Self:
        members = [
            Predictor.load(spark, f"{path}/member-{index}", metadata)
            for index, metadata in enumerate(state["members"])
        ]
        return cls(
            members,
            state["final"] and Predictor.load(spark, f"{path}/final", state["final"]),
            state["hard"],
        )


def fit_voting(
    examples: Examples, learners: Sequence[Learner], voting: str = "soft"
) -> EnsemblePredictor:
    """Fit a voting ensemble. ``soft`` voting averages predictions; ``hard`` voting takes the majority, 0 on a tie."""
    models = run_concurrently(
        examples.rows.sparkSession, lambda learner: learner(examples), learners
    )
    return EnsemblePredictor(models, hard=examples.classifying and voting == "hard")


def fit_stacking(
    examples: Examples,
    learners: Sequence[Learner],
    final_learner: Learner,
    folds: int = 5,
) -> EnsemblePredictor:
    """Fit the final estimator on the members' out-of-fold predictions, and refit the members on all rows.

    Folds are contiguous key ranges, stratified by label for classification.
    """
    stratify = "label" if examples.classifying else None
    with_folds = replace(
        examples,
        rows=assign_folds(
            examples.rows, "key", folds=folds, shuffle=False, stratify=stratify
        ),
    )
    training_sets = [
        *(with_folds.where(f"fold != {fold}") for fold in range(folds)),
        examples,
    ]
    jobs = [
        (learner, training_set)
        for training_set in training_sets
        for learner in learners
    ]
    models = run_concurrently(
        examples.rows.sparkSession, lambda job: job[0](job[1]), jobs
    )
    *fold_models, refitted = (
        models[start : start + len(learners)]
        for start in range(0, len(models), len(learners))
    )

    def predict_out_of_fold(fold: int) -> DataFrame:
        scored_df, member_cols = _add_member_predictions(
            fold_models[fold], with_folds.rows.where(f"fold = {fold}"), "member"
        )
        return scored_df.selectExpr("key", "label", f"{array(member_cols)} AS features")

    out_of_fold_df = checkpoint(union_all(map(predict_out_of_fold, range(folds))))
    return EnsemblePredictor(
        refitted, final_learner(Examples(out_of_fold_df, examples.task, len(learners)))
    )


def _add_member_predictions(
    members: Sequence[Predictor], df: DataFrame, prefix: str
) -> tuple[DataFrame, list[str]]:
    columns = [f"{prefix}_{index}" for index in range(len(members))]
    for member, column in zip(members, columns):
        df = member.predict(df, column)
    return df, names(columns)
