"""Tests for the kernel SVM's damped Newton solver on a loss with a singular Hessian."""

from dataclasses import replace

import numpy as np

from tabloom.models import newton, resolve, svm, train


def search(objective, design, labels):
    """Run every smoothing stage and return the number of passes and the final objective value."""
    n_passes = 0
    for width, tolerance in svm.SMOOTHING_SCHEDULE:
        objective = replace(objective, _value=np.inf)
        converged = False
        while not converged:
            loss, gradient, curvature = svm._hinge_loss(
                design @ objective.coefficients, labels, width
            )
            sums = np.vstack(
                [
                    np.full(design.shape[1], loss.sum()),
                    gradient @ design,
                    design.T * curvature @ design,
                ]
            )
            n_passes = n_passes + 1
            converged = objective.advance(sums, tolerance)
    coef = objective.coefficients
    return (
        n_passes,
        objective.c * svm._hinge_loss(design @ coef, labels, width)[0].sum()
        + coef[1:] @ coef[1:] / 2,
    )


def test_damping_speeds_up_convergence_with_outlier_landmarks():
    rng, n = np.random.default_rng(0), 20_000
    measures = rng.normal(size=(n, 3))
    labels = 1.0 * (measures.sum(axis=1) + 3 * rng.normal(size=n) > 0)
    flags = rng.random((n, 4)) < 0.01
    is_flagged = flags.any(axis=1)
    features = np.column_stack([measures, flags])
    labels[is_flagged] = rng.random(is_flagged.sum()) < 0.95
    kernel = svm._kernel_matrix(
        features, 0, features.std(axis=0), features[:150], "rbf", 1 / 7, 3, 0
    )
    design = np.column_stack([np.ones(n), kernel @ svm._whitening_matrix(kernel[:150])])
    initial_coef = np.zeros(design.shape[1])
    (undamped_passes, undamped_loss), (damped_passes, damped_loss) = (
        search(cls(initial_coef, 100.0), design, labels)
        for cls in (newton.Objective, newton.DampedObjective)
    )
    assert (
        damped_passes < 0.7 * undamped_passes and damped_loss <= 1.001 * undamped_loss
    )


def test_later_svm_stages_reuse_first_pass_hessian_for_damping(spark, monkeypatch):
    hessians = []

    def spy_minimise(df, values, objectives, *args, **kwargs):
        hessians.append(objectives[()]._first_hessian)
        return newton.minimise(df, values, objectives, *args, **kwargs)

    monkeypatch.setattr(svm, "minimise", spy_minimise)
    df = spark.range(300).selectExpr(
        "id AS row_id", "sin(id) AS a", "double(sin(id) > cos(7 * id)) AS y"
    )
    train(df, resolve("SVM", "classification", {"kernel": "linear"}), ["a"])
    assert (
        hessians[0] is None
        and hessians[1] is not None
        and all(hessian is hessians[1] for hessian in hessians[2:])
    )
