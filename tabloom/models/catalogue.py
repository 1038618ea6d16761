"""Catalogue of supported models and their default parameters."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from tabloom.functions.json_text import parse_json_or_default
from tabloom.models import ensembles, knn, linear, svm, trees
from tabloom.models.predictor import Examples, Predictor
from tabloom.operators.splits import DEFAULT_SEED
from tabloom.sources.tables import CLASSIFICATION, REGRESSION

DEFAULT_MODELS = {REGRESSION: "LinearRegression", CLASSIFICATION: "LogisticRegression"}
ENSEMBLES = ("Voting", "Stacking")
LEAST_SQUARES_PENALTIES = {"LinearRegression": None, "Ridge": "l2", "Lasso": "l1"}

# Exceptions to the "<family>Regressor" / "<family>Classifier" naming convention.
_FULL_NAMES = {
    "KNN": ("KNeighborsRegressor", "KNeighborsClassifier"),
    "SVM": ("SVR", "SVC"),
}
# Column prefixes for members in an ensemble's output.
_COLUMN_PREFIXES = {
    "LinearRegression": "linear",
    "LogisticRegression": "logistic",
    "DecisionTree": "tree",
    "RandomForest": "forest",
}
PARAMETER_ALIASES = {
    "iterations": "n_estimators",
    "depth": "max_depth",
    "method": "voting",
}
# Single-node library settings found in older run cards. They do not affect results.
IGNORED_PARAMETERS = ("n_jobs", "verbose", "copy_X", "probability")

# Parameters a user request may set, by model family. Other keys are ignored.
FORM_PARAMETERS = {
    "LinearRegression": ("fit_intercept", "positive"),
    "Ridge": ("alpha",),
    "Lasso": ("alpha",),
    "LogisticRegression": ("C",),
    "DecisionTree": ("max_depth",),
    "RandomForest": ("n_estimators", "max_depth"),
    "GradientBoosting": ("n_estimators", "learning_rate", "max_depth"),
    "XGBoost": ("n_estimators", "max_depth"),
    "LightGBM": ("n_estimators", "num_leaves"),
    "CatBoost": ("iterations", "depth"),
    "KNN": ("n_neighbors",),
    "SVM": ("C", "kernel"),
    "Voting": ("method",),
    "Stacking": (),
}
_PARAMETER_CHOICES = {
    "kernel": svm.KERNELS,
    "penalty": ("l2",),
    "voting": ("soft", "hard"),
    "gamma": ("scale", "auto"),
}
# The library API accepts 0 for these, whereas user requests require strictly positive values.
_NON_NEGATIVE_PARAMETERS = ("alpha", "epsilon")


class ModelRequestError(ValueError):
    """Raised for an invalid model request. ``model`` is the full model name, if it was recognised."""

    def __init__(self, message: str, model: str | None = None) -> None:
        super().__init__(message)
        self.model = model
        self.status = "unknown_model" if model is None else "invalid_params"


@dataclass(frozen=True)
class ModelSpec:
    """A resolved request: the ``name`` to save the model under, its catalogue ``family`` and all its parameters."""

    name: str
    family: str
    task: str
    params: Mapping[str, Any]

    @property
    def is_linear(self) -> bool:
        """Whether the fitted model consists of an intercept and one weight per feature."""
        return self.family in (*LEAST_SQUARES_PENALTIES, "LogisticRegression")

    @property
    def full_name(self) -> str:
        """The task-specific model name, such as ``RandomForestRegressor``."""
        return _full_name(self.family, self.task)

    @property
    def members(self) -> list[ModelSpec]:
        """The members of an ensemble."""
        return _resolve_members(self.params, self.task)

    @property
    def final(self) -> ModelSpec:
        """The final estimator of a stacking ensemble."""
        return _resolve_final_estimator(self.params, self.task)

    @property
    def votes_hard(self) -> bool:
        """Whether this is a hard (majority) voting classifier."""
        return self.task == CLASSIFICATION and self.params.get("voting") == "hard"

    def fit(self, examples: Examples) -> Predictor:
        """Fit the model."""
        return CATALOGUE[self.family].fit(examples, self.params)


class ModelFamily(NamedTuple):
    """The fit function, default parameters and supported tasks of a model family."""

    fit: Callable[[Examples, Mapping[str, Any]], Predictor]
    defaults: Mapping[str, Any]
    tasks: tuple[str, ...] = (REGRESSION, CLASSIFICATION)


def find_model_family(name: str, task: str) -> str | None:
    """Return the family that matches ``name`` and supports ``task``, or ``None`` if there is none."""
    candidates = (family for family, entry in CATALOGUE.items() if task in entry.tasks)
    return next(
        (family for family in candidates if name in (family, _full_name(family, task))),
        None,
    )


def column_prefix(name: str) -> str:
    """Return the column prefix for the named member in an ensemble's output."""
    return _COLUMN_PREFIXES.get(name, name.lower())


def resolve(name: str, task: str, params: Mapping[str, Any] | None = None) -> ModelSpec:
    """Resolve a short or full model name for a task, raising on unknown models or unsupported parameters.

    An ensemble's ``members`` and ``final`` estimator are given as names or as ``{"model": name, "params": {...}}``.
    Members with default parameters may also be listed in the name, as in ``Voting(Ridge-KNN)``. The result holds the
    effective values: unlimited depth becomes the maximum supported depth, and the leaf count is that of a full tree.
    """
    family, member_names = _parse_name(name, task)
    defaults = CATALOGUE[family].defaults
    model = _full_name(family, task)
    overrides = {
        PARAMETER_ALIASES.get(key, key): value
        for key, value in (params or {}).items()
        if key not in IGNORED_PARAMETERS
    }
    if unknown := sorted(set(overrides) - set(defaults)):
        raise ModelRequestError(
            f"{family} has no parameter {', '.join(unknown)}: expected {', '.join(defaults)}",
            model,
        )
    for key, value in overrides.items():
        if not _is_valid_parameter(key, value, defaults[key], task):
            raise ModelRequestError(
                f"{family} cannot be trained with {key} = {value!r}", model
            )
    int_params = {
        key: int(value)
        for key, value in overrides.items()
        if type(defaults[key]) is int and value is not None
    }
    resolved = {
        **defaults,
        **({"members": member_names} if member_names else {}),
        **overrides,
        **int_params,
    }
    if "num_leaves" in resolved:
        depth = min(
            (resolved["num_leaves"] + 1).bit_length() - 1,
            resolved["max_depth"] or trees.MAX_DEPTH,
        )
        resolved |= {"max_depth": depth, "num_leaves": 2**depth}
    elif "max_depth" in resolved:
        resolved["max_depth"] = resolved["max_depth"] or trees.MAX_DEPTH
    if family in ENSEMBLES:
        name = f"{family}({'-'.join(member.name for member in _resolve_members(resolved, task))})"
    return ModelSpec(name, family, task, resolved)


def resolve_user_request(name: str | None, task: str, params: str | None) -> ModelSpec:
    """Resolve a user request whose parameters are a JSON string. The model defaults to logistic regression."""
    name = name or DEFAULT_MODELS[CLASSIFICATION]
    family, member_names = _parse_name(name, task)
    if family in ENSEMBLES and len(member_names) < 2:
        raise ModelRequestError(f"{name!r} does not list two or more members")
    allowed_keys = (
        () if (family, task) == ("Voting", REGRESSION) else FORM_PARAMETERS[family]
    )
    overrides = {
        key: value
        for key, value in parse_json_or_default(params, {}).items()
        if key in allowed_keys
    }
    if any(overrides.get(key) == 0 for key in _NON_NEGATIVE_PARAMETERS):
        raise ModelRequestError(
            "a requested penalty must be positive", _full_name(family, task)
        )
    return resolve(name, task, overrides)


def resolve_recorded(
    name: str | None, task: str, params: Mapping[str, Any]
) -> ModelSpec:
    """Resolve a model from a run card, dropping unknown parameters. Null means the default, or unlimited depth."""
    name = name or DEFAULT_MODELS[CLASSIFICATION]
    defaults = CATALOGUE[_parse_name(name, task)[0]].defaults
    normalised = {
        PARAMETER_ALIASES.get(key, key): value for key, value in params.items()
    }
    overrides = {
        key: value
        for key, value in normalised.items()
        if value is not None or key == "max_depth"
    }
    return resolve(
        name, task, {key: value for key, value in overrides.items() if key in defaults}
    )


def _full_name(family: str, task: str) -> str:
    if len(CATALOGUE[family].tasks) == 1:
        return family
    return _FULL_NAMES.get(family, (f"{family}Regressor", f"{family}Classifier"))[
        task == CLASSIFICATION
    ]


def _parse_name(name: str, task: str) -> tuple[str, list[str]]:
    """Parse a model name into its family and any ensemble member names."""
    if ensemble_match := re.fullmatch(rf"({'|'.join(ENSEMBLES)})\((.*)\)", name):
        return ensemble_match[1], ensemble_match[2].split("-")
    if family := find_model_family(name, task):
        return family, []
    supported = [
        candidate for candidate, entry in CATALOGUE.items() if task in entry.tasks
    ]
    raise ModelRequestError(
        f"no {task} model is called {name!r}: expected one of {', '.join(supported)}"
    )


def _is_valid_parameter(key: str, value: Any, default: Any, task: str) -> bool:
    """Return whether a value is compatible with its default's type and within the supported range."""
    if (
        key in ("members", "final")
        or value in _PARAMETER_CHOICES.get(key, ())
        or (key, value) == ("max_depth", None)
    ):
        return True
    if (
        isinstance(default, bool)
        or type(value) not in (int, float)
        or not math.isfinite(value)
    ):
        return isinstance(default, bool) and isinstance(value, bool)
    if (isinstance(default, int) and value % 1) or (
        isinstance(default, str) and key != "gamma"
    ):
        return False
    max_value = {
        "max_depth": trees.MAX_DEPTH,
        "learning_rate": 2 if task == REGRESSION else 1,
    }.get(key, math.inf)
    return (
        0 < value <= max_value
        or (value == 0 and key in _NON_NEGATIVE_PARAMETERS)
        or key in ("coef0", "random_state")
    )


def _resolve_request(request: str | Mapping[str, Any], task: str) -> ModelSpec:
    return (
        resolve(request, task)
        if isinstance(request, str)
        else resolve(request["model"], task, request.get("params"))
    )


def _resolve_members(params: Mapping[str, Any], task: str) -> list[ModelSpec]:
    if not params["members"]:
        raise ModelRequestError("an ensemble needs at least one member")
    return [_resolve_request(member, task) for member in params["members"]]


def _resolve_final_estimator(params: Mapping[str, Any], task: str) -> ModelSpec:
    return _resolve_request(params["final"] or DEFAULT_MODELS[task], task)


def _fit_voting(examples: Examples, params: Mapping[str, Any]) -> Predictor:
    return ensembles.fit_voting(
        examples,
        [member.fit for member in _resolve_members(params, examples.task)],
        params["voting"],
    )


def _fit_stacking(examples: Examples, params: Mapping[str, Any]) -> Predictor:
    learners = [member.fit for member in _resolve_members(params, examples.task)]
    return ensembles.fit_stacking(
        examples,
        learners,
        _resolve_final_estimator(params, examples.task).fit,
        params["folds"],
    )


def _least_squares_family(family: str, **defaults: Any) -> ModelFamily:
    fit = partial(linear.fit_least_squares, penalty=LEAST_SQUARES_PENALTIES[family])
    return ModelFamily(
        fit, {**defaults, "fit_intercept": True, "positive": False}, (REGRESSION,)
    )


_TREE_DEFAULTS = {"min_samples_split": 2, "random_state": DEFAULT_SEED}
_BOOSTING_DEFAULTS = {"n_estimators": 300, "learning_rate": 0.05, **_TREE_DEFAULTS}
_KERNEL_DEFAULTS = {
    "kernel": "rbf",
    "gamma": "scale",
    "degree": 3,
    "coef0": 0.0,
    "n_landmarks": 256,
    "random_state": DEFAULT_SEED,
}
_LOGISTIC_DEFAULTS = {
    "C": 1.0,
    "penalty": "l2",
    "max_iter": 1000,
    "fit_intercept": True,
}

CATALOGUE = {
    "LinearRegression": _least_squares_family("LinearRegression"),
    "Ridge": _least_squares_family("Ridge", alpha=1.0),
    "Lasso": _least_squares_family("Lasso", alpha=0.001, max_iter=10_000),
    "LogisticRegression": ModelFamily(
        linear.fit_logistic, _LOGISTIC_DEFAULTS, (CLASSIFICATION,)
    ),
    "DecisionTree": ModelFamily(trees.fit_tree, {"max_depth": 6, **_TREE_DEFAULTS}),
    "KNN": ModelFamily(knn.fit_neighbours, {"n_neighbors": 5, "reach": 1.0}),
    "SVM": ModelFamily(svm.fit_svm, {"C": 1.0, "epsilon": 0.1, **_KERNEL_DEFAULTS}),
    "RandomForest": ModelFamily(
        trees.fit_forest, {"n_estimators": 200, "max_depth": 8, **_TREE_DEFAULTS}
    ),
    "GradientBoosting": ModelFamily(
        trees.fit_boosting,
        {"n_estimators": 150, "learning_rate": 0.1, "max_depth": 3, **_TREE_DEFAULTS},
    ),
    # Presets of the same gradient boosting implementation, sized to resemble the named libraries.
    "XGBoost": ModelFamily(trees.fit_boosting, {**_BOOSTING_DEFAULTS, "max_depth": 6}),
    "LightGBM": ModelFamily(
        trees.fit_boosting,
        {**_BOOSTING_DEFAULTS, "num_leaves": 31, "max_depth": trees.MAX_DEPTH},
    ),
    "CatBoost": ModelFamily(trees.fit_boosting, {**_BOOSTING_DEFAULTS, "max_depth": 6}),
    "Voting": ModelFamily(_fit_voting, {"members": (), "voting": "soft"}),
    "Stacking": ModelFamily(_fit_stacking, {"members": (), "final": None, "folds": 5}),
}
