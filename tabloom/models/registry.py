"""Registry of saved single-problem models and their preprocessing recipes, keyed by problem and model name."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tabloom.models.catalogue import ModelSpec
from tabloom.models.predictor import Predictor
from tabloom.operators.execution import collect_small, run_concurrently, local_table
from tabloom.operators.recipes import FittedRecipe
from tabloom.sources.workspace import Workspace

ModelKey = tuple[str, str]

_MODEL_KEY_SCHEMA = "problem STRING, model STRING"
