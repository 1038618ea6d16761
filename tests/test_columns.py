import math

from pyspark.sql.functions import lit

from tabloom.functions.scores import class_score
from tabloom.functions.sql import literal
from tabloom.operators.columns import align_columns, coerce_numeric, resolve_columns
from tabloom.operators.execution import local_table
from tabloom.operators.metrics import grid_search_thresholds
from tests.support import collect_rows


def mixed(spark):
    return local_table(
        spark,
        [(1, "1.5", True, math.nan), (2, "x", None, 3.0)],
        "id INT, text STRING, flag BOOLEAN, `a.b` DOUBLE",
    )


def test_resolves_columns_by_name_or_type(spark):
    df = mixed(spark)
    assert resolve_columns(df, ["text", "unknown"], "number") == ["text"]
    assert resolve_columns(df, [], "number", exclude=["id"]) == ["flag", "a.b"]
    assert resolve_columns(df, None, "category") == ["text"]


def test_coerce_and_align_fill_missing_columns(spark):
    coerced_df = coerce_numeric(
        mixed(spark), ["text", "a.b", "absent"], default=0.0
    ).drop("flag")
    assert collect_rows(coerced_df) == [(1, 1.5, 0.0, 0.0), (2, 0.0, 3.0, 0.0)]
    aligned_df = align_columns(mixed(spark), ["absent", "text_x", "a.b"], keep=["id"])
    assert collect_rows(aligned_df) == [(1, 0.0, 0.0, None), (2, 0.0, 1.0, 3.0)]


def test_sql_literals_round_trip_special_strings_and_doubles(spark):
    values = ["it's \\n ${spark.app.name} \n `", 0.1 + 0.2, -math.inf, 5e-324]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_class_score_uses_max_probability_for_multiclass(spark):
    scores_df = spark.range(1).select(
        class_score(lit([0.9, 0.1])), class_score(lit([0.5, 0.2, 0.3]))
    )
    assert collect_rows(scores_df) == [(0.1, 0.5)]
