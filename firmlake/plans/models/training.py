"""Shared model utilities: the held-out split, numeric features, persistence and evaluation."""

import time
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnan,
    least,
    lit,
    regexp_extract,
    replace,
    right,
    transform,
    when,
)

from firmlake.functions.basics import ColumnOrName, signed_log

# On a log scale, every finite double is well within this bound, so only infinities are clipped.
_LOG_INFINITY = 1000.0

# Lower than any log-scaled value, so that a tree can split missing values from real ones.
_MISSING_SENTINEL = -2 * _LOG_INFINITY

# Scores are binned to four decimal places when computing AUC.
_SCORE_BINS = 10_000


def is_held_out(reg_no: ColumnOrName = "reg_no") -> Column:
    """Return whether a company is held out of training. Splitting on ``reg_no`` keeps its name variants together."""
    return coalesce(right(reg_no, lit(1)).isin("0", "1", "2"), lit(False))


def parse_head_count(employees: ColumnOrName = "employees") -> Column:
    """Parse the first number in a string such as '1,200', '10-49' or '250+'; null if there is none."""
    digits = regexp_extract(replace(employees, lit(",")), "[0-9]+", 0)
    return digits.try_cast("bigint")


def build_tree_features(columns: Sequence[ColumnOrName]) -> Column:
    """Build a log-scaled feature vector for tree models, replacing null and NaN with a sentinel."""

    def encode_feature(value: Column) -> Column:
        scaled = least(
            greatest(signed_log(value), lit(-_LOG_INFINITY)), lit(_LOG_INFINITY)
        )
        return when(value.isNotNull() & ~isnan(value), scaled).otherwise(
            _MISSING_SENTINEL
        )

    return array_to_vector(
        transform(array(*columns).cast("array<double>"), encode_feature)
    )


def has_both_classes(train_df: DataFrame) -> bool:
    """Return whether the ``label`` column contains both 0 and 1."""
    return bool(train_df.selectExpr("min(label) < max(label)").first()[0])


def new_model_folder(out_dir: str) -> str:
    """Return a new timestamped path under ``models`` for one fitted model's artifacts."""
    return f"{out_dir}/models/{time.time_ns()}"


def fit_and_save(
    stages: Sequence[Estimator | Transformer], train_df: DataFrame, model_dir: str
) -> PipelineModel:
    """Fit a pipeline, save it under ``model_dir`` (see ``new_model_folder``) and return the reloaded model.

    Scoring with the reloaded model verifies that the saved artifacts are complete.
    """
    Pipeline(stages=list(stages)).fit(train_df).save(f"{model_dir}/pipeline")
    return PipelineModel.load(f"{model_dir}/pipeline")


def classify(
    df: DataFrame,
    label_col: str,
    stages: Sequence[Estimator | Transformer],
    out_dir: str,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and predict the string column ``label_col`` for all rows.

    The last stage must be a classifier. Returns company, held_out, the label and ``predicted_<label_col>``.
    """
    train_df = df.filter(f"NOT held_out AND {label_col} IS NOT NULL").withColumn(
        "label_text", col(label_col)
    )
    if train_df.isEmpty():
        predicted = lit(None).cast("string")
    else:
        indexer = StringIndexer(inputCol="label_text", outputCol="label")
        model = fit_and_save([indexer, *stages], train_df, new_model_folder(out_dir))
        df = model.transform(df)
        predicted = get(lit(model.stages[0].labels), col("prediction").cast("int"))
    return df.select(
        "company", "held_out", label_col, predicted.alias(f"predicted_{label_col}")
    )


def evaluate_accuracy(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute the held-out ``accuracy`` of the model and of a baseline that predicts the majority training class."""
    per_label = (
        predictions.filter(f"{label_col} IS NOT NULL")
        .groupBy(label_col)
        .agg(
            expr("count_if(NOT held_out) AS trained"),
            expr("count_if(held_out) AS tested"),
            expr(
                f"count_if(held_out AND {label_col} = predicted_{label_col}) AS correct"
            ),
        )
    )
    return per_label.selectExpr(
        "sum(trained) AS training_rows",
        "sum(tested) AS held_out_rows",
        "try_divide(sum(correct), sum(tested)) AS accuracy",
        f"try_divide(max_by(tested, (trained, {label_col})), sum(tested)) AS baseline_accuracy",
    )


def evaluate_auc(predictions: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute the held-out ``auc``: the probability that a positive row outscores a negative one, ties counting half.

    It is computed from a histogram of the scores, so the unpartitioned window covers at most 10,001 rows.
    """
    histogram = (
        predictions.filter(
            f"held_out AND {label_col} IS NOT NULL AND {score_col} IS NOT NULL"
        )
        .groupBy(expr(f"floor({score_col} * {_SCORE_BINS}) AS level"))
        .agg(
            expr(f"double(count_if({label_col})) AS positive"),
            expr(f"double(count_if(NOT {label_col})) AS negative"),
        )
    )
    negatives_below = (
        F.sum("negative").over(Window.orderBy("level")) - col("negative") / 2
    )
    return histogram.withColumn("beaten", negatives_below).selectExpr(
        "bigint(sum(positive + negative)) AS held_out_rows",
        "try_divide(sum(positive * beaten), sum(positive) * sum(negative)) AS auc",
    )
