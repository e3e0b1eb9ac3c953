"""Models that impute values missing from the site: size band, turnover and industry."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from firmlake.functions.basics import signed_log
from firmlake.operators.joins import join_lookup
from firmlake.plans.models.training import (
    classify,
    fit_and_save,
    parse_head_count,
    is_held_out,
    new_model_folder,
    build_tree_features,
)
from firmlake.schema import MONEY_COLUMNS
from firmlake.sources.scratch import stage_at

# Smoothing pseudo-count: the number of uninformative observations added to each word or category.
_SHRINKAGE_STRENGTH = 2

# Upper bound on log turnover: the natural log of the largest bigint, rounded up.
_MAX_LOG_TURNOVER = 44

# Turnover this far below the balance sheet in log space (about 1/1000) implies a misparsed unit and is down-weighted.
_IMPLAUSIBLE_LOG_GAP = 7

_BALANCE_SHEET_COLUMNS = tuple(name for name in MONEY_COLUMNS if name != "turnover")


def _largest_figure() -> Column:
    """Return the largest log magnitude on the balance sheet, a measure of scale rarely affected by misparsed units."""
    return greatest(*(F.abs(signed_log(name)) for name in _BALANCE_SHEET_COLUMNS))


def predict_size_bands(companies: DataFrame, out_dir: str) -> DataFrame:
    """Predict the size band with a random forest, since bands are thresholds on financials and head count."""
    features = build_tree_features(
        [_largest_figure(), *MONEY_COLUMNS, parse_head_count()]
    )
    dataset = companies.select(
        "company", is_held_out().alias("held_out"), "size", features.alias("features")
    )
    return classify(
        dataset,
        "size",
        [RandomForestClassifier(maxDepth=6, minInstancesPerNode=3, seed=1)],
        out_dir,
    )


def predict_industries(companies: DataFrame, out_dir: str) -> DataFrame:
    """Predict the industry code from the tokens in the company name, with no limit on vocabulary size.

    The model is a table of token and code co-occurrence counts. Each token votes for its most frequent code,
    with a higher weight for a lower error rate. An empty token added to every name acts as a prior by voting
    for the most frequent code overall.
    """
    tokens = regexp_extract_all(lower(upper("company")), lit(r"[\p{L}\p{N}]+"), 0)
    dataset = companies.select("company", is_held_out().alias("held_out"), "sic_code")
    company_tokens = dataset.withColumn("word", explode(array_union(tokens, lit([""]))))
    token_counts = (
        company_tokens.filter("NOT held_out AND sic_code IS NOT NULL")
        .groupBy("word", "sic_code")
        .count()
    )
    votes = (
        stage_at(token_counts, f"{new_model_folder(out_dir)}/word_counts")
        .groupBy("word")
        .agg(
            expr("max_by(sic_code, (count, sic_code)) AS vote"),
            # Decimal sums are order-independent, which keeps ties deterministic across runs.
            expr(
                f"CAST(power(ln(1 - max(count) / (sum(count) + {_SHRINKAGE_STRENGTH})), 2) AS decimal(18, 9)) AS strength"
            ),
        )
    )
    vote_totals = (
        join_lookup(company_tokens, votes, "word", "left")
        .groupBy(*dataset.columns, "vote")
        .sum("strength")
    )
    prediction = expr("max_by(vote, (`sum(strength)`, vote)) AS predicted_sic_code")
    return vote_totals.groupBy(*dataset.columns).agg(prediction)


def _estimate_category_effects(
    training_data: DataFrame, category_column: str
) -> DataFrame:
    """Return the weighted mean residual (``surplus``) per category, shrunk towards 0 for small categories."""
    effect = expr(
        f"sum(weight * surplus) / (sum(weight) + {_SHRINKAGE_STRENGTH}) AS {category_column}_effect"
    )
    return training_data.groupBy(category_column).agg(effect)


def predict_turnover(companies: DataFrame, out_dir: str) -> DataFrame:
    """Estimate turnover with weighted least-squares regression on a log scale.

    Head count and size band are weak predictors when the balance sheet is known and strong ones when it is missing,
    so their effects are fitted separately for the two cases. Size band and industry are target-encoded using saved
    lookup tables of the mean log-turnover residual against a balance sheet baseline.
    """
    has_balance_sheet = _largest_figure().isNotNull()
    log_features = {
        "scale": _largest_figure(),
        **{name: signed_log(name) for name in _BALANCE_SHEET_COLUMNS},
    }
    log_features["staff_with_sheet"] = when(
        has_balance_sheet, signed_log(parse_head_count())
    )
    log_features["staff_alone"] = when(
        ~has_balance_sheet, signed_log(parse_head_count())
    )
    numeric_features = {
        **{
            f"log_{name}": coalesce(value, lit(0.0))
            for name, value in log_features.items()
        },
        **{f"lacks_{name}": value.isNull() for name, value in log_features.items()},
    }
    categorical_features = {
        "band": struct("size", "lacks_scale"),
        "industry": struct("sic_code", "lacks_scale"),
    }
    dataset = companies.withColumns(
        {"held_out": is_held_out(), **numeric_features}
    ).withColumns(categorical_features)
    dataset = dataset.selectExpr(
        "*", "if(NOT held_out AND turnover > 0, ln(turnover), NULL) AS label"
    )
    dataset = dataset.selectExpr(
        "*", f"if(log_scale - label > {_IMPLAUSIBLE_LOG_GAP}, 0.01D, 1D) AS weight"
    )

    training_data = dataset.filter("label IS NOT NULL")
    mean_offsets = dict(
        training_data.groupBy("lacks_scale")
        .agg(expr("avg(label - log_scale)"))
        .collect()
    )
    if not mean_offsets:
        return dataset.selectExpr(
            "company", "held_out", "turnover", "double(NULL) AS estimated_turnover"
        )
    baseline = col("log_scale") + when(
        col("lacks_scale"), mean_offsets.get(True)
    ).otherwise(mean_offsets.get(False))
    training_data = training_data.withColumn("surplus", col("label") - baseline)
    model_dir = new_model_folder(out_dir)
    for name in categorical_features:
        dataset = join_lookup(
            dataset,
            stage_at(
                _estimate_category_effects(training_data, name),
                f"{model_dir}/{name}_effects",
            ),
            name,
            "left",
        )
    effect_columns = [f"{name}_effect" for name in categorical_features]
    dataset = dataset.fillna(0.0, effect_columns)

    assembler = VectorAssembler(
        inputCols=[*numeric_features, *effect_columns], outputCol="features"
    )
    regression = LinearRegression(solver="normal", regParam=0.01, weightCol="weight")
    scored = fit_and_save(
        [assembler, regression], dataset.filter("label IS NOT NULL"), model_dir
    ).transform(dataset)
    estimate_sql = f"exp(least(greatest(prediction, 0), {_MAX_LOG_TURNOVER})) AS estimated_turnover"
    return scored.selectExpr("company", "held_out", "turnover", estimate_sql)


def evaluate_turnover(scored: DataFrame) -> DataFrame:
    """Return the held-out mean absolute log error of the model and of a baseline predicting the training median."""
    labelled = scored.filter("turnover > 0")
    training_median = (
        labelled.filter("NOT held_out")
        .selectExpr("percentile_approx(turnover, 0.5)")
        .scalar()
    )
    return (
        labelled.filter("held_out")
        .withColumn("median", training_median)
        .selectExpr(
            "count(*) AS held_out_rows",
            "avg(abs(ln(estimated_turnover / turnover))) AS mean_log_error",
            "avg(abs(ln(median / turnover))) AS baseline_log_error",
        )
    )
