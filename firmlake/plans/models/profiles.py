"""Inactivity risk scoring and peer group clustering based on company financials."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    try_divide,
    unix_date,
)

from firmlake.functions.basics import signed_log
from firmlake.plans.models.training import (
    fit_and_save,
    has_both_classes,
    is_held_out,
    new_model_folder,
    build_tree_features,
)
from firmlake.schema import (
    ACTIVE_STATUS,
    DATE_COLUMNS,
    MONEY_COLUMNS,
    NUMBER_COLUMNS,
    PERCENT_COLUMNS,
)

BALANCE_SHEET_COLUMNS = ("total_assets", "total_liabilities", "net_assets")


def score_inactivity_risk(companies: DataFrame, out_dir: str) -> DataFrame:
    """Score from 0 to 1 how closely each company's financials and filings resemble those of inactive companies."""
    features = build_tree_features(
        [
            *NUMBER_COLUMNS,
            *PERCENT_COLUMNS,
            *MONEY_COLUMNS,
            *(unix_date(name) for name in DATE_COLUMNS),
            try_divide("total_liabilities", "total_assets"),
        ]
    )
    df = companies.select(
        "company",
        is_held_out().alias("held_out"),
        (col("status") != ACTIVE_STATUS).alias("inactive"),
        features.alias("features"),
    )
    train_df = df.filter("NOT held_out AND inactive IS NOT NULL").selectExpr(
        "features", "double(inactive) AS label"
    )
    if has_both_classes(train_df):
        classifier = RandomForestClassifier(
            numTrees=20,
            maxDepth=5,
            minInstancesPerNode=10,
            featureSubsetStrategy="0.5",
            seed=1,
        )
        df = fit_and_save([classifier], train_df, new_model_folder(out_dir)).transform(
            df
        )
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit(None).cast("double")
    return df.select("company", "held_out", "inactive", risk.alias("risk"))


def assign_peer_groups(companies: DataFrame, num_groups: int) -> DataFrame:
    """Cluster companies with a complete balance sheet, returning their log-scaled figures and ``peer_group``."""
    points = companies.dropna(subset=list(BALANCE_SHEET_COLUMNS)).select(
        "company", *(signed_log(name).alias(name) for name in BALANCE_SHEET_COLUMNS)
    )
    if points.isEmpty():
        return points.withColumn("peer_group", lit(0))
    vectors = points.withColumn(
        "features", array_to_vector(array(*BALANCE_SHEET_COLUMNS))
    )
    model = KMeans(k=num_groups, predictionCol="peer_group", tol=0.01, seed=1).fit(
        vectors
    )
    return model.transform(vectors).drop("features")


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Compute each peer group's centroid and size. The k-means model's centres lag its assignments by one iteration."""
    means = (avg(name).alias(f"centre_{name}") for name in BALANCE_SHEET_COLUMNS)
    return clustered.groupBy("peer_group").agg(*means, count("*").alias("companies"))


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each company's distance to its centroid. ``centroids`` has one row per group, so it is broadcast."""
    squared_distance = " + ".join(
        f"power({name} - centre_{name}, 2)" for name in BALANCE_SHEET_COLUMNS
    )
    joined = clustered.join(broadcast(centroids), "peer_group", "left")
    return joined.selectExpr(
        "company", "peer_group", f"sqrt({squared_distance}) AS distance"
    )
