"""Director networks and board seat counts. Directors are matched by upper-cased name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, explode_outer, expr

from firmlake.functions.cells import director_names
from firmlake.operators.graph import group_by_shared_links


def build_director_networks(companies: DataFrame) -> DataFrame:
    """Assign each company to a connected component based on shared directors, including nominees."""
    edges = companies.select(
        "company", explode_outer(director_names("directors"))
    ).toDF("member", "link")
    return group_by_shared_links(edges).selectExpr(
        "member AS company",
        "group_id AS network_id",
        "members AS network_size",
        "links AS network_directors",
    )


def find_frequent_directors(companies: DataFrame, one_in: int) -> DataFrame:
    """Return directors who hold more than ``1 / one_in`` of all board seats, with exact counts."""
    seats = companies.select(explode(director_names("directors")).alias("director"))
    seat_counts = seats.groupBy("director").agg(expr("count(*) AS seats"))
    with_total = seat_counts.withColumn(
        "total_seats", seat_counts.selectExpr("sum(seats)").scalar()
    )
    return with_total.filter(col("seats") * one_in > col("total_seats"))
