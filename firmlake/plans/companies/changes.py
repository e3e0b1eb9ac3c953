"""Track company changes across observations, which a latest-record table does not retain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from firmlake.functions.cells import filled, has_value, name_part
from firmlake.functions.codes import is_full_postcode
from firmlake.operators.joins import join_lookup
from firmlake.operators.ranking import keep_last
from firmlake.operators.windows import SplitWindow
from firmlake.plans.records.formatting import company_name
from firmlake.plans.visits.log import VISIT_ORDER, parse_visit_log


def versions(listing_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, status and address for each registration number.

    The first pass finds the observations where the state changes. The second numbers those changes
    and derives each version's observation count from the row offset to the next change.
    """
    state = struct(
        company_name().alias("company"),
        *(filled(name).alias(name) for name in ("status", "address"))
    )
    observations = listing_rows.filter(has_value("reg_no")).select(
        "reg_no", "fetched_at", "row_id", state.alias("state")
    )
    window = SplitWindow(observations, ["reg_no"], ["fetched_at", "row_id"])

    deduplicated = observations.distinct().selectExpr("*", "1 AS seen")
    with_previous = window.annotate(
        deduplicated, running=["seen"], total=["seen"], previous=["state"]
    )
    state_changes = with_previous.filter(
        "state IS DISTINCT FROM previous_state"
    ).selectExpr(
        "reg_no",
        "fetched_at",
        "row_id",
        "state",
        "running_seen AS place",
        "total_seen",
        "1 AS version",
    )
    versioned = window.annotate(
        state_changes, running=["version"], following=["fetched_at", "place"]
    )
    return versioned.selectExpr(
        "reg_no",
        "int(running_version) AS version_no",
        "state.*",
        "fetched_at AS valid_from",
        "following_fetched_at AS valid_to",
        "coalesce(following_place, total_seen + 1) - place AS sightings",
    )


def find_delisted_companies(
    companies: DataFrame, visits: DataFrame, listing_rows: DataFrame
) -> DataFrame:
    """Return stored companies that are missing from the latest complete listing for their postcode.

    Only a complete listing proves absence. ``seen_elsewhere`` flags names that were listed under
    another postcode; comparing against each name's min and max postcode is enough to detect this.
    """
    named_rows = listing_rows.filter("company IS NOT NULL")
    visit_companies = named_rows.select("visit_id", "company").distinct()
    visit_counts = parse_visit_log(visits).join(
        visit_companies.groupBy("visit_id").count(), "visit_id", "left"
    )
    latest_complete_visits = keep_last(
        visit_counts.filter("advertised = coalesce(count, 0)"), ["code"], VISIT_ORDER
    )

    name_col = name_part("company").alias("company")
    postcode_bounds = (
        named_rows.filter(is_full_postcode("code"))
        .groupBy(name_col)
        .agg(expr("min(upper(code)) AS lowest"), expr("max(upper(code)) AS highest"))
    )
    return (
        join_lookup(
            companies,
            latest_complete_visits.selectExpr("code AS postcode", "visit_id"),
            "postcode",
        )
        .join(
            visit_companies.select("visit_id", name_col).distinct(),
            ["visit_id", "company"],
            "left_anti",
        )
        .join(postcode_bounds, "company", "left")
        .selectExpr(
            "company",
            "postcode",
            "visit_id",
            "coalesce(lowest != postcode OR highest != postcode, false) AS seen_elsewhere",
        )
    )
