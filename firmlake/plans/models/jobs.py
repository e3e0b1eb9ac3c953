"""Jobs that train and apply models.

Each supervised job saves its model under ``models``, scores with the reloaded model and writes evaluation
metrics for the held-out companies to ``quality``.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake.operators.ranking import deduplicate_by_id
from firmlake.plans.models import gaps, headers, linkage, profiles
from firmlake.plans.models.training import evaluate_accuracy, evaluate_auc
from firmlake.plans.pages.parsing import parse_pages
from firmlake.sources.company_table import read_current_companies
from firmlake.sources.scratch import resolve_output_folder, stage
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import publish


def _read_companies(
    spark: SparkSession, data_dir: str, table_path: str | None
) -> DataFrame:
    return read_current_companies(Snapshot(spark, data_dir), table_path)


def predict_size_band(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Predict each company's size band from its figures, to impute bands missing from the site."""
    out = resolve_output_folder(spark, out_dir)
    scored = gaps.predict_size_bands(_read_companies(spark, data_dir, table_path), out)
    publish(evaluate_accuracy(scored, "size"), f"{out}/quality")
    return scored


def estimate_turnover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Estimate turnover, which many companies don't publish, from balance sheet, head count and industry."""
    out = resolve_output_folder(spark, out_dir)
    scored = gaps.predict_turnover(_read_companies(spark, data_dir, table_path), out)
    publish(gaps.evaluate_turnover(scored), f"{out}/quality")
    return scored


def industry_from_name(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Predict each company's industry code from the tokens in its name, to impute missing codes."""
    out = resolve_output_folder(spark, out_dir)
    scored = gaps.predict_industries(_read_companies(spark, data_dir, table_path), out)
    publish(evaluate_accuracy(scored, "sic_code"), f"{out}/quality")
    return scored


def score_inactive_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Score each company's inactivity risk by its similarity to inactive companies."""
    out = resolve_output_folder(spark, out_dir)
    scored = profiles.score_inactivity_risk(
        _read_companies(spark, data_dir, table_path), out
    )
    publish(evaluate_auc(scored, "inactive", "risk"), f"{out}/quality")
    return scored


def financial_peer_groups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    groups: int = 8,
    table_path: str | None = None,
) -> DataFrame:
    """Cluster companies with similar balance sheets and write each cluster's centroid and size to ``centres``."""
    clustered = profiles.assign_peer_groups(
        _read_companies(spark, data_dir, table_path), groups
    )
    centroids = publish(
        profiles.compute_centroids(clustered),
        f"{resolve_output_folder(spark, out_dir)}/centres",
    )
    return profiles.compute_centroid_distances(clustered, centroids)


def learn_header_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest a column mapping for each unknown table header and write the model to ``header_profiles``."""
    parsed_pages = parse_pages(Snapshot(spark, data_dir).read("listing_pages"))
    pages = stage(
        deduplicate_by_id(parsed_pages.select("page_id", "grid"), "page_id"), "grids"
    )
    header_profiles = publish(
        headers.build_header_profiles(pages),
        f"{resolve_output_folder(spark, out_dir)}/header_profiles",
    )
    return headers.suggest_columns(pages, header_profiles)


def link_company_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Match listed rows without a registration number to stored companies using a trained record linkage model."""
    out = resolve_output_folder(spark, out_dir)
    rows = Snapshot(spark, data_dir).read("listing_rows")
    stored = _read_companies(spark, data_dir, table_path)
    matches = linkage.find_best_matches(linkage.CompanySearch(rows, stored), out)
    publish(linkage.evaluate_linkage(rows, stored, matches), f"{out}/quality")
    return linkage.link_rows(rows, matches)
