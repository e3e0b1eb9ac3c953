"""Jobs that process folder pages and the URLs collected from them."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.concurrency import meanwhile
from firmlake.directory import CRAWL_DEPTH, DEFAULT_SITE, Site
from firmlake.plans.crawl.links import (
    LinkGraph,
    current_pages,
    summarize_fetches,
    extract_page_links,
)
from firmlake.plans.crawl.urls import with_url_codes
from firmlake.sources.dictionary import PostcodeDictionary
from firmlake.sources.scratch import truncate_lineage, resolve_output_folder
from firmlake.sources.snapshot import Snapshot
from firmlake.sources.tables import publish, publish_compacted


def _load_link_graph(spark: SparkSession, data_dir: str, site: Site) -> LinkGraph:
    return LinkGraph(Snapshot(spark, data_dir).read("browse_pages"), site)


def build_postcode_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    depth: int = CRAWL_DEPTH,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Traverse the folder pages and save the mapping from outward codes to inward codes.

    Writes ``dictionary`` (JSON), ``dead_links`` and ``malformed_urls``. Inward codes are listed in
    depth-first traversal order, once per path.
    """
    output_path = resolve_output_folder(spark, out_dir)
    graph = _load_link_graph(spark, data_dir, site)
    dictionary = PostcodeDictionary(spark, f"{output_path}/dictionary")
    with meanwhile(
        spark, lambda: publish(graph.dead_links(depth), f"{output_path}/dead_links")
    ):
        leaves = truncate_lineage(with_url_codes(graph.leaves(depth)))
        publish_compacted(
            leaves.filter("reason = 'bad_code'").drop("outward", "inward"),
            f"{output_path}/malformed_urls",
        )
    dictionary.write(leaves.filter("reason IS NULL"), order=["start_url", "path"])
    return dictionary.lists()


def export_postcode_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the postcode dictionary from previously collected URLs and write it as JSON to ``dictionary``."""
    urls = with_url_codes(Snapshot(spark, data_dir).read("leaf_urls"))
    dictionary = PostcodeDictionary(
        spark, f"{resolve_output_folder(spark, out_dir)}/dictionary"
    )
    dictionary.write(urls.filter("reason IS NULL"), order=["url_id"])
    return dictionary.lists().selectExpr("*", "bigint(size(inwards)) AS entries")


def url_postcodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the outward and inward code from each collected URL, writing invalid URLs to ``rejected_urls``."""
    urls = with_url_codes(Snapshot(spark, data_dir).read("leaf_urls"))
    rejected = urls.filter("reason IS NOT NULL").drop("outward", "inward")
    publish_compacted(
        rejected, f"{resolve_output_folder(spark, out_dir)}/rejected_urls"
    )
    return urls.select("url_id", "outward", "inward", "reason")


def latest_page_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the fetch log to one page per URL in ``current_pages``, and return fetch statistics per URL."""
    fetches = Snapshot(spark, data_dir).read("browse_pages")
    publish(
        current_pages(fetches), f"{resolve_output_folder(spark, out_dir)}/current_pages"
    )
    return summarize_fetches(fetches)


def folder_links(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Extract the edges of the site's link graph from each folder page's folder list."""
    return extract_page_links(Snapshot(spark, data_dir).read("browse_pages"), site)


def crawl_leaf_urls(
    spark: SparkSession,
    data_dir: str,
    depth: int = CRAWL_DEPTH,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """List every URL reachable in exactly ``depth`` hops from an index page, once per path."""
    leaves = _load_link_graph(spark, data_dir, site).leaves(depth)
    return leaves.selectExpr(
        "start_url", "array_join(CAST(path AS array<string>), '.') AS path", "url"
    )


def crawl_dead_links(
    spark: SparkSession,
    data_dir: str,
    depth: int = CRAWL_DEPTH,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """List the missing or failed folder pages that must be refetched to complete the traversal."""
    return _load_link_graph(spark, data_dir, site).dead_links(depth)


def folder_reachability(
    spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute each URL's shortest distance from an index page to identify orphan pages and unfetched links."""
    return _load_link_graph(spark, data_dir, site).reachability()
