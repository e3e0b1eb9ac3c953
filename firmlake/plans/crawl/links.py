"""Build and traverse the link graph of the folder pages."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, sha2, transform, when

from firmlake.directory import DEFAULT_SITE, FOLDER_LIST_CLASS, Site
from firmlake.functions import markup
from firmlake.functions.basics import built_once
from firmlake.functions.codes import is_index_url, resolve_link
from firmlake.functions.fetches import has_page_content
from firmlake.operators.graph import count_paths, shortest_distances, enumerate_paths
from firmlake.operators.ranking import keep_last
from firmlake.sources.scratch import truncate_lineage

FETCH_ORDER = ("fetched_at", "page_id")


def current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each URL, ignoring any later failures."""
    return keep_last(fetches.filter(has_page_content()), ["url"], FETCH_ORDER)


def summarize_fetches(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest page metadata and its fetch, failure and version counts.

    Versions are identified by SHA-256 hash to avoid shuffling HTML.
    """
    masked_fetches = fetches.withColumn("html", when(has_page_content(), col("html")))
    versions = masked_fetches.groupBy("url", sha2("html", 256).alias("version")).agg(
        expr("count(*) AS fetches"),
        expr(
            "max((fetched_at, page_id, length(html) AS html_length)) FILTER (WHERE html IS NOT NULL) AS page"
        ),
    )
    summary = versions.groupBy("url").agg(
        expr("max(page) AS page"),
        expr("sum(fetches) AS fetches"),
        expr("sum(if(version IS NULL, fetches, 0)) AS failed_fetches"),
        expr("count(version) AS versions"),
    )
    return summary.select(
        "url",
        "page.page_id",
        "page.fetched_at",
        "page.html_length",
        "fetches",
        "failed_fetches",
        "versions",
    )


@built_once
def _extract_folder_hrefs() -> Column:
    folder_list = markup.class_content("html", FOLDER_LIST_CLASS)
    return transform(
        markup.start_tags(folder_list, "a"), lambda tag: markup.attribute(tag, "href")
    )


def _get_latest_hrefs_per_url(fetches: DataFrame) -> DataFrame:
    """Return the ``hrefs`` from each URL's latest successful fetch; ``fetched`` flags whether any succeeded.

    Links are extracted before deduplication to avoid shuffling HTML.
    """
    has_content = has_page_content()
    links = fetches.select(
        "url",
        *FETCH_ORDER,
        has_content.alias("fetched"),
        when(has_content, _extract_folder_hrefs()).alias("hrefs")
    )
    return keep_last(links, ["url"], ["fetched", *FETCH_ORDER])


def extract_page_links(fetches: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one row per link in the folder list of each URL's latest page, with the resolved target URL."""
    return (
        _get_latest_hrefs_per_url(fetches)
        .selectExpr("url", "page_id", "posexplode(hrefs)")
        .selectExpr("url AS src_url", "pos + 1 AS pos", "page_id", "col AS href")
        .withColumn("dst_url", resolve_link(col("href"), site))
    )


class LinkGraph:
    """A directed graph of crawled pages and their ordered links. The HTML is parsed once, at construction."""

    def __init__(self, fetches: DataFrame, site: Site = DEFAULT_SITE) -> None:
        targets = transform("hrefs", lambda href: resolve_link(href, site))
        pages = _get_latest_hrefs_per_url(fetches).select(
            col("url").alias("node"), "fetched", targets.alias("targets")
        )
        self._pages = truncate_lineage(pages)
        self._starts = self._pages.filter(is_index_url("node", site)).select("node")

    def leaves(self, depth: int) -> DataFrame:
        """Return ``start_url``, ``path`` and ``url`` for each path of exactly ``depth`` hops from an index page.

        A depth of 0 follows no links and returns no rows.
        """
        paths = enumerate_paths(self._starts, self._pages, depth)[-1].filter(
            "size(path) > 0"
        )
        return paths.selectExpr("start AS start_url", "path", "node AS url")

    def distinct_leaves(self, depth: int) -> DataFrame:
        """Return the distinct ``url`` values of ``leaves`` without enumerating the paths."""
        leaf_nodes = count_paths(self._starts, self._pages, depth)[-1]
        return leaf_nodes.filter(lit(depth > 0)).selectExpr("node AS url")

    def dead_links(self, depth: int) -> DataFrame:
        """Return missing or failed URLs needed for a traversal to ``depth``, with the number of ``paths`` blocked."""
        levels = enumerate(count_paths(self._starts, self._pages, depth - 1))
        visited = reduce(
            DataFrame.union,
            (level.withColumn("depth", lit(hops)) for hops, level in levels),
        )
        required_nodes = visited.groupBy("node").agg(
            expr("min(depth) AS depth"), expr("try_sum(paths) AS paths")
        )
        return (
            required_nodes.join(self._pages, "node", "left")
            .filter("fetched IS NOT TRUE")
            .selectExpr(
                "node AS url",
                "depth",
                "paths",
                "if(fetched IS NULL, 'absent', 'failed') AS reason",
            )
        )

    def reachability(self) -> DataFrame:
        """Return every page and link target with its shortest distance from an index page, or null if unreachable."""
        distances = shortest_distances(self._starts, self._pages)
        node_dfs = [
            self._pages.selectExpr("node", "fetched"),
            self._pages.selectExpr(
                "explode(array_distinct(targets)) AS node", "true AS linked"
            ),
            distances,
        ]
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                node_dfs,
            )
            .groupBy(col("node").alias("url"))
            .agg(
                expr("min(depth) AS depth"),
                expr("coalesce(max(fetched), false) AS fetched"),
                expr("count(linked) AS linking_pages"),
            )
        )
