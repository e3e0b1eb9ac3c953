"""Predicates for identifying successful requests in the crawl tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull


def request_succeeded() -> Column:
    """Check whether ``http_status`` is 200. Return false for timeouts, which have a null status."""
    return col("http_status").eqNullSafe(200)


def has_page_content() -> Column:
    """Check whether the request succeeded and returned non-empty ``html``."""
    return request_succeeded() & isnotnull("html") & (col("html") != "")
