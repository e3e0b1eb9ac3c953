"""Column functions for parsing and building postcodes and their URLs.

A code is either an outward code ('FBS9') or a full postcode in outward-inward format ('FBS9-4NE').
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    upper,
    when,
)

from firmlake.directory import DEFAULT_SITE, Site
from firmlake.functions.basics import ColumnOrName, as_column

# URL path segment that precedes the code.
CODE_MARKER = "postcode/"


def compose_code(outward: ColumnOrName, inward: ColumnOrName) -> Column:
    """Join the outward and inward codes with a hyphen. Return only the outward code if ``inward`` is null."""
    return concat_ws("-", outward, inward)


def is_full_postcode(code: ColumnOrName) -> Column:
    """Check whether a code is a full postcode rather than an outward code."""
    return as_column(code).contains("-")


def outward_of(code: ColumnOrName) -> Column:
    """Extract the uppercase outward code: the text before the first hyphen, or the whole code if there is none."""
    return upper(substring_index(code, "-", 1))


def area_of(code: ColumnOrName) -> Column:
    """Extract the postal area: the code's leading letters in uppercase, or an empty string if there are none."""
    return regexp_extract(upper(code), r"\A[A-Z]*", 0)


def area_folder(code: ColumnOrName) -> Column:
    """Return the postal area as a directory name, defaulting to '0' if the code is null or has no area."""
    return coalesce(nullif(area_of(code), lit("")), lit("0"))


def postcode_of_address(address: ColumnOrName) -> Column:
    """Extract an uppercase code from the address's last two space-separated tokens, or null if it has no space."""
    raw_postcode = substring_index(address, " ", -2)
    return when(
        as_column(address).contains(" "),
        upper(replace(raw_postcode, lit(" "), lit("-"))),
    )


def code_in_url(url: ColumnOrName) -> Column:
    """Extract the text between the first ``CODE_MARKER`` and the next slash or end of URL, or null without a marker."""
    return when(
        as_column(url).contains(CODE_MARKER),
        regexp_extract(url, f"{CODE_MARKER}([^/]*)", 1),
    )


def requested_code(url: ColumnOrName) -> Column:
    """Extract the uppercase code after the last slash of a listing URL."""
    return upper(substring_index(url, "/", -1))


def listing_url(code: ColumnOrName, site: Site = DEFAULT_SITE) -> Column:
    """Build the lowercase listing URL for a code."""
    return lower(concat(lit(site.listing_prefix), code))


def is_index_url(url: ColumnOrName, site: Site = DEFAULT_SITE) -> Column:
    """Check whether the URL is the site index, ignoring any query string such as '?page=2'."""
    return substring_index(url, "?", 1) == site.index_url


def resolve_link(href: Column, site: Site = DEFAULT_SITE) -> Column:
    """Resolve ``href`` to the URL the crawler requests, which is the page's lookup key in a snapshot.

    A null ``href`` resolves to the index. One that does not start with the site root is appended
    to the root verbatim, so '/a' produces a double slash.
    """
    return (
        when(href.isNull(), site.index_url)
        .when(href.startswith(site.root), href)
        .otherwise(concat(lit(site.root), href))
    )
