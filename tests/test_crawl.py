"""Test the link-graph, dictionary and work-list jobs against an in-memory reference crawl."""

from collections import Counter
from operator import itemgetter

import pytest

from firmlake.directory import DEFAULT_SITE, Site
from firmlake.plans.crawl import jobs
from firmlake.plans.worklists import jobs as worklists
from firmlake.reading import read_table
from tests.brute_force import pages as brute
from tests.brute_force.crawl import Crawl
from tests.support import (
    assert_same_rows,
    at,
    run_reference_query,
    read_table_records,
    collect_sorted_tuples,
    write_tables,
)


def _read_saved_postcodes(snapshot):
    return {
        entry["code"].upper()
        for entry in run_reference_query(snapshot, "read_postcode_dictionary")
    }


def _write_site_snapshot(snapshot_dir, site, links):
    pages = [
        {
            "page_id": page_id,
            "url": site.root + name if name else site.index_url,
            "fetched_at": at(0),
            "http_status": 200 if hrefs is not None else 503,
            "html": "<p class=folders>"
            + "".join(f"<a href='{href}'></a>" for href in hrefs or []),
        }
        for page_id, (name, hrefs) in enumerate(links.items())
    ]
    return write_tables(snapshot_dir, browse_pages=pages)


def test_folder_links(spark, snapshot):
    expected = [link for links in Crawl(snapshot).links.values() for link in links]
    assert_same_rows(jobs.folder_links(spark, snapshot), expected)


@pytest.mark.parametrize("depth", [1, 4])
def test_leaf_urls_are_returned_once_per_path(spark, snapshot, depth):
    expected = sorted(
        (start, ".".join(map(str, path)), url)
        for start, path, url in Crawl(snapshot).paths(depth)
    )
    assert (
        collect_sorted_tuples(jobs.crawl_leaf_urls(spark, snapshot, depth)) == expected
    )


def test_zero_depth_returns_no_urls(spark, hostile):
    assert collect_sorted_tuples(jobs.crawl_leaf_urls(spark, hostile, depth=0)) == []


def test_dictionary_lists_codes_in_traversal_order(spark, snapshot):
    assert (
        dict(collect_sorted_tuples(jobs.build_postcode_dictionary(spark, snapshot)))
        == Crawl(snapshot).dictionary()
    )


def test_dead_links(spark, snapshot):
    crawl = Crawl(snapshot)
    dead_links = [
        (url, depth)
        for depth in range(4)
        for _, _, url in crawl.paths(depth)
        if url not in crawl.links
    ]
    expected = sorted(
        (
            url,
            min(depth for dead_url, depth in dead_links if dead_url == url),
            path_count,
            "failed" if url in crawl.urls else "absent",
        )
        for url, path_count in Counter(url for url, _ in dead_links).items()
    )
    assert collect_sorted_tuples(jobs.crawl_dead_links(spark, snapshot)) == expected


def test_reachability(spark, snapshot):
    crawl = Crawl(snapshot)
    depths = crawl.depths()
    in_degrees = Counter(
        url
        for links in crawl.links.values()
        for url in {link["dst_url"] for link in links}
    )
    expected = sorted(
        (url, depths.get(url), url in crawl.links, in_degrees[url])
        for url in crawl.urls | set(in_degrees)
    )
    assert collect_sorted_tuples(jobs.folder_reachability(spark, snapshot)) == expected


def test_rerun_overwrites_dictionary_and_reports_skipped_urls(spark, tmp_path):
    site = Site("https://other.example/")
    output_dir = tmp_path / "out"
    old_snapshot = _write_site_snapshot(
        tmp_path / "before", site, {"": ["a"], "a": ["postcode/old1-1aa"]}
    )
    new_snapshot = _write_site_snapshot(
        tmp_path / "after",
        site,
        {
            "": ["a", "gone", "down", "a"],
            "a": ["postcode/n1-2bb", "postcode/n1", "about", "postcode/n1-1aa"],
            "down": None,
        },
    )
    jobs.build_postcode_dictionary(spark, old_snapshot, output_dir, depth=2, site=site)
    rebuilt_df = jobs.build_postcode_dictionary(
        spark, new_snapshot, output_dir, depth=2, site=site
    )

    assert collect_sorted_tuples(rebuilt_df) == [("n1", ["2bb", "1aa", "2bb", "1aa"])]
    assert collect_sorted_tuples(
        read_table(spark, f"{output_dir}/dead_links").select("url", "reason")
    ) == [
        (f"{site.root}down", "failed"),
        (f"{site.root}gone", "absent"),
    ]
    assert (
        collect_sorted_tuples(
            read_table(spark, f"{output_dir}/malformed_urls").select("url")
        )
        == [(f"{site.root}postcode/n1",)] * 2
    )


def test_rejected_urls_are_written_with_reasons(spark, hostile, tmp_path):
    postcodes_df = jobs.url_postcodes(spark, hostile, tmp_path)
    rejected_df = read_table(spark, f"{tmp_path}/rejected_urls").select(
        "url_id", "reason"
    )
    assert collect_sorted_tuples(rejected_df) == collect_sorted_tuples(
        postcodes_df.filter("outward IS NULL").select("url_id", "reason")
    )


def test_every_dictionary_file_is_parsed_or_quarantined(spark, hostile, tmp_path):
    parsed_ids = {
        file_id
        for file_id, *_ in collect_sorted_tuples(
            worklists.read_postcode_dictionary(spark, hostile, tmp_path)
        )
    }
    malformed_ids = {
        file_id
        for file_id, *_ in collect_sorted_tuples(
            read_table(spark, f"{tmp_path}/broken_files")
        )
    }
    non_empty_ids = {
        file["file_id"]
        for file in read_table_records(hostile, "postcode_files")
        if file["body"] != "{}"
    }
    assert malformed_ids == non_empty_ids - parsed_ids


def test_dictionary_changes(spark, snapshot):
    crawled_codes = Crawl(snapshot).postcodes()
    saved_codes = _read_saved_postcodes(snapshot)
    company_counts = Counter(
        company["postcode"] for company in read_table_records(snapshot, "company_store")
    )
    expected = sorted(
        (code, "added" if code in crawled_codes else "removed", company_counts[code])
        for code in crawled_codes ^ saved_codes
    )
    assert (
        collect_sorted_tuples(worklists.dictionary_changes(spark, snapshot)) == expected
    )


def test_postcode_lookup_uses_first_read_of_latest_visit(spark, snapshot):
    sorted_pages = sorted(
        brute.listing_pages(snapshot), key=itemgetter("fetched_at", "page_id")
    )
    latest_page_by_url = {
        page["url"].lower(): page for page in sorted_pages if page["read_no"] == 1
    }
    expected = []
    for postcode in sorted(_read_saved_postcodes(snapshot)):
        url = (DEFAULT_SITE.listing_prefix + postcode).lower()
        if page := latest_page_by_url.get(url):
            heading = brute.parse_advertised_count(page)
            outcome = heading["reason"] or (
                "listed" if heading["has_companies"] else "empty"
            )
            expected.append(
                (postcode, url, page["page_id"], heading["company_count"], outcome)
            )
        else:
            expected.append((postcode, url, None, None, "no_page"))
    assert (
        collect_sorted_tuples(worklists.code_page_lookup(spark, snapshot)) == expected
    )
