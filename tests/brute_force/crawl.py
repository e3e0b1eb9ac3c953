"""In-memory link graph of the folder pages."""

import re
from operator import itemgetter

from firmlake.directory import DEFAULT_SITE
from tests.brute_force.markup import find_element, tokenize
from tests.brute_force.pages import html_of
from tests.support import Record, read_table_records


def _resolve_href(href: str | None) -> str:
    return (
        DEFAULT_SITE.index_url
        if href is None
        else DEFAULT_SITE.root + href.removeprefix(DEFAULT_SITE.root)
    )


class Crawl:
    def __init__(self, snapshot: str) -> None:
        fetches = sorted(
            read_table_records(snapshot, "browse_pages"),
            key=itemgetter("fetched_at", "page_id"),
        )
        self.urls = {fetch["url"] for fetch in fetches}
        self.starts = sorted(
            url
            for url in self.urls
            if (url + "?").startswith(DEFAULT_SITE.index_url + "?")
        )
        self.links: dict[str, list[Record]] = {}
        for fetch in filter(html_of, fetches):
            folder_tokens = (
                find_element(tokenize(fetch["html"]), class_name="folders") or []
            )
            hrefs = [
                token.attributes.get("href")
                for token in folder_tokens
                if token.tag == "a"
            ]
            self.links[fetch["url"]] = [
                dict(
                    src_url=fetch["url"],
                    pos=pos,
                    page_id=fetch["page_id"],
                    href=href,
                    dst_url=_resolve_href(href),
                )
                for pos, href in enumerate(hrefs, start=1)
            ]

    def paths(self, length: int) -> list[tuple[str, list[int], str]]:
        paths = [(start, [], start) for start in self.starts]
        for _ in range(length):
            paths = [
                (start, [*path, link["pos"]], link["dst_url"])
                for start, path, url in paths
                for link in self.links.get(url, [])
            ]
        return paths

    def dictionary(self, depth: int = 4) -> dict[str, list[str]]:
        inwards_by_outward: dict[str, list[str]] = {}
        for _, _, url in self.paths(depth):
            if match := re.match(
                r"([^/-]*)-([^/-]*)(/|\Z)", url.partition("postcode/")[2]
            ):
                inwards_by_outward.setdefault(match[1], []).append(match[2])
        return inwards_by_outward

    def postcodes(self) -> set[str]:
        return {
            f"{outward}-{inward}".upper()
            for outward, inwards in self.dictionary().items()
            for inward in inwards
        }

    def depths(self) -> dict[str, int]:
        depths = dict.fromkeys(self.starts, 0)
        queue = list(self.starts)
        for url in queue:
            for link in self.links.get(url, []):
                if link["dst_url"] not in depths:
                    depths[link["dst_url"]] = depths[url] + 1
                    queue.append(link["dst_url"])
        return depths
