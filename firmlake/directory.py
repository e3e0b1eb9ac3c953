"""Site structure and crawl limits for the business directory."""

from dataclasses import dataclass

# CSS classes of the elements containing a folder page's links and a listing page's heading.
FOLDER_LIST_CLASS = "folders"
HEADING_CLASS = "explorer-header"

# Link depth from the index to a listing (area, district, sector, postcode).
CRAWL_DEPTH = 4

# Pagination limits: ten companies per read, and at most fifty reads of a listing per visit.
ROWS_PER_READ = 10
MAX_READS = 50


@dataclass(frozen=True)
class Site:
    """URLs for a directory site. ``root`` must end with a slash."""

    root: str

    @property
    def index_url(self) -> str:
        """URL of the folder page that seeds the crawl."""
        return f"{self.root}explorer/browse/postcodes/"

    @property
    def listing_prefix(self) -> str:
        """Prefix before the code in a listing URL."""
        return f"{self.root}explorer/postcode/"


DEFAULT_SITE = Site("https://directory.example/")
