"""Read any table written by a job."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources.company_table import CompanyTable
from firmlake.sources.tables import VersionedTable
from firmlake.streaming import companies, crawler

_STREAM_TABLES = {table.name: table for table in (*companies.TABLES, *crawler.TABLES)}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current state of the table at ``path``. Streaming tables can be read while the stream is running."""
    path = str(path).rstrip("/")
    if (company_table := CompanyTable(spark, path)).is_streamed():
        return company_table.read()
    versioned_table = VersionedTable(spark, path)
    stream_table = _STREAM_TABLES.get(path.rpartition("/")[2])
    if (
        stream_table
        and not versioned_table.versions()
        and stream_table.at(spark, path).exists()
    ):
        return stream_table.read(spark, path)
    return versioned_table.read()
