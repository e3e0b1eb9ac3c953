"""CSV extracts of the company table for consumers who do not use Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from firmlake.functions.codes import area_folder
from firmlake.schema import COMPANY_COLUMNS, COMPANY_SCHEMA
from firmlake.sources.tables import VersionedTable

# RFC 4180 quoting. Null is written as an empty field, and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's reader fills empty fields with ``nullValue`` and then treats every field with that value as null. With
# the default, empty strings would also become null, so use a sentinel that never occurs in real data.
_NULL_SENTINEL = "\uffff\x00null\x00\uffff"


def export_by_area(companies_df: DataFrame, path: str) -> DataFrame:
    """Write a new version of the extracts, partitioned by postal area (``area=...``), and read it back."""
    spark = companies_df.sparkSession
    schema = StructType([*COMPANY_SCHEMA, StructField("area", StringType())])
    csv_df = companies_df.select(
        *(name.upper() for name in COMPANY_COLUMNS),
        area_folder("postcode").alias("area")
    )
    VersionedTable(spark, path, schema, "csv", _CSV_OPTIONS).write(
        csv_df.hint("rebalance", "area"), partition_by="area"
    )
    return VersionedTable(
        spark, path, schema, "csv", _CSV_OPTIONS | {"nullValue": _NULL_SENTINEL}
    ).read()
