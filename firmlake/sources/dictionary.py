"""The postcode dictionary, which maps each outward code to the list of its inward codes.

There are two storage formats. Saved files each hold one JSON object, ``{"fbs9": ["4ne", "4py"]}``. The crawl
jobs write JSON Lines, which can be written and read in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    map_entries,
    sort_array,
    struct,
    to_json,
)

from firmlake.functions.codes import area_folder, compose_code
from firmlake.operators.joins import join_lookup
from firmlake.operators.windows import SplitWindow
from firmlake.sources.scratch import stage
from firmlake.sources.tables import VersionedTable

FILE_SCHEMA = "map<string,array<string>>"
LINE_SCHEMA = "outward string, part int, inwards array<string>"
CODES_PER_FILE = 100_000

# Regex grammar for a JSON object whose values are string arrays.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    rf'"(?:[^"\\\x00-\x1f]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_JSON_WHITESPACE}'
)
_JSON_MEMBER = rf"{_JSON_STRING}:{_JSON_WHITESPACE}\[{_JSON_WHITESPACE}(?:{_JSON_STRING}(?:,{_JSON_WHITESPACE}{_JSON_STRING})*+)?\]{_JSON_WHITESPACE}"
_JSON_OBJECT = rf"\A{_JSON_WHITESPACE}\{{{_JSON_WHITESPACE}(?:{_JSON_MEMBER}(?:,{_JSON_WHITESPACE}{_JSON_MEMBER})*+)?\}}{_JSON_WHITESPACE}\z"

# Spark's JSON reader preserves duplicate keys; keep only the last occurrence of each.
_DEDUPLICATE_KEYS_SQL = """
    if(size(array_distinct(members.key)) = size(members), members,
       filter(members, (member, i) -> i = size(members) - array_position(reverse(members.key), member.key)))
"""


def _is_dictionary() -> Column:
    """Check that ``body`` is a single JSON object of string arrays.

    The JSON reader alone would also accept numbers and nulls as codes and ignore trailing text.
    """
    return coalesce(col("body").rlike(_JSON_OBJECT), lit(False))


def find_malformed_files(files_df: DataFrame) -> DataFrame:
    """Return the saved files whose body is null, truncated or incorrectly structured, with a ``reason`` column."""
    reason = expr("if(body IS NULL, 'no_body', 'not_a_dictionary')")
    return files_df.filter(~_is_dictionary()).withColumn("reason", reason)


def parse_file_entries(files_df: DataFrame) -> DataFrame:
    """Parse valid files into one row per listed code: ``file_id``, ``outward``, ``pos``, ``inward``, ``code``."""
    return (
        files_df.filter(_is_dictionary())
        .select("file_id", map_entries(from_json("body", FILE_SCHEMA)).alias("members"))
        .selectExpr("file_id", f"inline({_DEDUPLICATE_KEYS_SQL})")
        .selectExpr("file_id", "key AS outward", "posexplode(value)")
        .selectExpr("file_id", "outward", "pos + 1 AS pos", "col AS inward")
        .withColumn("code", compose_code("outward", "inward"))
    )


def _with_file_ids(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path AS file_id", "value AS body")


def _open_saved_files_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark,
        path,
        file_format="text",
        options={"maxRecordsPerFile": "1", "wholetext": "true"},
    )


def read_saved_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each saved dictionary file as one row, with its contents as ``body`` and its path as ``file_id``.

    ``path`` can be a file, a folder of files, or an output folder of ``write_saved_files``.
    """
    table = _open_saved_files_table(spark, path)
    text_df = (
        table.read() if table.versions() else spark.read.text(path, wholetext=True)
    )
    if not text_df.inputFiles():
        raise FileNotFoundError(f"No dictionary at {path}")
    return _with_file_ids(text_df)


def write_saved_files(
    pairs_df: DataFrame, path: str, codes_per_file: int = CODES_PER_FILE
) -> DataFrame:
    """Write distinct ``outward``/``inward`` pairs as one pretty-printed JSON object per file and read them back.

    This is the format that crawlers load. Output is partitioned by postal area, and each area is split into
    files of about ``codes_per_file`` codes as needed. Splits fall between outward codes; an outward code spans
    multiple files only if it exceeds the limit on its own.
    """
    counted_df = join_lookup(pairs_df, pairs_df.groupBy("outward").count(), "outward")
    part = expr(f"pmod(xxhash64(inward), ceil(count / {codes_per_file})) AS part")
    lists_df = counted_df.groupBy(
        area_folder("outward").alias("area"), "outward", "count", part
    ).agg(
        expr("sort_array(collect_list(inward)) AS inwards"),
        expr(f"count_if(count <= {codes_per_file}) AS packed"),
    )
    lists_df = stage(lists_df, "inward-lists")
    running_totals_df = SplitWindow(lists_df, ["area"], ["outward", "part"]).annotate(
        lists_df, running=["packed"]
    )
    file_key = expr(
        f"if(packed > 0, string((running_packed - 1) DIV {codes_per_file}), concat(outward, '-', part))"
    )
    json_df = (
        running_totals_df.groupBy("area", file_key)
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list((outward, inwards)))) AS codes"
            )
        )
        .select(to_json("codes", {"pretty": "true"}).alias("value"), "area")
    )
    return _with_file_ids(
        _open_saved_files_table(pairs_df.sparkSession, path).write(
            json_df, partition_by="area"
        )
    )


class PostcodeDictionary:
    """The dictionary stored as versioned JSON Lines at ``path``; each write becomes the current version.

    An outward code normally takes one line. A heavily skewed one is split across several lines,
    ordered by ``part``, so that no single task has to collect all of its entries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = VersionedTable(spark, path, LINE_SCHEMA, "json")

    def exists(self) -> bool:
        """Return whether the dictionary has a committed version."""
        return bool(self._lines.versions())

    def write(self, entries_df: DataFrame, order: Sequence[str]) -> None:
        """Write the ``inward`` codes as lists grouped by ``outward`` and sorted by ``order``, keeping duplicates."""
        part = SplitWindow(entries_df, ["outward"], order).block().alias("part")
        inwards = sort_array(collect_list(struct(*order, "inward")))["inward"]
        self._lines.write(
            entries_df.groupBy("outward", part).agg(inwards.alias("inwards"))
        )

    def entries(self) -> DataFrame:
        """Return one row per listed code: ``outward``, ``inward``, ``code``."""
        pairs_df = self._lines.read().selectExpr(
            "outward", "explode(inwards) AS inward"
        )
        return pairs_df.withColumn("code", compose_code("outward", "inward"))

    def lists(self) -> DataFrame:
        """Return one row per ``outward`` with all its ``inwards``. Use ``entries`` for downstream processing."""
        inwards = expr(
            "flatten(sort_array(collect_list((part, inwards))).inwards) AS inwards"
        )
        return self._lines.read().groupBy("outward").agg(inwards)
