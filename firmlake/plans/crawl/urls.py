"""Parse postcodes from collected URLs."""

from pyspark.sql import DataFrame

from firmlake.functions.codes import code_in_url


def with_url_codes(urls: DataFrame) -> DataFrame:
    """Add the ``outward`` and ``inward`` codes parsed from each ``url``, or a rejection ``reason``.

    The reason is ``no_marker`` for a non-listing URL and ``bad_code`` if the code does not contain
    exactly one hyphen. Case and query strings are preserved.
    """
    is_valid_code = "regexp_count(_code, '-') = 1"
    return urls.withColumn("_code", code_in_url("url")).selectExpr(
        *urls.columns,
        f"if({is_valid_code}, substring_index(_code, '-', 1), NULL) AS outward",
        f"if({is_valid_code}, substring_index(_code, '-', -1), NULL) AS inward",
        f"CASE WHEN _code IS NULL THEN 'no_marker' WHEN NOT {is_valid_code} THEN 'bad_code' END AS reason",
    )
