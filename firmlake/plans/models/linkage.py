"""Record linkage between listing rows without a registration number and stored companies.

Rows that do have a registration number are the training data: a candidate pair is a match if the numbers are equal.
A row is linked to the highest-scoring company that shares its name or a blocking key. Rare keys are searched first,
and a more frequent key is pruned only if none of its remaining candidates could reach the best score so far.
Keys and pairs far outnumber the records, so they reference both sides by ID; fields are joined only for comparison.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_set,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    upper,
    when,
)

from firmlake.functions.basics import built_once
from firmlake.functions.cells import (
    address_part,
    director_names,
    filled,
    parse_date,
    normalize_text,
)
from firmlake.functions.codes import postcode_of_address
from firmlake.operators.joins import join_lookup, prevent_broadcast
from firmlake.operators.ranking import keep_first
from firmlake.operators.similarity import jaccard
from firmlake.plans.models.training import (
    fit_and_save,
    has_both_classes,
    is_held_out,
    new_model_folder,
)
from firmlake.plans.records.formatting import company_name
from firmlake.sources.scratch import stage

MIN_SCORE = 0.5

# The first pass uses a row's rarest key and any keys at most this many times as frequent.
RARITY_FACTOR = 4

# Bounds on how much a matching field adds to the log odds of a match, regardless of the training data.
_LEAST_WEIGHT, _MOST_WEIGHT = 0.25, 100

# Tolerance for floating-point error when comparing scores.
_ROUNDING_TOLERANCE = 1e-12

_FIELDS = (
    "words",
    "directors",
    "street",
    "postcode",
    "incorporation",
    "website",
    "sic_code",
)
_COMPARED_CELLS = (
    "company",
    "reg_no",
    "address",
    "directors",
    "incorporation",
    "website",
    "sic_code",
)
_DETAIL_FIELDS = _FIELDS[1:]
_SCORED_FIELDS = (*_FIELDS, "company")
_NAME_STOP_WORDS = ["LTD", "LIMITED", "LLP", "PLC", "CO", "AND"]

# Field combinations selective enough for blocking. An address or a director alone is not, because a formation
# agent or a nominee is shared by a large number of companies.
_BLOCKING_KEYS = (
    ("incorporation", "website"),
    ("incorporation", "directors"),
    ("incorporation", "street", "postcode", "sic_code"),
)

# Field combinations that sister companies often share.
_HARD_NEGATIVE_KEYS = (
    ("street", "postcode"),
    ("directors",),
    ("incorporation",),
    *_BLOCKING_KEYS,
)

# Adds a ``score`` column computed from ``agreement``. Must be monotonically non-decreasing in every field.
Scorer = Callable[[DataFrame], DataFrame]


def _profile_hash() -> Column:
    """Return the join key from a row without a registration number to its profile; null for other rows."""
    return when(
        filled("reg_no").isNull(), sha2(to_json(struct(*_COMPARED_CELLS)), 256)
    ).alias("digest")


def _join_without_broadcast(
    df: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    return join_lookup(df, prevent_broadcast(lookup), on, how)


@built_once
def _normalize_fields() -> Column:
    """Return a struct of a typed record's fields, normalized for case, whitespace and legal form."""
    words = regexp_extract_all(upper("company"), lit(r"[\p{L}\p{N}]+"), 0)
    empty_array = array().cast("array<string>")
    return struct(
        nullif(array_except(words, lit(_NAME_STOP_WORDS)), empty_array).alias("words"),
        nullif(
            sort_array(director_names(normalize_text("directors"))), empty_array
        ).alias("directors"),
        normalize_text("address").alias("street"),
        upper("postcode").alias("postcode"),
        "incorporation",
        "website",
        "sic_code",
        "company",
        "reg_no",
    )


def _hash_complete_keys(side: str, field_sets: Sequence[Sequence[str]]) -> str:
    """Build SQL for an array with one hash per field set that has no nulls in the struct ``side``."""
    keys = []
    for index, fields in enumerate(field_sets):
        values = [f"{side}.{field}" for field in fields]
        is_complete = " AND ".join(f"{value} IS NOT NULL" for value in values)
        keys.append(f"if({is_complete}, xxhash64({index}, {', '.join(values)}), NULL)")
    return f"array_compact(array({', '.join(keys)}))"


def _build_search_keys(side: str) -> str:
    """Build SQL for a record's search keys: name, each block, each (block, name word) pair and all detail fields.

    Each generated row has the ``key``, its ``kind`` and the ``block`` it belongs to.
    """
    blocks = _hash_complete_keys(side, _BLOCKING_KEYS)
    details = ", ".join(f"{side}.{field}" for field in _DETAIL_FIELDS)
    words = f"coalesce({side}.words, array())"

    def key_struct(kind: str, key: str, block: str = "block") -> str:
        return f"named_struct('key', {key}, 'kind', '{kind}', 'block', {block})"

    return f"""inline(concat(
        transform({_hash_complete_keys(side, [["words"]])}, name -> {key_struct("name", "name", "bigint(NULL)")}),
        transform({blocks}, block -> {key_struct("block", "block")}),
        flatten(transform({blocks}, block -> transform({words}, word -> {key_struct("word", "xxhash64(block, word)")}))),
        transform(slice({blocks}, 1, 1), block -> {key_struct("details", f"xxhash64(block, {details})")})))"""


def _filled_fields_bitmask(side: str) -> str:
    """Build SQL for a bitmask of the record's non-null scored fields."""
    return " + ".join(
        f"if({side}.{field} IS NULL, 0, {_bits(field)})" for field in _SCORED_FIELDS
    )


def _bits(*fields: str) -> int:
    return sum(1 << _SCORED_FIELDS.index(field) for field in fields)


def _agreement_upper_bounds() -> Column:
    """Return upper-bound agreement vectors for the companies whose rarest shared key is the probe key.

    Each such company is bounded in every field by at least one vector. It lacks the words of the rarer keys in its
    block. If it does not share the name key, its name differs. If it does not share the details key, it differs in
    at least one detail field, unless its set of non-null detail fields differs from the row's.
    """
    is_missing = "(listed_filled & {}) = 0".format
    words_bound = "if(kind = 'name', 1D, words_left / word_count)"
    upper_bounds = dict.fromkeys(_DETAIL_FIELDS, "1D")
    upper_bounds |= {
        "words": words_bound,
        "company": f"double({is_missing(_bits('words'))} OR name_left AND {words_bound} = 1)",
    }
    mismatch_bounds = dict.fromkeys(_DETAIL_FIELDS, "0D") | {
        "directors": "director_count / (director_count + 1)"
    }

    def agreement_sql(bounds: dict[str, str]) -> str:
        both_present = "(listed_filled & filled & {}) != 0".format
        elements = (
            f"if({both_present(_bits(field))}, {bounds[field]}, NULL)"
            for field in _SCORED_FIELDS
        )
        return f"array({', '.join(elements)})"

    single_mismatches = ", ".join(
        f"if({is_missing(_bits(field))}, NULL, {agreement_sql(upper_bounds | {field: bound})})"
        for field, bound in mismatch_bounds.items()
    )
    details_may_match = (
        f"details_left OR ((filled ^ listed_filled) & {_bits(*_DETAIL_FIELDS)}) != 0"
    )
    return expr(
        f"if({details_may_match}, array({agreement_sql(upper_bounds)}), array_compact(array({single_mismatches})))"
    )


def _sample_hard_negatives(listed: DataFrame, stored: DataFrame) -> DataFrame:
    """Pair each training profile with up to two companies per hard-negative key (address, directors, etc.).

    These pairs teach the model that those fields are weak evidence, which the candidates alone would not.
    """

    def explode_keys(side: str) -> str:
        return f"explode({_hash_complete_keys(side, _HARD_NEGATIVE_KEYS)}) AS tie"

    companies_by_key = stored.selectExpr("company_id", explode_keys("stored")).groupBy(
        "tie"
    )
    examples = companies_by_key.agg(
        expr("array_distinct(array(min(company_id), max(company_id))) AS examples")
    )
    train_df = listed.filter("listed.reg_no IS NOT NULL").filter(
        ~is_held_out("listed.reg_no")
    )
    joined = _join_without_broadcast(
        train_df.selectExpr("profile_id", explode_keys("listed")), examples, "tie"
    )
    return joined.selectExpr("profile_id", "explode(examples) AS company_id")


def _build_listed_profiles(rows: DataFrame) -> DataFrame:
    """Deduplicate listing rows on the compared cells and normalize them into profiles."""
    profiles = rows.select(*_COMPARED_CELLS).distinct().select("*", _profile_hash())
    profiles = profiles.withColumn("profile_id", monotonically_increasing_id())
    typed_columns = {
        "company": company_name(),
        "address": address_part("company"),
        "postcode": postcode_of_address("address"),
        "incorporation": parse_date("incorporation"),
        **{
            name: filled(name)
            for name in ("reg_no", "directors", "website", "sic_code")
        },
    }
    return profiles.withColumns(typed_columns).select(
        "profile_id", "digest", _normalize_fields().alias("listed")
    )


def _build_stored_profiles(stored: DataFrame) -> DataFrame:
    """Normalize stored companies into profiles, giving each name a ``company_id`` that preserves name order."""
    profiles = (
        stored.select(*_COMPARED_CELLS, "postcode")
        .repartitionByRange("company")
        .sortWithinPartitions("company")
    )
    indexed = profiles.withColumn(
        "place", when(col("company").isNotNull(), monotonically_increasing_id())
    )
    company_id = F.min("place").over(Window.partitionBy("company"))
    return indexed.select(
        company_id.alias("company_id"), _normalize_fields().alias("stored")
    )


class CompanySearch:
    """Generates (listed profile, stored company) pairs with per-field ``agreement``: 0 to 1, or null if missing."""

    def __init__(self, rows: DataFrame, stored: DataFrame) -> None:
        self._listed = stage(_build_listed_profiles(rows), "listed-profiles")
        self._stored = stage(_build_stored_profiles(stored), "stored-profiles")
        stored_keys = self._stored.selectExpr(
            "company_id",
            f"{_filled_fields_bitmask('stored')} AS filled",
            _build_search_keys("stored"),
        )
        self._holders = stage(
            stored_keys.select("company_id", "filled", "key"), "stored-keys"
        )
        probes = self._listed.selectExpr("profile_id", _build_search_keys("listed"))
        probes = _join_without_broadcast(
            probes, self._holders.groupBy("key").count(), "key"
        )
        min_frequency = F.min("count").over(Window.partitionBy("profile_id"))
        self._probes = stage(
            probes.withColumn("is_rare", col("count") <= RARITY_FACTOR * min_frequency),
            "listed-keys",
        )

    def first_pairs(self) -> DataFrame:
        """Return the pairs that share one of a profile's rare keys, plus non-``candidate`` pairs for training."""
        rare_key_matches = self._probes.filter("is_rare").join(
            prevent_broadcast(self._holders), "key"
        )
        pairs = rare_key_matches.selectExpr(
            "profile_id", "company_id", "true AS candidate"
        )
        pairs = pairs.union(
            _sample_hard_negatives(self._listed, self._stored).selectExpr("*", "false")
        )
        return self._compared(
            pairs.groupBy("profile_id", "company_id").agg(
                F.max("candidate").alias("candidate")
            )
        )

    def further_pairs(self, best_matches: DataFrame, score: Scorer) -> DataFrame:
        """Return the pairs from frequent keys whose upper bound reaches the profile's ``score`` in ``best_matches``.

        A missing field scores higher than a mismatch, so bounds are computed per key and set of non-null fields.
        """
        order_by = desc("count"), expr("kind != 'block'"), expr("kind != 'word'"), "key"
        frequency_window = Window.partitionBy("profile_id").orderBy(*order_by)
        remaining_key_columns = {
            "name_left": expr("bool_or(kind = 'name')").over(frequency_window),
            "details_left": expr("bool_or(kind = 'details')").over(frequency_window),
            "words_left": expr("count_if(kind = 'word')").over(
                frequency_window.partitionBy("profile_id", "block")
            ),
        }
        profile_stats = self._listed.selectExpr(
            "profile_id",
            f"{_filled_fields_bitmask('listed')} AS listed_filled",
            "size(listed.words) AS word_count",
            "size(listed.directors) AS director_count",
        )
        frequent_keys = self._probes.filter("NOT is_rare").withColumns(
            remaining_key_columns
        )
        frequent_keys = frequent_keys.join(
            prevent_broadcast(profile_stats), "profile_id"
        )
        frequent_keys = frequent_keys.join(
            prevent_broadcast(
                best_matches.selectExpr("profile_id", "score AS to_reach")
            ),
            "profile_id",
        )
        bitmasks_by_key = self._holders.groupBy("key").agg(
            collect_set("filled").alias("fillings")
        )
        frequent_keys = _join_without_broadcast(
            frequent_keys, bitmasks_by_key, "key"
        ).withColumn("filled", explode("fillings"))
        upper_bounds = score(
            frequent_keys.withColumn("agreement", explode(_agreement_upper_bounds()))
        )
        candidate_keys = upper_bounds.filter(
            col("score") >= col("to_reach") - _ROUNDING_TOLERANCE
        )
        candidate_keys = stage(
            candidate_keys.select("profile_id", "key", "filled").distinct(),
            "promising-keys",
        )
        pairs = candidate_keys.join(
            prevent_broadcast(self._holders), ["key", "filled"]
        ).select("profile_id", "company_id")
        return self._compared(pairs.distinct().withColumn("candidate", lit(True)))

    def _compared(self, pairs: DataFrame) -> DataFrame:
        # Join companies first: they repeat more than profiles, and adjacent copies compress well in the shuffle.
        joined = _join_without_broadcast(
            _join_without_broadcast(pairs, self._stored, "company_id"),
            self._listed,
            "profile_id",
        )
        agreement = [
            (
                jaccard(col(f"listed.{field}"), col(f"stored.{field}"))
                if field in ("words", "directors")
                else expr(f"double(listed.{field} = stored.{field})")
            )
            for field in _SCORED_FIELDS
        ]
        return joined.select(
            "profile_id",
            "digest",
            "candidate",
            expr("listed.reg_no AS reg_no"),
            expr("stored.company AS matched_company"),
            expr("stored.reg_no AS matched_reg_no"),
            array(*agreement).alias("agreement"),
        )


def generate_candidate_pairs(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first-pass pairs, which are also used to train the model."""
    return CompanySearch(rows, stored).first_pairs()


def _build_monotonic_regression() -> LogisticRegression:
    """Build a logistic regression on per-field agreement and disagreement, constrained to increase with agreement."""
    num_fields = len(_SCORED_FIELDS)
    return LogisticRegression(
        regParam=0.001,
        maxIter=30,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, 2 * num_fields, [_LEAST_WEIGHT, -_MOST_WEIGHT] * num_fields
        ),
        upperBoundsOnCoefficients=Matrices.dense(
            1, 2 * num_fields, [_MOST_WEIGHT, 0] * num_fields
        ),
    )


def _learned_scorer(pairs: DataFrame, out_dir: str) -> Scorer:
    """Return a scorer trained on the pairs that have registration numbers.

    Each field has separate weights for agreement and disagreement; a missing field contributes to neither.
    Falls back to the mean agreement unless the training data has both matches and non-matches.
    """
    feature_array = expr(
        "flatten(transform(agreement, share -> array(coalesce(share, 0), coalesce(1 - share, 0))))"
    )
    features = {"features": array_to_vector(feature_array)}
    labelled = pairs.withColumns(
        features | {"label": expr("double(reg_no = matched_reg_no)")}
    )
    train_df = labelled.filter(~is_held_out() & col("label").isNotNull())
    if has_both_classes(train_df):
        model = fit_and_save(
            [_build_monotonic_regression()], train_df, new_model_folder(out_dir)
        )
        match_probability = vector_to_array(col("probability"))[1]
        return lambda df: model.transform(df.withColumns(features)).withColumn(
            "score", match_probability
        )
    total = expr(
        "aggregate(agreement, 0D, (total, share) -> total + coalesce(share, 0))"
    )
    return lambda df: df.withColumn(
        "score", try_divide(total, size(array_compact("agreement")))
    )


def find_best_matches(search: CompanySearch, out_dir: str) -> DataFrame:
    """Return each profile's highest-scoring company among those that share a key with it, breaking ties by name."""

    def keep_top_match(scored: DataFrame) -> DataFrame:
        return keep_first(scored, ["profile_id"], [desc("score"), "matched_company"])

    columns = [
        "profile_id",
        "digest",
        "reg_no",
        "matched_company",
        "matched_reg_no",
        "score",
    ]
    pairs = stage(search.first_pairs(), "pairs")
    score = _learned_scorer(pairs, out_dir)
    first_pass_matches = stage(
        keep_top_match(score(pairs.filter("candidate")).select(columns)), "leaders"
    )
    second_pass_pairs = score(search.further_pairs(first_pass_matches, score)).select(
        columns
    )
    return stage(
        keep_top_match(first_pass_matches.union(second_pass_pairs)).withColumn(
            "held_out", is_held_out()
        ),
        "matches",
    )


def evaluate_linkage(
    rows: DataFrame, stored: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute precision and recall on held-out profiles. Matches missed by blocking count against recall."""
    held_out = rows.filter(is_held_out()).select(*_COMPARED_CELLS).distinct()
    linkable = _join_without_broadcast(
        held_out, stored.select("reg_no").distinct(), "reg_no", "left_semi"
    )
    links = matches.filter(
        f"held_out AND score >= {MIN_SCORE} AND matched_reg_no IS NOT NULL"
    )
    outcomes = links.selectExpr("reg_no = matched_reg_no AS correct").union(
        linkable.selectExpr("NULL")
    )
    return outcomes.selectExpr(
        "count_if(correct IS NULL) AS held_out_profiles",
        "try_divide(count_if(correct), count(correct)) AS precision",
        "try_divide(count_if(correct), count_if(correct IS NULL)) AS recall",
    )


def link_rows(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row without a registration number, with its best match if the ``score`` is at least ``MIN_SCORE``."""
    rows_without_reg_no = rows.filter(filled("reg_no").isNull()).select(
        "row_id", company_name().alias("company"), _profile_hash()
    )
    return _join_without_broadcast(
        rows_without_reg_no.distinct(),
        matches.filter("reg_no IS NULL"),
        "digest",
        "left",
    ).selectExpr(
        "row_id",
        "company",
        *(
            f"if(score >= {MIN_SCORE}, {name}, NULL) AS {name}"
            for name in ("matched_company", "matched_reg_no")
        ),
        "score",
    )
