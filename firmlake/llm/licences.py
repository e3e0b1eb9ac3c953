"""Detect licence notices with a trained paragraph classifier. Scanning is a single SQL projection with no shuffle.

A logistic regression over the catalogue's unigrams and bigrams predicts each paragraph's licence family, or
``unknown``. It is trained on notices generated from the catalogue and on a bounded sample of corpus paragraphs,
and its probabilities are calibrated on held-out examples. Paragraphs not classified as unknown are matched against
templates to confirm individual licences. When several templates match the same words, the most specific one is used.
"""

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    contains,
    crc32,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    map_values,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from firmlake.functions.basics import let
from firmlake.llm.licence_catalogue import (
    LICENCES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    UNLISTED_NAMES,
    Licence,
)
from firmlake.llm.text import sample_fixed_size, null_to_empty, deterministic_uniform
from firmlake.sources.scratch import stage

UNKNOWN = "unknown"
SAMPLED_PARAGRAPHS = 2000

# A line that starts with a lowercase letter continues a wrapped paragraph.
_PARAGRAPH_BREAK = r"\n(?![ \t]*+\p{Ll})"
_TEMPERATURES = [2 ** (step / 4) for step in range(-6, 5)]
_UNKNOWN_SHIFTS = [step / 2 for step in range(-6, 7)]
_TABLE_SLOTS = 512
_PROSE_SAMPLE_SIZE = 256


def split_paragraphs(text: Column | str) -> Column:
    """Split text into paragraphs, keeping blank ones."""
    return split(null_to_empty(text), _PARAGRAPH_BREAK)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}\d]+"), 0
    )


def _normalize_phrase(text: Column) -> Column:
    """Join the lowercase tokens with spaces and pad both ends with a space."""
    return concat(lit(" "), array_join(_tokenize(text), " "), lit(" "))


def ngrams(text: Column, vocabulary: Sequence[str] | None = None) -> Column:
    """Return the distinct lowercase unigrams and bigrams, restricted to words in ``vocabulary`` if given."""
    tokens = _tokenize(text)
    if vocabulary is not None:
        tokens = transform(tokens, lambda word: when(word.isin(list(vocabulary)), word))

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return array_compact(array_union(words, bigrams))

    return let(tokens, add_bigrams)


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal, passing it to Spark as a single JSON string."""
    return from_json(lit(json.dumps(value)), schema)


def _closest_template(grams: Column, templates: Column) -> Column:
    """Return the template best covered by ``grams``, breaking ties by the longest (most specific) template."""

    def score_template(template: Column) -> Column:
        length = size(template["grams"])
        similarity = size(array_intersect(template["grams"], grams)) / length
        return struct(
            similarity.alias("similarity"),
            length.alias("length"),
            template["licence"].alias("licence"),
        )

    return array_max(transform(templates, score_template))


def _match_templates(grams: Column, phrase: Column, templates: Column) -> Column:
    """Score a paragraph against each template. Results sort by verbatim match, exact licence, similarity, length."""

    def containment(target_grams: Column) -> Column:
        return coalesce(
            try_divide(size(array_intersect(grams, target_grams)), size(target_grams)),
            lit(0.0),
        )

    def match_template(template: Column) -> Column:
        is_verbatim = contains(phrase, template["phrase"])
        return struct(
            is_verbatim.alias("verbatim"),
            (is_verbatim & (template["licence"] != template["family"])).alias("exact"),
            containment(template["grams"]).alias("similarity"),
            size(template["grams"]).alias("length"),
            *(template[name].alias(name) for name in ("licence", "family", "phrase")),
            containment(template["telling"]).alias("telling"),
            F.filter(
                array_intersect(grams, template["grams"]),
                lambda gram: gram.contains(" "),
            ).alias("pairs"),
        )

    return transform(templates, match_template)


def _filter_notice_matches(matches: Column, min_similarity: float) -> Column:
    """Keep matches that reach ``min_similarity``, dropping those made redundant by a better match.

    For example, the LGPL's name contains most of the GPL's name, but not the n-grams unique to the GPL family.
    """

    def is_subsumed_by(match: Column, other: Column) -> Column:
        return (other > match) & (
            when(
                other["family"] == match["family"],
                (other["licence"] == match["licence"]) | ~match["exact"],
            )
            .when(match["verbatim"], contains(other["phrase"], match["phrase"]))
            .otherwise(
                arrays_overlap(other["pairs"], match["pairs"])
                & (match["telling"] < min_similarity)
            )
        )

    def drop_subsumed(candidates: Column) -> Column:
        return F.filter(
            candidates,
            lambda match: ~exists(
                candidates, lambda other: is_subsumed_by(match, other)
            ),
        )

    return let(
        F.filter(matches, lambda match: match["similarity"] >= min_similarity),
        drop_subsumed,
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda value: exp(value - max_logit)),
        )

    def normalize(exp_logits: Column) -> Column:
        exp_sum = aggregate(exp_logits, lit(0.0), lambda acc, x: acc + x)
        return let(exp_sum, lambda total: transform(exp_logits, lambda x: x / total))

    return let(let(logits, shifted_exp), normalize)


def _build_catalogue(spark: SparkSession, licences: Sequence[Licence]) -> DataFrame:
    """Build a DataFrame of labelled n-grams for templates (non-null ``licence``) and training examples.

    An example's ``core`` holds the n-grams that determine its family.
    """
    rows = [
        (UNKNOWN, None, text, text) for text in HARD_NEGATIVES for _ in NOTICE_TEMPLATES
    ]
    rows += [
        (UNKNOWN, None, template.format(name), _strip_article(name))
        for template, name in product(NOTICE_TEMPLATES, UNLISTED_NAMES)
    ]
    for family, identifier, names, passages in licences:
        rows += [
            (family, identifier, _strip_article(text), "")
            for text in (*names, *passages)
        ]
        rows += [
            (family, None, template.format(name), _strip_article(name))
            for template, name in product(NOTICE_TEMPLATES, names)
        ]
        # A bare ID such as MIT may be an ordinary word, so use the whole notice as the core.
        rows += [
            (family, None, template.format(identifier), template.format(identifier))
            for template in NOTICE_TEMPLATES
            if names
        ]
        rows += [
            (family, None, passage, passage)
            for passage in passages
            for _ in NOTICE_TEMPLATES
        ]
    catalogue_df = spark.range(1, numPartitions=1).select(
        posexplode(_nested_literal(rows, "array<array<string>>"))
    )
    family, licence, text, core = (col("col")[index] for index in range(4))
    catalogue_df = catalogue_df.select(
        "pos", family, licence, ngrams(text), ngrams(core), _normalize_phrase(text)
    )
    return stage(
        catalogue_df.toDF("n", "family", "licence", "grams", "core", "phrase"),
        "licence-catalogue",
    )


def _strip_article(name: str) -> str:
    return re.sub("^(the|a) ", "", name)


def _build_training_examples(
    notices_df: DataFrame, negatives_df: DataFrame, seed: int
) -> DataFrame:
    """Combine the negatives with variants of each notice: original, light dropout, heavy dropout, heavy plus prose."""
    light_dropout = F.filter(
        "grams", lambda gram: deterministic_uniform(seed, "n", gram) > 0.1
    )
    heavy_dropout = array_union(
        "core",
        F.filter(
            "grams", lambda gram: deterministic_uniform(seed + 1, "n", gram) > 0.5
        ),
    )
    join_key = pmod("n", lit(_PROSE_SAMPLE_SIZE)).alias("partner")
    prose_df = negatives_df.groupBy(join_key).agg(min_by("grams", "n").alias("prose"))
    variants = array_compact(
        array(
            "grams", light_dropout, heavy_dropout, array_union(heavy_dropout, "prose")
        )
    )
    return (
        notices_df.select("*", join_key)
        .join(prose_df, "partner", "left")
        .select("n", "family", explode(variants).alias("grams"))
        .union(negatives_df.select("n", lit(UNKNOWN), "grams"))
    )


@dataclass(frozen=True)
class LicenceScanner:
    """A trained licence classifier. Its size depends only on the catalogue, so it is embedded in the query plan."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[dict]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        licences: Sequence[Licence] = LICENCES,
        sample_size: int = SAMPLED_PARAGRAPHS,
        seed: int = 0,
    ) -> "LicenceScanner":
        """Train on the families in ``licences``, with one paragraph from each of up to ``sample_size`` documents.

        The sample is unlabelled, so paragraphs that match a template are excluded and the rest are labelled unknown.
        """
        catalogue_df = _build_catalogue(docs.sparkSession, licences)
        templates = {}
        catalogue = catalogue_df.collect()
        vocabulary = sorted({gram for row in catalogue for gram in row.grams})
        family_grams = {
            (row.family, gram) for row in catalogue if row.licence for gram in row.grams
        }
        family_count_by_gram = Counter(gram for _, gram in family_grams)
        for row in (row for row in catalogue if row.licence):
            template = {
                name: row[name] for name in ("family", "licence", "phrase", "grams")
            }
            template["telling"] = [
                gram for gram in row.grams if family_count_by_gram[gram] == 1
            ]
            templates.setdefault(row.family, []).append(template)
        families = [UNKNOWN, *sorted(templates)]
        untrained = cls(families, [], dict.fromkeys(vocabulary, []), templates)

        sample_df = sample_fixed_size(
            docs.select("doc_id", "text"),
            deterministic_uniform(seed, "doc_id"),
            sample_size,
        )
        paragraph = let(
            split_paragraphs("text"),
            lambda parts: parts[pmod(F.hash("doc_id"), size(parts))],
        )
        negatives_df = sample_df.select(
            xxhash64("doc_id").alias("n"), untrained._grams(paragraph).alias("grams")
        )
        all_templates = flatten(map_values(untrained._templates()))
        negatives_df = stage(negatives_df, "ordinary-paragraphs")
        negatives_df = negatives_df.filter(
            _closest_template(col("grams"), all_templates)["similarity"] < 0.8
        )

        examples_df = _build_training_examples(
            catalogue_df.filter("licence IS NULL"), negatives_df, seed
        ).select(
            "grams",
            (array_position(lit(families), col("family")) - 1)
            .cast("int")
            .alias("label"),
            (deterministic_uniform(seed, "n") < 0.2).alias("held_out"),
        )
        examples_df = stage(
            examples_df.repartition(1).sortWithinPartitions("label", "grams"),
            "licence-examples",
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False, maxIter=60
        )
        model = regression.fit(vectorizer.transform(examples_df.filter("NOT held_out")))
        weights = dict(
            zip(vocabulary, model.coefficientMatrix.toArray().T.tolist(), strict=True)
        )
        trained = replace(
            untrained,
            intercepts=model.interceptVector.toArray().tolist(),
            weights=weights,
        )
        return trained._calibrated(examples_df.filter("held_out"))

    def scan(self, docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
        """Return ``doc_id``, the confirmed ``families`` and ``licences``, and all ``findings`` for each input row.

        Findings come from paragraphs whose probability of being unknown is below 0.5. Each licence with a template
        match of at least ``min_similarity`` yields a ``confirmed`` finding, unless a more specific match subsumes it.
        If the most probable family (ties broken by name) has no confirmed finding, its closest template is reported
        as unconfirmed. Each finding has a zero-based ``paragraph`` index, the ``family`` and its ``probability``
        (a softmax over the paragraph's families), and the template's ``licence`` and ``similarity``.

        Null and empty texts have no findings, and duplicate rows are preserved. Texts are never truncated, other
        columns are ignored, and empty input returns no rows.
        """

        def scan_paragraph(paragraph: Column, paragraph_index: Column) -> Column:
            def classify(grams: Column, probs: Column) -> Column:
                known_probs = F.slice(probs, 2, len(self.families))
                families = lit(self.families)
                top_family = families[
                    array_position(known_probs, array_max(known_probs))
                ]

                def build_finding(
                    family: Column, match: Column, confirmed: bool
                ) -> Column:
                    return struct(
                        paragraph_index.alias("paragraph"),
                        family.alias("family"),
                        probs[array_position(families, family) - 1].alias(
                            "probability"
                        ),
                        match["licence"].alias("licence"),
                        match["similarity"].alias("similarity"),
                        lit(confirmed).alias("confirmed"),
                    )

                def to_findings(notices: Column) -> Column:
                    confirmed_findings = transform(
                        notices,
                        lambda match: build_finding(match["family"], match, True),
                    )
                    closest = _closest_template(grams, self._templates()[top_family])
                    fallback = let(
                        closest, lambda match: build_finding(top_family, match, False)
                    )
                    is_confirmed = array_contains(notices["family"], top_family)
                    return when(is_confirmed, confirmed_findings).otherwise(
                        array_append(confirmed_findings, fallback)
                    )

                templates = flatten(map_values(self._templates()))
                matches = let(
                    _normalize_phrase(paragraph),
                    lambda phrase: _match_templates(grams, phrase, templates),
                )
                return when(
                    probs[0] < 0.5,
                    let(_filter_notice_matches(matches, min_similarity), to_findings),
                )

            return let(
                self._grams(paragraph),
                lambda g: let(_softmax(self._logits(g)), lambda p: classify(g, p)),
            )

        findings = flatten(
            array_compact(transform(split_paragraphs("text"), scan_paragraph))
        )
        scanned_df = docs.select("doc_id", explode(array(findings)).alias("findings"))
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        return scanned_df.select(
            "doc_id",
            sort_array(array_distinct(confirmed["family"])).alias("families"),
            sort_array(array_distinct(confirmed["licence"])).alias("licences"),
            "findings",
        )

    def _grams(self, paragraph: Column) -> Column:
        return ngrams(paragraph, [gram for gram in self.weights if " " not in gram])

    def _templates(self) -> Column:
        fields = "family: string, licence: string, phrase: string, grams: array<string>, telling: array<string>"
        return _nested_literal(self.templates, f"map<string, array<struct<{fields}>>>")

    def _logits(self, grams: Column) -> Column:
        # Spark map lookups are linear scans, so hash the weights into many small buckets.
        buckets = [{} for _ in range(_TABLE_SLOTS)]
        for gram, weights in self.weights.items():
            buckets[zlib.crc32(gram.encode()) % _TABLE_SLOTS][gram] = [
                round(weight, 3) for weight in weights
            ]
        weight_table = _nested_literal(buckets, "array<map<string, array<double>>>")

        def add_weights(logits: Column, gram: Column) -> Column:
            weights = weight_table[crc32(gram) % _TABLE_SLOTS][gram]
            return coalesce(zip_with(logits, weights, lambda a, b: a + b), logits)

        return aggregate(
            grams, _nested_literal(self.intercepts, "array<double>"), add_weights
        )

    def _calibrated(self, holdout_df: DataFrame) -> "LicenceScanner":
        """Grid-search the temperature and unknown-class bias that minimize log loss, and apply both to the model."""
        grid = [
            {"temperature": t, "shift": shift}
            for t, shift in product(_TEMPERATURES, _UNKNOWN_SHIFTS)
        ]
        trials_df = holdout_df.select(
            "label", self._logits(col("grams")).alias("logits")
        )
        trials_df = trials_df.select(
            "*",
            inline(
                _nested_literal(
                    grid, "array<struct<temperature: double, shift: double>>"
                )
            ),
        )
        adjusted_logits = transform(
            "logits",
            lambda z, i: z / col("temperature") + col("shift") * (i == 0).cast("int"),
        )
        loss = -log(_softmax(adjusted_logits)[col("label")] + math.ulp(0.0))
        losses_df = trials_df.groupBy("temperature", "shift").agg(
            F.round(avg(loss), 9).alias("loss")
        )
        temperature, shift, _ = losses_df.orderBy(
            "loss", "temperature", "shift"
        ).first() or (1.0, 0.0, None)
        intercepts = [
            value / temperature + shift * (index == 0)
            for index, value in enumerate(self.intercepts)
        ]
        weights = {
            gram: [weight / temperature for weight in weights]
            for gram, weights in self.weights.items()
        }
        return replace(self, intercepts=intercepts, weights=weights)
