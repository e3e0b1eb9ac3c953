"""Tests for the ML jobs: held-out accuracy, label leakage, and degenerate inputs."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import expr

from firmlake.plans.models import jobs, linkage
from firmlake.plans.models.linkage import generate_candidate_pairs
from firmlake.plans.models.training import build_tree_features
from firmlake.reading import read_table
from firmlake.schema import HEADERS
from firmlake.sources.snapshot import Snapshot
from tests.brute_force import pages as brute
from tests.support import (
    create_dataframe,
    collect_records,
    capture_staged_plans,
    read_table_records,
    collect_sorted_tuples,
    write_tables,
)

# Per supervised job: (job, label column, output column, replacement value for the held-out labels).
SUPERVISED_MODEL_CASES = [
    (jobs.predict_size_band, "size", "predicted_size", "Giant"),
    (jobs.industry_from_name, "sic_code", "predicted_sic_code", "00000"),
    (jobs.estimate_turnover, "turnover", "estimated_turnover", 1),
    (jobs.score_inactive_risk, "status", "risk", "Dissolved"),
]


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def _read_quality_report(spark, output_dir):
    (report,) = collect_records(read_table(spark, f"{output_dir}/quality"))
    return report


@pytest.mark.parametrize(
    ("job", "label", "lift"),
    [
        (jobs.predict_size_band, "size", 0.15),
        (jobs.industry_from_name, "sic_code", 0.3),
    ],
)
def test_classifiers_beat_majority_class_baseline(
    spark, sample, tmp_path, job, label, lift
):
    labelled_rows = [
        row
        for row in collect_records(job(spark, sample, tmp_path))
        if row[label] is not None
    ]
    ((majority_label, _),) = Counter(
        row[label] for row in labelled_rows if not row["held_out"]
    ).most_common(1)
    held_out_rows = [row for row in labelled_rows if row["held_out"]]
    accuracy = fmean(row[label] == row[f"predicted_{label}"] for row in held_out_rows)
    baseline = fmean(row[label] == majority_label for row in held_out_rows)
    assert accuracy >= baseline + lift
    report = _read_quality_report(spark, tmp_path)
    assert (report["accuracy"], report["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline)
    )


def test_turnover_estimates_beat_median_baseline(spark, sample, tmp_path):
    labelled_rows = [
        row
        for row in collect_records(jobs.estimate_turnover(spark, sample, tmp_path))
        if (row["turnover"] or 0) > 0
    ]
    median_turnover = median(
        row["turnover"] for row in labelled_rows if not row["held_out"]
    )
    held_out_rows = [row for row in labelled_rows if row["held_out"]]
    error = fmean(
        abs(math.log(row["estimated_turnover"] / row["turnover"]))
        for row in held_out_rows
    )
    assert error <= 0.65 * fmean(
        abs(math.log(median_turnover / row["turnover"])) for row in held_out_rows
    )
    assert _read_quality_report(spark, tmp_path)["mean_log_error"] == pytest.approx(
        error
    )


def test_inactive_companies_have_higher_risk_scores(spark, sample, tmp_path):
    risks_by_label = defaultdict(list)
    for row in collect_records(
        jobs.score_inactive_risk(spark, sample, tmp_path).filter("held_out")
    ):
        risks_by_label[row["inactive"]].append(row["risk"])
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in risks_by_label[True]
        for neg in risks_by_label[False]
    )
    assert auc >= 0.7
    assert _read_quality_report(spark, tmp_path)["auc"] == pytest.approx(auc, abs=0.002)


@pytest.mark.parametrize(("job", "label", "output", "other"), SUPERVISED_MODEL_CASES)
def test_scores_every_company_without_label_leakage(
    spark, hostile, tmp_path, job, label, output, other
):
    relabelled = [
        (
            company | {label: other}
            if (company["reg_no"] or "").endswith(("0", "1", "2"))
            else company
        )
        for company in read_table_records(hostile, "company_store")
    ]
    before = dict(collect_sorted_tuples(job(spark, hostile).select("company", output)))
    after = dict(
        collect_sorted_tuples(
            job(spark, write_tables(tmp_path, company_store=relabelled)).select(
                "company", output
            )
        )
    )
    assert after == pytest.approx(before)
    assert len(before) == len(relabelled)
    assert all(
        isinstance(value, str) or 0 <= value < math.inf for value in before.values()
    )


@pytest.mark.parametrize(("job", "label", "output", "only"), SUPERVISED_MODEL_CASES)
def test_handles_empty_and_single_row_training_sets(
    spark, tmp_path, job, label, output, only
):
    held_out = {"company": "Held Out Ltd", "reg_no": "10", label: only}
    assert collect_sorted_tuples(
        job(spark, write_tables(tmp_path, company_store=[held_out])).select(output)
    ) == [(None,)]

    snapshot = write_tables(
        tmp_path, company_store=[{"company": "?", "reg_no": "19", label: only}]
    )
    expected = None if output == "risk" else pytest.approx(only)
    assert (
        collect_sorted_tuples(job(spark, snapshot).select(output)) == [(expected,)] * 2
    )


def test_peer_groups_are_compact_and_report_distance_to_centroid(
    spark, sample, tmp_path
):
    balance_sheets = {
        company["company"]: [
            company["total_assets"],
            company["total_liabilities"],
            company["net_assets"],
        ]
        for company in read_table_records(sample, "company_store")
    }
    actual = collect_records(jobs.financial_peer_groups(spark, sample, tmp_path))
    complete_companies = [
        name for name, sheet in balance_sheets.items() if None not in sheet
    ]
    assert sorted(row["company"] for row in actual) == sorted(complete_companies)

    amounts = np.array([balance_sheets[row["company"]] for row in actual], dtype=float)
    points = np.sign(amounts) * np.log1p(np.abs(amounts))
    groups = np.array([row["peer_group"] for row in actual])
    centroids = np.array([points[groups == group].mean(axis=0) for group in groups])
    assert [row["distance"] for row in actual] == pytest.approx(
        np.linalg.norm(points - centroids, axis=1), abs=1e-9
    )
    assert ((points - centroids) ** 2).sum() <= 0.1 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert dict(
        collect_sorted_tuples(
            read_table(spark, f"{tmp_path}/centres").select("peer_group", "companies")
        )
    ) == Counter(groups)


def test_identical_balance_sheets_share_one_peer_group(spark, tmp_path):
    companies = [
        {"company": name, "total_assets": 5, "total_liabilities": 0, "net_assets": 5}
        for name in "abc"
    ]
    peer_groups_df = jobs.financial_peer_groups(
        spark, write_tables(tmp_path, company_store=companies)
    )
    assert (
        collect_sorted_tuples(peer_groups_df.drop("company"))
        == [(0, pytest.approx(0))] * 3
    )


def test_maps_renamed_headers_and_leaves_new_header_unmapped(spark, sample, tmp_path):
    columns = list(HEADERS)
    pages = read_table_records(sample, "listing_pages")
    for page in pages:
        for column in columns[page["page_id"] % 8 :: 8]:
            page["html"] = page["html"] and page["html"].replace(
                f">{HEADERS[column]}<", f">was {column}<"
            )
    mapping_df = jobs.learn_header_mapping(
        spark, write_tables(tmp_path, listing_pages=pages)
    )
    assert dict(
        collect_sorted_tuples(mapping_df.select("header", "suggested_column"))
    ) == {
        **{f"was {column}": column for column in columns},
        "Revenue": "turnover",
        "Reg. no.": "reg_no",
        "Telephone": None,
    }


def test_linkage_recovers_masked_registration_numbers(spark, sample, tmp_path):
    rows = read_table_records(sample, "listing_rows")
    companies = read_table_records(sample, "company_store")
    true_reg_nos = {
        row["row_id"]: row["reg_no"]
        for row in rows
        if (row["reg_no"] or "").endswith(("7", "8"))
    }
    masked_rows = [
        row | {"reg_no": "–"} if row["row_id"] in true_reg_nos else row for row in rows
    ]
    snapshot = write_tables(
        tmp_path / "in", listing_rows=masked_rows, company_store=companies
    )

    links = collect_records(jobs.link_company_records(spark, snapshot, tmp_path))
    ids_without_reg_no = {
        row["row_id"] for row in masked_rows if row["reg_no"] in (None, "", "–")
    }
    assert sorted(link["row_id"] for link in links) == sorted(ids_without_reg_no)
    evaluated_links = [
        link
        for link in links
        if link["row_id"] in true_reg_nos and link["matched_reg_no"]
    ]
    is_correct = [
        link["matched_reg_no"] == true_reg_nos[link["row_id"]]
        for link in evaluated_links
    ]
    stored_reg_nos = {company["reg_no"] for company in companies}
    assert fmean(is_correct) >= 0.97
    assert sum(is_correct) >= 0.97 * sum(
        reg_no in stored_reg_nos for reg_no in true_reg_nos.values()
    )
    assert (
        min(
            _read_quality_report(spark, tmp_path)[metric]
            for metric in ("precision", "recall")
        )
        >= 0.95
    )


def test_blocking_limits_candidate_pairs_for_shared_nominee_director(spark, tmp_path):
    shell_companies = [
        (f"Shell {n} Ltd", f"{n // 20} High St", f"{n % 20:05}") for n in range(400)
    ]
    companies = [
        dict(
            company=name,
            address=street,
            sic_code=sic,
            directors="Nominee Ltd",
            incorporation=date(2020, 1, 1),
        )
        for name, street, sic in shell_companies
    ]
    renamed_rows = [
        dict(
            row_id=n,
            company=f"Renamed  {street}",
            sic_code=sic,
            directors="NOMINEE LTD",
            incorporation="1 Jan 2020",
        )
        for n, (_, street, sic) in enumerate(shell_companies)
    ]
    snapshot = Snapshot(
        spark,
        write_tables(tmp_path, listing_rows=renamed_rows, company_store=companies),
    )
    assert generate_candidate_pairs(
        snapshot.read("listing_rows"), snapshot.read("company_store")
    ).count() <= 4 * len(shell_companies)
    links_df = jobs.link_company_records(spark, snapshot.folder).select(
        "row_id", "matched_company"
    )
    assert collect_sorted_tuples(links_df) == [
        (n, name) for n, (name, _, _) in enumerate(shell_companies)
    ]


def test_trained_model_distinguishes_sister_companies_at_any_block_size(
    spark, sample, tmp_path
):
    rows = read_table_records(sample, "listing_rows")
    companies = read_table_records(sample, "company_store")
    expected = []
    for size in (2, 32, 33, 1000):
        shared_fields = dict(directors=f"Nominee {size}", sic_code="10890")
        names = [
            f"Zebra{size} Fine Foods Ltd",
            *(f"Aaa{size}x{n} Ltd" for n in range(1, size)),
        ]
        stored_fields = dict(
            address=f"{size} High St",
            postcode="ZZ1-1ZZ",
            incorporation=date(2020, 1, 1),
        )
        companies += [
            dict(company=name, reg_no=f"Z{size}-{n}", **shared_fields, **stored_fields)
            for n, name in enumerate(names)
        ]
        for name, listed_name in [
            (names[0], names[0]),
            (names[-1], names[-1]),
            (names[0], f"Zebra{size} Foods UK Ltd"),
        ]:
            expected.append((-1 - len(expected), name))
            cells = dict(
                company=f"{listed_name}  {size} High St",
                address="Town, ZZ1 1ZZ",
                incorporation="1 Jan 2020",
            )
            rows.append(dict(row_id=expected[-1][0], **cells, **shared_fields))
    snapshot = write_tables(tmp_path / "in", listing_rows=rows, company_store=companies)
    links_df = jobs.link_company_records(spark, snapshot, tmp_path).filter("row_id < 0")
    assert collect_sorted_tuples(
        links_df.select("row_id", "matched_company")
    ) == sorted(expected)

    (model_path,) = tmp_path.glob("models/*/pipeline")
    agreement_weights, disagreement_weights = (
        PipelineModel.load(str(model_path))
        .stages[0]
        .coefficients.toArray()
        .reshape(-1, 2)
        .T
    )
    assert (agreement_weights > 0).all() and (disagreement_weights <= 0).all()


def test_extra_rare_token_does_not_exclude_candidates_sharing_name_tokens(
    spark, tmp_path
):
    # These companies are synthetic.
    sister_names = [
        f"Zebra Foods {word} Ltd" for word in ("North", "South", "Retail", "Holdings")
    ]
    shared_fields = dict(directors="Nominee Ltd", sic_code="10890")
    companies = [
        dict(
            company=name,
            address="1 High St",
            incorporation=date(2020, 1, 1),
            **shared_fields,
        )
        for name in ("Zebra Foods Ltd", *sister_names, "Aaa UK Ltd")
    ]
    rows = [
        dict(
            row_id=1,
            company="Zebra Foods UK Ltd  1 High St",
            incorporation="1 Jan 2020",
            **shared_fields,
        )
    ]
    links_df = jobs.link_company_records(
        spark, write_tables(tmp_path, listing_rows=rows, company_store=companies)
    )
    assert collect_sorted_tuples(links_df.select("matched_company")) == [
        ("Zebra Foods Ltd",)
    ]


def test_two_pass_linkage_matches_scoring_all_blocking_keys(
    spark, tmp_path, monkeypatch
):
    # These companies are synthetic, with low-cardinality fields that produce large blocks.
    rng = random.Random(1)
    words = "Ash Birch Cedar Elm Fir Oak Pine Yew".split()

    def generate_name() -> str:
        rare_tokens = rng.choice([[], [f"X{rng.randrange(90)}"]])
        return " ".join(rng.sample(words, rng.randrange(4)) + rare_tokens)

    def generate_fields() -> dict:
        values = dict(
            directors=["Ann", "Ann", "Ann, Bo"],
            website=["a.example", "b.example"],
            sic_code=["1", "2"],
        )
        return {
            field: rng.choice([*choices, None]) for field, choices in values.items()
        }

    def score_with_fixed_weights(df):
        terms = "transform(agreement, (share, n) -> coalesce((n % 3 + 1) * share - (3 - n % 4) * (1 - share), 0))"
        return df.withColumn(
            "score", expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
        )

    companies = [
        dict(
            company=company,
            address=f"{rng.randrange(2)} High St",
            incorporation=date(2020, 1, 1),
            **generate_fields(),
        )
        for company in sorted({f"{generate_name()} Ltd" for _ in range(400)})
    ]
    rows = [
        dict(
            row_id=n,
            company=f"{generate_name()} Ltd  {rng.randrange(2)} High St",
            incorporation="1 Jan 2020",
            **generate_fields(),
        )
        for n in range(400)
    ]
    snapshot = write_tables(tmp_path, listing_rows=rows, company_store=companies)
    monkeypatch.setattr(linkage, "_learned_scorer", lambda *_: score_with_fixed_weights)
    links = collect_sorted_tuples(jobs.link_company_records(spark, snapshot))
    monkeypatch.setattr(linkage, "RARITY_FACTOR", len(companies))
    assert links == collect_sorted_tuples(jobs.link_company_records(spark, snapshot))


def test_candidate_search_shuffles_on_numeric_keys_without_broadcasts(
    spark, tmp_path, monkeypatch
):
    # These companies are synthetic. One name is duplicated and one is null.
    companies = [
        dict(
            company=name,
            reg_no=str(n),
            sic_code=str(n),
            directors="Ann",
            incorporation=date(2020, 1, 1),
        )
        for n, name in enumerate(
            ["Zebra Ltd", "Zebra Ltd", "Yak Ltd", "Ibex Ltd", "Elk Ltd", None]
        )
    ]
    rows = [
        dict(
            row_id=n,
            company=name,
            sic_code=str(n),
            directors="Ann",
            incorporation="1 Jan 2020",
        )
        for n, name in [(0, "Zebra Ltd"), (1, "Zebra Ltd"), (9, "Renamed Ltd")]
    ]
    plans = capture_staged_plans(monkeypatch, linkage.__name__)
    links_df = jobs.link_company_records(
        spark, write_tables(tmp_path, listing_rows=rows, company_store=companies)
    )
    assert collect_sorted_tuples(
        links_df.select("row_id", "matched_reg_no", "score")
    ) == [(0, "0", 1), (1, "1", 1), (9, None, 0.4)]
    search_plans = "\n".join(plans[2:])
    shuffle_keys = {
        key
        for key_list in re.findall(r"hashpartitioning\((.*?), \d+\)", search_plans)
        for key in key_list.split(", ")
    }
    assert shuffle_keys and all(
        key.endswith("L") or key.startswith("filled#") for key in shuffle_keys
    )
    assert "Broadcast" not in search_plans


def test_industry_classifier_handles_large_vocabulary_of_rare_tokens(spark, tmp_path):
    companies = [
        {
            "company": f"W{token_id} Trading{punctuation} Ltd",
            "reg_no": f"{token_id}{digit}",
            "sic_code": str(token_id % 7),
        }
        for token_id in range(60_000)
        for punctuation, digit in (("", 9), (",", 0))
    ]
    jobs.industry_from_name(
        spark, write_tables(tmp_path / "in", company_store=companies), tmp_path
    )
    assert _read_quality_report(spark, tmp_path)["accuracy"] == 1


def test_tree_features_distinguish_extreme_from_missing_values(spark):
    values = [None, math.nan, -math.inf, -1e300, -1e6, 0.0, 1e6, 1e300, math.inf]
    df = create_dataframe(spark, "n int, value double", enumerate(values))
    features = [
        feature
        for _, feature in collect_sorted_tuples(
            df.select("n", vector_to_array(build_tree_features(["value"]))[0])
        )
    ]
    assert features[0] == features[1] and features[1:] == sorted(set(features))


def test_edge_case_inputs_each_produce_exactly_one_result(spark, hostile):
    page_headers = {
        header
        for page in brute.listing_pages(hostile)
        for row in brute.grid(page)[:1]
        for header in row
    }
    mapping_df = jobs.learn_header_mapping(spark, hostile).select("header")
    assert collect_sorted_tuples(mapping_df) == sorted(
        (header,) for header in page_headers - set(HEADERS.values())
    )

    rows = read_table_records(hostile, "listing_rows")
    links_df = jobs.link_company_records(spark, hostile).select("row_id")
    assert collect_sorted_tuples(links_df) == sorted(
        {(row["row_id"],) for row in rows if row["reg_no"] in (None, "", "–")}
    )

    assignments = collect_records(jobs.financial_peer_groups(spark, hostile))
    assert assignments and all(
        0 <= row["peer_group"] < 8 and math.isfinite(row["distance"])
        for row in assignments
    )
