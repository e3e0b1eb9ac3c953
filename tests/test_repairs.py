"""Tests for amount repairs: edge cases, shuffle volume and join fan-out. All companies and cells are synthetic."""

from datetime import date

import pytest

from firmlake.plans.loads.repairs import build_repair_log
from firmlake.schema import MONEY_COLUMNS
from firmlake.sources.snapshot import Snapshot
from tests.support import at, settings, collect_sorted_tuples, write_tables


@pytest.fixture
def log_of(spark, tmp_path):
    def build_log(companies, rows):
        snapshot = Snapshot(
            spark, write_tables(tmp_path, company_store=companies, listing_rows=rows)
        )
        return build_repair_log(
            snapshot.read("company_store"), snapshot.read("listing_rows")
        )

    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield build_log


def _stored(company, reg_no, **overrides):
    return {
        "company": company,
        "reg_no": reg_no,
        "accounts_last_made": date(2023, 3, 31),
    } | overrides


def _listed(row_id, reg_no, **overrides):
    return {
        "row_id": row_id,
        "reg_no": reg_no,
        "fetched_at": at(0),
        "accounts_last_made": "31 Mar 2023",
    } | overrides


def _get_max_plan_metric(df, metric):
    """Return the maximum value of a metric in the executed plan. ``df`` must already have been collected."""

    def get_subtree_max(node):
        node_metric = node.metrics().get(metric)
        children = node.children()
        child_maxima = [
            get_subtree_max(children.apply(n)) for n in range(children.size())
        ]
        return max(
            [node_metric.get().value() if node_metric.isDefined() else 0, *child_maxima]
        )

    return get_subtree_max(df._jdf.queryExecution().executedPlan())


def test_amounts_missing_from_store_are_not_shuffled(log_of):
    companies = [
        _stored(f"c{n}", str(n), **dict.fromkeys(MONEY_COLUMNS, 73_000 if n else 73))
        for n in range(50)
    ]
    rows = [
        _listed(n, str(n % 100), **dict.fromkeys(MONEY_COLUMNS, "£73K"))
        for n in range(300)
    ]
    log_df = log_of(companies, rows)
    assert [row.company for row in log_df.collect()] == ["c0"] * len(MONEY_COLUMNS)
    assert (
        0
        < _get_max_plan_metric(log_df, "shuffleRecordsWritten")
        <= len(companies) * len(MONEY_COLUMNS)
    )


def test_shared_filing_does_not_cause_join_explosion(log_of):
    amounts = range(10, 3010, 10)
    companies = [_stored(f"c{amount}", "1", turnover=amount) for amount in amounts]
    log_df = log_of(
        companies, [_listed(amount, "1", turnover=f"£{amount}K") for amount in amounts]
    )
    assert sorted((row.old_amount, row.new_amount) for row in log_df.collect()) == [
        (n, 1000 * n) for n in amounts
    ]
    assert 0 < _get_max_plan_metric(log_df, "numOutputRows") <= 12 * len(amounts)


def test_handles_nulls_duplicates_and_extreme_amounts(log_of):
    names = [
        "twice",
        "twice",
        "no time",
        "no id",
        "no date",
        "unreadable",
        None,
        "",
        "–",
    ]
    companies = [_stored(name, name, turnover=4) for name in names]
    companies += [
        _stored("undated", "no date", turnover=4, accounts_last_made=None),
        _stored("no amount", "twice"),
        _stored("zero", "twice", net_assets=0),
        _stored("confirmed", "respelt", turnover=4),
        _stored("least", "extreme", turnover=-(2**63)),
        _stored("greatest", "extreme", turnover=2**63 - 1),
        _stored("billions", "extreme", turnover=-9_223_372_037),
    ]
    rows = [
        _listed(1, name, turnover="£4.85bn", net_assets="£2K")
        for name in ("twice", "twice", None, "", "–")
    ]
    rows += [
        _listed(2, "no time", turnover="£4.85bn", fetched_at=None),
        _listed(None, "no id", turnover="£4.85bn"),
        _listed(3, "no date", turnover="£4.85bn", accounts_last_made=None),
        _listed(4, "unreadable", turnover="n/a"),
        _listed(5, "respelt", turnover="£4.85bn"),
        _listed(6, "respelt", turnover="£3", accounts_last_made="31  MAR 2023"),
        _listed(7, "extreme", turnover=str(-(2**63))),
        _listed(8, "extreme", turnover=str(2**63 - 1)),
        _listed(9, "twice", turnover="£4.2bn", fetched_at=at(-1)),
    ]
    assert collect_sorted_tuples(log_of(companies, rows)) == [
        ("billions", "turnover", -9_223_372_037, -(2**63), 7, str(-(2**63))),
        *[("twice", "turnover", 4, 4_850_000_000, 1, "£4.85bn")] * 2,
        ("zero", "net_assets", 0, 2000, 1, "£2K"),
    ]
