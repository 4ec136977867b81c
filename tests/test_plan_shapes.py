"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from fareloom import sizing
from fareloom.operators import order_statistics
from fareloom.plans.demand import instruments
from fareloom.plans.itineraries import linkage, routings
from fareloom.plans.loads.amendments import newest_filings
from fareloom.plans.manifest.changes import hash_latest_files
from fareloom.plans.markets import competition, prices
from fareloom.plans.network import service
from fareloom.plans.panel import fares
from fareloom.plans.quality import links
from fareloom.sources.tables import read_table

# Maximum number of shuffles allowed per job when no input is small enough to broadcast.
SHUFFLE_BUDGETS = {
    routings.run_itinerary_routings: 1,
    prices.run_fare_dispersion: 1,
    routings.run_connecting_traffic: 2,
    links.run_survey_link_check: 2,
    instruments.run_rival_instruments: 2,
    competition.run_market_concentration: 2,
    service.run_airport_presence: 2,
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def find_shuffle_inputs(plan):
    return re.findall(r"^\(\d+\) Exchange\n(.*)", plan, re.MULTILINE)


@pytest.mark.parametrize("job", SHUFFLE_BUDGETS, ids=lambda job: job.__name__)
def test_jobs_run_in_jvm_within_shuffle_budget(spark, tiny_dir, plan_of, job):
    plan = plan_of(job(spark, tiny_dir))
    assert 0 < len(find_shuffle_inputs(plan)) <= SHUFFLE_BUDGETS[job]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_fare_panel_uses_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, tiny_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(order_statistics, "materialize", lambda df: df)
    plan = plan_of(fares.fare_panel(fares.read_markets(spark, tiny_dir)))
    assert len(find_shuffle_inputs(plan)) == 2
    assert "partial_sum" in plan.partition(") Exchange")[0]
    for pushed_filter in (
        "EqualTo(origin_country,US)",
        "LessThanOrEqual(market_fare,5000.0)",
    ):
        assert pushed_filter in plan
    assert "received_at" not in plan


def test_linkage_deduplication_reuses_join_shuffles(spark, tiny_dir, plan_of):
    table_names = ("survey_coupons", "survey_markets", "survey_tickets")
    plan = plan_of(
        linkage.join_survey_tables(
            *(read_table(spark, tiny_dir, name) for name in table_names)
        )
    )
    assert len(find_shuffle_inputs(plan)) == 4


def test_link_check_partition_count_scales_with_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    for n_rows in (1000, 5000):
        df = spark.range(n_rows).selectExpr(
            "id itin_id", "id mkt_id", "1Y seq_num", "1Y coupons"
        )
        plan = plan_of(links.find_integrity_violations(df, df, df))
        assert (
            re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
            == [str(3 * n_rows // 10)] * 2
        )


def test_newest_filings_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(newest_filings(read_table(spark, tiny_dir, "traffic_segments")))
    assert "row_number(), 1, Partial" in plan


def test_checksums_are_shuffled_instead_of_archive_content(spark, tiny_dir, plan_of):
    plan = plan_of(hash_latest_files(read_table(spark, tiny_dir, "source_archives")))
    assert not any("content" in columns for columns in find_shuffle_inputs(plan))


def test_large_key_table_is_not_broadcast(spark, plan_of):
    def explain_join(n_rows):
        return plan_of(
            spark.range(9).join(sizing.broadcast_if_small(spark.range(9), n_rows), "id")
        )

    assert "Broadcast" in explain_join(sizing.MAX_BROADCAST_ROWS)
    assert "Broadcast" not in explain_join(sizing.MAX_BROADCAST_ROWS + 1)
