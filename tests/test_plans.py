"""Physical plans: the shapes that keep the jobs distributed at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from headway.operators import bunching as B
from headway.operators import hotspots as H
from headway.operators.calls import calls, headway_gaps
from headway.plans import inputs as I


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture
def large_plans(spark):
    """Plan as for large inputs: no broadcast chosen from size estimates."""
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


def test_pair_join_is_a_keyed_join_with_buckets(spark, sf001, large_plans):
    lead, follow = I.leaders_followers(spark, sf001)
    text = plan_text(B.bunching_pairs(lead, follow))
    assert "SortMergeJoin" in text
    assert "Generate" in text  # leader bucket copies
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text
    # Only the record value is read from the feed.
    assert "ReadSchema: struct<value:binary>" in text


def final_plan(df) -> str:
    """The plan that ran, after adaptive execution."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("Initial Plan")[0]


def test_counts_read_the_feed_once_and_join_nothing(spark, sf001, large_plans):
    plan = final_plan(B.pair_counts_from_positions(I.roles_input(spark, sf001)))
    assert plan.count("from_json(") == 1 and "Join" not in plan
    # One shuffle brings the buckets together, one adds up the groups.
    assert plan.count("Exchange hashpartitioning") == 2 and "partial_sum" in plan


def test_successive_calls_read_the_feed_once(spark, sf001, large_plans):
    plan = final_plan(headway_gaps(calls(I.city(spark, sf001, I.CALL_INPUT))))
    assert plan.count("from_json(") == 1 and "ReusedExchange" in plan


def test_top_k_is_a_global_top_k(spark, sf001):
    lead, follow = I.leaders_followers(spark, sf001)
    text = plan_text(H.top_k(B.pair_counts(lead, follow)))
    assert "TakeOrderedAndProject" in text


def test_named_hotspots_broadcast_only_the_top(spark, sf001, large_plans):
    lead, follow = I.leaders_followers(spark, sf001)
    top = H.top_k(B.pair_counts(lead, follow))
    text = plan_text(H.name_hotspots(top, I.names(spark, sf001)))
    assert "BroadcastHashJoin" in text and "BuildLeft" in text


def test_decoding_parses_each_record_once(spark, sf001):
    lead, _ = I.leaders_followers(spark, sf001)
    text = plan_text(lead)
    physical = text.split("\n\n")[0]
    assert "Generate" in physical
    # The state filter sits above the decoding generator, not inside the scan filter.
    assert text.count("from_json(") == 1


def test_one_pass_pairs_decode_the_feed_once(spark, sf001, large_plans):
    final = final_plan(B.pairs_from_positions(I.roles_input(spark, sf001)))
    assert "ReusedExchange" in final
    assert final.count("from_json(") == 1
