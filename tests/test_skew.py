"""Tests for the data skew helpers that distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from hrefinery.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_lookup,
    prepare_lookup,
)
from hrefinery.operators.ranking import top_n_by_links, number_rows
from hrefinery.sinks.datasets import write_partitioned
from tests.helpers import assert_same_rows, get_query_plan, session_setting

NUM_ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are ``hot`` and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 5000) END AS key"
    return spark.range(NUM_ROWS, numPartitions=12).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(3000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "id AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, without_broadcasts, how):
    joined_df = join_lookup(facts, lookup, ["key"], how)
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_same_rows(joined_df, facts.join(lookup, "key", how))


def test_salted_join_distributes_hot_and_null_keys(
    spark, facts, lookup, without_broadcasts
):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_stats = (
            join_lookup(facts, lookup, ["key"])
            .groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("value"))
        )
        assert max(row[1] for row in partition_stats.collect()) < 1.25 * NUM_ROWS / 8


def test_lookup_is_broadcast_only_below_threshold(spark, facts, lookup):
    assert "BroadcastHashJoin" in get_query_plan(join_lookup(facts, lookup, ["key"]))
    with session_setting(spark, BROADCAST_LIMIT_SETTING, "200000"):
        assert prepare_lookup(lookup).is_small
        assert not prepare_lookup(lookup.withColumn("note", F.lit("x" * 100))).is_small


def test_number_rows_matches_row_number_across_blocks(facts):
    non_null_df = facts.dropna()
    numbered_df = number_rows(
        non_null_df, by=["key"], block=F.expr("id div 100"), order=["id"], name="n"
    )
    assert_same_rows(
        numbered_df,
        non_null_df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)"),
    )


def test_top_n_applies_partial_limit_before_shuffle(facts):
    assert ", Partial" in get_query_plan(
        top_n_by_links(facts.withColumn("links", F.col("id")), ["key"], "id", 10)
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, facts, tmp_path):
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"
    ):
        write_partitioned(
            facts.selectExpr("id", "if(key = 'hot', 0, id % 20 + 1) AS part"),
            str(tmp_path),
            ["part"],
        )
    assert len(list(tmp_path.glob("part=0/*.parquet"))) > 2
