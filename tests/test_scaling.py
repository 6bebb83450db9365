"""Tests for the physical plan properties that let jobs scale to a large cluster."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starsift.analyses import audiences, cleaning, ratings, reviews
from starsift.operators import partitioning
from starsift.operators.aggregates import last_per_key
from starsift.operators.partitioning import ensure_parallelism
from starsift.plans.catalog import PLANS, get_plan_sql
from starsift.sources.records import parse_ratings
from starsift.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, get_executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def tables(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return Warehouse(spark, odd_dir)


@pytest.mark.parametrize("name", [name for name in PLANS if get_plan_sql(name)])
def test_plan_has_no_broadcast_cross_join_python_udf_or_global_window(
    spark, odd_dir, settings, name
):
    settings(NO_BROADCAST_CONF)
    plan = PLANS[name](spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian|Python|InPandas", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_skewed_user_key_triggers_aqe_skew_join(spark, tables, settings):
    settings(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    row_id = col("id")
    user_id = when(row_id < 50_000, 0).otherwise(row_id).cast("string").alias("user_id")
    ratings_df = spark.range(0, 150_000, 1, 12).select(
        user_id, row_id.cast("string").alias("movie_id"), lit(3.0).alias("rating")
    )
    user_versions_df = spark.range(60_000).select(
        "id", user_id, lit("F").alias("gender")
    )
    users_df = last_per_key(user_versions_df, "user_id", "id", ["gender"])
    averages_df = ratings.ratings_by_gender(ratings_df, users_df, tables.movies)
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        averages_df.agg(F.sum("female_avg"))
    )


def test_movie_ratings_use_column_pruning_filter_pushdown_and_partial_aggregation(
    tables,
):
    plan = get_executed_plan(ratings.movie_ratings(tables.ratings, tables.movies))
    assert "ReadSchema: struct<movie_id:string,rating:double>" in plan
    assert re.search(
        r"PushedFilters: \[[^]]*IsNotNull\(movie_id\)[^]]*LessThan\(rating", plan
    )
    assert "partial_avg(rating" in plan


def test_title_join_adds_no_extra_shuffle(tables, settings):
    settings(NO_BROADCAST_CONF)
    assert (
        get_executed_plan(ratings.movie_ratings(tables.ratings, tables.movies)).count(
            "Exchange"
        )
        == 2
    )


def test_rater_profiles_scan_ratings_at_most_twice(tables, settings):
    settings(NO_BROADCAST_CONF)
    plan = get_executed_plan(audiences.rater_profiles(tables.ratings, tables.movies))
    assert 1 <= len(re.findall(r"FileScan .*/ratings\.parquet", plan)) <= 2


def test_rater_profiles_partition_count_scales_with_ratings(
    spark, tables, odd_dir, monkeypatch
):
    n_ratings = tables.ratings.count()
    rows_per_task = n_ratings // (spark.sparkContext.defaultParallelism + 9)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
    profiles_df = audiences.rater_profiles(tables.ratings, tables.movies)
    partition_counts = re.findall(
        r"Exchange .*\b(?:task|user_id)#.*, (\d+)\), ", get_executed_plan(profiles_df)
    )
    assert (
        list(map(int, partition_counts)) == [math.ceil(n_ratings / rows_per_task)] * 2
    )
    assert_matches_sql(profiles_df, odd_dir, get_plan_sql("rater_profiles"))


def test_rating_lines_are_split_once(tables):
    parsed_df = parse_ratings(tables.table("rating_lines"))
    assert (
        get_executed_plan(ratings.movie_ratings(parsed_df, tables.movies)).count(
            "split("
        )
        == 1
    )


def test_clean_reviews_does_not_shuffle(tables):
    assert "Exchange" not in get_executed_plan(
        cleaning.clean_reviews(tables.reviews, tables.stopwords)
    )


@pytest.mark.parametrize(
    "analysis", [reviews.review_stats, reviews.top_words_by_sentiment]
)
def test_word_reports_scan_and_clean_each_comment_once(tables, analysis):
    plan = get_executed_plan(
        analysis(cleaning.clean_reviews(tables.reviews, tables.stopwords))
    )
    assert (
        plan.count("FileScan") == 1 and plan.count("lower(coalesce(comment_text") == 1
    )


def test_top_words_apply_group_limit_before_shuffle(tables):
    plan = get_executed_plan(reviews.top_words_by_category(tables.reviews))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_ensure_parallelism_skips_repartition_with_enough_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, parallelism)
    assert ensure_parallelism(df) is df
