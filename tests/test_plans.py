"""Physical plans: filters reach the scan, small tables are broadcast, top-k never gathers all
rows, de-duplication is a hash aggregation, and no job evaluates Python row by row."""

from __future__ import annotations

import pytest

from tagpulse.plans import hashtags, posts, sentiment, watchlist
from tagpulse.plans.common import Inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


def test_feed_filters_are_pushed_to_the_scan(spark, small_dir):
    p = plan(posts.posts_in_languages(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lang), EqualTo(lang,en)]" in p
    p = plan(posts.posts_in_bbox(spark, small_dir))
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lon,-130.0), LessThanOrEqual(lon,100.0)" in p


def test_scans_read_only_needed_columns(spark, small_dir):
    p = plan(hashtags.count_hashtags(spark, small_dir))
    assert "ReadSchema: struct<post_id:bigint,text:string,_tmp_metadata_row_index:bigint>" in p


def test_top_k_is_bounded(spark, small_dir, inputs):
    assert "TakeOrderedAndProject(limit=10" in plan(hashtags.top_hashtags(inputs.posts()))
    p = plan(hashtags.trending_hashtags_by_language(spark, small_dir))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_deduplication_is_hash_based(spark, small_dir):
    for df in (hashtags.count_hashtags(spark, small_dir), watchlist.posts_with_terms(spark, small_dir),
               sentiment.score_sentiment(spark, small_dir)):
        p = plan(df)
        assert "SortAggregate" not in p
        assert "HashAggregate" in p


def test_topic_labels_are_broadcast(inputs):
    lines = sentiment.all_lines(inputs.posts())
    p = plan(sentiment.tag_peaks_of(lines, inputs.taxonomy, inputs.model))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_no_python_evaluation(spark, small_dir, inputs):
    for df in (sentiment.score_sentiment(spark, small_dir), hashtags.count_hashtags(spark, small_dir),
               watchlist.watchlist_counts_by_day(spark, small_dir),
               sentiment.tag_peaks_of(sentiment.all_lines(inputs.posts()), inputs.taxonomy, inputs.model)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


def test_counts_do_not_shuffle_posts(spark, small_dir):
    for df in (hashtags.count_hashtags(spark, small_dir), watchlist.watchlist_counts_by_day(spark, small_dir)):
        exchanged = [x for x in plan(df).splitlines() if " Exchange" in x]
        assert len(exchanged) == 1 and "hashpartitioning(" in exchanged[0] and "post_id" not in exchanged[0]


def test_partial_aggregation_before_shuffle(spark, small_dir):
    p = plan(hashtags.count_hashtags(spark, small_dir))
    assert "partial_count" in p


def test_posts_are_filtered_before_their_texts_are_shuffled(spark, small_dir):
    for df, condition in ((hashtags.hashtag_tokens(spark, small_dir), "Contains(text"), (watchlist.tracked_tokens(spark, small_dir), "Contains(text"),
                          (sentiment.hashtag_sentiment(spark, small_dir), "Contains(text")):
        scan_and_filter = plan(df).rsplit("Exchange", 1)[1]
        assert condition in scan_and_filter


def test_tags_are_shuffled_without_texts(spark, small_dir):
    exchanged = [x for x in plan(sentiment.assign_tags(spark, small_dir)).splitlines() if "Exchange" in x]
    assert exchanged and all("text" not in x for x in exchanged)
