"""Feed decoding and the snapshot layouts, on rows built by the tests. The messages and lines
here are made up for the tests, including the deliberately broken ones."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from tagpulse.sinks.versioned import  publish_text, read_latest_text
from tagpulse.sources.feed import decode_posts, parse_messages, reject_counts

MESSAGES = [
    (1, '{"text":"a\\nb","lang":"en"}'),
    (2, '{"text":""}'),
    (3, '{"limit":{"track":3}}'),
    (4, '{"text":null}'),
    (5, '{"text":5}'),
    (6, '{"text":'),
    (7, '﻿{"text":"bom"}'),
    (8, '  {"text":"padded","lang":"en"}\r'),
    (9, '{"text":["a"]}'),
    (10, '[{"text":"x"}]'),
    (11, '{"text":"x"} trailing'),
    (12, '{"id": 1620000000007367898, "created_at": "Mon Oct 05 00:15:26 +0000 2026", "user": {"id": 7},'
         ' "coordinates": {"type": "Point", "coordinates": [-124.5, 69]}, "lang": "en", "text": "caf\\u00e9 \\ud83c\\udfc0"}'),
    (13, '{"id": "12", "user": {"id": 1.5}, "coordinates": {"coordinates": ["a", 2]}, "lang": 3, "text": "typed"}'),
    (14, '{"delete":{"status":{"id":1}}}'),
    (1, '{"text":"a\\nb","lang":"en"}'),
]


def feed(spark):
    return spark.createDataFrame(MESSAGES, "msg_id BIGINT, value STRING").withColumn("received_at", F.current_timestamp())


def test_decode_keeps_string_texts_only(spark):
    got = {r.msg_id: r for r in decode_posts(feed(spark)).collect()}
    assert sorted(got) == [1, 2, 8, 12, 13]
    assert got[1].text == "a\nb" and got[2].text == "" and got[8].text == "padded"
    r = got[12]
    assert (r.post_id, r.user_id, r.lon, r.lat, r.lang, r.text) == (1620000000007367898, 7, -124.5, 69.0, "en", "café 🏀")
    assert r.created_at is not None
    t = got[13]
    assert (t.post_id, t.user_id, t.lon, t.lat, t.lang) == (None, None, None, 2.0, None)


def test_reject_reasons(spark):
    got = dict(tuple(r) for r in reject_counts(feed(spark)).collect())
    assert got == {"no_text": 2, "null_text": 1, "not_string": 2, "malformed": 4}
    reasons = {r.msg_id: r.reason for r in parse_messages(feed(spark)).collect()}
    assert reasons[7] == "malformed" and reasons[10] == "malformed" and reasons[11] == "malformed"


def test_created_at_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = decode_posts(feed(spark)).where("msg_id = 12").select(F.unix_micros("created_at")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r == 1791159326000000


def snapshot_lines(spark, path, values):
    return spark.createDataFrame([(1, path, i, v) for i, v in enumerate(values, 1)],
                                 "run_id BIGINT, path STRING, line_no INT, value STRING")


def back_lines(spark, rows, name):
    return spark.createDataFrame([(1, f"x/{name}", r.line_no, r.line) for r in rows], "run_id BIGINT, path STRING, line_no INT, value STRING")


def test_only_one_complete_object_is_a_message(spark):
    """Values are made up for the test."""
    from tagpulse.sources.feed import parse_messages

    post = '{"text":"a","created_at":"%s"}'
    values = [
        ('{"text":"a"}{"text":"b"}', "malformed", None), ('{"text":"a"}}', "malformed", None),
        ('{"text":"a"},{"text":"b"}', "malformed", None), ('{"text":"a"}] {', "malformed", None), ("[1]", "malformed", None), ("", "malformed", None),
        ('{"text":"a","text":"b"}', None, None), (" \t{\"text\":\"a\"}\r", None, None),
        (post % "Mon Oct 05 13:01:02 +0000 2026", None, 1791205262), (post % "Tue Oct 05 13:01:02 +0000 2026", None, None),
        (post % "Mon Oct 05 13:01:02 +0200 2026", None, None),
    ]
    rows = parse_messages(spark.createDataFrame([(i, v[0]) for i, v in enumerate(values)], "msg_id long, value string"))
    got = {r.msg_id: r for r in rows.selectExpr("msg_id", "reason", "unix_seconds(created_at) as at", "text").collect()}
    assert [(got[i].reason, got[i].at) for i in range(len(values))] == [v[1:] for v in values]
    assert got[6].text == "b"


def test_rows_are_numbered_in_order_across_partitions(spark):
    from pyspark.sql import functions as F

    from tagpulse.sinks.numbering import number_rows

    rows = spark.range(60_000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"))
    got = number_rows(rows.repartition(13), ["k"]).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(1, 60_001))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_lines_are_made_after_sorting(spark, scratch_dir):
    """Only the columns of a snapshot are sorted, not its longer lines."""
    rows = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "key string, n int")
    publish_text(rows, f"{scratch_dir}/text", ["key"], line=F.concat("key", F.lit(" = "), "n"), single_file=False)
    assert [r.line for r in read_latest_text(spark, f"{scratch_dir}/text").orderBy("line_no").collect()] == ["a = 1", "b = 2", "c = 3"]
