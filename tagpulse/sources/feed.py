"""Decoding raw feed messages into posts.

A feed message is one JSON object. Status messages carry the post; rate-limit and deletion
notices carry no ``text`` and are skipped, as are messages whose ``text`` is null or not a string
and values that are not one complete JSON object. Every skipped message keeps a reason, so that
lost records can be counted and inspected instead of vanishing.

Decoding is row-local: the value is parsed once into a VARIANT, and each field is taken with its
declared type. A field of the wrong JSON type gives null rather than a converted value, so
``"id": "12"`` gives no post id and ``"text": 5`` is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.sources.tables import one_row_per_key

# The declared schema of decoded posts.
POST_COLUMNS = "msg_id BIGINT, post_id BIGINT, created_at TIMESTAMP, user_id BIGINT, lang STRING, lon DOUBLE, lat DOUBLE, text STRING"

# Reasons a message is skipped, in the order they are tested.
MALFORMED, NO_TEXT, NULL_TEXT, NOT_STRING = "malformed", "no_text", "null_text", "not_string"
REASONS = (MALFORMED, NO_TEXT, NULL_TEXT, NOT_STRING)

# created_at is written like 'Mon Oct 05 13:01:02 +0000 2026', always in UTC. A day name that does not fit
# the date gives null.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss xx yyyy"
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
CREATED_AT = rf"\A({'|'.join(DAY_NAMES)}) [A-Z][a-z]{{2}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} \+0000 [0-9]{{4}}\z"

# Follows the message when it is parsed as the first item of a list: the parser stops after one complete
# value, and would not notice what comes behind it.
END = "end of message"
INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _typed(v: Column, path: str, sql_type: str, json_types: str) -> Column:
    kind = F.schema_of_variant(F.variant_get(v, path, "variant"))
    return F.when(kind.rlike(json_types), F.try_variant_get(v, path, sql_type))


def _created_at(text: Column) -> Column:
    at = F.try_to_timestamp(F.substring(text, 5, 1 << 20), F.lit(CREATED_AT_PATTERN))
    day = F.pmod(F.floor(F.unix_seconds(at) / 86400) + 3, F.lit(7)).cast("int")  # 1970 began on a Thursday
    named = F.get(F.array(*[F.lit(d) for d in DAY_NAMES]), day)
    return F.when(text.rlike(CREATED_AT) & (named == F.substring(text, 1, 3)), at)


def parse_messages(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ("msg_id",),
                   for_archive: bool = False) -> DataFrame:
    """Adds ``reason`` (null for kept messages) and the decoded post columns to every message.

    ``for_archive`` takes the whole text of a long post where the message has it, and adds ``deleted_id``,
    the post that a deletion notice names, and the author's ``screen_name``.

    Of a repeated key the last value counts; the session setting for that is switched on here.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stripped = F.regexp_replace(F.col(value), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    staged = messages.select(*keep, stripped.alias("_raw"))
    staged = staged.select(*keep, F.try_parse_json(F.concat(F.lit("["), "_raw", F.lit(f',"{END}"]'))).alias("_list"))
    staged = staged.select(*keep, F.variant_get("_list", "$[0]", "variant").alias("_v"), F.try_variant_get("_list", "$[1]", "string").alias("_end"))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT") & (F.col("_end") == END), F.lit(False))
    text = F.variant_get(v, "$.text", "variant")
    text_kind = F.schema_of_variant(text)
    reason = (
        F.when(~is_object, F.lit(MALFORMED))
        .when(text.isNull(), F.lit(NO_TEXT))
        .when(F.is_variant_null(text), F.lit(NULL_TEXT))
        .when(text_kind != "STRING", F.lit(NOT_STRING))
    )
    created = _typed(v, "$.created_at", "string", r"^STRING$")
    kept_text = F.variant_get(v, "$.text", "string")
    extra = []
    if for_archive:
        kept_text = F.coalesce(_typed(v, "$.extended_tweet.full_text", "string", r"^STRING$"), kept_text)
        extra = [
            F.when(is_object, _typed(v, "$.delete.status.id", "bigint", INTEGER_TYPES)).alias("deleted_id"),
            _typed(v, "$.user.screen_name", "string", r"^STRING$").alias("screen_name"),
        ]
    return staged.select(
        *keep,
        reason.alias("reason"),
        _typed(v, "$.id", "bigint", INTEGER_TYPES).alias("post_id"),
        _created_at(created).alias("created_at"),
        _typed(v, "$.user.id", "bigint", INTEGER_TYPES).alias("user_id"),
        _typed(v, "$.lang", "string", r"^STRING$").alias("lang"),
        _typed(v, "$.coordinates.coordinates[0]", "double", NUMBER_TYPES).alias("lon"),
        _typed(v, "$.coordinates.coordinates[1]", "double", NUMBER_TYPES).alias("lat"),
        F.when(reason.isNull(), kept_text).alias("text"),
        *extra,
    )


def unique_messages(parsed: DataFrame) -> DataFrame:
    """One row per msg_id. Replays are exact copies and decode alike, so de-duplicating after
    decoding gives the same rows while shuffling decoded columns instead of raw JSON."""
    return one_row_per_key(parsed, "msg_id")


def decode_posts(messages: DataFrame) -> DataFrame:
    """Kept messages as posts with the declared schema, one row per msg_id."""
    parsed = unique_messages(parse_messages(messages))
    return parsed.where(F.col("reason").isNull()).select(
        "msg_id", "post_id", "created_at", "user_id", "lang", "lon", "lat", "text"
    )


def rejected_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Skipped messages with their reason and raw value: the quarantine."""
    parsed = parse_messages(messages, value, keep=("msg_id", "received_at", value))
    return one_row_per_key(parsed.where(F.col("reason").isNotNull()).select("msg_id", "received_at", "reason", value), "msg_id")


def reject_counts(messages: DataFrame) -> DataFrame:
    """Skipped messages by reason: ``reason, n``, counting each msg_id once."""
    parsed = parse_messages(messages).where(F.col("reason").isNotNull()).select("msg_id", "reason")
    return one_row_per_key(parsed, "msg_id").groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
