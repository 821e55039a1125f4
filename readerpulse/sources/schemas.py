"""Declared schemas of the raw inputs. Readers enforce them, so a producer
changing a column type fails the load instead of silently changing results."""

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HIT_FLAGS = ("is_comment", "is_share", "is_save_add", "is_save_remove", "is_video_play", "is_video_complete")

HITS = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("activity_date", DateType()),
        StructField("product", StringType()),
        StructField("session_id", StringType()),
        StructField("event_type", StringType()),
        StructField("previous_hit_page_name", StringType()),
        *[StructField(f, LongType()) for f in HIT_FLAGS],
        StructField("time_spent_secs", LongType()),
        StructField("content_id", StringType()),
        StructField("hit_ts", TimestampType()),
        StructField("loaded_ts", TimestampType()),
    ]
)

ACCOUNT_DAYS = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("cpn", StringType()),
        StructField("subscriptionId", StringType()),
        StructField("subscriptionStatusCode", StringType()),
        StructField("mpc", StringType()),
        StructField("printOrDigiFlag", StringType()),
        StructField("contractStartDate", StringType()),
    ]
)

WEB_ARTICLES = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("Key", StringType()),
        StructField("SectionLevel2", StringType()),
    ]
)

TABLET_ARTICLES = StructType(
    [
        StructField("articleId", StringType()),
        StructField("sectionName", StringType()),
    ]
)

SCHEMAS = {
    "hits": HITS,
    "account_days": ACCOUNT_DAYS,
    "web_articles": WEB_ARTICLES,
    "tablet_articles": TABLET_ARTICLES,
}
