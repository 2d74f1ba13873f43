"""Declared schemas of the report feeds and the video catalogue.

CSV files bind columns by position, so the order below is the delivered
column order.  Names and types are the ones the report feeds and the
catalogue extract declare.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

_TYPES = {"STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
          "FLOAT": FloatType(), "DOUBLE": DoubleType(), "DATE": DateType(),
          "TIMESTAMP": TimestampType(), "BOOLEAN": BooleanType()}

# Video catalogue extract: 7 fields, headerless.
VIDEO_DDL = (
    "video_id STRING, channel_id STRING, cnts_cd STRING, cnts_nm STRING, "
    "regi_date DATE, updt_date DATE, video_tags STRING"
)

# Daily estimated revenue report: 56 columns with a header line.
REVENUE_DDL = (
    "date DATE, channel_id STRING, video_id STRING, claimed_status STRING, uploader_type STRING, "
    "country_code STRING, estimated_partner_revenue FLOAT, estimated_partner_ad_revenue FLOAT, "
    "estimated_partner_ad_auction_revenue FLOAT, estimated_partner_ad_reserved_revenue FLOAT, "
    "estimated_youtube_ad_revenue FLOAT, estimated_monetized_playbacks FLOAT, "
    "estimated_playback_based_cpm FLOAT, ad_impressions FLOAT, estimated_cpm FLOAT, "
    "estimated_partner_red_revenue FLOAT, estimated_partner_transaction_revenue FLOAT, "
    "video_title STRING, channel_title STRING, program_id STRING, program_title STRING, "
    "matching_method STRING, total_view_count FLOAT, total_comment_count FLOAT, total_like_count FLOAT, "
    "total_dislike_count FLOAT, video_publish_datetime DATE, exchange_rates FLOAT, "
    "admanager_video_title STRING, admanager_admanager_video_id STRING, admanager_channel_id STRING, "
    "admanager_channel_title STRING, admanager_admanager_channel_id STRING, "
    "admanager_total_impressions FLOAT, admanager_total_clicks FLOAT, "
    "admanager_total_cpm_cpc_revenue FLOAT, admanager_total_average_ecpm FLOAT, "
    "admanager_total_ctr FLOAT, admanager_start FLOAT, admanager_first_quartile FLOAT, "
    "admanager_midpoint FLOAT, admanager_third_quartile FLOAT, admanager_complete FLOAT, "
    "admanager_average_view_rate FLOAT, admanager_average_view_time FLOAT, "
    "admanager_completion_rate FLOAT, admanager_total_error_count FLOAT, "
    "admanager_total_error_rate FLOAT, admanager_video_length FLOAT, admanager_skip_button_shown FLOAT, "
    "admanager_engaged_view FLOAT, admanager_view_through_rate FLOAT, admanager_auto_plays FLOAT, "
    "admanager_click_to_plays FLOAT, admanager_creation_datetime DATE, admanager_update_datetime DATE"
)

# Daily basic activity report: 45 columns with a header line.
ACTIVITY_DDL = (
    "date DATE, channel_id STRING, video_id STRING, claimed_status STRING, uploader_type STRING, "
    "live_or_on_demand STRING, subscribed_status STRING, country_code STRING, views INT, comments INT, "
    "shares INT, watch_time_minutes DOUBLE, average_view_duration_seconds DOUBLE, "
    "average_view_duration_percentage DOUBLE, annotation_impressions INT, "
    "annotation_clickable_impressions INT, annotation_clicks INT, annotation_click_through_rate DOUBLE, "
    "annotation_closable_impressions INT, annotation_closes INT, annotation_close_rate DOUBLE, "
    "card_teaser_impressions INT, card_teaser_clicks INT, card_teaser_click_rate DOUBLE, "
    "card_impressions INT, card_clicks INT, card_click_rate DOUBLE, subscribers_gained INT, "
    "subscribers_lost INT, videos_added_to_playlists INT, videos_removed_from_playlists INT, likes INT, "
    "dislikes INT, red_views INT, red_watch_time_minutes DOUBLE, video_title STRING, "
    "channel_title STRING, program_id STRING, program_title STRING, matching_method STRING, "
    "total_view_count INT, total_comment_count INT, total_like_count INT, total_dislike_count INT, "
    "video_publish_datetime TIMESTAMP"
)

# Daily audience (age and gender) report: 21 columns with a header line.
DEMOGRAPHICS_DDL = (
    "date DATE, channel_id STRING, video_id STRING, claimed_status STRING, uploader_type STRING, "
    "live_or_on_demand STRING, subscribed_status STRING, country_code STRING, age_group STRING, "
    "gender STRING, views_percentage DOUBLE, video_title STRING, channel_title STRING, program_id STRING, "
    "program_title STRING, matching_method STRING, total_view_count INT, total_comment_count INT, "
    "total_like_count INT, total_dislike_count INT, video_publish_datetime TIMESTAMP"
)

# The four columns a change record is matched on.
CHANGE_KEY = ("channel_id", "video_id", "video_title", "country_code")


def struct(ddl: str) -> StructType:
    """Turn a flat ``name TYPE, ...`` column list into a nullable StructType."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name.upper()], True))
    return StructType(fields)


VIDEO = struct(VIDEO_DDL)
REVENUE = struct(REVENUE_DDL)
ACTIVITY = struct(ACTIVITY_DDL)
DEMOGRAPHICS = struct(DEMOGRAPHICS_DDL)

ACTIVITY_NUMERIC = tuple(f.name for f in ACTIVITY.fields
                         if f.dataType.typeName() in ("integer", "double"))
