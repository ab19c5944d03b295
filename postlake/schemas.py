"""Explicit schemas of the lake's tables and documents.

Callers may extend the raw payload with extra fields; unknown fields are
ignored when a document is parsed.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S = StringType()
L = LongType()

# One comment as the scraper stores it, keyed by comment id in a map.
COMMENT_BODY = StructType(
    [
        StructField("author", S),
        StructField("date", S),
        StructField("text", S),
        StructField("likes", L),
    ]
)
COMMENT_MAP = MapType(S, COMMENT_BODY)

# One comment inside a normalized post document: the map key becomes comment_id.
COMMENT_ELEMENT = StructType([StructField("comment_id", S)] + COMMENT_BODY.fields)

# The scraper's raw post payload.  ``date`` is read as text and cast, so that
# quoted numbers work too; ``id`` is an optional override of the document id.
RAW_PAYLOAD = StructType(
    [
        StructField("id", S),
        StructField("uuid", S),
        StructField("date", S),
        StructField("media", S),
        StructField("picture", S),
        StructField("video", S),
        StructField("video_viewers_count", L),
        StructField("caption", S),
        StructField("likes", L),
        StructField("hashtags", ArrayType(S)),
        StructField("mentions", ArrayType(S)),
        StructField("post_comments", L),
        StructField("comments", COMMENT_MAP),
        StructField("ingestion_date", S),
    ]
)

# ``results`` of a post document and of a bronze row.
RESULTS = StructType(
    [
        StructField("id", S),
        StructField("uuid", S),
        StructField("date", L),
        StructField("media", S),
        StructField("media_url", S),
        StructField("video_viewers_count", L),
        StructField("caption", S),
        StructField("likes", L),
        StructField("hashtags", ArrayType(S)),
        StructField("mentions", ArrayType(S)),
        StructField("post_comments", L),
        StructField("comments", ArrayType(COMMENT_ELEMENT)),
        StructField("ingestion_date", S),
    ]
)

BRONZE = StructType(
    [
        StructField("id", S),
        StructField("results", RESULTS),
        StructField("_rid", S),
        StructField("_ts", S),
        StructField("_etag", S),
        StructField("__usr_opType", S),
    ]
)

# Flat post document: the envelope id plus every results field, with comments as
# the id-keyed map.  Used by normalization, loading and change-feed merges.
DOCUMENT_COLUMNS = [
    ("id", S),
    ("result_id", S),
    ("uuid", S),
    ("date", L),
    ("media", S),
    ("media_url", S),
    ("video_viewers_count", L),
    ("caption", S),
    ("likes", L),
    ("hashtags", ArrayType(S)),
    ("mentions", ArrayType(S)),
    ("post_comments", L),
    ("comments", COMMENT_MAP),
    ("ingestion_date", S),
]
FLAT_DOCUMENT = StructType([StructField(n, t) for n, t in DOCUMENT_COLUMNS])

SILVER_POSTS = StructType(
    [
        StructField("id", S),
        StructField("created_date", S),
        StructField("media", S),
        StructField("media_url", S),
        StructField("video_viewers_count", L),
        StructField("caption", S),
        StructField("likes", L),
        StructField("post_comments", L),
        StructField("ingestion_date", S),
    ]
)

SILVER_COMMENTS = StructType(
    [
        StructField("post_id", S),
        StructField("comment_id", S),
        StructField("author", S),
        StructField("text", S),
        StructField("likes", L),
        StructField("created_date", TimestampType()),
    ]
)

PROFILES = StructType(
    [
        StructField("username", S),
        StructField("full_name", S),
        StructField("biography", S),
        StructField("followers", L),
        StructField("followees", L),
        StructField("mediacount", L),
    ]
)

PROFILE_SNAPSHOTS = StructType(
    [
        StructField("username", S),
        StructField("full_name", S),
        StructField("biography", S),
        StructField("followers", L),
        StructField("following", L),
        StructField("posts", L),
        StructField("ingestion_date", S),
    ]
)

FEED_POSTS = StructType(
    [
        StructField("post_key", S),
        StructField("owner", S),
        StructField("date", TimestampNTZType()),
        StructField("url", S),
        StructField("video_url", S),
        StructField("video_view_count", L),
        StructField("caption", S),
        StructField("likes", L),
        StructField("comments", L),
    ]
)

FEED_COMMENTS = StructType(
    [
        StructField("post_key", S),
        StructField("seq", L),
        StructField("id", L),
        StructField("text", S),
        StructField("created_at_utc", TimestampNTZType()),
        StructField("owner", S),
        StructField("likes_count", L),
    ]
)

RAW_POST_FILES = StructType([StructField("path", S), StructField("json", S)])

MEDIA_FILES = StructType(
    [
        StructField("path", S),
        StructField("modification_time", TimestampType()),
        StructField("length", L),
        StructField("content", BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "profiles": PROFILES,
    "profile_snapshots": PROFILE_SNAPSHOTS,
    "feed_posts": FEED_POSTS,
    "feed_comments": FEED_COMMENTS,
    "raw_post_files": RAW_POST_FILES,
    "bronze_posts": BRONZE,
    "media_files": MEDIA_FILES,
}
