"""Normalize raw payloads from the four post sources into rows of the post table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import WHITE_SPACE, mentioned_assets
from marketpanel.operators.keyed import conform_to_schema, first_per_key, stack
from marketpanel.settings import MIN_TEXT_CHARS, Asset
from marketpanel.sources import schemas
from marketpanel.sources.schemas import POST_LOOKUP_KEY, POSTS, Schema

# Sort order for deduplication: the first record of each post is kept.
INGESTION_ORDER = ("ingested_at", "source_rank", "seq")

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True, eq=False)
class PostSource:
    """Mapping from a landing schema to the post table, as SQL expressions over its columns.

    Post columns missing from `fields` take the table's default. Without an `asset` field, the
    asset is tagged from the full text before it is truncated to `max_chars` for storage.
    """

    shape: Schema
    platform: str
    text: str
    min_chars: int
    max_chars: int
    fields: Mapping[str, str]


SUBMISSIONS = PostSource(
    shape=schemas.REDDIT_SUBMISSIONS,
    platform="reddit",
    text=f"btrim(concat_ws(' ', title, selftext), '{WHITE_SPACE}')",
    min_chars=MIN_TEXT_CHARS,
    max_chars=4000,
    fields={
        "post_id": "id",
        "source": "subreddit",
        "post_ts": "try_cast(created_utc AS bigint)",
        "author": "author",
        "upvotes": "score",
        "comments": "num_comments",
    },
)

COMMENTS = PostSource(
    shape=schemas.REDDIT_COMMENTS,
    platform="reddit",
    text="coalesce(body, '')",
    min_chars=MIN_TEXT_CHARS,
    max_chars=2000,
    fields={
        "post_id": "concat('c_', id)",
        "source": "subreddit",
        "post_ts": "try_cast(created_utc AS bigint)",
        "author": "author",
        "upvotes": "score",
        "is_original": "false",
    },
)

ARCHIVE_TWEETS = PostSource(
    shape=schemas.TWEETS_ARCHIVE,
    platform="twitter",
    text="coalesce(nullif(raw_content, ''), content, '')",
    min_chars=MIN_TEXT_CHARS,
    max_chars=1000,
    fields={
        "post_id": "id",
        "asset": "query_asset",
        "source": "tweet_user.username",
        "post_ts": "unix_seconds(created_at)",
        "author": "tweet_user.username",
        "upvotes": "coalesce(like_count, 0)",
        "comments": "coalesce(reply_count, 0)",
        "shares": "coalesce(retweet_count, 0)",
    },
)

LIVE_TWEETS = PostSource(
    shape=schemas.TWEETS_API,
    platform="twitter",
    text="coalesce(tweet_text, '')",
    min_chars=0,
    max_chars=1000,
    fields={
        "post_id": "id",
        "asset": "query_asset",
        "source": "author_id",
        "post_ts": "unix_seconds(created_at)",
        "author": "author_id",
        "upvotes": "coalesce(public_metrics.like_count, 0)",
        "comments": "coalesce(public_metrics.reply_count, 0)",
        "shares": "coalesce(public_metrics.retweet_count, 0)",
    },
)

POST_SOURCES = (SUBMISSIONS, COMMENTS, ARCHIVE_TWEETS, LIVE_TWEETS)


def reject_reason(source: PostSource) -> Column:
    """Return the reason a payload fails validation, or null if it is valid."""
    return (
        F.when(F.col("id").isNull(), "missing_id")
        .when(F.expr(source.fields["post_ts"]).isNull(), "missing_time")
        .when(F.length(F.expr(source.text)) < source.min_chars, "too_short")
    )


def get_rejected_payloads(payloads: Mapping[PostSource, DataFrame]) -> DataFrame:
    """Return the distinct invalid payloads, with the reject reason and the full payload as JSON."""
    rejected_dfs = (
        df.filter(reject_reason(source).isNotNull()).select(
            F.lit(source.shape.name).alias("source_table"),
            "seq",
            "fetched_at",
            F.col("id").cast("string").alias("native_id"),
            reject_reason(source).alias("reject_reason"),
            F.length(F.expr(source.text)).cast("bigint").alias("text_length"),
            F.to_json(F.struct(*source.shape.columns), _LOSSLESS_JSON_OPTIONS).alias(
                "payload"
            ),
        )
        for source, df in payloads.items()
    )
    return stack(rejected_dfs).distinct()


def normalize_payloads(payloads: Mapping[PostSource, DataFrame]) -> DataFrame:
    """Map valid payloads to the post schema without deduplicating, tagging or truncating them."""
    return stack(
        _normalize_source_payloads(source, df) for source, df in payloads.items()
    )


def deduplicate_source_posts(
    source: PostSource, payloads: DataFrame, assets: Sequence[Asset] = ()
) -> DataFrame:
    """Deduplicate one source's posts by id, keeping the first valid payload to arrive.

    `ingested_at` is that payload's fetch time; its `source_rank` and `seq` are also retained.
    """
    return _deduplicate_and_tag({source: payloads}, assets, ["seq"])


def deduplicate_across_sources(
    payloads: Mapping[PostSource, DataFrame], assets: Sequence[Asset]
) -> DataFrame:
    """Deduplicate posts across sources by platform and id, keeping the earliest fetched."""
    return _deduplicate_and_tag(payloads, assets, INGESTION_ORDER)


def _deduplicate_and_tag(
    payloads: Mapping[PostSource, DataFrame],
    assets: Sequence[Asset],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate posts, tag their assets and truncate their text.

    Deduplication runs first so that each text is searched for assets only once.
    """
    posts = first_per_key(normalize_payloads(payloads), POST_LOOKUP_KEY, order_by)
    untagged_ranks = [
        POST_SOURCES.index(source)
        for source in payloads
        if "asset" not in source.fields
    ]
    if untagged_ranks:
        tag = F.get(mentioned_assets("text_body", assets), 0)
        needs_tag = F.col("source_rank").isin(untagged_ranks)
        posts = posts.withColumn(
            "asset", F.when(needs_tag, tag).otherwise(F.col("asset"))
        )
    max_chars = F.get(
        F.lit([source.max_chars for source in POST_SOURCES]), "source_rank"
    )
    return posts.withColumn("text_body", F.left("text_body", max_chars)).select(
        *POSTS.file_columns
    )


def _normalize_source_payloads(source: PostSource, payloads: DataFrame) -> DataFrame:
    fields = {
        "platform": f"'{source.platform}'",
        "text_body": source.text,
        "ingested_at": "fetched_at",
        "source_rank": POST_SOURCES.index(source),
        "seq": "seq",
        **source.fields,
    }
    valid_df = payloads.filter(reject_reason(source).isNull())
    return conform_to_schema(
        valid_df.selectExpr(*(f"{sql} AS {name}" for name, sql in fields.items())),
        POSTS,
    )
