"""Row factories with valid defaults for each schema. Tests override only the relevant fields."""

from __future__ import annotations

from datetime import datetime, timezone

from marketpanel.queries.snapshot import AS_OF
from marketpanel.settings import BAR_SECONDS

NOW = AS_OF
# Open timestamp of a bar a few days before NOW; `at(n)` is the timestamp n bars later.
START = NOW - NOW % BAR_SECONDS - 30 * BAR_SECONDS
TEXT = "a text that is long enough"


def at(bars: float) -> int:
    return START + int(bars * BAR_SECONDS)


def candle(ts_open: int, close: float = 2.0) -> list[float]:
    return [ts_open * 1000.0, 1.0, 3.0, 0.5, close, 10.0]


def page(seq: int, *candles, **fields) -> dict:
    series = {"asset": "BTC", "exchange": "binance", "bar_interval": "4h"}
    return {"seq": seq, "fetched_at": NOW, **series, "candles": list(candles), **fields}


def bar(ts_open: int, close: float = 2.0, **fields) -> dict:
    series = {"asset": "BTC", "exchange": "binance", "bar_interval": "4h"}
    prices = {"open": 1.0, "high": 3.0, "low": 0.5, "close": close, "volume": 10.0}
    times = {
        "ts_open": ts_open,
        "ts_close": ts_open + BAR_SECONDS - 1,
        "ingested_at": NOW,
    }
    return {**series, **prices, **times, "volume_usd": close * 10, **fields}


def submission(seq: int, **fields) -> dict:
    content = {"id": f"s{seq}", "title": TEXT, "created_utc": float(NOW), "score": 1}
    return {"seq": seq, "fetched_at": NOW, "subreddit": "Bitcoin", **content, **fields}


def comment(seq: int, **fields) -> dict:
    thread = {"subreddit": "Bitcoin", "submission_id": "s1", "reply_depth": 0}
    content = {"id": f"r{seq}", "body": TEXT, "created_utc": float(NOW), "score": 1}
    return {"seq": seq, "fetched_at": NOW, **thread, **content, **fields}


def tweet(seq: int, created_ts: float = NOW, **fields) -> dict:
    content = {"id": seq, "lang": "en", "raw_content": TEXT, "tweet_text": TEXT}
    times = {
        "fetched_at": NOW,
        "created_at": datetime.fromtimestamp(created_ts, timezone.utc),
    }
    return {"seq": seq, "query_asset": "BTC", **times, **content, **fields}


def post(post_id: object, post_ts: int = START, **fields) -> dict:
    key = {"platform": "reddit", "post_id": str(post_id)}
    content = {
        "asset": "BTC",
        "post_ts": post_ts,
        "text_body": TEXT,
        "ingested_at": NOW,
    }
    return {**key, **content, **fields}


def score(post_id: object, compound: float | None, **fields) -> dict:
    key = {"platform": "reddit", "post_id": str(post_id), "run_id": "run-1"}
    return {**key, "compound": compound, "scored_at": NOW, **fields}


def run(run_id: str = "run-1", model_name: str = "finbert") -> dict:
    return {"run_id": run_id, "model_name": model_name, "started_at": NOW}


def panel_row(ts_open: int, **fields) -> dict:
    flags = {"has_price": True, "has_sentiment": True, "sentiment_quality": "high"}
    return {"asset": "BTC", "ts_open": ts_open, **flags, "updated_at": 1, **fields}
