"""Default study parameters. Jobs and operators take them as arguments."""

from __future__ import annotations

from dataclasses import dataclass

HOUR = 3600
DAY = 24 * HOUR

# Supported bar intervals and their length in seconds. Their order determines the bar table's
# partition numbers, so new intervals must be appended at the end.
INTERVAL_SECONDS = {
    "1m": 60,
    "5m": 300,
    "15m": 900,
    "1h": 3600,
    "4h": 14400,
    "1d": 86400,
}


@dataclass(frozen=True)
class Market:
    """The exchange and bar interval that a panel takes its prices from."""

    exchange: str
    interval: str

    def __post_init__(self) -> None:
        if self.interval not in INTERVAL_SECONDS:
            raise ValueError(
                f"interval {self.interval!r} is not one of {list(INTERVAL_SECONDS)}"
            )

    @property
    def bar_seconds(self) -> int:
        return INTERVAL_SECONDS[self.interval]


@dataclass(frozen=True)
class Asset:
    """A tracked asset. Its position in an asset list sets its tagging and search priority."""

    symbol: str
    keywords: tuple[str, ...]
    subreddits: tuple[str, ...] = ()


STUDY_MARKET = Market("binance", "4h")
BAR_SECONDS = STUDY_MARKET.bar_seconds
QUOTE_CURRENCY = "USDT"

PARTITION_DAYS = 1
# Adjacent partitions share a folder as long as their combined row count is within this limit.
FOLDER_ROWS = 10_000

BACKFILL_DAYS = 365
NEW_SERIES_DAYS = 30
CANDLES_PER_REQUEST = 1000

ARCHIVE_DAYS = 30
RECENT_HOURS = 4
MIN_LIKES = 2
MIN_TEXT_CHARS = 20

SCORING_MODEL = "finbert"
RELIABLE_POSTS = 5
POLARITY_THRESHOLD = 0.05
OUTLIER_DEVIATIONS = 4.0

# Default assets and their subreddits, highest priority first. Used when none are configured.
_ASSET_SUBREDDITS = {
    "BTC": ("Bitcoin", "CryptoCurrency"),
    "ETH": ("ethereum", "CryptoCurrency"),
    "BNB": (),
    "SOL": ("solana", "CryptoCurrency"),
    "XRP": (),
    "DOGE": ("dogecoin", "SatoshiStreetBets"),
    "ADA": ("cardano",),
    "AVAX": ("Avax",),
    "SHIB": (),
    "TON": (),
    "LINK": ("Chainlink",),
    "DOT": ("dot",),
    "POL": ("0xPolygon",),
    "LTC": (),
    "BCH": (),
    "UNI": ("UniSwap",),
    "ATOM": (),
    "XLM": (),
    "ICP": (),
    "FIL": (),
}
DEFAULT_ASSETS = tuple(
    Asset(symbol, (f"#{symbol}", f"${symbol}", symbol), subreddits)
    for symbol, subreddits in _ASSET_SUBREDDITS.items()
)

# Market-wide subreddits, read regardless of which assets are tracked.
GENERAL_SUBREDDITS = (
    "CryptoCurrency",
    "Bitcoin",
    "ethereum",
    "SatoshiStreetBets",
    "altcoin",
    "CryptoMarkets",
    "solana",
    "cardano",
    "dogecoin",
)
