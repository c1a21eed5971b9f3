"""The universe of tracked assets used for tagging and searching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.literals import typed_literal
from marketpanel.settings import QUOTE_CURRENCY, Asset
from marketpanel.sources.schemas import ASSET_UNIVERSE, to_ddl

# The universe is manually maintained config, inlined as a literal in query plans, so it stays small.
MAX_TRACKED_ASSETS = 20_000


def collect_tracked_assets(universe: DataFrame) -> list[Asset]:
    """Collect the assets in a universe table to the driver, highest priority first."""
    rows = universe.orderBy("priority").limit(MAX_TRACKED_ASSETS + 1).collect()
    if len(rows) > MAX_TRACKED_ASSETS:
        raise ValueError(
            f"the asset universe lists more than {MAX_TRACKED_ASSETS} assets"
        )
    return [
        Asset(
            symbol=row.asset,
            keywords=(row.asset,) if row.keywords is None else tuple(row.keywords),
            subreddits=tuple(row.subreddits),
        )
        for row in rows
    ]


def select_assets(
    assets: Sequence[Asset], symbols: Sequence[str] | None
) -> list[Asset]:
    """Return the assets for `symbols` in the given order, or all assets if `symbols` is None.

    An unknown symbol yields an asset with that symbol as its only keyword.
    """
    if symbols is None:
        return list(assets)
    by_symbol = {asset.symbol: asset for asset in assets}
    return [
        by_symbol.get(symbol, Asset(symbol, (symbol,)))
        for symbol in dict.fromkeys(symbols)
    ]


def build_universe_table(spark: SparkSession, assets: Sequence[Asset]) -> DataFrame:
    """Build a universe DataFrame from a list of assets in priority order."""
    rows = [
        {
            "asset": a.symbol,
            "priority": rank,
            "subreddits": a.subreddits,
            "keywords": a.keywords,
        }
        for rank, a in enumerate(assets, start=1)
    ]
    assets_array = typed_literal(
        rows, f"array<struct<{to_ddl(ASSET_UNIVERSE.columns)}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(assets_array))


def asset_dimension(
    universe: DataFrame, bars: DataFrame, quote: str = QUOTE_CURRENCY
) -> DataFrame:
    """Return every tracked or priced asset with its trading pair, keywords and subreddits."""
    return universe.join(bars.select("asset").distinct(), "asset", "full").select(
        "asset",
        F.col("priority").isNotNull().alias("tracked"),
        "priority",
        F.concat("asset", F.lit(f"/{quote}")).alias("pair"),
        F.concat("asset", F.lit(quote)).alias("ticker"),
        F.coalesce("keywords", F.array("asset")).alias("keywords"),
        F.coalesce("subreddits", F.array()).alias("subreddits"),
    )
