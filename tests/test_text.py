import random
import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.functions import text
from marketpanel.operators.assets import MAX_TRACKED_ASSETS
from marketpanel.settings import DEFAULT_ASSETS, Asset


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(body,) for body in texts], "body string")
    return [value for (value,) in df.select(expression).collect()]


def alone(phrase):
    return rf"(?<!\w){re.escape(phrase)}(?!\w)"


def test_mentions_are_returned_in_asset_list_order(spark):
    cases = {
        "$ETH will flip btc": ["BTC", "ETH"],
        "#politics": ["POL"],
        "#Ethereum": ["ETH"],
        "see this link": ["LINK"],
        "btc/eth,sol": ["BTC", "ETH", "SOL"],
        "a$dot🚀uni": ["DOT", "UNI"],
        "#Bitcoin Ethereum BTCUSDT btc_bot éBTC 𝐀btc btc²": [],
        "": [],
        None: [],
    }
    matches = evaluate(spark, text.mentioned_assets("body", DEFAULT_ASSETS), cases)
    assert matches == list(cases.values())


PIECES = [
    "ab",
    "AB",
    "abc",
    "b",
    "c",
    "$",
    "#",
    " ",
    "_",
    "é",
    "𝐀",
    "🚀",
    "\n",
    ".",
    "1",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=8).map("".join), min_size=60
)


@settings(max_examples=10, deadline=None, database=None)
@given(TEXTS)
def test_single_scan_matches_per_asset_regex_search(spark, texts):
    assets = [
        Asset("ABC", ("ab c", "#b")),
        Asset("AB", ("AB",)),
        Asset("B", ("$ab", "b.c", "ab.")),
        Asset("C", ("c",)),
    ]

    def search_per_asset(build_pattern):
        return [
            [a.symbol for a in assets if re.search(build_pattern(a), t, re.I)]
            for t in texts
        ]

    assert evaluate(
        spark, text.mentioned_assets("body", assets), texts
    ) == search_per_asset(lambda asset: f"[$#]{asset.symbol}|{alone(asset.symbol)}")
    assert evaluate(
        spark, text.matched_assets("body", assets), texts
    ) == search_per_asset(lambda asset: "|".join(map(alone, asset.keywords)))


@pytest.mark.parametrize("find", [text.mentioned_assets, text.matched_assets])
def test_empty_asset_list_matches_nothing(spark, find):
    assert evaluate(spark, find("body", []), ["$ btc  #", None]) == [[], []]


def test_matching_supports_max_tracked_assets(spark):
    assets = [Asset(f"C{n}", (f"coin {n}",)) for n in range(MAX_TRACKED_ASSETS)]
    assert evaluate(spark, text.mentioned_assets("body", assets), ["c77 $c12"]) == [
        ["C1", "C12", "C77"]
    ]
    assert evaluate(spark, text.matched_assets("body", assets), ["Coin 19!"]) == [
        ["C19"]
    ]


def test_keyword_limit_matches_only_first_keywords(spark):
    assets = [Asset("A", ("one", "two"))]
    assert evaluate(spark, text.matched_assets("body", assets, 1), ["one", "two"]) == [
        ["A"],
        [],
    ]


def test_matching_is_case_insensitive_for_non_ascii_text(spark):
    assets = [Asset("A", ("Straße",)), Asset("B", ("рынок", "sol"))]
    matches = evaluate(
        spark, text.matched_assets("body", assets), ["STRAßE", "РЫНОК", "ſol"]
    )
    assert matches == [["A"], ["B"], ["B"]]


def test_all_unicode_case_variants_match(spark):
    assets = [Asset("KISS", ("ΟΔΟΣ",))]
    spellings = ["KİSS", "$kıſs", "\u212aiss", "İkiss", "kissİ"]
    matches = evaluate(spark, text.mentioned_assets("body", assets), spellings)
    assert matches == [["KISS"]] * 3 + [[]] * 2
    candidates = evaluate(spark, text.extract_candidate_symbols("body", 4), spellings)
    assert ["KISS" in symbols for symbols in candidates] == [True] * 3 + [False] * 2
    endings = ["οδος", "οδοσ", "ΟΔΟΣ.Α", "ΟΔΟΣΑ"]
    assert evaluate(spark, text.matched_assets("body", assets), endings) == [
        ["KISS"]
    ] * 3 + [[]]


def test_many_overlapping_names_match_per_asset_regex_search(spark):
    rng = random.Random(0)

    def random_word():
        return "".join(rng.choices("abcdefghjlmn", k=rng.randint(1, 3)))

    def random_phrase():
        return rng.choice(["", "", "$", "#"]) + rng.choice(
            [random_word(), random_word(), f"{random_word()} {random_word()}"]
        )

    symbols = dict.fromkeys(random_word().upper() for _ in range(250))
    assets = [Asset(symbol, (random_phrase(), random_phrase())) for symbol in symbols]
    terms = [keyword for asset in assets for keyword in asset.keywords] + list(symbols)
    separators = [" ", " ", " ", "", "_", "$", "#", ".", "é", "𝐀", "🚀"]
    texts = [
        "".join(rng.choice(terms) + rng.choice(separators) for _ in range(6))
        for _ in range(400)
    ]

    def search_per_asset(build_pattern):
        patterns = {
            asset.symbol: re.compile(build_pattern(asset), re.I) for asset in assets
        }
        return [
            [name for name, regex in patterns.items() if regex.search(body)]
            for body in texts
        ]

    assert evaluate(
        spark, text.mentioned_assets("body", assets), texts
    ) == search_per_asset(lambda asset: f"[$#]{asset.symbol}|{alone(asset.symbol)}")
    assert evaluate(
        spark, text.matched_assets("body", assets), texts
    ) == search_per_asset(lambda asset: "|".join(map(alone, asset.keywords)))


def test_extracts_tokens_and_tags(spark):
    body = "Élite_42 $BTC,$btc #a_1 #1a 市場"
    assert evaluate(spark, text.tokens("body"), [body]) == [
        ["élite", "42", "btc", "btc", "a", "1", "1a", "市場"]
    ]
    assert evaluate(spark, text.extract_tags("body"), [body]) == [["$btc", "#a_1"]]


def test_white_space_constant_covers_all_unicode_whitespace():
    spaces = {chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces
