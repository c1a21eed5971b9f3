"""Extract tokens, tags and asset mentions from post text."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.functions.literals import typed_literal
from marketpanel.settings import MIN_TEXT_CHARS, Asset

# Every character with the Unicode White_Space property, and the four separator controls.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_SEPARATOR = r"[^\p{L}\p{N}_]"
_WORD_END = f"(?!{_WORD_CHARACTER})"
_ASCII_WORD_CHARACTER = "[a-z0-9_]"
_ASCII_WORD = re.compile(f"[$#]?({_ASCII_WORD_CHARACTER}+)")
_RANGE_LETTERS, _BUCKET_ENTRIES = 5, 4
# Case-folding exceptions: letters that match another case-insensitively but do not lowercase to it.
_DOTTED_I = ("İ", "i")
_CASE_FOLD_MAP = {"ſ": "s", "ı": "i", "ς": "σ"}

# Maps each case-folded phrase to indices into the asset list.
PhraseIndex = dict[str, list[int]]


def long_enough(text: Column | str, min_chars: int = MIN_TEXT_CHARS) -> Column:
    """Return whether the text meets the minimum length for scoring, in code points."""
    return F.length(text) >= min_chars


def tokens(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def extract_tags(text: Column | str) -> Column:
    """Return the distinct cashtags and hashtags, lowercased and with their $ or # prefix."""
    tags = F.regexp_extract_all(text, F.lit(rf"[$#]\p{{L}}{_WORD_CHARACTER}*"), 0)
    return F.array_distinct(F.transform(tags, lambda tag: F.lower(tag)))


def mentioned_assets(text: Column | str, assets: Sequence[Asset]) -> Column:
    """Return the symbols mentioned in the text, in the order of `assets`.

    A symbol matches case-insensitively, as a whole word or directly after $ or #. The latter is a
    prefix match, so '#garden' mentions GAR.
    """
    symbol_index = _build_phrase_index([asset.symbol] for asset in assets)
    word_pattern, match_index = _build_whole_word_pattern(symbol_index)
    for symbol in symbol_index:
        match_index[f"${symbol}"] = match_index[f"#{symbol}"] = _get_asset_indices(
            _prefixes(symbol), symbol_index
        )
    # Skip the separator before a mention, unless it is $ or #.
    pattern = f"(?={_SEPARATOR})[^$#]?+([$#]{_build_trie_pattern(symbol_index)}|{word_pattern})"
    return _resolve_assets(_extract_matches(text, pattern), match_index, assets)


def matched_assets(
    text: Column | str, assets: Sequence[Asset], max_keywords: int | None = None
) -> Column:
    """Return the symbols with a whole-word keyword match in the text, in the order of `assets`."""
    word_pattern, match_index = _build_whole_word_pattern(
        _build_phrase_index(asset.keywords[:max_keywords] for asset in assets)
    )
    return _resolve_assets(
        _extract_matches(text, f"{_SEPARATOR}(?=({word_pattern}))"), match_index, assets
    )


def extract_candidate_symbols(text: Column | str, max_length: int) -> Column:
    """Return all uppercase alphanumeric symbols, up to `max_length`, that the text could mention.

    Candidates are the short words and every prefix of a token that follows $ or #. Joining them to
    a symbol table finds mentions for any number of assets.
    """
    symbol_pattern = f"[a-z0-9]{{1,{max_length}}}+"
    words = _extract_matches(text, f"{_SEPARATOR}({symbol_pattern}){_WORD_END}")

    def get_prefixes(tag: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(tag)), lambda n: F.left(tag, n)
        )

    candidates = F.concat(
        words,
        F.flatten(
            F.transform(_extract_matches(text, f"[$#]({symbol_pattern})"), get_prefixes)
        ),
    )
    return F.array_distinct(F.split(F.upper(F.array_join(candidates, " ")), " "))


def _build_phrase_index(phrases_per_asset: Iterable[Iterable[str]]) -> PhraseIndex:
    phrase_index = defaultdict(list)
    for asset_idx, phrases in enumerate(phrases_per_asset):
        for phrase in phrases:
            phrase_index[_fold_case(phrase)].append(asset_idx)
    return dict(phrase_index)


def _get_asset_indices(phrases: Iterable[str], phrase_index: PhraseIndex) -> list[int]:
    return [
        asset_idx for phrase in phrases for asset_idx in phrase_index.get(phrase, [])
    ]


def _build_whole_word_pattern(phrase_index: PhraseIndex) -> tuple[str, PhraseIndex]:
    """Build a regex for candidate phrases ending at a word boundary, and a match-to-asset index.

    Any ASCII word in the length range matches, so the cost is independent of the number of words.
    Only phrases with spaces, punctuation or non-ASCII characters are matched literally. The longest
    match at a position is used, and also maps to the assets of its whole-word prefixes.
    """
    match_index = dict(phrase_index)
    phrases = []
    lengths = set()
    for phrase in phrase_index:
        if word := _ASCII_WORD.fullmatch(phrase):
            lengths.add(len(word[1]))
        else:
            word_prefixes = (
                prefix
                for prefix in _prefixes(phrase)
                if not re.match(r"\w", phrase[len(prefix) :])
            )
            match_index[phrase] = _get_asset_indices(word_prefixes, phrase_index)
            phrases.append(phrase)
    alternatives = [_build_trie_pattern(phrases)] if phrases or not lengths else []
    if lengths:
        alternatives.append(
            f"[$#]?+{_ASCII_WORD_CHARACTER}{{{min(lengths)},{max(lengths)}}}+"
        )
    return f"(?:{'|'.join(alternatives)}){_WORD_END}", match_index


def _prefixes(phrase: str) -> list[str]:
    return [phrase[:end] for end in range(1, len(phrase) + 1)]


def _build_trie_pattern(phrases: Collection[str]) -> str:
    """Build a trie regex, so that matching cost scales with match length, not phrase count."""
    suffixes = defaultdict(list)
    for phrase in filter(None, phrases):
        suffixes[phrase[0]].append(phrase[1:])
    branches = {
        char: re.escape(char) + _build_trie_pattern(suffixes[char])
        for char in sorted(suffixes)
    }
    if not branches:
        return "" if phrases else "(?!)"
    return (
        f"(?:{_build_alternation(branches)}|)"
        if "" in phrases
        else _build_alternation(branches)
    )


def _build_alternation(branches: dict[str, str]) -> str:
    """Join the branches into a regex alternation.

    Alternatives are tried sequentially, so large sets are grouped behind letter-range lookaheads.
    """
    alternatives = list(branches.values())
    letters = [c for c in branches if "a" <= c <= "z"]
    if len(letters) > 2 * _RANGE_LETTERS:
        alternatives = [
            branch for char, branch in branches.items() if char not in letters
        ]
        for start in range(0, len(letters), _RANGE_LETTERS):
            chunk = letters[start : start + _RANGE_LETTERS]
            alternatives.append(
                f"(?=[{chunk[0]}-{chunk[-1]}])(?:{'|'.join(map(branches.get, chunk))})"
            )
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def _build_hash_lookup(match_index: PhraseIndex) -> Callable[[Column], Column]:
    """Build a constant-time lookup from phrase to asset indices, empty for unknown phrases.

    Spark map lookups are linear scans, so the phrases are hash-bucketed into many small maps.
    """
    buckets: list[PhraseIndex] = [
        {} for _ in range(len(match_index) // _BUCKET_ENTRIES + 1)
    ]
    for phrase, asset_indices in match_index.items():
        buckets[zlib.crc32(phrase.encode()) % len(buckets)][phrase] = asset_indices
    table = typed_literal(buckets, "array<map<string, array<int>>>")

    def look_up(phrase: Column) -> Column:
        return F.coalesce(
            table[(F.crc32(phrase) % len(buckets)).cast("int")][phrase], F.array()
        )

    return look_up


def _fold_case(phrase: str) -> str:
    return phrase.replace(*_DOTTED_I).lower().translate(str.maketrans(_CASE_FOLD_MAP))


def _extract_matches(text: Column | str, pattern: str) -> Column:
    """Case-fold the text as `_fold_case` does and extract all matches in one pass.

    A space is prepended so that the first word also follows a separator.
    """
    folded = F.lower(F.replace(text, *map(F.lit, _DOTTED_I)))
    for variant, replacement in _CASE_FOLD_MAP.items():
        folded = F.replace(folded, F.lit(variant), F.lit(replacement))
    return F.regexp_extract_all(F.concat(F.lit(" "), folded), F.lit(pattern), 1)


def _resolve_assets(
    matches: Column, match_index: PhraseIndex, assets: Sequence[Asset]
) -> Column:
    symbols = typed_literal([asset.symbol for asset in assets], "array<string>")
    asset_indices = F.sort_array(
        F.array_distinct(
            F.flatten(F.transform(matches, _build_hash_lookup(match_index)))
        )
    )
    return F.coalesce(
        F.transform(asset_indices, lambda asset_idx: symbols[asset_idx]), F.array()
    )
