"""Text quality counts and ratios, computed with native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.llm.frames import let
from marketpanel.llm.texts import SPACE

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Mean word lengths at which both length signals are 0, and at which `long_words` reaches 1.
_USUAL_WORD, _LONGEST_WORD = 5, 25


def text_counts(text: Column) -> Column:
    """Return a struct of word, character and line counts for a full, non-null text.

    `word_chars` counts code points in words, and `n_symbols` those in SYMBOLS. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line. `n_repeat_words` counts words covered by a
    5-gram that occurs more than once. `n_capitals` counts uppercase letters and `n_exclamations`
    counts "!".
    """

    def build_counts(words: Column) -> Column:
        joined = F.array_join(words, "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            _count_occurrences(text, f"[{SYMBOLS}]").alias("n_symbols"),
            let(_non_blank_lines(text), _count_duplicates)
            .cast("long")
            .alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            _count_occurrences(text, r"\p{Lu}").alias("n_capitals"),
            _count_occurrences(text, "!").alias("n_exclamations"),
        )

    return let(F.array_remove(F.split(text, f"[{SPACE}]"), ""), build_counts)


def base_failed() -> Column:
    """Return whether a text is too short or too repetitive, regardless of any labels."""
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def junk_signals() -> dict[str, Column]:
    """Return count-based ratios by name, clamped to [0, 1]. Higher values suggest lower quality."""
    mean_word_length = F.try_divide("word_chars", "n_words")
    signals = {
        "symbols": F.try_divide("n_symbols", "n_words"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
        "exclamations": F.try_divide("n_exclamations", "n_words"),
        "repeated_passages": F.try_divide("n_repeat_words", "n_words"),
        "small_vocabulary": 1
        - F.try_divide(F.log("n_distinct_words"), F.log("n_words")),
        "long_words": (mean_word_length - _USUAL_WORD) / (_LONGEST_WORD - _USUAL_WORD),
        "short_words": (_USUAL_WORD - mean_word_length) / (_USUAL_WORD - 1),
    }
    return {
        name: F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))
        for name, x in signals.items()
    }


def _count_occurrences(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, the n-grams are sorted and compared exactly.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before, after = (
                F.get(sorted_ngrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (ngram["words"] == before) | (ngram["words"] == after)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        lengths = F.transform(
            duplicate_starts,
            lambda start, i: F.least(F.get(duplicate_starts, i + 1) - start, width),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    width = F.lit(REPEAT_WINDOW)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    exact_count = let(
        let(F.sort_array(F.transform(starts, to_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )
