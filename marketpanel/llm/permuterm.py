"""Find words at edit distance 1 using the sorted rotations of a permuterm index (Garfield, 1976).

Each word gets a terminator and is rotated so that each of its characters comes last once: `cart$`
gives `art$c`, `rt$ca`, `t$car` and `$cart`. A rotation without its last character is its stem. The
range of rotations with the stem `t$ca` contains every word that differs only at that position
(`t$cas`, from `cast`) and starts with the word that omits the character (`t$ca`, from `cat`). All
words in a range are therefore neighbours, and the range size is bounded by the alphabet size
regardless of the corpus size.
"""

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERMINATOR = "$"
# Longer stems are hashed, because the total size of a word's rotations is quadratic in its length.
MAX_UNHASHED_LENGTH = 64

_ROTATION_SCHEMA = "id long, stem string, skipped string, repeats boolean"


def neighbours(
    words_df: DataFrame, max_unhashed_length: int = MAX_UNHASHED_LENGTH
) -> DataFrame:
    """Return the neighbour count (`n_near`) and lowest neighbour id (`best`) for each `id`.

    `word` and `id` must each be unique in `words_df`, and no word may contain the terminator. Two
    words are neighbours if they differ by one inserted, deleted or substituted code point. Words
    without neighbours are omitted. Pairs are never materialized.
    """
    stem_window = Window.partitionBy("stem").orderBy("id")
    full_window = stem_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_shorter = F.col("skipped") == ""
    # Deleting either l from "hello" gives the same word, which must be counted only once.
    is_run_start = ~is_shorter & ~F.col("repeats")
    num_longer, num_shorter, num_insertions = (
        F.count_if(condition).over(full_window)
        for condition in (~is_shorter, is_shorter, is_run_start)
    )
    num_deletions = num_shorter * is_run_start.cast("int")
    num_neighbours = F.when(is_shorter, num_insertions).otherwise(
        num_longer - 1 + num_deletions
    )
    first_id, second_id = (F.nth_value("id", n).over(full_window) for n in (1, 2))
    min_neighbour_id = F.coalesce(F.nullif(first_id, F.col("id")), second_id)
    return (
        build_rotations(words_df, max_unhashed_length)
        .repartitionByRange("stem")
        .select("id", num_neighbours.alias("found"), min_neighbour_id.alias("best"))
        .filter(F.col("best").isNotNull())
        .groupBy("id")
        .agg(F.sum("found").alias("n_near"), F.min("best").alias("best"))
    )


def build_rotations(
    words_df: DataFrame, max_unhashed_length: int = MAX_UNHASHED_LENGTH
) -> DataFrame:
    """Emit each rotation twice: as a full `stem`, and as a stem plus its `skipped` last character.

    `repeats` indicates whether the skipped character equals the preceding character in the word.
    """
    word = F.col("word")
    cut = F.col("cut")
    skip = F.col("skip")
    is_short = F.length(word) <= max_unhashed_length
    stem = F.concat(
        F.substr(word, cut + 1), F.lit(TERMINATOR), F.left(word, cut - skip)
    )
    skipped = F.substr(word, cut, skip)
    repeats = (skip == 1) & (cut > 1) & (skipped == F.substr(word, cut - 1, skip))
    unhashed_df = (
        words_df.filter(is_short)
        .withColumn("skip", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(skip <= F.length(word))
        .withColumn("cut", F.explode(F.sequence(skip, F.length(word))))
        .select(
            "id", stem.alias("stem"), skipped.alias("skipped"), repeats.alias("repeats")
        )
    )

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from _long_rotations(row["id"], row["word"], max_unhashed_length)

    return unhashed_df.union(
        words_df.filter(~is_short)
        .select("id", "word")
        .mapInArrow(rotate, _ROTATION_SCHEMA)
    )


def _long_rotations(
    word_id: int, word: str, max_unhashed_length: int
) -> Iterator[pa.RecordBatch]:
    prefix_digests = _prefix_digests(word)
    suffix_digests = _prefix_digests(word[::-1])[::-1]
    for skip in (0, 1):
        cuts = range(skip, len(word) + 1)
        if len(word) - skip > max_unhashed_length:
            stems = [suffix_digests[cut] + prefix_digests[cut - skip] for cut in cuts]
        else:
            stems = [word[cut:] + TERMINATOR + word[: cut - skip] for cut in cuts]
        skipped = [word[cut - skip : cut] for cut in cuts]
        repeats = [
            skip == 1 and cut > 1 and word[cut - 1] == word[cut - 2] for cut in cuts
        ]
        columns = [[word_id] * len(cuts), stems, skipped, repeats]
        yield pa.record_batch(columns, ["id", "stem", "skipped", "repeats"])


def _prefix_digests(word: str) -> list[str]:
    """Compute a 128-bit digest of every prefix in linear time, starting with the empty prefix."""
    hasher = blake2b(digest_size=16)
    digests = [hasher.hexdigest()]
    for character in word:
        hasher.update(character.encode())
        digests.append(hasher.hexdigest())
    return digests
