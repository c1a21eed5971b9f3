"""Spelling normalization: map rare words to much more frequent words at edit distance 1."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.frames import ascii_lower, let
from marketpanel.llm.permuterm import MAX_UNHASHED_LENGTH, TERMINATOR, neighbours
from marketpanel.operators.joins import join_lookup, join_salted
from marketpanel.session import checkpoint_as_table

# Matches ASCII letters and the upper quarter of Latin-1.
WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"


def explode_words(
    docs: DataFrame, text_col: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Explode each text into one row per `word`, lowercasing ASCII letters.

    Null or empty texts produce no rows, and duplicate rows are exploded independently. Other
    columns are copied to each output row, and an existing `word` column is overwritten.
    """
    words = F.regexp_extract_all(
        ascii_lower(F.col(text_col).cast("string")), F.lit(pattern), 0
    )
    return docs.withColumn("word", F.explode(words)).drop(*{text_col} - {"word"})


def group_variants(
    words: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: float = 5,
    spelled_out: int = MAX_UNHASHED_LENGTH,
) -> DataFrame:
    """Count each `word` and map it to its preferred spelling (`form`) and canonical `root`.

    Returns `word`, `form`, `root`, the count `n`, `n_near` and `form_n` for every word with at
    least `min_length` code points and `min_count` occurrences. Two such words are neighbours if
    they differ by one inserted, deleted or substituted code point. A word's form is its most
    frequent neighbour, provided that is at least `ratio` times as frequent; ties are broken by
    code-point order. The root is the end of the chain of forms, or the word itself if it has none.

    There is no maximum word length. Null words, words containing '$' and all other columns are
    ignored. Empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could go round in a circle")
    word_counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .count()
        .toDF("word", "n")
    )
    frequent = word_counts.filter(
        (F.col("n") >= min_count) & ~F.col("word").contains(TERMINATOR)
    )
    # Ids are assigned in order of preference, so the candidate with the lowest id is the best form.
    ranked = frequent.orderBy(F.desc("n"), "word").withColumn(
        "id", F.monotonically_increasing_id()
    )
    vocabulary = checkpoint_as_table(ranked)

    # Each word is small but expands into many rotations, so partitions must not be coalesced by size.
    n_partitions = words.sparkSession.sparkContext.defaultParallelism
    neighbour_stats = neighbours(
        vocabulary.repartition(n_partitions, "id"), spelled_out
    )
    form_lookup = vocabulary.select("id", F.struct("*")).toDF("best", "form")
    candidates = vocabulary.join(
        neighbour_stats.join(form_lookup.hint("merge"), "best").hint("merge"),
        "id",
        "left",
    )
    form = F.when(F.col("form.n") >= ratio * F.col("n"), F.col("form"))
    word_forms = checkpoint_as_table(candidates.withColumn("form", form))
    return word_forms.join(
        _resolve_roots(word_forms).hint("merge"), "id", "left"
    ).select(
        "word",
        F.col("form.word").alias("form"),
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.col("form.n").alias("form_n"),
    )


def normalize(
    docs: DataFrame,
    groups: DataFrame,
    text_col: str = "text",
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Replace every spelling variant listed in `groups` with its root, and add `n_respelled`.

    Initial capitals and all-caps are preserved, for ASCII letters only. The rest of the text is
    unchanged, as are null and empty texts. Each input row, including duplicates, produces one
    output row. Other columns pass through, and an existing `n_respelled` column is overwritten.
    Empty input produces empty output.
    """
    text = F.col("row")[text_col].cast("string")
    parts = F.regexp_extract_all(text, F.lit(f"{pattern}|(?s:.)"), 0)
    keyed_docs = docs.select(F.struct("*").alias("row")).withColumn(
        "digest", F.unhex(F.sha2(text, 256))
    )

    exploded = keyed_docs.select("digest", F.posexplode(parts).alias("place", "part"))
    words = exploded.filter(F.col("part").rlike(pattern)).withColumn(
        "word", ascii_lower("part")
    )
    variants = join_lookup(
        words, groups.filter("word != root").select("word", "root"), ["word"]
    )
    # Duplicate texts produce identical edits, so each set is bounded by the edits of a single text.
    edit = F.struct("place", _match_case(F.col("part"), F.col("root")).alias("root"))
    edits = variants.groupBy("digest").agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )

    n_edits = F.coalesce(F.array_size("edits"), F.lit(0)).cast("long")
    normalized = F.when(n_edits > 0, let(parts, _apply_edits)).otherwise(text)
    row = F.col("row").withField(text_col, normalized).withField("n_respelled", n_edits)
    return (
        join_lookup(keyed_docs, edits, ["digest"], "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _match_case(word: Column, root: Column) -> Column:
    uppercased = F.translate(root, ascii_lowercase, ascii_uppercase)
    capitalized = F.overlay(root, F.left(uppercased, F.lit(1)), 1)
    is_all_caps = word.rlike("[A-Z]") & ~word.rlike("[a-z]")
    return (
        F.when(is_all_caps, uppercased)
        .when(word.rlike("^[A-Z]"), capitalized)
        .otherwise(root)
    )


def _apply_edits(parts: Column) -> Column:
    """Apply the position-sorted `edits` to the parts of a text and concatenate the result."""

    def build_segment(edit: Column, index: Column) -> Column:
        start = F.coalesce(F.get("edits", index - 1)["place"] + 1, F.lit(0))
        return F.concat_ws("", F.slice(parts, start + 1, edit.place - start), edit.root)

    suffix = F.slice(parts, F.element_at("edits", -1)["place"] + 2, F.size(parts))
    return F.concat_ws("", F.transform("edits", build_segment), suffix)


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `id` that has a form, using pointer jumping.

    Chains are short because counts grow geometrically along them, and each iteration halves them.
    """
    edges = word_forms.filter("form IS NOT NULL").select("id", "form.id", "form.word")
    edges = edges.toDF("id", "above", "root")
    while True:
        parent_edges = edges.toDF("above", "higher", "higher_root")
        joined = checkpoint_as_table(
            join_salted(edges, parent_edges, ["above"], "left")
        )
        if joined.filter("higher IS NOT NULL").isEmpty():
            return joined.select("id", "root")
        edges = joined.selectExpr(
            "id",
            "coalesce(higher, above) AS above",
            "coalesce(higher_root, root) AS root",
        )
