"""Small test corpora. All texts are synthetic, including the malformed ones."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    " padded  with\t\tspace \n",
    "no\u00a0break \u2003 em\x1cseparator \x85 nul\x00byte",
    "İstanbul ΣΑΣ Straße e\u0301 日本語 😀😀 it's we'LL 12,345.6",
    "line\n\nline\nline\r\nline\n \n \n",
    "#*$%&|<> <|endoftext|>x <|ENDOFTEXT|> <|startoftext|>",
    "echo " * 90,
    "tick tock " * 45,
    "z" * 5000,
]

_SYLLABLES = ["ka", "lo", "mi", "ren", "sa", "tu", "vel", "on", "ir", "bé"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, lines: int = 4) -> str:
    sentences = (" ".join(random_words(rng, rng.randint(8, 20))) for _ in range(lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(rng: random.Random, lines: int = 4) -> str:
    add_noise = rng.choice(
        [lambda w: f"{w}###", lambda w: f"{w.upper()}!!", lambda w: f"{w} |"]
    )
    return "\n".join(
        " ".join(map(add_noise, line.split())) for line in prose(rng, lines).split("\n")
    )


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("mine") for name in names})


def reference_connected_components(ids, edges) -> dict:
    """Map each ID to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
