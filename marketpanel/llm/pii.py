"""Detect and redact PII using weak supervision, without any labelled text.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. The label
model estimates each labeler's accuracy from the whole corpus and assigns every candidate a soft
label. A logistic classifier is trained on those labels. Each example is included with and without
its votes, so the classifier also learns word shapes and context words, and can score spans on which
every labeler abstains.

Texts are only scanned, entirely in the JVM. They are never shuffled, and no Python worker is started.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marketpanel.functions.literals import typed_literal
from marketpanel.llm import label_model
from marketpanel.llm.frames import let, running, text_or_empty, with_struct_fields
from marketpanel.llm.label_model import LabelModel
from marketpanel.llm.optimize import minimize, sigmoid
from marketpanel.llm.pii_labelers import PII_FORMATS, LABELERS, candidates
from marketpanel.operators.ranking import top_n_per_group
from marketpanel.session import checkpoint_as_table

# Weight layout: each format's bias and vote features come first, then the hashed span features.
_NUM_VOTE_FEATURES = 1 + 2 * len(LABELERS)
_NAMED = len(PII_FORMATS) * _NUM_VOTE_FEATURES
_HASHED = 2**14


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the span classifier. The label model always uses every candidate.

    The weights are fitted on the driver, using at most `examples_per_form` distinct examples per
    format. `ridge` is the L2 penalty on span feature weights, and `vote_ridge` is the L2 penalty
    on bias and vote weights.
    """

    examples_per_form: int = 5000
    ridge: float = 0.5
    vote_ridge: float = 0.02


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and the weights of the classifier trained on their soft labels."""

    labels: LabelModel
    weights: Sequence[float]

    def annotate(
        self, docs_df: DataFrame, text_col: str = "text", min_score: float = 0.6
    ) -> DataFrame:
        """Add `spans` with the `kind`, `start`, `end`, `base` and `score` of each detected span.

        The full text is scanned. Offsets are zero-based code points with an exclusive end. Spans
        are ordered by start, then by kind. Base spans (email addresses and valid IPv4 addresses,
        card numbers and international phone numbers) are always kept and may overlap. Any other
        candidate is kept if it scores at least `min_score` and no earlier span contains it.

        Returns one row per input row regardless of its other columns, and identical texts get
        identical spans. A null or empty text has no spans. An existing `spans` column is
        overwritten. Empty input returns no rows.
        """
        weights = typed_literal(list(self.weights), "array<double>")
        kinds = typed_literal([form.kind for form in PII_FORMATS], "array<string>")

        def score_candidate(candidate: Column) -> Column:
            features = F.concat(
                _vote_features(candidate.form, candidate.votes),
                _span_features(candidate),
            )
            logit = F.aggregate(
                features, F.lit(0.0), lambda acc, idx: acc + weights[idx]
            )
            return F.struct(
                candidate.start.alias("start"),
                candidate.form.alias("form"),
                (candidate.start + F.length(candidate.value)).alias("end"),
                candidate.base.alias("base"),
                (1 / (1 + F.exp(-logit))).alias("score"),
            )

        def resolve_kind(span: Column) -> Column:
            other_fields = (
                span[name].alias(name) for name in ("start", "end", "base", "score")
            )
            return F.struct(kinds[span.form].alias("kind"), *other_fields)

        scored = F.transform(candidates(text_or_empty(text_col)), score_candidate)
        accepted = F.filter(scored, lambda span: span.base | (span.score >= min_score))
        spans = F.transform(
            let(F.sort_array(accepted), _drop_nested_spans), resolve_kind
        )
        return with_struct_fields(docs_df, F.struct(spans.alias("spans")))


def train(
    docs_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
) -> SpanModel:
    """Fit the label model and span classifier on candidates from every document's full text.

    Duplicate rows all count towards the labeler accuracies but are deduplicated for the classifier.
    Null and empty texts have no candidates. For a format missing from the corpus (every format, if
    the input is empty), the model just sums the votes, weighted by each labeler's prior accuracy.
    """
    candidate = F.col("found")
    candidates_df = docs_df.select(
        F.explode(candidates(text_or_empty(text_col))).alias("found")
    )
    features_df = candidates_df.select(
        "found.form", "found.votes", _span_features(candidate).alias("traits")
    )
    examples_df = checkpoint_as_table(
        features_df.groupBy("form", "votes", "traits").count()
    )

    priors = [
        [form.trusts.get(name, labeler.trust) for name, labeler in LABELERS.items()]
        for form in PII_FORMATS
    ]
    labels = label_model.fit(examples_df, LabelModel(priors))

    form, votes = F.col("form"), F.col("votes")
    target = F.when(F.array_max(votes) > 0, labels.probability(form, votes)).otherwise(
        0.0
    )
    hashed_df = examples_df.withColumn("ticket", F.xxhash64("form", "votes", "traits"))
    sample_df = top_n_per_group(
        hashed_df, ["form"], [], "ticket", config.examples_per_form, "place"
    )
    sample_df = sample_df.select(
        "ticket", "traits", _vote_features(form, votes), target
    )
    rows = sorted(sample_df.toDF("ticket", "traits", "votes", "target").collect())
    return SpanModel(labels, _fit(rows, labels, config))


def redact(docs_df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each of an annotated text's `spans` with a placeholder for its kind, e.g. `[EMAIL]`.

    A span contained in earlier spans gets no placeholder. A text without spans is unchanged.
    """
    # UTF-32 uses four bytes per code point, so slicing does not scan from the start of the text.
    utf32 = F.encode(F.make_valid_utf8(text_col), "UTF-32")
    bom = F.lit(b"\0\0\xfe\xff")

    def mask_text(data: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(data, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(bom, chunk), "UTF-32")

        def mask_span(span: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, idx - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.end > prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), (F.length(data) / 4).cast("int"))
        return F.concat_ws("", F.transform("spans", mask_span), suffix)

    redacted = let(
        utf32,
        lambda data: let(
            _running_max_end(F.col("spans")), lambda ends: mask_text(data, ends)
        ),
    )
    return docs_df.withColumn(
        text_col, F.when(F.size("spans") > 0, redacted).otherwise(F.col(text_col))
    )


def _vote_features(form: Column, votes: Column) -> Column:
    def to_feature_index(vote: Column, labeler_idx: Column) -> Column:
        return F.when(
            vote != 0,
            form * _NUM_VOTE_FEATURES + 1 + 2 * labeler_idx + (vote > 0).cast("int"),
        )

    return F.array_compact(F.transform(votes, to_feature_index))


def _span_features(candidate: Column) -> Column:
    """Return the labeler-independent features: format, shape, length and context words.

    Leading digits are excluded because they would duplicate the gazetteer's signal and so outweigh
    a failed checksum.
    """
    shape = F.left(candidate.value, F.lit(24))
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9")):
        shape = F.regexp_replace(shape, pattern, symbol)
    features = [
        shape,
        F.length(F.bin(F.length(candidate.value))),
        F.lower(F.regexp_extract(candidate.value, r"\p{L}{1,24}", 0)),
        F.lower(F.regexp_extract(candidate.before, r"(\p{L}++)\P{L}*+\z", 1)),
        F.lower(F.regexp_extract(candidate.after, r"\p{L}+", 0)),
    ]
    hashes = (
        F.hash(candidate.form, F.lit(idx), feature)
        for idx, feature in enumerate(features)
    )
    return F.array(
        candidate.form * _NUM_VOTE_FEATURES,
        *(_NAMED + F.pmod(h, F.lit(_HASHED)) for h in hashes),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets, including the current span."""
    return running(spans["end"], F.greatest)


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda s, idx: s.base | (idx == 0) | (s.end > F.get(max_ends, idx - 1)),
        )

    return let(_running_max_end(spans), filter_spans)


def _fit(sample: list[Row], labels: LabelModel, config: TrainingConfig) -> list[float]:
    """Fit logistic regression on soft labels, regularizing vote weights towards the label model's."""
    examples = [row.traits + row.votes for row in sample] + [
        row.traits for row in sample
    ]
    target = np.array([row.target for row in sample] * 2)
    feature_idx = np.fromiter(chain.from_iterable(examples), np.int64)
    example_idx = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    log_odds = np.kron(labels.log_odds, [-1, 1])
    prior = np.append(np.insert(log_odds, 0, 0, axis=1), np.zeros(_HASHED))
    ridge = np.repeat([config.vote_ridge, config.ridge], [_NAMED, _HASHED])
    # Diagonal preconditioning: frequent features take smaller steps, which evens out the curvature.
    scale = (np.bincount(feature_idx, minlength=len(prior)) + 1.0) ** -0.25

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        delta = params * scale
        logits = np.bincount(example_idx, (prior + delta)[feature_idx], len(examples))
        loss = (np.logaddexp(0, logits) - target * logits).sum() + ridge @ delta**2
        gradient = np.bincount(
            feature_idx, (sigmoid(logits) - target)[example_idx], len(prior)
        )
        return loss, scale * (gradient + 2 * ridge * delta)

    return (prior + scale * minimize(objective, np.zeros(len(prior)))).round(3).tolist()
