"""Estimate the accuracy of weak labelers from their agreement, without ground-truth labels.

A labeler votes 1 or -1, or abstains with 0. In the one-coin model of Dawid and Skene (1979), a vote
is correct with probability equal to the labeler's accuracy, independently of other votes.
Expectation-maximisation alternates between computing each item's label posterior and re-estimating
the accuracies from those posteriors. Both steps run as one Spark aggregation over vote pattern counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.literals import typed_literal
from marketpanel.llm.optimize import ConvergenceError
from marketpanel.session import checkpoint_as_table

# Clamp accuracies so that no labeler gets a negative weight or overrides all the others.
LEAST_ACCURACY, MOST_ACCURACY = 0.5, 0.99


@dataclass(frozen=True)
class LabelModel:
    """Labeler accuracies, indexed by item form and then by labeler."""

    accuracies: Sequence[Sequence[float]]

    @property
    def log_odds(self) -> list[list[float]]:
        return [[math.log(p / (1 - p)) for p in row] for row in self.accuracies]

    def probability(self, form: Column, votes: Column) -> Column:
        """Return the posterior probability of label 1 given all labelers' votes."""
        weights = typed_literal(self.log_odds, "array<array<double>>")[form]
        logit = sum(votes[i] * weights[i] for i in range(len(self.accuracies[0])))
        return 1 / (1 + F.exp(-logit))


def fit(
    items: DataFrame,
    initial_model: LabelModel,
    prior_votes: float = 20.0,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
) -> LabelModel:
    """Estimate labeler accuracies from the `form`, `votes` and `count` columns of all rows.

    `initial_model` acts as a prior worth `prior_votes` observations, so its accuracies are retained
    where votes never overlap or the input is empty. Stops once every accuracy changes by less than
    `tolerance`, or raises `ConvergenceError` after `max_steps` iterations.
    """
    # Items with a single vote carry no information about labeler accuracy.
    overlapping = items.filter(F.size(F.array_remove("votes", 0)) > 1).groupBy(
        "form", "votes"
    )
    # There is at most one row per form and vote pattern, regardless of corpus size.
    patterns = checkpoint_as_table(
        overlapping.agg(F.sum("count").alias("count"))
    ).coalesce(1)
    votes = patterns.select("*", F.posexplode("votes").alias("labeler", "vote")).filter(
        "vote != 0"
    )
    model = initial_model
    for _ in range(max_steps):
        posterior = model.probability(F.col("form"), F.col("votes"))
        expected_correct = (0.5 + F.col("vote") * (posterior - 0.5)) * F.col("count")
        totals = (
            votes.groupBy("form", "labeler")
            .agg(F.sum(expected_correct), F.sum("count"))
            .collect()
        )
        accuracies = [list(row) for row in initial_model.accuracies]
        max_delta = 0.0
        for form, labeler, n_correct, n_votes in totals:
            estimate = (n_correct + prior_votes * accuracies[form][labeler]) / (
                n_votes + prior_votes
            )
            accuracies[form][labeler] = min(
                max(estimate, LEAST_ACCURACY), MOST_ACCURACY
            )
            max_delta = max(
                max_delta,
                abs(accuracies[form][labeler] - model.accuracies[form][labeler]),
            )
        model = LabelModel(accuracies)
        if max_delta < tolerance:
            return model
    raise ConvergenceError(f"the accuracies were still moving after {max_steps} steps")
