"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Implements Learn then Test (Angelopoulos et al., 2021) using only DataFrame functions:

1. One third of the labelled texts is used to tune a sequence of increasingly strict rule sets.
2. The other two thirds are the holdout. In each stratum, an exact binomial test checks whether
   each rule set could reject more than the allowed fraction of good documents.
3. A rule set is certified if its p-value is at most the risk, Bonferroni-corrected across strata.
   The rule sets are nested, so testing them in sequence needs no further correction.
4. Each stratum uses the certified rule set with the fewest errors on its holdout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.llm.frames import unique_column_name, text_or_empty, with_struct_fields
from marketpanel.llm.text_signals import base_failed, junk_signals, text_counts
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table

# Signals and cutoffs are quantized to integers from 0 to this value.
QUANTIZATION_STEPS = 200
# Bad documents each rule set must catch to justify rejecting one good document, most lenient first.
FALSE_REJECTION_COSTS = (1024, 256, 64, 16, 4, 2, 1)

_TERMS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Guarantee:
    """With probability 1 - `risk`, no stratum's false rejection rate exceeds `false_rejection`.

    Applies to texts that pass the base rule and come from the same distribution as the stratum's
    labelled examples.
    """

    false_rejection: float = 0.05
    risk: float = 0.05


def calibrate(examples_df: DataFrame, guarantee: Guarantee = Guarantee()) -> DataFrame:
    """Compute certified cutoffs from all rows of `text`, `stratum` and `label` (1 is good).

    Returns one row per stratum, with a cutoff for each of `junk_signals` and the holdout metrics.
    Duplicate texts count once. A null stratum is treated as ''. A stratum with too few good
    examples to certify any rule set is omitted. Ties go to the more lenient rule set.
    """
    counts_df = with_struct_fields(
        examples_df, text_counts(text_or_empty("text"))
    ).filter(~base_failed())
    signals_df = counts_df.select(
        _stratum_key("stratum").alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        (F.col("label") == 1).alias("good"),
        _quantize_signals().alias("levels"),
    )
    deduplicated_df = checkpoint_as_table(signals_df.distinct())
    is_tuning = F.pmod("text_hash", F.lit(3)) == 0
    rule_sets = _tune_cutoffs(deduplicated_df.filter(is_tuning))
    metrics_df = checkpoint_as_table(
        _evaluate_cutoffs(deduplicated_df.filter(~is_tuning), rule_sets)
    )

    num_strata = max(metrics_df.filter("rung = 0").count(), 1)
    p_value = binomial_cdf(
        F.col("good_rejected"), F.col("n_good"), guarantee.false_rejection
    )
    tested_df = metrics_df.withColumn("p_value", p_value)
    certified_df = tested_df.filter(F.col("p_value") <= guarantee.risk / num_strata)
    sort_key = F.struct(F.col("good_rejected") + F.col("bad_kept"), "rung")
    result_struct = F.struct(
        "cutoffs", "n_good", "good_rejected", "n_bad", "bad_kept", "p_value"
    )
    best_df = certified_df.groupBy("stratum").agg(
        F.min_by(result_struct, sort_key).alias("chosen")
    )
    return best_df.select("stratum", "chosen.*")


def apply_rules(
    docs_df: DataFrame,
    calibration_df: DataFrame,
    stratum_col: str,
    text_col: str = "text",
) -> DataFrame:
    """Add the `text_counts` columns, plus `base_failed`, `failed_rules`, `certified` and `kept`.

    A document is kept unless it fails the base rule or a signal exceeds its stratum's cutoff; a
    signal equal to the cutoff passes. If no cutoffs are `certified`, only the base rule applies.

    Returns one row per input row, evaluated on its full text. A null or empty text has no words
    and fails the base rule. Other columns pass through, and existing output columns are
    overwritten. Empty input returns no rows.
    """
    join_key = unique_column_name(docs_df, "stratum")
    cutoffs_col = unique_column_name(docs_df, "cutoffs")
    lookup_df = calibration_df.select("stratum", "cutoffs").toDF(join_key, cutoffs_col)
    joined_df = join_lookup(
        docs_df.withColumn(join_key, _stratum_key(stratum_col)),
        lookup_df,
        [join_key],
        "left",
    )
    rule_names = F.array(*map(F.lit, junk_signals()))
    exceeded = F.zip_with(
        _quantize_signals(), cutoffs_col, lambda level, cutoff: level > cutoff
    )
    failed_rules = F.array_compact(
        F.zip_with(exceeded, rule_names, lambda failed, name: F.when(failed, name))
    )
    evaluated_df = with_struct_fields(
        joined_df, text_counts(text_or_empty(text_col))
    ).withColumns(
        {
            "base_failed": base_failed(),
            "failed_rules": F.coalesce(failed_rules, F.array()),
        }
    )
    passes_rules = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    flags = {"certified": F.col(cutoffs_col).isNotNull(), "kept": passes_rules}
    return evaluated_df.withColumns(flags).drop(join_key, cutoffs_col)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most `successes`, summed term by term in log space."""
    log_odds = math.log(probability / (1 - probability))

    def make_state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((trials - k + 1) / k) + log_odds
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return make_state(term, total)

    def add_block(acc: Column, first: Column) -> Column:
        last = F.least(first + _TERMS_PER_BLOCK - 1, successes)
        return F.aggregate(F.sequence(first, last), acc, add_term)

    log_p_zero = trials * math.log1p(-probability)
    block_starts = F.sequence(F.lit(1), successes, F.lit(_TERMS_PER_BLOCK))
    log_cdf = F.aggregate(block_starts, make_state(log_p_zero, log_p_zero), add_block)[
        "total"
    ]
    return F.exp(F.when(successes == 0, log_p_zero).otherwise(log_cdf))


def _stratum_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _quantize_signals() -> Column:
    return F.array(
        *(
            F.ceil(signal * QUANTIZATION_STEPS).cast("int")
            for signal in junk_signals().values()
        )
    )


def _tune_cutoffs(tuning_df: DataFrame) -> list[list[int]]:
    """Return the cutoff that maximizes each signal's gain, for each false rejection cost.

    When a range of cutoffs ties, the midpoint is used to leave a margin for both classes. A signal
    with no positive gain gets a cutoff that no text can exceed.
    """
    histogram_df = tuning_df.select(
        "good", F.posexplode("levels").alias("signal", "level")
    )
    histogram_df = histogram_df.groupBy("signal", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    desc_window = Window.partitionBy("signal").orderBy(F.desc("level"))
    rejections_df = histogram_df.select(
        "signal",
        F.floor((F.col("level") + F.lead("level").over(desc_window)) / 2).alias(
            "cutoff"
        ),
        *(F.sum(label).over(desc_window).alias(label) for label in ("good", "bad")),
    )
    gain_structs = [
        F.struct(F.col("bad") - cost * F.col("good"), "cutoff")
        for cost in FALSE_REJECTION_COSTS
    ]
    best_df = (
        rejections_df.filter("cutoff IS NOT NULL")
        .groupBy("signal")
        .agg(*map(F.max, gain_structs))
    )
    rule_sets = [
        [QUANTIZATION_STEPS] * len(junk_signals()) for _ in FALSE_REJECTION_COSTS
    ]
    for signal, *best_by_cost in best_df.collect():
        for cutoffs, (gain, cutoff) in zip(rule_sets, best_by_cost):
            cutoffs[signal] = cutoff if gain > 0 else QUANTIZATION_STEPS
    return rule_sets


def _evaluate_cutoffs(holdout_df: DataFrame, rule_sets: list[list[int]]) -> DataFrame:
    """Count false rejections and false acceptances per stratum and rule set."""
    exploded_df = holdout_df.select(
        "*", F.posexplode(F.lit(rule_sets)).alias("rung", "cutoffs")
    )
    is_rejected = F.array_max(
        F.zip_with("levels", "cutoffs", lambda level, cutoff: level > cutoff)
    )
    is_good = F.col("good")
    return exploded_df.groupBy("stratum", "rung", "cutoffs").agg(
        F.count_if(is_good).alias("n_good"),
        F.count_if(is_good & is_rejected).alias("good_rejected"),
        F.count_if(~is_good).alias("n_bad"),
        F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
    )
