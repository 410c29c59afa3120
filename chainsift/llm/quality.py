"""Rule-based quality filtering with cutoffs calibrated to bound the false rejection rate.

Each rule divides a text metric by a nominal limit, and a document's severity is the largest of those ratios. A
stratum's `cutoff` scales all limits at once. Candidate cutoffs are tested on the stratum's labelled good documents
with the exact binomial test, from loosest to strictest until one fails, at a significance level divided by the number
of strata. Fixed-sequence testing and the Bonferroni correction make all certified cutoffs valid simultaneously, so
the same labels can be used to select among them. See Angelopoulos et al., "Learn then Test" (2021).

The guarantee assumes that the labelled documents are an independent sample of their stratum.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    log2,
    struct,
    try_divide,
    zeroifnull,
)

from chainsift.errors import InvalidSettingsError
from chainsift.llm.arrays import (
    count_per_segment,
    interval_mask,
    splitmix64,
    slice_batches,
)
from chainsift.llm.frames import exclude_documents
from chainsift.llm.words import Words
from chainsift.operators.skew import lookup_join
from chainsift.session import checkpoint, ship_library

# Base rules, which apply regardless of the labels.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Calibrated rules, as (numerator signal, denominator signal, nominal limit of the ratio).
RULES = {
    "symbols": ("n_symbols", "n_words", 0.1),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
    "capitals": ("n_capitals", "word_chars", 0.2),
    "punctuation": ("n_punctuation", "word_chars", 0.2),
    "long_words": ("word_chars", "n_words", 12.0),
    "short_words": ("n_words", "word_chars", 0.5),
}

# Candidate cutoffs are log-spaced, four per doubling, from 0.25x to 16x the nominal limits.
_STEPS_PER_DOUBLING = 4
_LEVELS = np.arange(-8, 17)

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
}
_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_CUTOFFS_SCHEMA = "stratum string, level long, n_good long, n_good_rejected long, false_rejection_bound double"


def compute_quality_signals(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return each row's `doc_id`, `stratum`, signal counts, `base_failed`, `severity` and `worst_rule`.

    Only non-blank lines are counted, and a line is a duplicate if it equals an earlier one. Repeated words are those
    in a word 5-gram that occurs more than once in the text. A null or empty text has all-zero signals and fails the
    base rules. A null stratum becomes the empty string.
    """
    ship_library(documents.sparkSession)
    signals = (
        documents.filter(col("doc_id").isNotNull())
        .select(
            col("doc_id").cast("long").alias("doc_id"),
            coalesce(col(stratum).cast("string"), lit("")).alias("stratum"),
            col("text").cast("string").alias("text"),
        )
        .mapInArrow(
            _count_signals,
            ", ".join(
                [
                    "doc_id long, stratum string",
                    *(f"{name} long" for name in _SIGNAL_COLUMNS),
                ]
            ),
        )
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    worst = greatest(*(_rule_severity(rule) for rule in RULES))
    return signals.select(
        "*",
        ((col("n_words") < MIN_WORDS) | is_repetitive).alias("base_failed"),
        worst["severity"].alias("severity"),
        worst["rule"].alias("worst_rule"),
    )


def compute_certified_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the certified cutoff, if any, that misclassifies the fewest labelled documents in each stratum.

    At the given `confidence`, no stratum's cutoff rejects more than `max_false_rejection` of the good documents that
    pass the base rules. `false_rejection_bound` is the Clopper-Pearson bound of the selected cutoff. Ties are broken
    by taking the middle cutoff. `labels` has `doc_id` and `quality`, 1 for good and 0 for bad. Other values are
    ignored. Each document is counted once, as good if any of its labels is 1.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise InvalidSettingsError(
            "the false rejection rate and the confidence must lie between 0 and 1"
        )
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    histogram = checkpoint(
        signals.filter(~col("base_failed"))
        .select("doc_id", "stratum", _cutoff_level().alias("level"))
        .join(valid_labels, "doc_id")
        .groupBy("doc_id", "stratum")
        .agg(F.max("level").alias("level"), (F.max("quality") == 1).alias("is_good"))
        .groupBy("stratum", "level")
        .agg(count_if("is_good").alias("good"), count_if(~col("is_good")).alias("bad"))
    )
    significance = (1 - confidence) / max(
        histogram.select("stratum").distinct().count(), 1
    )
    strata = histogram.groupBy("stratum")
    cutoffs = strata.applyInArrow(
        lambda group: _select_cutoff(max_false_rejection, significance, group),
        _CUTOFFS_SCHEMA,
    )
    return cutoffs.withColumn(
        "cutoff", F.pow(lit(2), col("level") / _STEPS_PER_DOUBLING)
    )


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the output of `compute_quality_signals` with each row's stratum `cutoff` and a `kept` flag.

    A document exactly at the cutoff is kept. A stratum with too few labels has no cutoff, so only the base rules
    apply to it. Duplicate rows are evaluated separately.
    """
    signals = checkpoint(compute_quality_signals(documents, stratum))
    cutoffs = compute_certified_cutoffs(
        signals, labels, max_false_rejection, confidence
    )
    with_cutoffs = lookup_join(
        signals,
        cutoffs.select("stratum", "level", "cutoff"),
        ["stratum"],
        spread_by="doc_id",
    )
    is_kept = ~col("base_failed") & coalesce(_cutoff_level() <= col("level"), lit(True))
    return with_cutoffs.select(*signals.columns, "cutoff", is_kept.alias("kept"))


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Drop the documents rejected by `evaluate_quality`, preserving all columns."""
    return exclude_documents(
        documents, evaluate_quality(documents, labels, stratum).filter(~col("kept"))
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability P(X <= `successes`)."""
    counts = np.arange(1, successes + 1)
    log_ratios = np.log(
        (trials - counts + 1) / counts * probability / (1 - probability)
    )
    log_terms = trials * np.log1p(-probability) + np.cumsum(np.append(0.0, log_ratios))
    return float(np.exp(np.logaddexp.reduce(log_terms)))


def binomial_upper_bound(successes: int, trials: int, significance: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(successes, trials, middle) > significance
            else (low, middle)
        )
    return high


def _rule_severity(rule: str) -> Column:
    numerator, denominator, limit = RULES[rule]
    severity = zeroifnull(try_divide(numerator, denominator)) / limit
    return struct(severity.alias("severity"), lit(rule).alias("rule"))


def _cutoff_level() -> Column:
    """Return the strictest cutoff level that keeps a document, or one past the loosest if none does."""
    steps = ceil(log2("severity") * _STEPS_PER_DOUBLING)
    return least(greatest(steps, lit(int(_LEVELS[0]))), lit(int(_LEVELS[-1]) + 1))


def _select_cutoff(
    max_false_rejection: float, significance: float, histogram: pa.Table
) -> pa.Table:
    levels, good, bad = (
        histogram[name].to_numpy() for name in ("level", "good", "bad")
    )
    is_rejected = levels > _LEVELS[:, None]
    n_good = good.sum()
    good_rejected = is_rejected @ good
    bad_kept = ~is_rejected @ bad
    # Rejections are monotonic in strictness, so the passing cutoffs are exactly those before the first failure.
    is_certified = np.array(
        [
            binomial_cdf(count, n_good, max_false_rejection) <= significance
            for count in good_rejected
        ]
    )
    errors = np.where(is_certified, good_rejected + bad_kept, np.inf)
    best_idx = np.flatnonzero(is_certified & (errors == errors.min()))
    selected_idx = best_idx[len(best_idx) // 2 :][:1]
    bounds = [
        binomial_upper_bound(count, n_good, significance)
        for count in good_rejected[selected_idx]
    ]
    return pa.table(
        {
            "stratum": histogram["stratum"][: len(selected_idx)],
            "level": _LEVELS[selected_idx],
            "n_good": np.full(len(selected_idx), n_good),
            "n_good_rejected": good_rejected[selected_idx],
            "false_rejection_bound": np.array(bounds, np.float64),
        }
    )


def _count_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    byte_classes = {
        name: np.isin(np.arange(256), list(chars.encode()))
        for name, chars in _COUNTED_CHARACTERS.items()
    }
    for batch in slice_batches(batches):
        words = Words(batch["text"])
        # Exclude whitespace and UTF-8 continuation bytes (10xxxxxx) from the character count.
        n_excluded = count_per_segment(
            words.blank | ((words.data & 0xC0) == 0x80), words.byte_bounds
        )
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        lines_per_doc = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "stratum": batch["stratum"],
                "n_words": words.counts,
                "word_chars": np.diff(words.byte_bounds) - n_excluded,
                **{
                    name: count_per_segment(table[words.data], words.byte_bounds)
                    for name, table in byte_classes.items()
                },
                "n_lines": [len(lines) for lines in lines_per_doc],
                "n_dup_lines": [
                    len(lines) - len(set(lines)) for lines in lines_per_doc
                ],
                "n_repeat_words": _count_repeated_words(words),
            }
        )


def _count_repeated_words(words: Words) -> np.ndarray:
    fingerprints, window_starts, counts = words.windows(REPEAT_WINDOW)
    keys = fingerprints ^ np.repeat(splitmix64(np.arange(len(counts))), counts)
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = window_starts[order[np.concatenate([ties, ties + 1])]]
    return count_per_segment(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.bounds,
    )
