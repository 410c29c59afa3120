"""Exact evaluation metrics for binary classification with 0/1 labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from chainsift.operators.ordering import with_running_totals


def roc_auc(
    predictions: DataFrame, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC: the fraction of positive-negative pairs that `score_col` ranks correctly.

    Ties count as 0.5. A running total of negatives over the distinct scores avoids materialising the pairs.
    """
    score_counts = predictions.groupBy(*group_cols, score_col).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    negatives_below = col("negatives_so_far") - col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        with_running_totals(
            score_counts,
            group_cols,
            [score_col],
            {"negatives_so_far": col("negatives")},
        )
        .groupBy(*group_cols)
        .agg(
            zeroifnull(F.sum("positives")).alias("positives"),
            zeroifnull(F.sum("negatives")).alias("negatives"),
            try_divide(F.sum(col("positives") * negatives_below), pair_count).alias(
                "auc"
            ),
        )
    )


def classification_report(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""

    def confusion_count(label: int, prediction: int) -> Column:
        return col(f"_{label}_as_{prediction}")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return zeroifnull(try_divide(numerator, denominator))

    def compute_class_metrics(label: int) -> list[Column]:
        tp = confusion_count(label, label)
        fn = confusion_count(label, 1 - label)
        fp = confusion_count(1 - label, label)
        return [
            safe_divide(tp, tp + fp),
            safe_divide(tp, tp + fn),
            safe_divide(2 * tp, 2 * tp + fn + fp),
        ]

    def build_entry(name: str, metrics: list[Column], support: Column) -> Column:
        metric_cols = (
            metric.alias(column)
            for metric, column in zip(metrics, ("precision", "recall", "f1"))
        )
        return struct(lit(name).alias("entry"), *metric_cols, support.alias("support"))

    negatives, positives = (
        confusion_count(label, 0) + confusion_count(label, 1) for label in (0, 1)
    )
    total = negatives + positives
    metric_pairs = list(zip(compute_class_metrics(0), compute_class_metrics(1)))
    entries = array(
        build_entry("0", compute_class_metrics(0), negatives),
        build_entry("1", compute_class_metrics(1), positives),
        build_entry(
            "accuracy",
            [safe_divide(confusion_count(0, 0) + confusion_count(1, 1), total)] * 3,
            total,
        ),
        build_entry("macro avg", [(neg + pos) / 2 for neg, pos in metric_pairs], total),
        build_entry(
            "weighted avg",
            [
                safe_divide(neg * negatives + pos * positives, total)
                for neg, pos in metric_pairs
            ],
            total,
        ),
    )
    confusion_aggs = (
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            f"_{label}_as_{prediction}"
        )
        for label in (0, 1)
        for prediction in (0, 1)
    )
    return (
        predictions.groupBy(*group_cols)
        .agg(*confusion_aggs)
        .select(*group_cols, inline(entries))
    )
