"""Classification metrics derived from one table of (actual, predicted) pairs.

Pairs are reduced once to cell counts ``(group..., actual, predicted, n)``; every
metric (matrix, accuracy, per-class, macro, weighted, report, verdict) is computed
from that table, whose size is bounded by groups x K x (K + 1), so the pairs are
scanned once however many metrics are asked for. Windows and joins below only ever
see cell-count tables, never data rows.

Label sets follow the usual conventions: per group, the labels are the distinct
true labels together with the distinct non-null predicted labels. A null prediction
belongs to no matrix cell but counts in support and in the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketsift.functions.text import ustrip

VERDICT_STRONG = "STRONG IMPROVEMENT over random baseline"
VERDICT_IMPROVED = "IMPROVEMENT over random baseline"
VERDICT_MARGINAL = "Marginal improvement over random baseline"
VERDICT_CHANCE = "Still near or below random chance -- investigate data quality"


def _zero_div(num, den):
    """num / den, or 0.0 when the denominator is 0 (no error under ANSI mode)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def true_label() -> Column:
    """The label of a ticket for a prediction's ``task``: type without surrounding white space, or queue as stored."""
    return F.when(F.col("task") == "type", ustrip(F.col("type"))).when(F.col("task") == "queue", F.col("queue"))


def stored_prediction_pairs(tickets: DataFrame, predictions: DataFrame, key: str = "ticket_id",
                            extra: Sequence[str] = ()) -> DataFrame:
    """(task, model, ticket_id, actual, predicted, *extra) for stored predictions.

    For task 'type' the actual label is the type stripped of Unicode whitespace; for
    'queue' it is the queue as stored. Pairs with a null actual label are dropped, and
    a ticket stored twice under the same model and prediction counts once.
    """
    truth = tickets.select(key, "type", "queue", *extra)
    joined = predictions.select("task", "model", key, "predicted").join(truth, key)
    return (joined.select("task", "model", key, true_label().alias("actual"), "predicted", *extra)
            .where(F.col("actual").isNotNull())
            .dropDuplicates(["task", "model", key, "predicted"]))


def cell_counts(pairs: DataFrame, groups: Sequence[str], actual: str = "actual",
                predicted: str = "predicted") -> DataFrame:
    """Count pairs per (groups, actual, predicted); the only pass over the pairs."""
    return (pairs.groupBy(*groups, F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
            .agg(F.count(F.lit(1)).cast("long").alias("n")))


def label_sets(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: distinct true labels together with distinct non-null predictions."""
    true_l = cells.select(*groups, F.col("actual").alias("label"))
    pred_l = cells.where(F.col("predicted").isNotNull()).select(*groups, F.col("predicted").alias("label"))
    return true_l.unionByName(pred_l).distinct()


def confusion_matrix(cells: DataFrame, groups: Sequence[str], labels: DataFrame | None = None) -> DataFrame:
    """Full K x K grid of counts per group, zero cells included.

    ``labels`` (groups..., label) fixes the grid; by default it is ``label_sets``.
    """
    labels = labels if labels is not None else label_sets(cells, groups)
    grid = (labels.withColumnRenamed("label", "actual")
            .join(labels.withColumnRenamed("label", "predicted"), list(groups)))
    filled = cells.where(F.col("predicted").isNotNull())
    return (grid.join(filled, [*groups, "actual", "predicted"], "left")
            .select(*groups, "actual", "predicted", F.coalesce("n", F.lit(0).cast("long")).alias("n")))


def accuracy(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Pairs, correct pairs and their share per group (a null prediction is never correct)."""
    return (cells.groupBy(*groups)
            .agg(F.sum("n").cast("long").alias("n"),
                 F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0))
                 .cast("long").alias("correct"))
            .withColumn("accuracy", _zero_div(F.col("correct"), F.col("n"))))


def per_class_metrics(cells: DataFrame, groups: Sequence[str], labels: DataFrame | None = None) -> DataFrame:
    """Precision, recall, F1 and support per group and label; a zero denominator gives 0.

    Each cell (actual, predicted, n) adds n to the support of ``actual``, to the
    predicted count of ``predicted`` and, on the diagonal, to the true positives. One
    explode and one grouped sum give every label of every group, with no join, so
    null group values (for example an unknown language) are their own group.
    ``labels`` (groups..., label) adds labels that may appear in no cell.
    """
    diag = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).cast("long")
    zero = F.lit(0).cast("long")
    contrib = F.array(
        F.struct(F.col("actual").alias("label"), F.col("n").alias("support"), zero.alias("predicted_n"),
                 diag.alias("tp")),
        F.struct(F.col("predicted").alias("label"), zero.alias("support"), F.col("n").alias("predicted_n"),
                 zero.alias("tp")))
    parts = cells.select(*groups, F.inline(contrib)).where(F.col("label").isNotNull())
    if labels is not None:
        parts = parts.unionByName(labels.select(*groups, "label", zero.alias("support"), zero.alias("predicted_n"),
                                                zero.alias("tp")))
    keys = [*groups, "label"]
    out = parts.groupBy(*keys).agg(F.sum("tp").cast("long").alias("tp"), F.sum("support").cast("long").alias("support"),
                                   F.sum("predicted_n").cast("long").alias("predicted_n"))
    return out.select(
        *keys,
        _zero_div(F.col("tp"), F.col("predicted_n")).alias("precision"),
        _zero_div(F.col("tp"), F.col("support")).alias("recall"),
        _zero_div(F.col("tp") * 2, F.col("support") + F.col("predicted_n")).alias("f1"),
        "support", "predicted_n", "tp")


def join_on_groups(left: DataFrame, right: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Inner join on group columns with null equal to null; keeps the left's group columns."""
    if not groups:
        return left.crossJoin(right)
    r = right.select(*[F.col(g).alias(f"_r_{g}") for g in groups], *[c for c in right.columns if c not in groups])
    cond = None
    for g in groups:
        c = left[g].eqNullSafe(r[f"_r_{g}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond).drop(*[f"_r_{g}" for g in groups])


def macro_metrics(per_class: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Plain means of per-class precision, recall and F1."""
    return per_class.groupBy(*groups).agg(F.avg("precision").alias("macro_precision"),
                                          F.avg("recall").alias("macro_recall"),
                                          F.avg("f1").alias("macro_f1"))


def weighted_metrics(per_class: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Support-weighted precision, recall and F1 (0 when total support is 0)."""
    tot = F.sum("support")
    return per_class.groupBy(*groups).agg(
        _zero_div(F.sum(F.col("precision") * F.col("support")), tot).alias("weighted_precision"),
        _zero_div(F.sum(F.col("recall") * F.col("support")), tot).alias("weighted_recall"),
        _zero_div(F.sum(F.col("f1") * F.col("support")), tot).alias("weighted_f1"))


def classification_report(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Class rows, then 'accuracy', 'macro avg' and 'weighted avg' rows per group."""
    pc = per_class_metrics(cells, groups)
    acc = accuracy(cells, groups)
    totals = pc.groupBy(*groups).agg(F.sum("support").cast("long").alias("total_support"))
    rows = pc.select(*groups, F.col("label").alias("row_label"), "precision", "recall", "f1", "support")
    acc_rows = acc.select(*groups, F.lit("accuracy").alias("row_label"), F.lit(None).cast("double").alias("precision"),
                          F.lit(None).cast("double").alias("recall"), F.col("accuracy").alias("f1"),
                          F.col("n").alias("support"))
    macro = (join_on_groups(macro_metrics(pc, groups), totals, groups)
             .select(*groups, F.lit("macro avg").alias("row_label"), F.col("macro_precision").alias("precision"),
                     F.col("macro_recall").alias("recall"), F.col("macro_f1").alias("f1"),
                     F.col("total_support").alias("support")))
    weighted = (join_on_groups(weighted_metrics(pc, groups), totals, groups)
                .select(*groups, F.lit("weighted avg").alias("row_label"),
                        F.col("weighted_precision").alias("precision"), F.col("weighted_recall").alias("recall"),
                        F.col("weighted_f1").alias("f1"), F.col("total_support").alias("support")))
    return rows.unionByName(acc_rows).unionByName(macro).unionByName(weighted)


def verdict_expr(acc_col, baseline: float):
    """Four-level verdict on unrounded accuracy with strict comparisons."""
    strong, improved = round(baseline + 0.10, 12), round(baseline + 0.02, 12)
    return (F.when(acc_col > strong, F.lit(VERDICT_STRONG))
            .when(acc_col > improved, F.lit(VERDICT_IMPROVED))
            .when(acc_col > baseline, F.lit(VERDICT_MARGINAL))
            .otherwise(F.lit(VERDICT_CHANCE)))


def baseline_verdict(cells: DataFrame, groups: Sequence[str], baseline: float = 0.10) -> DataFrame:
    """Gain in accuracy and macro F1 over a chance baseline, rounded to 4 places, with a verdict."""
    acc = accuracy(cells, groups)
    macro = macro_metrics(per_class_metrics(cells, groups), groups)
    return (join_on_groups(acc, macro, groups)
            .select(*groups,
                    F.bround(F.col("accuracy") - baseline, 4).alias("accuracy_delta"),
                    F.bround(F.col("macro_f1") - baseline, 4).alias("macro_f1_delta"),
                    verdict_expr(F.col("accuracy"), baseline).alias("verdict")))


def summary_metrics(cells: DataFrame, groups: Sequence[str]) -> DataFrame:
    """n, accuracy, macro precision/recall/F1 and weighted F1 per group, unrounded."""
    pc = per_class_metrics(cells, groups)
    return join_on_groups(join_on_groups(accuracy(cells, groups), macro_metrics(pc, groups), groups),
                          weighted_metrics(pc, groups), groups)


def common_rows_leaderboard(pairs: DataFrame, key: str, model: str = "model") -> DataFrame:
    """Rank models on the rows every model scored, by macro F1 rounded half-even to 4 places.

    Rows are kept when their key was scored by all models present; ranks break ties by
    model name.
    """
    n_models = pairs.agg(F.count_distinct(model).alias("all_models"))
    common = (pairs.groupBy(key).agg(F.count_distinct(model).alias("m")).crossJoin(n_models)
              .where(F.col("m") == F.col("all_models")).select(key))
    shared = pairs.join(common, key, "left_semi")
    cells = cell_counts(shared, [model])
    summ = summary_metrics(cells, [model])
    ranked = summ.select(model, "n", F.bround("accuracy", 4).alias("accuracy"),
                         F.bround("macro_f1", 4).alias("macro_f1"))
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("macro_f1"), F.asc(model)))
                             .cast("int"))
