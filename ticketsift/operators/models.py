"""Linear text classifiers on sparse feature rows: logistic regression, linear SVM, naive Bayes.

All three models are linear, so they share one layout - a K x D coefficient matrix and K
intercepts over labels sorted by code point - one scorer, and one table form
``(label, idx, coef)`` with ``idx = -1`` for the intercept.

Training data are sparse rows ``(y, w, indices, values)``. Iterative fits (logistic
regression, squared-hinge SVM) use Newton's method. Loss, gradient and products with the
curvature of *all* classes take one distributed pass each: a task multiplies its rows by the
broadcast coefficients with NumPy (packed sparse blocks, no per-row Python) and emits one
partial sum; only the K x (D + 1) update runs on the driver. Naive Bayes is closed form: one
grouped sum.

Scoring is a per-partition sparse-dense product against the broadcast model, so it needs
no shuffle and every row is scored, including rows without a known term (margins are
then the intercepts).
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOGISTIC = "logistic_regression"
LINEAR_SVM = "linear_svm"
NAIVE_BAYES = "naive_bayes"


@dataclass
class LinearModel:
    """A fitted linear classifier: margins = X . coef^T + intercept, labels sorted."""

    kind: str
    labels: list[str]
    coef: np.ndarray
    intercept: np.ndarray
    iterations: int = 0
    converged: bool = True

    @property
    def num_features(self) -> int:
        return int(self.coef.shape[1])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """(label, idx, coef) with every class x feature cell, zeros included; idx -1 is the intercept."""
        rows = []
        for k, lab in enumerate(self.labels):
            rows.append((lab, -1, float(self.intercept[k])))
            rows.extend((lab, j, float(v)) for j, v in enumerate(self.coef[k]))
        return spark.createDataFrame(rows, "label string, idx int, coef double")

    @staticmethod
    def from_rows(kind: str, rows, num_features: int) -> LinearModel:
        """Rebuild from collected (label, idx, coef) rows (model-sized, not data-sized)."""
        labels = sorted({r[0] for r in rows})
        pos = {lab: i for i, lab in enumerate(labels)}
        coef = np.zeros((len(labels), num_features))
        intercept = np.zeros(len(labels))
        for lab, idx, value in rows:
            if idx < 0:
                intercept[pos[lab]] = value
            else:
                coef[pos[lab], idx] = value
        return LinearModel(kind, labels, coef, intercept)


# ---------------------------------------------------------------------------------------
# Training data


ROWS_PER_TASK = 4096  # at least, in an iterative fit: enough work to outweigh a task's fixed cost
BLOCK_ROWS = 2048  # rows evaluated at once
DIRECT_SUMS = 32  # partial sums that the driver adds up itself
SLIGHT_CURVATURE = 1e-4  # of a row that a step's curvature may leave out
SLIGHT_TOTAL = 10.0  # that all rows left out have together, at most
MAX_PRODUCTS = 250  # of the curvature with a vector, for one step
METRIC_ROWS = 1000  # rows, at most about, whose curvature is inverted to guide a step
METRIC_EFFORT = 300  # the square of their number for each row that a pass reads, since few rows make passes cheap
METRIC_CELLS = 2**27  # of all classes' inverses together
METRIC_COLUMNS = 4096  # of those rows held densely at once


def design_rows(vectors: DataFrame, label: str, labels: list[str], weights: dict[str, float] | None = None,
                partitions: int | None = None) -> DataFrame:
    """(y, w, indices, values) with y the label's position in ``labels``; persisted for iteration.

    Every pass of a fit scans these rows once, so their partition count is set once here, by
    default as in ``persist_rows``.
    """
    spark = vectors.sparkSession
    lab_df = spark.createDataFrame([(lab, i, float(weights[lab]) if weights else 1.0)
                                    for i, lab in enumerate(labels)], "_lab string, y int, w double")
    rows = (vectors.join(F.broadcast(lab_df), vectors[label] == lab_df["_lab"])
            .select("y", "w", F.col("indices").cast("array<int>"), F.col("values").cast("array<double>")))
    return persist_rows(rows, partitions)


def persist_rows(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Training rows dealt to tasks for an iterative fit, and persisted.

    By default there is a task for each core, or fewer for few rows. Every task of a pass sends a dense
    gradient, so what a pass sends doesn't grow with the rows.
    """
    if not partitions:
        cores = rows.sparkSession.sparkContext.defaultParallelism
        partitions = max(1, min(cores, math.ceil(rows.count() / ROWS_PER_TASK)))
    current = rows.rdd.getNumPartitions()
    if partitions < current:
        rows = rows.coalesce(partitions)
    elif partitions > current:
        rows = rows.repartition(partitions)
    return rows.persist()


def _margins(lengths, idx, vals, coef, intercept):
    """Row margins (K x n). Each row's nonzeros are one contiguous segment, summed class by class,
    so that a class's coefficients stay in the processor's cache."""
    m = np.zeros((len(coef), len(lengths)))
    filled = lengths > 0
    starts = (np.cumsum(lengths) - lengths)[filled]
    if len(starts):
        for own, out in zip(coef, m):
            out[filled] = np.add.reduceat(own.take(idx) * vals, starts)
    return m + intercept[:, None]


def _column_sums(lengths, idx, vals, r, d):
    """For each class the sum of its rows' values, weighted by ``r`` (K x n), in each column and, last, of ``r`` itself."""
    return np.stack([np.append(np.bincount(idx, np.repeat(own, lengths) * vals, d), own.sum()) for own in r])


def pack_rows(rows: DataFrame) -> RDD:
    """The rows as persisted sparse blocks: (nonzeros per row, indices, values, y, w), each a NumPy array.

    A fit reads its rows once a step. Packed, they reach the workers as a few large buffers, with no
    planning and no conversion of single values.
    """
    names = ("lengths", "indices", "values", "y", "w")
    kinds = (np.int32, np.int32, np.float64, np.int32, np.float64)

    def pack(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                ind, val = batch.column("indices"), batch.column("values")
                parts = (ind.value_lengths(), ind.flatten(), val.flatten(), batch.column("y"), batch.column("w"))
                yield pa.RecordBatch.from_arrays([pa.array([p.to_numpy(zero_copy_only=False).astype(t, copy=False).tobytes()], pa.binary())
                                                  for p, t in zip(parts, kinds)], names=list(names))

    packed = rows.mapInArrow(pack, ", ".join(f"{n} binary" for n in names)).rdd
    return packed.map(lambda r: tuple(np.frombuffer(part, dtype=t) for part, t in zip(r, kinds))).persist(StorageLevel.MEMORY_AND_DISK)


def _slopes(kind: str, c_reg: float, m: np.ndarray, y: np.ndarray, w: np.ndarray):
    """Loss of the rows with margins ``m`` (K x n), its slope in each margin, and what ``_bend`` needs."""
    k, each = len(m), np.arange(len(y))
    if kind == LOGISTIC and k == 1:
        s = np.where(y == 1, 1.0, -1.0)
        z = s * m
        p = np.exp(-np.logaddexp(0.0, z))
        return c_reg * float(np.sum(w * np.logaddexp(0.0, -z))), -c_reg * w * s * p, c_reg * w * p * (1.0 - p)
    if kind == LOGISTIC:
        top = m.max(axis=0)
        p = np.exp(m - top)
        total = p.sum(axis=0)
        p /= total
        loss = c_reg * float(np.sum(w * (top + np.log(total) - m[y, each])))
        r = p.copy()
        r[y, each] -= 1.0
        return loss, c_reg * w * r, p
    s = -np.ones((k, len(y)))
    s[y, each] = 1.0
    hinge = np.maximum(0.0, 1.0 - s * m)
    return c_reg * float(np.sum(w * hinge * hinge)), -2.0 * c_reg * w * s * hinge, 2.0 * c_reg * w * (hinge > 0)


def _bend(kind: str, c_reg: float, state: np.ndarray, w: np.ndarray, m: np.ndarray | None = None) -> np.ndarray:
    """How the slopes change along a step that moves the margins by ``m``; without ``m``, each margin's own curvature."""
    if kind == LOGISTIC and len(state) > 1:
        return c_reg * w * state * (1.0 - state if m is None else m - (state * m).sum(axis=0))
    return state if m is None else state * m


def _sum_blocks(blocks: RDD, each, coef: np.ndarray, intercept: np.ndarray) -> np.ndarray:
    """Sum of ``each(block, coef, intercept)`` over all blocks.

    A partition sends one dense array, and there are no more partitions than ``persist_rows`` makes.
    Many of them are added up in a tree, so the driver never receives them all.
    """
    bc = blocks.context.broadcast((coef, intercept))

    def add(part):
        total = None
        for block in part:
            one = each(block, *bc.value)
            total = one if total is None else total + one
        return () if total is None else (total,)

    try:
        return blocks.mapPartitions(add).treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= DIRECT_SUMS else 2)
    finally:
        bc.unpersist()


def _distributed_loss_grad(blocks: RDD, kind: str, c_reg: float, coef: np.ndarray, intercept: np.ndarray):
    """Loss and gradient summed over all packed rows."""
    k, d = coef.shape

    def each(block, coef, intercept):
        lengths, idx, vals, y, w = block
        idx = idx.astype(np.intp)
        loss, r, _ = _slopes(kind, c_reg, _margins(lengths, idx, vals, coef, intercept), y, w)
        return np.append(_column_sums(lengths, idx, vals, r, d), loss)

    total = _sum_blocks(blocks, each, coef, intercept)
    slope = total[:-1].reshape(k, d + 1)
    return float(total[-1]), slope[:, :-1], slope[:, -1]


def _curved_rows(blocks: RDD, kind: str, c_reg: float, coef: np.ndarray, intercept: np.ndarray, least: float) -> RDD:
    """The rows that bend the objective by more than ``least`` at this point, persisted with their curvature.

    Every product reads them anew, so they are kept in the fewest bytes that a step needs.
    """
    small = np.uint16 if coef.shape[1] <= 2**16 else np.int32

    bc = blocks.context.broadcast((coef, intercept))

    def curved(block):
        lengths, idx, vals, y, w = block
        state = _slopes(kind, c_reg, _margins(lengths, idx, vals, *bc.value), y, w)[2]
        kept = _bend(kind, c_reg, state, w).max(axis=0) > least
        cells = np.repeat(kept, lengths)
        return lengths[kept], idx[cells].astype(small), vals[cells].astype(np.float32), state[:, kept].astype(np.float32), w[kept]

    return blocks.map(curved).persist(StorageLevel.MEMORY_AND_DISK)


def _metric(rows: RDD, kind: str, c_reg: float, penalty: np.ndarray, free: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that comes close to dividing by the curvature.

    Rows are drawn by their share of each class's curvature and weighted to stand for all rows. Their curvature is
    inverted class by class, through the products of the rows with each other. However many rows there are, the driver gets
    about ``METRIC_ROWS``. The draw decides how fast a step is found, not where the fit ends.
    """
    k, d = len(penalty), penalty.shape[1] - 1
    bends = _sum_blocks(rows, lambda block, *_: np.append(_bend(kind, c_reg, *block[3:]).sum(axis=1, dtype=float), len(block[4])), np.zeros((k, 0)), np.zeros(k))
    total, size = bends[:-1], min(METRIC_ROWS, math.isqrt(METRIC_CELLS // k), math.isqrt(int(METRIC_EFFORT * bends[-1])) + 1)
    share = size / k / np.maximum(total, 1e-300)

    def draw(part, blocks):
        rng = np.random.default_rng(part)
        for lengths, idx, vals, state, w in blocks:
            bend = _bend(kind, c_reg, state, w)
            chance = np.minimum(1.0, share @ bend)
            drawn = rng.random(len(w)) < chance
            cells = np.repeat(drawn, lengths)
            yield lengths[drawn], idx[cells].astype(np.intp), vals[cells], bend[:, drawn] / chance[drawn]

    lengths, idx, vals, bend = (np.concatenate(part, axis=-1) for part in zip(*rows.mapPartitionsWithIndex(draw).collect()))
    columns, place = np.unique(idx, return_inverse=True)
    row = np.repeat(np.arange(len(lengths)), lengths)
    alike = np.full((len(lengths), len(lengths)), free[:, -1].any(), np.float32)
    for start in range(0, len(columns), METRIC_COLUMNS):
        own = (place >= start) & (place < start + METRIC_COLUMNS)
        dense = np.zeros((len(lengths), METRIC_COLUMNS), np.float32)
        dense[row[own], place[own] - start] = vals[own]
        alike += dense @ dense.T
    floor = penalty.max() + total / size
    roots = np.sqrt(bend).astype(np.float32)
    inverses = [np.linalg.inv(alike * root * root[:, None] + np.diag(np.full(len(root), least, np.float32))) for root, least in zip(roots, floor)]

    def divide(x):
        m = _margins(lengths, idx, vals, x[:, :-1], x[:, -1])
        known = np.stack([root * (inverse @ (root * own).astype(np.float32)) for root, inverse, own in zip(roots, inverses, m)])
        return (x - _column_sums(lengths, idx, vals, known, d)) / floor[:, None]

    return divide


def _newton_step(rows: RDD, kind: str, c_reg: float, slope: np.ndarray, penalty: np.ndarray, free: np.ndarray, tol: float) -> np.ndarray:
    """Solve curvature x step = -slope by conjugate gradients, one pass over the curved rows for each product.

    Common terms bend the objective thousands of times as much as rare ones, and many go together. ``_metric`` evens that
    out, so that few products suffice. Softmax ignores a shift that all classes share, so steps are kept free of one.
    """
    d = slope.shape[1] - 1
    shared = free.sum(axis=0)
    shared = np.where((shared > 1) & (kind == LOGISTIC), shared, np.inf)

    def unshifted(x):
        return (x - (x * free).sum(axis=0) / shared) * free

    def product(block, coef, intercept):
        lengths, idx, vals, state, w = block
        idx = idx.astype(np.intp)
        return _column_sums(lengths, idx, vals, _bend(kind, c_reg, state, w, _margins(lengths, idx, vals, coef, intercept)), d)

    metric = _metric(rows, kind, c_reg, penalty, free)
    step, left = np.zeros_like(slope), unshifted(-slope)
    ahead = unshifted(metric(left))
    size = np.vdot(left, ahead)
    for _ in range(MAX_PRODUCTS):
        bent = unshifted(_sum_blocks(rows, product, ahead[:, :-1], ahead[:, -1]) + penalty * ahead)
        curvature = np.vdot(ahead, bent)
        if curvature <= 0.0:
            return step if step.any() else ahead
        step += size / curvature * ahead
        before, left = left, left - size / curvature * bent
        if np.abs(left).max() <= tol:
            break
        even = unshifted(metric(left))
        # Of the new slope only what the last product changed counts, as the metric is rounded.
        ahead = even + max(np.vdot(left - before, even), 0.0) / size * ahead
        size = np.vdot(left, even)
    return step


def minimise(rows: DataFrame, kind: str, c_reg: float, start: np.ndarray, penalty: np.ndarray, free: np.ndarray,
             max_iter: int, gtol: float, ftol: float) -> tuple[np.ndarray, int, bool]:
    """Minimise the loss of all rows plus 1/2 sum penalty * theta^2 over the ``free`` entries of theta (K x (D + 1), intercepts last).

    Newton's method with a backtracking line search. Loss and gradient always count every row. Only the curvature
    leaves out rows that are all but certain of their class: it shapes a step, not the optimum. Stops when the
    largest gradient entry is at most ``gtol`` or the relative decrease at most ``ftol``. Returns (theta, steps, converged).
    """
    blocks = pack_rows(rows)
    least = min(SLIGHT_CURVATURE, SLIGHT_TOTAL / max(blocks.map(lambda b: len(b[0])).sum(), 1))

    def fun(theta):
        loss, g_w, g_b = _distributed_loss_grad(blocks, kind, c_reg, theta[:, :-1], theta[:, -1])
        return loss + 0.5 * float(np.sum(penalty * theta * theta)), (np.column_stack([g_w, g_b]) + penalty * theta) * free

    def descend():
        theta = start
        f, g = fun(theta)
        for it in range(1, max_iter + 1):
            steepest = np.abs(g).max()
            if steepest <= gtol:
                return theta, it - 1, True
            curved = _curved_rows(blocks, kind, c_reg, theta[:, :-1], theta[:, -1], least)
            step = _newton_step(curved, kind, c_reg, g, penalty, free, max(min(0.25, max(steepest / 30.0, 1e-3)) * steepest, gtol / 2.0))
            curved.unpersist()
            slope, share = np.vdot(g, step), 1.0
            for _ in range(40):
                f_new, g_new = fun(theta + share * step)
                if f_new <= f + 1e-4 * share * slope + 1e-13 * abs(f):
                    break
                share *= 0.5
            else:
                return theta, it, False
            done = abs(f - f_new) <= ftol * max(abs(f), abs(f_new), 1.0)
            theta, f, g = theta + share * step, f_new, g_new
            if done:
                return theta, it, True
        return theta, max_iter, False

    try:
        return descend()
    finally:
        blocks.unpersist()


def _fit_iterative(rows: DataFrame, kind: str, labels: list[str], num_features: int, c_reg: float,
                   max_iter: int, gtol: float, ftol: float) -> LinearModel:
    k_all = len(labels)
    k = 1 if (kind == LOGISTIC and k_all == 2) else k_all
    penalty = np.ones((k, num_features + 1))
    penalty[:, -1] = kind == LINEAR_SVM
    theta, iters, ok = minimise(rows, kind, c_reg, np.zeros_like(penalty), penalty, np.ones_like(penalty), max_iter, gtol, ftol)
    if not ok:
        warnings.warn(f"the {kind} fit stopped after {iters} steps before it reached its optimum", stacklevel=3)
    if k == 1 and k_all == 2:
        theta = np.vstack([np.zeros_like(theta), theta])
    return LinearModel(kind, labels, np.ascontiguousarray(theta[:, :-1]), theta[:, -1].copy(), iters, ok)


def fit_logistic(rows: DataFrame, labels: list[str], num_features: int, c_reg: float = 1.0,
                 max_iter: int = 2000, gtol: float = 1e-5, ftol: float = 1e-12) -> LinearModel:
    """Multinomial logistic regression minimising C * sum w_i * (-ln p_i[y_i]) + 1/2 ||coef||^2.

    The intercept is not penalised. With two labels a single binomial vector is fitted
    for the second label and the first label gets zeros.
    """
    return _fit_iterative(rows, LOGISTIC, labels, num_features, c_reg, max_iter, gtol, ftol)


def fit_linear_svm(rows: DataFrame, labels: list[str], num_features: int, c_reg: float = 1.0,
                   max_iter: int = 2000, gtol: float = 1e-5, ftol: float = 1e-12) -> LinearModel:
    """One-vs-rest squared-hinge SVM, intercept penalised, all classes fitted in the same passes.

    Per class: 1/2 (||w||^2 + b^2) + C * sum w_i * max(0, 1 - y_i (w.x_i + b))^2.
    """
    return _fit_iterative(rows, LINEAR_SVM, labels, num_features, c_reg, max_iter, gtol, ftol)


def naive_bayes_table(rows: DataFrame, labels: list[str], num_features: int, alpha: float) -> DataFrame:
    """Multinomial naive Bayes on feature weights as a (label, idx, coef) table.

    coef = ln((S_cj + alpha) / (S_c + alpha * V)) for every class and feature (zero sums
    included), intercept = ln(n_c / n). One grouped sum over the exploded rows; the
    class x feature grid is model-sized.
    """
    spark = rows.sparkSession
    lab = spark.createDataFrame([(i, l) for i, l in enumerate(labels)], "y int, label string")
    sums = (rows.select("y", F.inline(F.arrays_zip(F.col("indices").alias("idx"), F.col("values").alias("v"))))
            .groupBy("y", "idx").agg(F.sum("v").alias("s")))
    counts = rows.groupBy("y").agg(F.count(F.lit(1)).alias("n_c"))
    feats = spark.range(num_features).select(F.col("id").cast("int").alias("idx"))
    grid = F.broadcast(lab).crossJoin(feats)
    cells = grid.join(sums, ["y", "idx"], "left").select("y", "label", "idx", F.coalesce("s", F.lit(0.0)).alias("s"))
    totals = cells.groupBy("y").agg(F.sum("s").alias("s_c"))
    coef = (cells.join(F.broadcast(totals), "y")
            .select("label", "idx", F.log((F.col("s") + alpha) / (F.col("s_c") + alpha * num_features)).alias("coef")))
    prior = (F.broadcast(lab).join(counts, "y", "left")
             .select("label", F.coalesce("n_c", F.lit(0)).alias("n_c")))
    prior = prior.select("label", F.lit(-1).alias("idx"),
                         F.log(F.col("n_c") / F.sum("n_c").over(Window.partitionBy()))
                         .alias("coef"))
    return coef.unionByName(prior)


def fit_naive_bayes(rows: DataFrame, labels: list[str], num_features: int, alpha: float = 0.1) -> LinearModel:
    table = naive_bayes_table(rows, labels, num_features, alpha)
    return LinearModel.from_rows(NAIVE_BAYES, [tuple(r) for r in table.collect()], num_features)


# ---------------------------------------------------------------------------------------
# Scoring


def _margin_fn(bc, key: str, keep: list[str]):
    def run(batches):
        coef, intercept = bc.value
        for batch in batches:
            n = batch.num_rows
            lengths, idx, vals = (a.to_numpy(zero_copy_only=False) for a in (
                batch.column("indices").value_lengths(), batch.column("indices").flatten(), batch.column("values").flatten()))
            m = _margins(lengths, idx, vals, coef, intercept).T
            cols = [batch.column(key)] + [batch.column(c) for c in keep]
            ends = np.arange(n + 1, dtype=np.int32) * m.shape[1]
            cols.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(m.ravel())))
            yield pa.RecordBatch.from_arrays(cols, names=[key, *keep, "margins"])

    return run


def margins(vectors: DataFrame, key: str, model: LinearModel, keep: list[str] | None = None) -> DataFrame:
    """(key, *keep, margins array<double>) in label order; no shuffle."""
    keep = keep or []
    spark = vectors.sparkSession
    bc = spark.sparkContext.broadcast((model.coef, model.intercept))
    fields = [vectors.schema[key]] + [vectors.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("margins", T.ArrayType(T.DoubleType()))])
    src = vectors.select(key, *keep, F.col("indices").cast("array<int>"), F.col("values").cast("array<double>"))
    return src.mapInArrow(_margin_fn(bc, key, keep), schema)


def softmax_expr(m):
    """Max-shifted softmax of an array of margins (finite for any margins)."""
    top = F.array_max(m)
    ex = F.transform(m, lambda x: F.exp(x - top))
    total = F.aggregate(ex, F.lit(0.0), lambda a, x: a + x)
    return F.transform(ex, lambda x: x / total)


def predicted_label_expr(m, labels: list[str]):
    """Label of the highest margin; the first (alphabetically smallest) on an exact tie."""
    pos = F.array_position(m, F.array_max(m))
    return F.element_at(F.array(*[F.lit(lab) for lab in labels]), pos.cast("int"))


def decision_scores(scored: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """(key, label, margin): one row per row and label."""
    lab = F.array(*[F.lit(l) for l in labels])
    return scored.select(key, F.inline(F.arrays_zip(lab.alias("label"), F.col("margins").alias("margin"))))


def softmax_scores(scored: DataFrame, key: str, labels: list[str]) -> DataFrame:
    """(key, label, score): softmax of the margins; scores of a row sum to 1."""
    lab = F.array(*[F.lit(l) for l in labels])
    return scored.select(key, F.inline(F.arrays_zip(lab.alias("label"), softmax_expr(F.col("margins")).alias("score"))))


def predictions(scored: DataFrame, key: str, labels: list[str], keep: list[str] | None = None,
                label_col: str = "predicted", with_confidence: bool = True) -> DataFrame:
    """(key, *keep, predicted[, confidence]); confidence is the softmax at the predicted class."""
    keep = keep or []
    m = F.col("margins")
    cols = [key, *keep, predicted_label_expr(m, labels).alias(label_col)]
    if with_confidence:
        cols.append(F.array_max(softmax_expr(m)).alias("confidence"))
    return scored.select(*cols)
