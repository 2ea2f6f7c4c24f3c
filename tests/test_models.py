import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketsift.operators import features, models
from ticketsift.sources.model_store import TextModel, load_model, save_model

# Made-up labelled texts for the test.
TEXTS = [
    (1, "a", "printer jam again printer"), (2, "a", "printer offline"), (3, "a", "jam in the printer tray"),
    (4, "b", "invoice amount wrong"), (5, "b", "refund the invoice"), (6, "b", "billing invoice question"),
    (7, "c", "password reset please"), (8, "c", "cannot login password"), (9, "c", "login locked reset"),
    (10, "a", "printer"), (11, "b", ""), (12, "c", "Über-login Passwort"),
]


@pytest.fixture(scope="module")
def design(spark):
    df = spark.createDataFrame(TEXTS, "ticket_id long, label string, text string")
    bags = features.term_bags(df, "ticket_id", "text", extra=["label"])
    vocab = features.fit_text_vocabulary(bags, 50)
    v = vocab.count()
    vectors = features.tfidf_vectors(bags, "ticket_id", vocab, 50, extra=["label"]).cache()
    rows = vectors.orderBy("ticket_id").collect()
    labels = sorted({t[1] for t in TEXTS})
    x = np.zeros((len(rows), v))
    for i, r in enumerate(rows):
        x[i, r["indices"]] = r["values"]
    y = np.array([labels.index(r["label"]) for r in rows])
    return vectors, vocab, v, labels, x, y


def test_row_norms_are_one_or_zero(design):
    _, _, _, _, x, _ = design
    norms = np.linalg.norm(x, axis=1)
    assert all(abs(n - 1) < 1e-9 or n == 0 for n in norms)
    assert (norms == 0).sum() == 1


def _weights(y, k):
    counts = np.bincount(y, minlength=k)
    return len(y) / (k * counts[y])


def test_logistic_gradient_vanishes(design):
    vectors, _, v, labels, x, y = design
    k = len(labels)
    w = _weights(y, k)
    rows = models.design_rows(vectors, "label", labels, dict(zip(labels, len(y) / (k * np.bincount(y)))))
    m = models.fit_logistic(rows, labels, v, 1.0, max_iter=500, gtol=1e-8)
    z = x @ m.coef.T + m.intercept
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(y)), y] -= 1
    g_w = (w[:, None] * p).T @ x + m.coef
    g_b = (w[:, None] * p).sum(axis=0)
    assert np.abs(g_w).max() < 1e-5 and np.abs(g_b).max() < 1e-5


def test_squared_hinge_svm_gradient_vanishes(design):
    vectors, _, v, labels, x, y = design
    rows = models.design_rows(vectors, "label", labels)
    m = models.fit_linear_svm(rows, labels, v, 1.0, max_iter=500, gtol=1e-8)
    for c in range(len(labels)):
        s = np.where(y == c, 1.0, -1.0)
        h = np.maximum(0, 1 - s * (x @ m.coef[c] + m.intercept[c]))
        g_w = m.coef[c] - 2 * (s * h) @ x
        g_b = m.intercept[c] - 2 * (s * h).sum()
        assert np.abs(g_w).max() < 1e-5 and abs(g_b) < 1e-5


@pytest.mark.parametrize("kind", [models.LOGISTIC, models.LINEAR_SVM])
def test_fit_needs_few_passes(spark, kind, monkeypatch):
    """Many rows against a penalty of one: common and rare columns, and labels that overlap."""
    rng = np.random.default_rng(7)
    columns = [np.unique((200 * rng.random(12) ** 3).astype(int)) for _ in range(3000)]
    data = [(int(c.sum() + rng.integers(40)) % 90 // 30, 20.0, c.tolist(), [1 / math.sqrt(len(c))] * len(c)) for c in columns]
    rows = models.persist_rows(spark.createDataFrame(data, "y int, w double, indices array<int>, values array<double>"))
    passes, total = [], models.RDD.treeReduce
    monkeypatch.setattr(models.RDD, "treeReduce", lambda *a, **b: passes.append(1) or total(*a, **b))
    fit = models.fit_logistic if kind == models.LOGISTIC else models.fit_linear_svm
    found = fit(rows, ["a", "b", "c"], 200, gtol=3e-4, ftol=0.0)
    assert found.converged and len(passes) < 150


@pytest.mark.parametrize("kind, most", [(models.LOGISTIC, 140), (models.LINEAR_SVM, 180)])
def test_fit_needs_few_passes_for_terms_that_go_together(spark, kind, most, monkeypatch):
    """Made-up rows of phrases, each six columns wide, and of rare columns."""
    rng, data = np.random.default_rng(3), []
    for _ in range(3000):
        phrases = np.unique((60 * rng.random(5) ** 2).astype(int))
        columns = np.unique(np.concatenate([(phrases[:, None] * 6 + np.arange(6)).ravel(), 360 + rng.integers(0, 400, 3)]))
        data.append((int(phrases.sum() + rng.integers(30)) % 90 // 30, 200.0, columns.tolist(), [1 / math.sqrt(len(columns))] * len(columns)))
    rows = models.persist_rows(spark.createDataFrame(data, "y int, w double, indices array<int>, values array<double>"))
    passes, total = [], models.RDD.treeReduce
    monkeypatch.setattr(models.RDD, "treeReduce", lambda *a, **b: passes.append(1) or total(*a, **b))
    fit = models.fit_logistic if kind == models.LOGISTIC else models.fit_linear_svm
    found = fit(rows, ["a", "b", "c"], 760, gtol=3e-4, ftol=0.0)
    assert found.converged and len(passes) < most


def test_driver_inverts_small_matrices_however_many_rows(spark, monkeypatch):
    rng = np.random.default_rng(5)
    data = [(int(rng.integers(2)), 1.0, np.unique(rng.integers(0, 50, 4)).tolist()) for _ in range(12_000)]
    rows = spark.createDataFrame([(y, w, c, [0.5] * len(c)) for y, w, c in data], "y int, w double, indices array<int>, values array<double>")
    sizes, invert = [], np.linalg.inv
    monkeypatch.setattr(np.linalg, "inv", lambda a: sizes.append(len(a)) or invert(a))
    assert models.fit_logistic(models.persist_rows(rows), ["a", "b"], 50, gtol=3e-4, ftol=0.0).converged
    assert 0 < max(sizes) < 1300


def test_naive_bayes_closed_form(design):
    vectors, _, v, labels, x, y = design
    rows = models.design_rows(vectors, "label", labels)
    m = models.fit_naive_bayes(rows, labels, v, 0.1)
    for c in range(len(labels)):
        s = x[y == c].sum(axis=0)
        assert np.allclose(m.coef[c], np.log((s + 0.1) / (s.sum() + 0.1 * v)))
        assert math.isclose(m.intercept[c], math.log((y == c).sum() / len(y)))


def test_scores_softmax_and_ties(spark, design):
    vectors, _, v, labels, x, _ = design
    coef = np.zeros((len(labels), v))
    coef[1, :] = 1.0
    m = models.LinearModel(models.NAIVE_BAYES, labels, coef, np.zeros(len(labels)))
    scored = models.margins(vectors, "ticket_id", m)
    preds = {r["ticket_id"]: r["predicted"] for r in models.predictions(scored, "ticket_id", labels).collect()}
    # The empty text has equal margins everywhere, so the first label wins.
    assert preds[11] == "a" and preds[1] == "b"
    soft = models.softmax_scores(scored, "ticket_id", labels).groupBy("ticket_id").agg(F.sum("score").alias("s"))
    assert all(abs(r["s"] - 1) < 1e-12 for r in soft.collect())
    big = spark.createDataFrame([([1000.0, -1000.0, 0.0],)], "m array<double>")
    vals = big.select(models.softmax_expr(F.col("m")).alias("p")).first()["p"]
    assert abs(vals[0] - 1) < 1e-12 and all(math.isfinite(p) for p in vals)


def test_save_and_load_round_trip(spark, design, tmp_path):
    vectors, vocab, v, labels, _, _ = design
    rows = models.design_rows(vectors, "label", labels)
    m = models.fit_naive_bayes(rows, labels, v, 0.1)
    path = str(tmp_path / "model")
    save_model(spark, TextModel(m, vocab, v, meta={"seed": 42}), path)
    back = load_model(spark, path)
    assert back.model.labels == labels and np.allclose(back.model.coef, m.coef)
    assert np.allclose(back.model.intercept, m.intercept) and back.meta["seed"] == "42"
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
