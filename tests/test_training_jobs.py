"""Stored models: found again, missing, out of date; and reports that read back."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketsift.operators import audit, models
from ticketsift.plans import training


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    """A copy of the smallest tables that a test may change; two labels differ only in case."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("tickets", "training_configs", "ticket_arrivals"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        if name == "tickets":
            table = table.withColumn("type", F.when(F.col("ticket_id") % 9 == 0, "incident").otherwise(F.col("type")))
        table.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_missing_model_is_an_error(spark, tables):
    with pytest.raises(FileNotFoundError, match="train it first"):
        training.evaluate_saved_queue_model(spark, tables)


def test_scoring_uses_the_stored_model(spark, tables, monkeypatch):
    training.train_queue_model(spark, tables)
    training._QUEUE_RUNS.clear()  # as in a new session
    monkeypatch.setattr(training, "run_queue_training", lambda *_: pytest.fail("trained again"))
    assert training.predict_ticket_queues(spark, tables).count() > 0
    assert training.evaluate_queue_model(spark, tables).count() == 1
    report = training.evaluation_report(spark, tables).first()
    assert report.target == "queue" and report.seed is not None and {c.label for c in report.per_class} <= set(report.class_labels)
    tickets = spark.read.parquet(os.path.join(tables, "tickets.parquet"))
    tickets.limit(1).withColumn("ticket_id", F.lit(-1).cast("long")).write.mode("append").parquet(os.path.join(tables, "tickets.parquet"))
    with pytest.raises(ValueError, match="changed"):
        training.evaluate_queue_model(spark, tables)


def test_training_report_keeps_labels_that_differ_in_case(spark, tables):
    report = training.training_report(spark, tables).first()
    assert {"Incident", "incident"} <= {c.label for c in report.class_counts}
    assert {"Incident", "incident"} <= {c.label for c in report.per_class}


def test_registered_fit_reaches_its_optimum(spark, tables):
    fitted = training._all_rows_model(spark, tables, models.LOGISTIC)
    vectors, labels = training.labelled_features(spark, tables)
    weights = {r.label: r.weight for r in training.features.balanced_class_weights(vectors.vectors, "label").collect()}
    rows = models.design_rows(vectors.vectors, "label", labels, weights, partitions=40)
    _, slope, free = models._distributed_loss_grad(models.pack_rows(rows), models.LOGISTIC, 1.0, fitted.coef, fitted.intercept)
    assert np.abs(slope + fitted.coef).max() < 1e-3
    assert np.abs(free).max() < 1e-3


def test_chi_square_of_large_counts(spark, monkeypatch):
    cells = spark.createDataFrame([("f", v, lab, 4_000_000_000) for v in "ab" for lab in "xy"], "feature string, value string, label string, o long")
    monkeypatch.setattr(audit, "contingency_counts", lambda *_: cells)
    row = audit.chi_square_independence(cells, ["f"], "label").first()
    assert (row.n, round(row.chi2, 3), row.dof) == (16_000_000_000, 0.0, 1)
