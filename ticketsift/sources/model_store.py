"""Storing a fitted text classifier as Parquet tables and loading it back.

A stored model is a folder of small tables:

* ``vocabulary``   - (term, idx, idf)
* ``categories``   - (column_name, category, idx), empty for text-only models
* ``coefficients`` - (label, idx, coef), every class x feature cell, idx -1 the intercept
* ``meta``         - one row: kind, task, num_features, vocab_size, seed, test_fraction
  and the split fingerprint (rows, hash sum) of the training table.

Every save writes a new folder and then points ``current`` to it, so a save that stops
half-way leaves no mixture of two models.
All tables are model-sized (bounded by the vocabulary cap times the classes), never
data-sized.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ticketsift.operators.models import LinearModel

PARTS = ("vocabulary", "categories", "coefficients", "meta")


@dataclass
class TextModel:
    """A linear classifier together with the feature tables it was fitted on."""

    model: LinearModel
    vocabulary: DataFrame
    vocab_size: int
    categories: DataFrame | None = None
    category_rows: int = 0
    category_columns: list[str] = field(default_factory=list)
    meta: dict = field(default_factory=dict)


def coefficient_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    """(label, idx, coef) for every class and feature, zeros included, idx -1 the intercept."""
    k, d = model.coef.shape
    labels = np.repeat(np.array(model.labels, dtype=object), d + 1)
    idx = np.tile(np.arange(-1, d, dtype=np.int32), k)
    values = np.concatenate([np.concatenate([[model.intercept[i]], model.coef[i]]) for i in range(k)])
    pdf = pd.DataFrame({"label": labels, "idx": idx, "coef": values.astype("float64")})
    return spark.createDataFrame(pdf, "label string, idx int, coef double")


def save_model(spark: SparkSession, tm: TextModel, path: str) -> None:
    """Write the model's tables in a new folder under ``path`` and make it the current one."""
    root, path = path, os.path.join(path, uuid.uuid4().hex)
    tm.vocabulary.select("term", "idx", "idf").write.mode("overwrite").parquet(os.path.join(path, "vocabulary"))
    cats = tm.categories if tm.categories is not None else spark.createDataFrame(
        [], "column_name string, category string, idx int")
    cats.select("column_name", "category", "idx").write.mode("overwrite").parquet(os.path.join(path, "categories"))
    coefficient_frame(spark, tm.model).write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    meta = {"kind": tm.model.kind, "num_features": tm.model.num_features, "vocab_size": tm.vocab_size,
            "category_rows": tm.category_rows, "category_columns": ",".join(tm.category_columns),
            "labels": "\u0001".join(tm.model.labels), "converged": tm.model.converged}
    meta.update({k: str(v) for k, v in tm.meta.items()})
    spark.createDataFrame([tuple(str(v) for v in meta.values())], ", ".join(f"`{k}` string" for k in meta)) \
        .write.mode("overwrite").parquet(os.path.join(path, "meta"))
    spark.createDataFrame([(os.path.basename(path),)], "folder string").write.mode("overwrite").parquet(os.path.join(root, "current"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def has_model(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved under ``path``."""
    return _exists(spark, os.path.join(path, "current", "_SUCCESS"))


def model_folder(spark: SparkSession, path: str) -> str:
    """The folder with the tables of the current model under ``path``."""
    if not has_model(spark, path):
        raise FileNotFoundError(f"no complete model at {path}; train it first")
    return os.path.join(path, spark.read.schema("folder string").parquet(os.path.join(path, "current")).first()["folder"])


def load_model(spark: SparkSession, path: str) -> TextModel:
    """Read the current model; raise FileNotFoundError if there is none or a table is missing."""
    path = model_folder(spark, path)
    missing = [p for p in PARTS if not _exists(spark, os.path.join(path, p))]
    if missing:
        raise FileNotFoundError(f"no complete model at {path}: missing {', '.join(missing)}; train it first")
    meta = spark.read.parquet(os.path.join(path, "meta")).first().asDict()
    num_features = int(meta["num_features"])
    rows = spark.read.parquet(os.path.join(path, "coefficients")).toPandas()
    labels = meta["labels"].split("\u0001") if meta["labels"] else []
    pos = {lab: i for i, lab in enumerate(labels)}
    if set(rows["label"]) != set(labels) or len(rows) != len(labels) * (num_features + 1):
        raise ValueError(f"model at {path} is incomplete: coefficient table does not cover every class and feature")
    coef = np.zeros((len(labels), num_features))
    intercept = np.zeros(len(labels))
    li = rows["label"].map(pos).to_numpy()
    idx = rows["idx"].to_numpy()
    vals = rows["coef"].to_numpy()
    inter = idx < 0
    intercept[li[inter]] = vals[inter]
    coef[li[~inter], idx[~inter]] = vals[~inter]
    model = LinearModel(meta["kind"], labels, coef, intercept)
    vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
    cat_cols = [c for c in meta["category_columns"].split(",") if c]
    cats = spark.read.parquet(os.path.join(path, "categories")) if cat_cols else None
    extra = {k: v for k, v in meta.items()
             if k not in ("kind", "num_features", "vocab_size", "category_rows", "category_columns", "labels", "converged")}
    return TextModel(model, vocab, int(meta["vocab_size"]), cats, int(meta["category_rows"]), cat_cols, extra)
