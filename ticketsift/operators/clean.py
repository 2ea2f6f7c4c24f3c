"""Validation, projection and cleaning of labelled text tables.

All operators are narrow (no shuffle) except ``drop_duplicate_rows``, which is one
hash aggregation over the data columns with map-side combining, so a hot group of
identical rows collapses before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketsift.functions.text import combine_text_expr, ustrip

UNKNOWN_CATEGORY = "unknown"


def validate_training_table(df: DataFrame, target: str, text_col: str, categories: Sequence[str]) -> DataFrame:
    """One row per check: target_not_feature, required_columns, text_not_null.

    Columns: check, violations, detail, passed. Absent columns are listed in the
    order text, categories, target. The null count is one pass over the text column.
    """
    features = [text_col, *categories]
    required = [text_col, *categories, target]
    absent = [c for c in required if c not in df.columns]
    leak = 1 if target in features else 0
    if text_col in df.columns:
        null_text = F.count_if(F.col(text_col).isNull()).cast("long")
    else:
        null_text = F.lit(0).cast("long")
    checks = F.array(
        F.struct(F.lit("target_not_feature").alias("check"), F.lit(leak).cast("long").alias("violations"),
                 F.lit("").alias("detail")),
        F.struct(F.lit("required_columns").alias("check"), F.lit(len(absent)).cast("long").alias("violations"),
                 F.lit(",".join(absent)).alias("detail")),
        F.struct(F.lit("text_not_null").alias("check"), null_text.alias("violations"), F.lit("").alias("detail")),
    )
    return (df.agg(checks.alias("c"))
            .select(F.inline("c"))
            .withColumn("passed", F.col("violations") == 0))


def raise_on_failed_checks(report: DataFrame) -> None:
    """Raise one error naming every failed check of a validation report."""
    failed = [r for r in report.collect() if not r["passed"]]
    if failed:
        parts = []
        for r in failed:
            part = f"{r['check']}: {r['violations']} violation(s)"
            if r["detail"]:
                part += f" ({r['detail']})"
            parts.append(part)
        raise ValueError("training table failed validation: " + "; ".join(parts))


def select_features(df: DataFrame, key: str, text_col: str, categories: Sequence[str], target: str) -> DataFrame:
    """Keep the key, model inputs and target as text; everything else (answers, tags) is dropped."""
    cols = [F.col(key)] + [F.col(c).cast("string").alias(c) for c in [text_col, *categories, target]]
    return df.select(*cols)


def fill_categories(df: DataFrame, key: str, categories: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace null categories with 'unknown'.

    Returns (filled rows, fill counts). The counts frame has one row per column
    (column_name, filled) computed in one aggregate pass.
    """
    filled = df.select(F.col(key), *[F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN_CATEGORY)).alias(c)
                                     for c in categories])
    counts = df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                       F.count_if(F.col(c).isNull()).cast("long").alias("filled"))
                              for c in categories]).alias("c")).select(F.inline("c"))
    return filled, counts


def fill_categories_expr(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(UNKNOWN_CATEGORY))


def fill_text(df: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
    """Null text becomes the empty string; other values are untouched."""
    return df.select(F.col(key), *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols])


def clean_labels(df: DataFrame, key: str, target: str, label: str = "label") -> DataFrame:
    """Drop rows with a null target and strip Unicode whitespace from the rest."""
    return df.where(F.col(target).isNotNull()).select(F.col(key), ustrip(F.col(target)).alias(label))


def combine_text(df: DataFrame, key: str, subject: str, body: str, out: str = "text") -> DataFrame:
    """Model text: strip(strip(subject) + ' ' + strip(body)), null parts as empty."""
    return df.select(F.col(key), combine_text_expr(subject, body).alias(out))


def drop_duplicate_rows(df: DataFrame, key: str, data_cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of rows equal in every data column (nulls equal).

    The kept row is the one with the smallest key. Grouping on the data columns
    themselves returns them unchanged; ``min`` combines map-side, so a group holding a
    large share of the table shrinks to one row per task before the shuffle.
    """
    cols = list(data_cols) if data_cols is not None else [c for c in df.columns if c != key]
    out = df.groupBy(*cols).agg(F.min(key).alias(key))
    return out.select(key, *cols)
