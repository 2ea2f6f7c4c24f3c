"""Profiling: shapes, nulls, distinct counts, distributions, top values, split markers.

Per-column statistics are computed in one pass: either one wide aggregate, or an
``unpivot`` to (column_name, value) followed by a grouped count. Ranks are computed
on aggregated tables, whose size is bounded by the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketsift.functions.text import ustrip

SPLIT_MARKERS = ("train", "test", "val", "validation", "dev")


def long_values(df: DataFrame, cols: Sequence[str], key: str | None = None) -> DataFrame:
    """Unpivot ``cols`` to rows (column_name, value) with every value as text."""
    ids = [key] if key else []
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return cast.unpivot(ids, list(cols), "column_name", "value")


def _with_share(counts: DataFrame, total: str = "total") -> DataFrame:
    return counts.withColumn("pct", F.try_divide(F.col("n") * 100.0, F.col(total)))


def row_funnel(df: DataFrame, key: str, target: str) -> DataFrame:
    """Rows raw, after whole-row deduplication, labelled, and dropped at each step.

    One aggregation over groups of identical data rows serves every count.
    """
    data_cols = [c for c in df.columns if c != key]
    groups = df.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("copies"))
    agg = groups.agg(
        F.sum("copies").cast("long").alias("raw_rows"),
        F.count(F.lit(1)).cast("long").alias("dedup_rows"),
        F.count_if(F.col(target).isNotNull()).cast("long").alias("labelled_rows"),
        F.count_if(F.col(target).isNotNull() & (ustrip(F.col(target)) == "")).cast("long").alias("blank_labels"),
    )
    return agg.select(
        F.coalesce("raw_rows", F.lit(0).cast("long")).alias("raw_rows"),
        F.lit(len(df.columns)).cast("int").alias("num_columns"),
        "dedup_rows",
        (F.coalesce("raw_rows", F.lit(0).cast("long")) - F.col("dedup_rows")).alias("duplicates_removed"),
        "labelled_rows",
        (F.col("dedup_rows") - F.col("labelled_rows")).alias("unlabelled_dropped"),
        "blank_labels",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, null count and null share, in one aggregate pass."""
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.count_if(F.col(f.name).isNull()).cast("long").alias("null_count"))
               for f in df.schema.fields]
    return (df.agg(F.array(*entries).alias("e"), F.count(F.lit(1)).alias("rows"))
            .select(F.inline("e"), "rows")
            .select("column_name", "data_type", "null_count",
                    F.try_divide(F.col("null_count") * 100.0, F.col("rows")).alias("null_pct")))


def cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (all-null gives 0)."""
    cols = list(cols) if cols is not None else df.columns
    distinct = (long_values(df, cols).where(F.col("value").isNotNull())
                .distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values")))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    return (F.broadcast(names).join(distinct, "column_name", "left")
            .orderBy("pos")
            .select("column_name", F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values")))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Count per distinct non-null value with the share of all rows (nulls stay in the denominator).

    Columns: value, n, pct, rank (by n descending, then value).
    """
    counts = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    w_all = Window.partitionBy()
    out = (counts.withColumn("total", F.sum("n").over(w_all))
           .where(F.col("value").isNotNull()))
    out = _with_share(out)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("value")))
    return out.select("value", F.col("n").cast("long").alias("n"), "pct", rank.alias("rank"))


def class_distribution(df: DataFrame, col: str) -> DataFrame:
    """Count and share of each value of a label, largest first."""
    return value_counts(df, col)


def label_domain(labels: DataFrame, label: str = "label") -> DataFrame:
    """Sorted distinct labels numbered from 0; this order fixes matrices and reports."""
    return (labels.select(label).distinct()
            .withColumn("label_idx", (F.row_number().over(Window.orderBy(label)) - 1).cast("int")))


def top_values(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The k most frequent non-null values of each column, ties by value; rank from 1."""
    counts = (long_values(df, cols).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n")))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", "n"))


def detect_split_columns(df: DataFrame, markers: Sequence[str] = SPLIT_MARKERS) -> DataFrame:
    """Flag columns holding a whole value that, lower-cased, is a split marker."""
    entries = [F.struct(F.lit(c).alias("column_name"),
                        F.count_if(F.lower(F.col(c).cast("string")).isin(list(markers))).cast("long")
                        .alias("matching_rows"))
               for c in df.columns]
    return (df.agg(F.array(*entries).alias("e"), F.count(F.lit(1)).alias("rows"))
            .select(F.inline("e"), "rows")
            .select("column_name", (F.col("matching_rows") > 0).alias("flagged"), "matching_rows",
                    F.try_divide(F.col("matching_rows") * 100.0, F.col("rows")).alias("match_pct")))


def preview_examples(df: DataFrame, key: str, subject: str, body: str, extra: Sequence[str], n: int = 5,
                     subject_chars: int = 80, body_chars: int = 120) -> DataFrame:
    """First n rows with a body, by key, cut for display; a null subject shows as 'nan'."""
    return (df.where(F.col(body).isNotNull())
            .select(key,
                    F.coalesce(F.substring(subject, 1, subject_chars), F.lit("nan")).alias("subject_preview"),
                    F.substring(body, 1, body_chars).alias("body_preview"), *extra)
            .orderBy(key).limit(n))


def preview_leakage(df: DataFrame, key: str, answer: str, target: str, n: int = 3, chars: int = 100) -> DataFrame:
    """First n rows having both an answer and a label, answer cut to ``chars`` characters."""
    return (df.where(F.col(answer).isNotNull() & F.col(target).isNotNull())
            .select(key, target, F.substring(answer, 1, chars).alias("answer_preview"))
            .orderBy(key).limit(n))
