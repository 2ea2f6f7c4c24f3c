"""Seeded, repeatable stratified train/test split with exact per-class quotas.

Quotas: n_test = ceil(f * N), n_train = N - n_test; class c gets floor(n_c * n_train / N)
training rows and the leftover places go to the largest fractional remainders (ties by
label). Within a class, rows are ordered by md5(seed ':' key) and then key; the first
quota rows train. The order depends only on the seed and the key, so the split is the
same whatever the input order or partitioning.

A window over the label alone would put a whole class in one task, and one class may
hold a third of the table. Instead rows are counted per (label, hash bucket) - a small
table - the bucket where each class's quota ends is found there, and only rows of that
one boundary bucket per class are ranked. Everything else is decided by a broadcast
join of K rows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 4


def class_quotas(counts: dict[str, int], test_fraction: float) -> dict[str, int]:
    """Training rows per class under the largest-remainder rule."""
    n = sum(counts.values())
    k = len(counts)
    if n == 0:
        raise ValueError("cannot split an empty table")
    n_test = math.ceil(Fraction(test_fraction).limit_denominator(10**9) * n)
    n_train = n - n_test
    small = sorted(c for c, v in counts.items() if v < 2)
    if small:
        raise ValueError(f"classes with fewer than 2 rows cannot be stratified: {small}")
    if n_test < k or n_train < k:
        raise ValueError(f"each side needs at least {k} rows (one per class); got train={n_train}, test={n_test}")
    quotas = {c: (v * n_train) // n for c, v in counts.items()}
    left = n_train - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas


def order_hash(key_col, seed: int):
    """Seeded per-row order: md5 of '<seed>:<key>' as hex text."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.2, seed: int = 42,
                     side: str = "side") -> DataFrame:
    """Add a ``side`` column ('train' / 'test') to every row of ``df``.

    Only class counts (K numbers) reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if None in counts:
        raise ValueError("labels must not be null before splitting")
    quotas = class_quotas(counts, test_fraction)
    spark = df.sparkSession
    h = order_hash(F.col(key), seed)
    hashed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, BUCKET_HEX_DIGITS))
    buckets = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    quota_df = spark.createDataFrame(list(quotas.items()), f"`{label}` string, _quota long")
    wcum = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (buckets.join(F.broadcast(quota_df), label)
           .withColumn("_upto", F.sum("_n").over(wcum))
           .withColumn("_before", F.col("_upto") - F.col("_n")))
    # The bucket in which the class quota is reached (at most one per class).
    boundary = (cum.where((F.col("_before") < F.col("_quota")) & (F.col("_upto") >= F.col("_quota")))
                .select(label, F.col("_b").alias("_bb"), "_before", "_quota"))
    tagged = hashed.join(F.broadcast(boundary), label, "left")
    inside = tagged.where(F.col("_b") == F.col("_bb"))
    outside = tagged.where(F.col("_bb").isNull() | (F.col("_b") != F.col("_bb")))
    w = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = inside.withColumn(side, F.when(F.col("_before") + F.row_number().over(w) <= F.col("_quota"),
                                            F.lit("train")).otherwise(F.lit("test")))
    # No boundary means a quota of 0: every row of the class is test.
    rest = outside.withColumn(side, F.when(F.col("_bb").isNotNull() & (F.col("_b") < F.col("_bb")),
                                           F.lit("train")).otherwise(F.lit("test")))
    cols = [*df.columns, side]
    return ranked.select(*cols).unionByName(rest.select(*cols))


def deal_folds(df: DataFrame, key: str, label: str, folds: int = 5, fold: str = "fold", range_rows: int = 1 << 20) -> DataFrame:
    """Add each row's ``fold``: its number within its label by ascending ``key``, from 0, modulo ``folds``.

    A label may hold a third of all rows, so no window covers a whole label. Rows are numbered within
    ranges of about ``range_rows`` keys, and a small table tells how many rows of a label lie in earlier
    ranges. Where the ranges end has no influence on the numbers.
    """
    ranges = -(-df.count() // range_rows)
    ends = df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    placed = df.withColumn("_range", F.lit(0.0))
    if ends:
        splits = [-math.inf, *sorted(set(ends)), math.inf]
        placed = Bucketizer(splits=splits, inputCol="_key", outputCol="_range").transform(
            df.withColumn("_key", F.col(key).cast("double"))).drop("_key")
    earlier = Window.partitionBy(label).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        label, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(label, "_range").orderBy(key)) - 1
    return placed.withColumn("_number", number).join(before, [label, "_range"]).select(
        *df.columns, F.pmod(F.col("_before") + F.col("_number"), F.lit(folds)).cast("int").alias(fold))


def split_summary(split: DataFrame, label: str, side: str = "side") -> DataFrame:
    """Per side: size and share of all rows (label null); per side and label: count and share of the side."""
    per_label = split.groupBy(side, label).agg(F.count(F.lit(1)).cast("long").alias("n"))
    sides = per_label.groupBy(side).agg(F.sum("n").cast("long").alias("n"))
    total = sides.agg(F.sum("n").alias("total"))
    side_rows = (sides.crossJoin(total)
                 .select(side, F.lit(None).cast("string").alias(label), "n",
                         F.try_divide(F.col("n") * 100.0, F.col("total")).alias("pct")))
    label_rows = (per_label.join(sides.withColumnRenamed("n", "side_n"), side)
                  .select(side, label, "n", F.try_divide(F.col("n") * 100.0, F.col("side_n")).alias("pct")))
    return side_rows.unionByName(label_rows)


def split_fingerprint(split: DataFrame, key: str, label: str, side: str = "side") -> DataFrame:
    """Order-independent fingerprint of (key, label, side): row count and a sum of row hashes."""
    h = F.xxhash64(F.col(key), F.col(label), F.col(side))
    return split.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                     F.sum(h.cast("decimal(38,0)")).cast("string").alias("hash_sum"))
