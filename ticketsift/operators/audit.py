"""Data-quality audit of a labelled text table: templating, duplicates, balance, independence.

These operators answer "is this table fit to train a classifier on?": how much of the
text is boilerplate, whether labels are balanced, and whether any feature carries
information about the label at all. Each is one or two aggregations; anything ranked
or cross-tabulated is computed on aggregated tables whose size is bounded by the
number of distinct values, never on data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketsift.functions.stats import chi2_pvalue
from ticketsift.functions.text import ustrip

# A template token: a left brace, one or more letters, digits or underscores, a right brace.
PLACEHOLDER_PATTERN = r"\{[\p{L}\p{N}_]+\}"
# Sentence fragments are separated by runs of '.', '!', '?' or newline.
FRAGMENT_SPLIT = r"[.!?\n]+"


def _pct(num, den):
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))


def text_length_stats(df: DataFrame, text: str) -> DataFrame:
    """Rows, mean/min/max length in code points, distinct texts and their share."""
    t = F.col(text)
    return (df.where(t.isNotNull())
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.avg(F.length(t)).alias("mean_chars"),
                 F.min(F.length(t)).cast("int").alias("min_chars"),
                 F.max(F.length(t)).cast("int").alias("max_chars"),
                 F.count_distinct(t).cast("long").alias("distinct_texts"))
            .withColumn("distinct_pct", _pct(F.col("distinct_texts"), F.col("rows"))))


def _count_occurrences(text, literal: str):
    """Non-overlapping occurrences of a literal substring (0 for null text)."""
    n = F.length(F.lit(literal))
    return F.coalesce(F.floor((F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))) / n),
                      F.lit(0)).cast("long")


def boilerplate_rate(df: DataFrame, text: str, phrases: Sequence[str], prefixes: Sequence[str]) -> DataFrame:
    """Rows and occurrences of stock phrases and openings, case-sensitive, in one pass.

    A phrase counts rows containing it and non-overlapping occurrences; a prefix counts
    rows starting with it. Shares are of all rows, null text included.
    """
    t = F.col(text)
    entries = []
    for p in phrases:
        has = F.coalesce(t.contains(p), F.lit(False))
        entries.append(F.struct(F.lit("phrase").alias("kind"), F.lit(p).alias("pattern"),
                                F.count_if(has).cast("long").alias("rows"),
                                F.sum(_count_occurrences(t, p)).cast("long").alias("occurrences")))
    for p in prefixes:
        starts = F.coalesce(t.startswith(p), F.lit(False))
        entries.append(F.struct(F.lit("prefix").alias("kind"), F.lit(p).alias("pattern"),
                                F.count_if(starts).cast("long").alias("rows"),
                                F.count_if(starts).cast("long").alias("occurrences")))
    return (df.agg(F.array(*entries).alias("e"), F.count(F.lit(1)).alias("total"))
            .select(F.inline("e"), "total")
            .select("kind", "pattern", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
                    F.coalesce("occurrences", F.lit(0).cast("long")).alias("occurrences"),
                    _pct(F.coalesce("rows", F.lit(0)), F.col("total")).alias("pct")))


def placeholder_rate(df: DataFrame, text: str, pattern: str = PLACEHOLDER_PATTERN) -> DataFrame:
    """Rows holding each distinct template token, plus '*' for rows holding any; share of all rows.

    Tokens are deduplicated within a row before the shuffle, so a row counts once per token.
    """
    per_row = df.select(F.array_distinct(F.regexp_extract_all(F.col(text), F.lit(pattern), 0)).alias("toks"))
    total = per_row.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.size("toks") > 0).alias("any_rows"))
    tokens = per_row.select(F.explode("toks").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
    anyrow = total.select(F.lit("*").alias("token"), F.col("any_rows").alias("rows"))
    return (tokens.unionByName(anyrow).crossJoin(total.select("total"))
            .select("token", F.col("rows").cast("long").alias("rows"),
                    _pct(F.col("rows"), F.col("total")).alias("pct")))


def fragments(df: DataFrame, text: str, min_chars: int = 15, extra: Sequence[str] = ()) -> DataFrame:
    """One row per sentence fragment occurrence: split, strip Unicode whitespace, keep long pieces."""
    pieces = df.where(F.col(text).isNotNull()).select(
        *extra, F.explode(F.split(F.col(text), FRAGMENT_SPLIT)).alias("raw"))
    return (pieces.select(*extra, ustrip(F.col("raw")).alias("fragment"))
            .where(F.length("fragment") >= min_chars))


def top_fragments(df: DataFrame, text: str, k: int = 20, min_chars: int = 15) -> DataFrame:
    """The k most repeated fragments (count desc, fragment asc), ranked from 1.

    The count is a partial-aggregated group-by; ``orderBy().limit()`` plans as a
    top-k, so only k rows per task reach the final sort.
    """
    counts = fragments(df, text, min_chars).groupBy("fragment").agg(F.count(F.lit(1)).cast("long").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("fragment")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("fragment"))).cast("int").alias("rank"),
                      "fragment", "n")


def fragment_class_spread(df: DataFrame, text: str, target: str, k: int = 20, min_chars: int = 15) -> DataFrame:
    """How each top fragment's occurrences spread over the label values (zero cells included).

    Fragments are counted once per label; the k top ones are picked from those counts.
    """
    counts = (fragments(df, text, min_chars, extra=[target]).groupBy("fragment", target)
              .agg(F.count(F.lit(1)).cast("long").alias("n")))
    top = F.broadcast(counts.groupBy("fragment").agg(F.sum("n").alias("all_n"))
                      .orderBy(F.desc("all_n"), F.asc("fragment")).limit(k).select("fragment"))
    labels = df.select(target).distinct()
    grid = top.crossJoin(F.broadcast(labels))
    w = Window.partitionBy("fragment")
    return (grid.join(counts, ["fragment", target], "left")
            .select("fragment", target, F.coalesce("n", F.lit(0).cast("long")).alias("n"))
            .withColumn("pct", _pct(F.col("n"), F.sum("n").over(w))))


def contingency_counts(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """(feature, value, label, o) over rows where both feature and label are non-null."""
    long = (df.select(F.col(target).cast("string").alias("label"), *[F.col(c).cast("string").alias(c) for c in features])
            .unpivot(["label"], list(features), "feature", "value"))
    return (long.where(F.col("value").isNotNull() & F.col("label").isNotNull())
            .groupBy("feature", "value", "label").agg(F.count(F.lit(1)).cast("long").alias("o")))


def chi_square_independence(df: DataFrame, features: Sequence[str], target: str, alpha: float = 0.05) -> DataFrame:
    """Pearson chi-square test of each feature against the label, without continuity correction.

    chi2 = N * (sum O^2 / (row * col) - 1) sums over observed cells only, which is the
    same as counting empty cells as observed 0. The p-value is computed on one row per
    feature.
    """
    cells = contingency_counts(df, features, target)
    by_value = cells.groupBy("feature", "value").agg(F.sum("o").alias("row_n"))
    by_label = cells.groupBy("feature", "label").agg(F.sum("o").alias("col_n"))
    joined = cells.join(by_value, ["feature", "value"]).join(by_label, ["feature", "label"])
    per_feature = joined.groupBy("feature").agg(
        F.sum("o").cast("long").alias("n"),
        F.sum(F.col("o") / F.col("row_n") * (F.col("o") / F.col("col_n"))).alias("s"),
        F.count_distinct("value").alias("r"),
        F.count_distinct("label").alias("c"))
    out = per_feature.select(
        "feature", "n", (F.col("n") * (F.col("s") - 1.0)).alias("chi2"),
        ((F.col("r") - 1) * (F.col("c") - 1)).cast("int").alias("dof"))
    out = out.withColumn("chi2", F.greatest(F.col("chi2"), F.lit(0.0)))
    out = out.withColumn("p_value", chi2_pvalue(F.col("chi2"), F.col("dof")))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (names.join(out, "feature", "left")
            .select("feature", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                    F.coalesce("chi2", F.lit(0.0)).alias("chi2"), F.coalesce("dof", F.lit(0)).alias("dof"),
                    F.coalesce("p_value", F.lit(1.0)).alias("p_value"))
            .withColumn("independent", F.col("p_value") > alpha))


def crosstab_row_pct(df: DataFrame, row: str, col: str) -> DataFrame:
    """Share of each ``col`` value within each ``row`` value over the full grid, and its
    distance from an even split 100 / K (K = distinct ``col`` values)."""
    clean = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = clean.groupBy(row, col).agg(F.count(F.lit(1)).cast("long").alias("n")).cache()
    rows = counts.select(row).distinct()
    cols = counts.select(col).distinct()
    k = F.count(F.lit(1)).over(Window.partitionBy(row))
    grid = rows.crossJoin(F.broadcast(cols))
    full = (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce("n", F.lit(0).cast("long")).alias("n")))
    w = Window.partitionBy(row)
    return (full.withColumn("row_pct", _pct(F.col("n"), F.sum("n").over(w)))
            .withColumn("deviation", F.col("row_pct") - F.lit(100.0) / k))


def numeric_by_class(df: DataFrame, value: str, target: str) -> DataFrame:
    """n, mean, sample standard deviation, min and max per label, and the spread of the means."""
    v = F.col(value)
    stats = (df.groupBy(target)
             .agg(F.count(v).cast("long").alias("n"), F.avg(v).alias("mean"),
                  F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("stddev"),
                  F.min(v).alias("min"), F.max(v).alias("max")))
    w = Window.partitionBy()
    return stats.withColumn("means_spread", F.max("mean").over(w) - F.min("mean").over(w))


def samples_per_class(df: DataFrame, key: str, text: str, target: str, n: int = 3) -> DataFrame:
    """The n rows with the smallest key and non-null text per label, numbered from 1.

    A rank filter over a window is planned with a partial group limit before the
    shuffle, so a label holding a third of the table moves at most n rows per task.
    """
    w = Window.partitionBy(target).orderBy(key)
    return (df.where(F.col(text).isNotNull()).select(target, key, text)
            .withColumn("sample_no", F.row_number().over(w).cast("int"))
            .where(F.col("sample_no") <= n)
            .select(target, "sample_no", key, text))


def duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """Whole-row duplicates ('*', nulls equal) and per-column distinct/duplicate counts."""
    cols = [c for c in df.columns if c != key]
    star = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .agg(F.count(F.lit(1)).cast("long").alias("distinct_values"), F.sum("copies").cast("long").alias("rows"))
            .select(F.lit("*").alias("column_name"), "distinct_values",
                    (F.col("rows") - F.col("distinct_values")).alias("duplicates")))
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull()))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    per_col = per_value.groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values"),
                                                   F.sum("c").cast("long").alias("non_null"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    per_col = (names.join(per_col, "column_name", "left")
               .select("column_name", F.coalesce("distinct_values", F.lit(0).cast("long")).alias("distinct_values"),
                       (F.coalesce("non_null", F.lit(0).cast("long"))
                        - F.coalesce("distinct_values", F.lit(0).cast("long"))).alias("duplicates")))
    return star.unionByName(per_col)


def missingness_by_group(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Rows, null count and null share of each column per group, in one aggregation."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).cast("long").alias("nulls"))
               for c in cols]
    return (df.groupBy(by).agg(F.count(F.lit(1)).cast("long").alias("rows"), F.array(*entries).alias("e"))
            .select(by, "rows", F.inline("e"))
            .select(by, "column_name", "rows", "nulls", _pct(F.col("nulls"), F.col("rows")).alias("null_pct")))


def class_balance(df: DataFrame, col: str, name: str, max_ratio: float = 1.5) -> DataFrame:
    """Number of classes, largest and smallest class and their ratio; balanced if ratio <= max_ratio."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return (counts.agg(F.count(F.lit(1)).cast("int").alias("num_classes"),
                       F.max("n").cast("long").alias("max_count"), F.min("n").cast("long").alias("min_count"))
            .select(F.lit(name).alias("label_column"), "num_classes", "max_count", "min_count",
                    F.try_divide(F.col("max_count").cast("double"), F.col("min_count").cast("double")).alias("ratio"))
            .withColumn("balanced", F.col("ratio") <= max_ratio))

