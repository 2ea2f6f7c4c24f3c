"""Data-quality audit of the templated customer-case table.

The question these jobs answer is whether the case table can train a ticket-type
classifier at all: how templated the descriptions are, whether rows repeat, which
columns are only filled for some statuses, how balanced the labels are, and whether
any case attribute carries information about the ticket type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.operators import audit, profile
from ticketsift.sources.tables import read_table

KEY = "case_id"
TEXT = "ticket_description"
TARGET = "ticket_type"
STOCK_PHRASES = ["Please tell me what to do next"]
STOCK_PREFIXES = ["I need help with my"]
TESTED_FEATURES = ["product_purchased", "ticket_subject", "ticket_channel", "ticket_priority", "ticket_status",
                   "customer_gender"]
SPARSE_COLUMNS = ["resolution", "first_response_time", "time_to_resolution", "customer_satisfaction_rating"]


def cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "support_cases")


def text_length_stats(spark: SparkSession, root: str) -> DataFrame:
    return audit.text_length_stats(cases(spark, root), TEXT)


def boilerplate_rate(spark: SparkSession, root: str) -> DataFrame:
    return audit.boilerplate_rate(cases(spark, root), TEXT, STOCK_PHRASES, STOCK_PREFIXES)


def placeholder_rate(spark: SparkSession, root: str) -> DataFrame:
    return audit.placeholder_rate(cases(spark, root), TEXT)


def top_fragments(spark: SparkSession, root: str) -> DataFrame:
    return audit.top_fragments(cases(spark, root), TEXT, 20, 15)


def fragment_class_spread(spark: SparkSession, root: str) -> DataFrame:
    return audit.fragment_class_spread(cases(spark, root), TEXT, TARGET, 20, 15)


def chi_square_independence(spark: SparkSession, root: str) -> DataFrame:
    return audit.chi_square_independence(cases(spark, root), TESTED_FEATURES, TARGET)


def crosstab_row_pct(spark: SparkSession, root: str) -> DataFrame:
    return audit.crosstab_row_pct(cases(spark, root), "ticket_channel", TARGET)


def numeric_by_class(spark: SparkSession, root: str) -> DataFrame:
    return audit.numeric_by_class(cases(spark, root), "customer_age", TARGET)


def samples_per_class(spark: SparkSession, root: str) -> DataFrame:
    return audit.samples_per_class(cases(spark, root), KEY, TEXT, TARGET, 3)


def duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_summary(cases(spark, root), KEY)


def missingness_by_group(spark: SparkSession, root: str) -> DataFrame:
    return audit.missingness_by_group(cases(spark, root), SPARSE_COLUMNS, "ticket_status")


def audit_case_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Every audit finding as one long table (section, item, metric, value).

    Sections: shape, missing, balance, duplicates, length, boilerplate, placeholders,
    fragments, independence, age_by_type. Each section is one of the audit operators;
    all of them are aggregates, so the table is small whatever the input size.
    """
    df = cases(spark, root)

    def rows(section: str, frame: DataFrame, item, metrics: list[str]) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                            for m in metrics])
        return frame.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                            F.inline(entries))

    shape = df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"))
    parts = [
        rows("shape", shape, F.lit("support_cases"), ["rows", "columns"]),
        rows("missing", profile.null_profile(df), F.col("column_name"), ["null_count", "null_pct"]),
        rows("missing_by_status", audit.missingness_by_group(df, SPARSE_COLUMNS, "ticket_status"),
             F.concat_ws("/", "ticket_status", "column_name"), ["rows", "nulls", "null_pct"]),
        rows("balance", audit.class_balance(df, TARGET, TARGET).unionByName(
            audit.class_balance(df, "ticket_subject", "ticket_subject")),
             F.col("label_column"), ["num_classes", "max_count", "min_count", "ratio", "balanced"]),
        rows("duplicates", audit.duplicate_summary(df, KEY), F.col("column_name"), ["distinct_values", "duplicates"]),
        rows("length", audit.text_length_stats(df, TEXT), F.lit(TEXT),
             ["rows", "mean_chars", "min_chars", "max_chars", "distinct_texts", "distinct_pct"]),
        rows("boilerplate", audit.boilerplate_rate(df, TEXT, STOCK_PHRASES, STOCK_PREFIXES),
             F.concat_ws(":", "kind", "pattern"), ["rows", "occurrences", "pct"]),
        rows("placeholders", audit.placeholder_rate(df, TEXT), F.col("token"), ["rows", "pct"]),
        rows("fragments", audit.top_fragments(df, TEXT, 20, 15), F.col("fragment"), ["rank", "n"]),
        rows("independence", audit.chi_square_independence(df, TESTED_FEATURES, TARGET), F.col("feature"),
             ["n", "chi2", "dof", "p_value", "independent"]),
        rows("age_by_type", audit.numeric_by_class(df, "customer_age", TARGET), F.col(TARGET),
             ["n", "mean", "stddev", "min", "max", "means_spread"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over a view named support_cases.
TEXT_LENGTH_STATS_SQL = """
SELECT count(*) AS rows, avg(length(ticket_description)) AS mean_chars, min(length(ticket_description)) AS min_chars,
       max(length(ticket_description)) AS max_chars, count(DISTINCT ticket_description) AS distinct_texts,
       100.0 * count(DISTINCT ticket_description) / count(*) AS distinct_pct
FROM support_cases WHERE ticket_description IS NOT NULL"""

BOILERPLATE_RATE_SQL = """
SELECT 'phrase' AS kind, 'Please tell me what to do next' AS pattern,
       count(*) FILTER (WHERE contains(ticket_description, 'Please tell me what to do next')) AS rows,
       coalesce(sum((length(ticket_description)
                     - length(replace(ticket_description, 'Please tell me what to do next', '')))
                    // length('Please tell me what to do next')), 0) AS occurrences,
       100.0 * count(*) FILTER (WHERE contains(ticket_description, 'Please tell me what to do next')) / count(*) AS pct
FROM support_cases
UNION ALL
SELECT 'prefix', 'I need help with my',
       count(*) FILTER (WHERE starts_with(ticket_description, 'I need help with my')),
       count(*) FILTER (WHERE starts_with(ticket_description, 'I need help with my')),
       100.0 * count(*) FILTER (WHERE starts_with(ticket_description, 'I need help with my')) / count(*)
FROM support_cases"""

NUMERIC_BY_CLASS_SQL = """
WITH s AS (
  SELECT ticket_type, count(customer_age) AS n, avg(customer_age) AS mean,
         CASE WHEN count(customer_age) >= 2 THEN stddev_samp(customer_age) END AS stddev,
         min(customer_age) AS min, max(customer_age) AS max
  FROM support_cases GROUP BY ticket_type)
SELECT *, max(mean) OVER () - min(mean) OVER () AS means_spread FROM s"""

SAMPLES_PER_CLASS_SQL = """
SELECT ticket_type, sample_no, case_id, ticket_description FROM (
  SELECT ticket_type, case_id, ticket_description,
         row_number() OVER (PARTITION BY ticket_type ORDER BY case_id) AS sample_no
  FROM support_cases WHERE ticket_description IS NOT NULL)
WHERE sample_no <= 3"""

MISSINGNESS_BY_GROUP_SQL = """
WITH long AS (
  SELECT ticket_status, 'resolution' AS column_name, resolution IS NULL AS is_null FROM support_cases
  UNION ALL SELECT ticket_status, 'first_response_time', first_response_time IS NULL FROM support_cases
  UNION ALL SELECT ticket_status, 'time_to_resolution', time_to_resolution IS NULL FROM support_cases
  UNION ALL SELECT ticket_status, 'customer_satisfaction_rating', customer_satisfaction_rating IS NULL
  FROM support_cases)
SELECT ticket_status, column_name, count(*) AS rows, count(*) FILTER (WHERE is_null) AS nulls,
       100.0 * count(*) FILTER (WHERE is_null) / count(*) AS null_pct
FROM long GROUP BY ALL"""

CROSSTAB_ROW_PCT_SQL = """
WITH t AS (SELECT ticket_channel, ticket_type FROM support_cases
           WHERE ticket_channel IS NOT NULL AND ticket_type IS NOT NULL),
g AS (SELECT a.ticket_channel, b.ticket_type
      FROM (SELECT DISTINCT ticket_channel FROM t) a CROSS JOIN (SELECT DISTINCT ticket_type FROM t) b),
c AS (SELECT g.ticket_channel, g.ticket_type, count(t.ticket_type) AS n
      FROM g LEFT JOIN t ON t.ticket_channel = g.ticket_channel AND t.ticket_type = g.ticket_type GROUP BY ALL)
SELECT ticket_channel, ticket_type, n, 100.0 * n / sum(n) OVER (PARTITION BY ticket_channel) AS row_pct,
       100.0 * n / sum(n) OVER (PARTITION BY ticket_channel)
       - 100.0 / (SELECT count(DISTINCT ticket_type) FROM t) AS deviation
FROM c"""

PLACEHOLDER_RATE_SQL = """
WITH toks AS (
  SELECT case_id, list_distinct(regexp_extract_all(ticket_description, '\\{[\\p{L}\\p{N}_]+\\}')) AS t
  FROM support_cases),
total AS (SELECT count(*) AS n FROM support_cases)
SELECT token, count(*) AS rows, 100.0 * count(*) / (SELECT n FROM total) AS pct
FROM (SELECT unnest(t) AS token FROM toks) GROUP BY token
UNION ALL
SELECT '*', count(*) FILTER (WHERE len(t) > 0), 100.0 * count(*) FILTER (WHERE len(t) > 0) / (SELECT n FROM total)
FROM toks"""
