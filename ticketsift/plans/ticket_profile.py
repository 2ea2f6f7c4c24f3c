"""Profiling and cleaning views of the labelled ticket table.

These jobs show what the ticket table holds before any model is trained: shapes,
nulls, distinct counts, label distributions, tag usage, split markers, outage waves
and how the two labels (type and queue) relate to each other and to the ticket
attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.functions.text import UNICODE_WHITESPACE, ustrip
from ticketsift.operators import audit, clean, profile
from ticketsift.sources.tables import read_table

KEY = "ticket_id"
TAGS = [f"tag_{i}" for i in range(1, 9)]
DATA_COLUMNS = ["subject", "body", "answer", "type", "queue", "priority", "language", "version", *TAGS]
QUEUE_TEXT = "body"
QUEUE_CATEGORIES = ["priority", "language"]


def tickets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tickets")


def validate_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Checks run before queue training: no leak of the target, columns present, no null body."""
    return clean.validate_training_table(tickets(spark, root), "queue", QUEUE_TEXT, QUEUE_CATEGORIES)


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """The queue model's inputs and target; the leaky answer and all other columns are dropped."""
    return clean.select_features(tickets(spark, root), KEY, QUEUE_TEXT, QUEUE_CATEGORIES, "queue")


def fill_categories(spark: SparkSession, root: str) -> DataFrame:
    """Priority and language with nulls filled as 'unknown'."""
    filled, _ = clean.fill_categories(tickets(spark, root), KEY, QUEUE_CATEGORIES)
    return filled


def fill_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many values ``fill_categories`` filled per column."""
    _, counts = clean.fill_categories(tickets(spark, root), KEY, QUEUE_CATEGORIES)
    return counts


def fill_text(spark: SparkSession, root: str) -> DataFrame:
    return clean.fill_text(tickets(spark, root), KEY, ["subject", "body"])


def clean_labels(spark: SparkSession, root: str) -> DataFrame:
    return clean.clean_labels(tickets(spark, root), KEY, "type")


def combine_text(spark: SparkSession, root: str) -> DataFrame:
    return clean.combine_text(tickets(spark, root), KEY, "subject", "body")


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_duplicate_rows(tickets(spark, root), KEY, DATA_COLUMNS)


def row_funnel(spark: SparkSession, root: str) -> DataFrame:
    return profile.row_funnel(tickets(spark, root), KEY, "type")


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_profile(tickets(spark, root))


def cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profile.cardinality(tickets(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_distribution(tickets(spark, root), "queue")


def label_domain(spark: SparkSession, root: str) -> DataFrame:
    return profile.label_domain(clean_labels(spark, root))


def top_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_values(tickets(spark, root), TAGS, 5)


def detect_split_columns(spark: SparkSession, root: str) -> DataFrame:
    return profile.detect_split_columns(tickets(spark, root))


def preview_examples(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview_examples(tickets(spark, root), KEY, "subject", "body", ["type", "queue"])


def preview_leakage(spark: SparkSession, root: str) -> DataFrame:
    return profile.preview_leakage(tickets(spark, root), KEY, "answer", "queue")


def tag_overview(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counts and the five commonest values of the first three tag columns."""
    df = tickets(spark, root)
    cols = TAGS[:3]
    return (profile.top_values(df, cols, 5).join(profile.cardinality(df, cols), "column_name")
            .select("column_name", "distinct_values", "rank", "value", "n"))


def profile_ticket_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Distributions of labels and attributes, top tags and split-column search, as one table.

    Sections: 'distribution' (value counts of type, queue, priority, language and
    version, plus a per-column row with the distinct count), 'top_tag' (five commonest
    values of tag_1..tag_3) and 'split_column' (columns holding a split marker).
    """
    df = tickets(spark, root)
    dist_cols = ["type", "queue", "priority", "language", "version"]
    long = profile.long_values(df, dist_cols)
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("long").alias("n"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    values = (counts.where(F.col("value").isNotNull()).crossJoin(total)
              .select(F.lit("distribution").alias("section"), "column_name", "value", "n",
                      F.try_divide(F.col("n") * 100.0, F.col("total")).alias("pct")))
    distinct = (profile.cardinality(df, dist_cols)
                .select(F.lit("distribution").alias("section"), "column_name",
                        F.lit(None).cast("string").alias("value"), F.col("distinct_values").alias("n"),
                        F.lit(None).cast("double").alias("pct")))
    tags = (profile.top_values(df, TAGS[:3], 5)
            .select(F.lit("top_tag").alias("section"), "column_name", "value", "n", F.lit(None).cast("double").alias("pct")))
    split = (profile.detect_split_columns(df).where("flagged")
             .select(F.lit("split_column").alias("section"), "column_name", F.lit(None).cast("string").alias("value"),
                     F.col("matching_rows").alias("n"), F.col("match_pct").alias("pct")))
    return values.unionByName(distinct).unionByName(tags).unionByName(split)


def hot_subject_share(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest non-empty subjects, their share of all tickets and their Incident share."""
    df = tickets(spark, root)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    counts = (df.where(F.col("subject").isNotNull() & (F.col("subject") != ""))
              .groupBy("subject")
              .agg(F.count(F.lit(1)).cast("long").alias("n"),
                   F.count_if(ustrip(F.col("type")) == "Incident").cast("long").alias("incidents")))
    top = counts.orderBy(F.desc("n"), F.asc("subject")).limit(10)
    return (top.crossJoin(total)
            .select("subject", "n", F.try_divide(F.col("n") * 100.0, F.col("total")).alias("pct"),
                    F.try_divide(F.col("incidents") * 100.0, F.col("n")).alias("incident_pct")))


def type_queue_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Queue shares within each (stripped) ticket type over the full grid."""
    df = tickets(spark, root).where(F.col("type").isNotNull()).select(ustrip(F.col("type")).alias("type"), "queue")
    return audit.crosstab_row_pct(df, "type", "queue")


def ticket_label_independence(spark: SparkSession, root: str) -> DataFrame:
    """Chi-square tests of priority and language against the queue."""
    return audit.chi_square_independence(tickets(spark, root), QUEUE_CATEGORIES, "queue")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Largest-to-smallest class ratio of the case and ticket label columns."""
    cases = read_table(spark, root, "support_cases")
    t = tickets(spark, root)
    parts = [audit.class_balance(cases, "ticket_type", "support_cases.ticket_type"),
             audit.class_balance(cases, "ticket_subject", "support_cases.ticket_subject"),
             audit.class_balance(t, "type", "tickets.type"),
             audit.class_balance(t, "queue", "tickets.queue")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of tickets with a queue, exact class quotas."""
    from ticketsift.operators import split
    rows = tickets(spark, root).where(F.col("queue").isNotNull()).select(KEY, F.col("queue").alias("label"))
    return split.stratified_split(rows, KEY, "label", 0.2, 42)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    from ticketsift.operators import split
    return split.split_summary(stratified_split(spark, root), "label")


# Reference SQL (DuckDB) over views named like the tables.
_WS = UNICODE_WHITESPACE

SELECT_FEATURES_SQL = "SELECT ticket_id, body, priority, language, queue FROM tickets"

FILL_CATEGORIES_SQL = ("SELECT ticket_id, coalesce(priority, 'unknown') AS priority, "
                       "coalesce(language, 'unknown') AS language FROM tickets")

FILL_TEXT_SQL = "SELECT ticket_id, coalesce(subject, '') AS subject, coalesce(body, '') AS body FROM tickets"

CLEAN_LABELS_SQL = f"SELECT ticket_id, trim(type, '{_WS}') AS label FROM tickets WHERE type IS NOT NULL"

COMBINE_TEXT_SQL = (f"SELECT ticket_id, trim(trim(coalesce(subject, ''), '{_WS}') || ' ' || "
                    f"trim(coalesce(body, ''), '{_WS}'), '{_WS}') AS text FROM tickets")

DROP_DUPLICATE_ROWS_SQL = """
SELECT min(ticket_id) AS ticket_id, subject, body, answer, type, queue, priority, language, version,
       tag_1, tag_2, tag_3, tag_4, tag_5, tag_6, tag_7, tag_8
FROM tickets
GROUP BY subject, body, answer, type, queue, priority, language, version,
         tag_1, tag_2, tag_3, tag_4, tag_5, tag_6, tag_7, tag_8"""

ROW_FUNNEL_SQL = f"""
WITH d AS (
  SELECT type FROM tickets
  GROUP BY subject, body, answer, type, queue, priority, language, version,
           tag_1, tag_2, tag_3, tag_4, tag_5, tag_6, tag_7, tag_8
)
SELECT (SELECT count(*) FROM tickets) AS raw_rows, 17 AS num_columns, count(*) AS dedup_rows,
       (SELECT count(*) FROM tickets) - count(*) AS duplicates_removed,
       count(type) AS labelled_rows, count(*) - count(type) AS unlabelled_dropped,
       count(*) FILTER (WHERE trim(type, '{_WS}') = '') AS blank_labels
FROM d"""

CLASS_DISTRIBUTION_SQL = """
SELECT queue AS value, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM tickets) AS pct,
       row_number() OVER (ORDER BY count(*) DESC, queue) AS rank
FROM tickets WHERE queue IS NOT NULL GROUP BY queue"""

LABEL_DOMAIN_SQL = f"""
SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_idx
FROM (SELECT DISTINCT trim(type, '{_WS}') AS label FROM tickets WHERE type IS NOT NULL)"""

TOP_VALUES_SQL = """
WITH long AS (UNPIVOT (SELECT tag_1, tag_2, tag_3, tag_4, tag_5, tag_6, tag_7, tag_8 FROM tickets)
              ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY ALL)
SELECT column_name, rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rank FROM c)
WHERE rank <= 5"""

PREVIEW_EXAMPLES_SQL = """
SELECT ticket_id, coalesce(substr(subject, 1, 80), 'nan') AS subject_preview, substr(body, 1, 120) AS body_preview,
       type, queue
FROM tickets WHERE body IS NOT NULL ORDER BY ticket_id LIMIT 5"""

PREVIEW_LEAKAGE_SQL = """
SELECT ticket_id, queue, substr(answer, 1, 100) AS answer_preview
FROM tickets WHERE answer IS NOT NULL AND queue IS NOT NULL ORDER BY ticket_id LIMIT 3"""

HOT_SUBJECT_SHARE_SQL = f"""
SELECT subject, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM tickets) AS pct,
       100.0 * count(*) FILTER (WHERE trim(type, '{_WS}') = 'Incident') / count(*) AS incident_pct
FROM tickets WHERE subject IS NOT NULL AND subject <> ''
GROUP BY subject ORDER BY n DESC, subject LIMIT 10"""

TYPE_QUEUE_CROSSTAB_SQL = f"""
WITH t AS (SELECT trim(type, '{_WS}') AS type, queue FROM tickets WHERE type IS NOT NULL AND queue IS NOT NULL),
g AS (SELECT a.type, b.queue FROM (SELECT DISTINCT type FROM t) a CROSS JOIN (SELECT DISTINCT queue FROM t) b),
c AS (SELECT g.type, g.queue, count(t.type) AS n FROM g LEFT JOIN t ON t.type = g.type AND t.queue = g.queue
      GROUP BY ALL)
SELECT type, queue, n, 100.0 * n / sum(n) OVER (PARTITION BY type) AS row_pct,
       100.0 * n / sum(n) OVER (PARTITION BY type) - 100.0 / (SELECT count(DISTINCT queue) FROM t) AS deviation
FROM c"""

BALANCED_CLASS_WEIGHTS_SQL = """
SELECT queue AS label, count(*) AS n_c,
       (SELECT count(*) FROM tickets WHERE queue IS NOT NULL)
       / ((SELECT count(DISTINCT queue) FROM tickets) * count(*)) AS weight
FROM tickets WHERE queue IS NOT NULL GROUP BY queue"""
