import pytest
from pyspark.sql import functions as F

from ticketsift.operators import split
from ticketsift.plans import ticket_profile


def test_largest_remainder_quotas():
    # Floors 7, 4, 3; a and b tie on the remainder, so the label breaks the tie.
    assert split.class_quotas({"a": 10, "b": 6, "c": 4}, 0.25) == {"a": 8, "b": 4, "c": 3}


def test_one_row_class_is_an_error():
    with pytest.raises(ValueError):
        split.class_quotas({"a": 5, "b": 1}, 0.2)


def test_side_smaller_than_classes_is_an_error():
    with pytest.raises(ValueError):
        split.class_quotas({"a": 2, "b": 2, "c": 2}, 0.2)


def test_queue_split_is_exact_complete_and_repeatable(spark, sf001):
    tickets = spark.read.parquet(f"{sf001}/tickets.parquet")
    rows = tickets.where(F.col("queue").isNotNull()).select("ticket_id", F.col("queue").alias("label"))
    first = split.stratified_split(rows, "ticket_id", "label").collect()
    again = split.stratified_split(rows.repartition(5).orderBy(F.rand(7)), "ticket_id", "label").collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len(first) == rows.count() == len({r["ticket_id"] for r in first})
    counts = {}
    for r in first:
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    quotas = split.class_quotas(counts, 0.2)
    for label, quota in quotas.items():
        assert sum(1 for r in first if r["label"] == label and r["side"] == "train") == quota


def test_split_summary_shares(spark, sf001):
    rows = ticket_profile.split_summary(spark, sf001).collect()
    sides = {r["side"]: r for r in rows if r["label"] is None}
    total = sides["train"]["n"] + sides["test"]["n"]
    assert sides["test"]["n"] == -(-total // 5)
    assert abs(sides["train"]["pct"] + sides["test"]["pct"] - 100.0) < 1e-9


def test_fingerprint_notices_changes_that_could_cancel_out(spark):
    def fingerprint(rows):
        return tuple(split.split_fingerprint(spark.createDataFrame(rows, "id long, label string, side string"), "id", "label").first())

    rows = [(1, "a", "train"), (2, "b", "test"), (3, None, "train")]
    same = fingerprint(rows)
    assert fingerprint(rows[::-1]) == same
    swapped_labels = [(1, "b", "train"), (2, "a", "test"), (3, None, "train")]
    swapped_sides = [(1, "a", "test"), (2, "b", "train"), (3, None, "train")]
    for changed in (swapped_labels, swapped_sides, rows[:2], [*rows, rows[0]], [(1, "a ", "train"), *rows[1:]]):
        assert fingerprint(changed) != same
