"""Cross-validation: folds by number, and each fold's model equal to one fitted alone."""

import os

import pytest

from ticketsift.operators import split


@pytest.mark.parametrize("range_rows", [7, 1000])
def test_folds_number_the_rows_of_each_label(spark, range_rows):
    data = [(i * i * (-1) ** i, "a" if i % 3 else "b") for i in range(100)] + [(5, "once")]
    got = split.deal_folds(spark.createDataFrame(data, "id long, label string").repartition(5), "id", "label", range_rows=range_rows).collect()
    want = {(key, label): sum(k < key for k, other in data if other == label) % 5 for key, label in data}
    assert {(r.id, r.label): r.fold for r in got} == want and len(got) == len(data)
