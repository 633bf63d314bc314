"""Repeated scans of the same function with new values pickle the code only once."""

import numpy as np
from pyspark import cloudpickle

from wayrank.models.scans import TrainingRows
from wayrank.models.trees import Tree


def test_repeated_scans_send_new_values_without_repickling_code(spark, monkeypatch):
    pickled = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def spy_reducer(pickler, value):
        pickled.append(value)
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
    rows = TrainingRows(spark.range(0, 10, 1, 2), tasks=2)
    tree = Tree.seedling()
    for depth in range(3):
        assert rows.scan(
            lambda batch: [(0, np.array([len(batch) * tree.depth]))], 1
        ) == {0: [10 * depth]}
        tree.add_level(*np.zeros((3, tree.width)))
    assert sum(value is Tree for value in pickled) == 1
