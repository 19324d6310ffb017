import numpy as np
import pytest
from tabflow.models import passes


def test_sum_over_batches_aggregates_partial_sums_in_stages(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    df = spark.range(100, numPartitions=20).filter("id >= 10")
    total = passes.sum_over_batches(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()], float)
    )
    assert total.tolist() == [90, sum(range(10, 100))]
