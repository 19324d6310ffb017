"""Shared learner fixtures built on a small synthetic dataset with a known signal."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


@pytest.fixture(scope="session")
def sample() -> pd.DataFrame:
    """Generate the synthetic dataset.

    ``label`` and ``amount`` depend mostly on ``strong`` and slightly on ``weak``; ``mirror`` is ``1 - flag``.
    """
    rng = np.random.default_rng(3)
    num_rows = 900
    pdf = pd.DataFrame(
        {
            "id": rng.permutation(num_rows) + 2**40,
            "fold": np.arange(num_rows, dtype=np.int32) % 3,
            "strong": rng.integers(-40, 41, num_rows) / 16,
            "weak": rng.integers(0, 5, num_rows),
            "noise": rng.integers(0, 64, num_rows) / 8,
            "flag": rng.integers(0, 2, num_rows),
            "constant": 7.0,
        }
    )
    signal = 2 * pdf.strong + 0.5 * pdf.weak + pdf.flag - 2
    label = (rng.logistic(size=num_rows) < signal).astype(int)
    return pdf.assign(
        mirror=1 - pdf.flag, label=label, amount=signal + rng.normal(0, 0.5, num_rows)
    )


@pytest.fixture(scope="session")
def table(spark, sample):
    return spark.createDataFrame(pa.Table.from_pandas(sample))


@pytest.fixture(scope="session")
def task() -> dict:
    """Return the constructor arguments common to all learners."""
    return {
        "features": ["strong", "weak", "noise", "flag", "mirror", "constant"],
        "label": "label",
        "row_id": "id",
    }
