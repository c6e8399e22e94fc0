import pytest
from pyspark.sql.functions import col

from tests.building import collect_dict


@pytest.fixture
def applied(frame):
    """Apply a column function to the inputs and return a dict mapping each input to its result."""

    def apply(column_fn, inputs, data_type="string") -> dict:
        return collect_dict(
            frame(f"input {data_type}", [(value,) for value in inputs]),
            "input",
            column_fn(col("input")),
        )

    return apply
