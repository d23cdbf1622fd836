"""Check distributed quantiles against NumPy, including adversarial inputs for bucketing."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_tuples
from wearwatch.operators import quantiles
from wearwatch.operators.quantiles import exact_quantiles, interpolated, nearest_rank

RNG = np.random.default_rng(3)
GROUPS = {
    "one": [4.0],
    "two": [-1.0, 3.0],
    "constant": [0.1] * 50,
    "zeros": [0.0, -0.0] * 20 + [5e-324, -5e-324],
    "normal": RNG.normal(size=3_000),
    "ties": RNG.integers(0, 5, 2_000) / 4,
    "neighbouring doubles": 1 + RNG.permutation(2_001) * 2.0**-52,
    "nested clusters": 100 + 2.0 ** -RNG.integers(8, 45, 1_000),
    "every magnitude": RNG.choice([-1, 1], 1_500)
    * 10.0 ** RNG.uniform(-300, 305, 1_500),
    None: RNG.exponential(size=21),
}
FRACTIONS = (0.0, 0.25, 0.5, 0.85, 1.0)


@pytest.mark.parametrize("fanout", [quantiles.FANOUT, 16])
def test_quantiles_are_exact(spark, monkeypatch, fanout):
    monkeypatch.setattr(quantiles, "FANOUT", fanout)
    monkeypatch.setattr(quantiles, "SMALL_BUCKET", fanout)
    rows = [
        {"name": name, "value": v}
        for name, values in GROUPS.items()
        for v in [*values, None]
    ]
    df = spark.createDataFrame(
        pa.Table.from_pylist([*rows, {"name": "none", "value": None}])
    )
    positions = [*map(interpolated, FRACTIONS), nearest_rank(3, 10)]
    actual = collect_tuples(exact_quantiles(df, ["name"], positions))

    assert len(actual) == len(GROUPS) * len(positions)
    for name, n_values, index, quantile in actual:
        values = np.sort(GROUPS[name])
        expected = [
            *np.quantile(values, FRACTIONS),
            values[-(-3 * len(values) // 10) - 1],
        ][index]
        assert n_values == len(values)
        assert quantile == pytest.approx(expected, rel=1e-15, abs=0), (name, index)
