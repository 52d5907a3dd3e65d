"""Local outlier factors against brute force, with ties at the k-th distance and many equal rows."""

import numpy as np
import pytest

from sparkwise.operators import outliers


def brute_force(points, k):
    apart = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(apart, np.inf)
    reach = np.sort(apart, axis=1)[:, k - 1]
    near = [np.flatnonzero(row <= r) for row, r in zip(apart, reach)]
    with np.errstate(divide="ignore"):
        density = np.array([1 / np.maximum(reach[o], apart[i, o]).mean() for i, o in enumerate(near)])
    return [1.0 if np.isinf(d) else density[o].mean() / d for d, o in zip(density, near)]


@pytest.mark.parametrize("cell_points", [60, 4000])
def test_factors_equal_brute_force(spark, cell_points):
    rng = np.random.default_rng(4)
    grid = rng.integers(0, 9, (500, 3))  # many ties
    spread = np.round(rng.normal(50, 20, (300, 3)))
    copies = np.tile([[200.0, 1, 1]], (30, 1))  # more equal rows than neighbours
    points = np.concatenate([grid, spread, copies, [[203, 1, 1], [900, 900, 900]]])
    rows = [(i, *map(float, p)) for i, p in enumerate(points)] + [(9999, 1.0, None, 2.0)]
    df = spark.createDataFrame(rows, "id bigint, a double, b double, c double")
    got = outliers.local_outlier_factors(df, "id", ["a", "b", "c"], k=20, cell_points=cell_points).collect()
    want = brute_force(points, 20)
    assert len(got) == len(points)
    assert {r["id"]: r["lof"] for r in got} == {i: pytest.approx(v, rel=1e-9) for i, v in enumerate(want)}
    first = sorted(got, key=lambda r: (-r["lof"], r["id"]))[: len(points) // 10]
    assert {r["id"] for r in got if r["is_outlier"]} == {r["id"] for r in first}


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0)], "id bigint, a double")
    assert sorted(r["lof"] for r in outliers.local_outlier_factors(df, "id", ["a"]).collect()) == [1.0, 1.0]
    assert outliers.local_outlier_factors(df.where("id < 0"), "id", ["a"]).count() == 0
