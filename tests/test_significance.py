"""Chi-squared scores with the Yates term, on hand-computed 2x2 tables."""

import pytest
from pyspark.sql import functions as F

from topicnet.functions.stats import chi_square, half_up_ratio
from topicnet.operators.significance import kept, removed


def score(spark, t, ya, yb, yy):
    df = spark.createDataFrame([(t, ya, yb, yy)], "t long, ya long, yb long, yy long")
    return df.select(chi_square(F.col("yy"), F.col("ya"), F.col("yb"), F.col("t")).alias("s")).first().s


@pytest.mark.parametrize(
    "t, ya, yb, yy, expected",
    [
        (100, 10, 10, 5, 15.12345679),
        (100, 10, 10, 6, 25.0),
        (100, 10, 10, 1, 0.30864198),
        (240_000, 50_000, 50_000, 20_000, 14066.1221),
    ],
)
def test_chi_square_values(spark, t, ya, yb, yy, expected):
    assert score(spark, t, ya, yb, yy) == pytest.approx(expected, abs=1e-4)


def test_zero_divisor_gives_null(spark):
    assert score(spark, 100, 100, 10, 10) is None


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0, 1, 19.5), (0, 2, 19.6), (0, 3, None)], "src int, dst int, chi_sq double")
    assert [r.dst for r in kept(df).collect()] == [2]
    assert sorted(r.dst for r in removed(df).collect()) == [1, 3]


def test_half_up_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 2000), (1, 3), (1, 6), (2, 3)], "n long, d long")
    got = [r.v for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got == [0.001, 0.333, 0.167, 0.667]
