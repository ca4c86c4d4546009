"""The detector on single-drone traces with known template errors, and its edge cases."""

import random

import pytest

from aloft.params import DetectorParams
from helpers import phi, status_by_device, trace

# Expected template error of each trace at 4 readings per second (t = 0 .. 59.75).
TRACES = {
    1: (lambda t: 400 - 100 * phi(2 * (t - 30)), 0.054300, True),
    2: (lambda t: 400 - 100 * phi(t - 30), 5.751442, True),
    3: (lambda t: 400 - 100 * phi(2 * t), 2.842344, True),
    4: (lambda t: 400 - 100 * phi(2 * (t - 59.75)), 0.053960, True),
    5: (lambda t: 370.0 if t == 30 else 400.0, 7.242639, True),
    6: (lambda t: 0.0 if t == 30 else 400.0, 41.142279, False),
    7: (lambda t: 400 - 200 * __import__("math").exp(-(t - 30) ** 2 / 18), 99.181992, False),
    8: (lambda t: 380 - 100 * phi(2 * (t - 30)), 19.987121, False),
}


@pytest.fixture(scope="module")
def traced(spark):
    rows = [r for dev, (f, _, _) in TRACES.items() for r in trace(dev, f)]
    return status_by_device(spark, rows)


@pytest.mark.parametrize("dev", sorted(TRACES))
def test_known_template_errors(traced, dev):
    _, rmse, flagged = TRACES[dev]
    s = traced[dev]
    assert s.rmse == pytest.approx(rmse, abs=5e-7)
    assert s.malfunctioning is flagged
    assert s.crashed is False
    assert s.n_readings == 240


def test_edge_cases(spark):
    rows = []
    rows += trace(10, lambda t: 370.01 if t == 30 else 400.0)           # just above the ceiling
    rows += trace(11, lambda t: -0.01 if t == 50 else 400 - 100 * phi(2 * (t - 30)))  # dip plus crash
    rows += [(0, 12, 5.0, 365.0, None, None, None, None, None)]          # a single reading
    rows += trace(13, lambda t: 370.0 if t in (20, 21) else 400.0)       # tied minimum
    rows += trace(14, lambda t: 0.0 if t == 30 else 400.0)               # exactly 0 is no crash
    st = status_by_device(spark, rows)
    assert st[10].rmse is None and not st[10].malfunctioning and not st[10].crashed
    assert st[11].crashed and not st[11].malfunctioning and st[11].rmse is None
    assert st[12].n_readings == 1 and not st[12].malfunctioning and not st[12].crashed
    assert st[13].rmse is None and not st[13].malfunctioning
    assert not st[14].crashed and st[14].rmse is not None


def test_threshold_is_strict(spark):
    from aloft.params import DetectorParams
    rows = trace(1, lambda t: 370.0 if t == 30 else 400.0)
    rmse = status_by_device(spark, rows)[1].rmse
    st = status_by_device(spark, rows, params=DetectorParams(max_rmse=rmse))
    assert st[1].malfunctioning is False


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = [r for dev, (f, _, _) in TRACES.items() for r in trace(dev, f)]
    random.Random(3).shuffle(rows)
    from aloft.operators.detector import Detector
    from helpers import READING_DDL
    df = spark.createDataFrame(rows, READING_DDL).repartition(7)
    st = {r.device_id: r for r in Detector(df, ["window_start", "device_id"]).status().collect()}
    for dev, (_, rmse, flagged) in TRACES.items():
        assert st[dev].rmse == pytest.approx(rmse, abs=5e-7)
        assert st[dev].malfunctioning is flagged


def test_hot_series_split_over_many_sub_buckets(spark):
    """A drone at 40 readings per second gives the same answer as at 4 per second, scaled."""
    from aloft.params import DetectorParams
    rows = trace(1, lambda t: 400 - 100 * phi(2 * (t - 30)), n=2400, step=0.025)
    fine = status_by_device(spark, rows, params=DetectorParams(split_s=0.5))[1]
    coarse = status_by_device(spark, rows, params=DetectorParams(split_s=60.0))[1]
    assert fine.rmse == pytest.approx(coarse.rmse, abs=1e-9)
    assert fine.malfunctioning


def test_tied_troughs_are_scored_from_the_first_if_asked(spark):
    rows = trace(1, lambda t: 370.0 if t in (20, 40) else 400.0)
    assert status_by_device(spark, rows)[1].rmse is None
    first = status_by_device(spark, rows, params=DetectorParams(ties="first"))[1]
    once = status_by_device(spark, trace(1, lambda t: 370.0 if t == 20 else 400.0))[1]
    assert first.malfunctioning and first.rmse == pytest.approx(once.rmse)
