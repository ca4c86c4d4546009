"""The Spark detector against a plain-Python statement of the rule on random series."""

import math
import random

import pytest

from aloft.operators.detector import Detector
from helpers import READING_DDL


def phi(z):
    return math.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def rule(readings, radius=10.0, max_rmse=11.0):
    """(n, m, rmse or None, malfunctioning, crashed) of one series, straight from the rule."""
    pts = sorted(readings)
    t = [p[0] for p in pts]
    b = [p[1] for p in pts]
    n, m = len(b), min(b)
    crashed = m < 0
    rmse = None
    if 0 <= m <= 370 and b.count(m) == 1:
        t0 = t[b.index(m)]
        ctx = [(ti, bi) for ti, bi in zip(t, b) if t0 - radius < ti < t0 + radius]
        s = len(ctx)
        mid = t[n // 2]
        L = sum(1 for ti in t if mid - radius < ti < mid + radius)
        grid = [-radius] if L == 1 else [j * (2 * radius / (L - 1)) - radius for j in range(L)]
        lo, hi = ctx[0][0] - t0, ctx[-1][0] - t0
        kept = [400 - 100 * phi(2 * g) for g in grid if lo < g <= hi]
        K = len(kept)
        if K >= 2:
            err = 0.0
            for i, (_, bi) in enumerate(ctx):
                x = 0.0 if s == 1 else i * (K - 1) / (s - 1)
                f, c = math.floor(x), math.ceil(x)
                e = kept[f] + (x - f) * (kept[c] - kept[f])
                err += (bi - e) ** 2
            rmse = math.sqrt(err / s)
    return n, m, rmse, rmse is not None and rmse < max_rmse, crashed


def random_series(rng):
    n = rng.choice([1, 2, 3, 5, 20, 60, 120, 240])
    step = rng.choice([0.25, 0.5, 1.0, 2.5])
    start = rng.uniform(0, 5)
    times = [round(start + k * step + rng.choice([0, 0, 0, 0.01]), 3) for k in range(n)]
    if rng.random() < 0.2:
        times = [round(rng.uniform(0, 59.9), 2) for _ in range(n)]
    kind = rng.choice(["level", "dip", "glitch", "crash", "tie", "edge"])
    centre = rng.choice(times)
    out = []
    for t in times:
        b = round(400 + rng.uniform(-3, 3), 2)
        if kind == "dip":
            b = round(400 - rng.choice([40, 100, 200]) * phi(2 * (t - centre)) * rng.choice([1, 2.5]), 3)
        elif kind == "glitch" and t == centre:
            b = rng.choice([370.0, 370.01, 0.0, 365.0])
        elif kind == "crash" and t >= centre:
            b = -1.0
        elif kind == "tie" and t in (times[0], times[-1]):
            b = 360.0
        elif kind == "edge" and t == centre:
            b = rng.choice([0.0, 370.0, -0.0])
        out.append((t, b))
    if rng.random() < 0.1 and out:
        out.append(out[rng.randrange(len(out))])
    return out


def test_detector_matches_rule_on_random_series(spark):
    rng = random.Random(11)
    series = {dev: random_series(rng) for dev in range(300)}
    rows = [(0, dev, t, b, None, None, None, 40.0, -74.0) for dev, pts in series.items() for t, b in pts]
    df = spark.createDataFrame(rows, READING_DDL).repartition(5)
    got = {r.device_id: r for r in Detector(df, ["window_start", "device_id"]).status().collect()}
    scored, flagged = 0, 0
    for dev, pts in series.items():
        n, m, rmse, malf, crashed = rule(pts)
        g = got[dev]
        assert (g.n_readings, g.min_reading, g.crashed) == (n, m, crashed), dev
        assert (g.rmse is None) == (rmse is None), dev
        if rmse is not None:
            scored += 1
            flagged += int(malf)
            assert g.rmse == pytest.approx(rmse, rel=1e-9, abs=1e-9), dev
            assert g.malfunctioning == malf, dev
        else:
            assert g.malfunctioning is False
    assert scored > 50 and 0 < flagged < scored
