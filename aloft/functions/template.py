"""The dip-and-recover template as column expressions.

The expected trace around a trough is an inverted normal density: ``baseline -
drop * pdf(speed * g)`` on an evenly spaced grid of ``L`` offsets ``g`` from
``-radius`` to ``+radius`` seconds, where ``L`` is the drone's own sampling
density. Everything here is closed form, so no template is ever materialised to
score a window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aloft.params import DetectorParams


def grid_offset(j: Column, n_points: Column, p: DetectorParams) -> Column:
    """Offset g_j = j * (2r / (L - 1)) - r of grid point j; the single point of a one-point grid is -r."""
    span = 2.0 * p.radius_s
    step = F.lit(span) / (n_points - 1).cast("double")
    return F.when(n_points > 1, j.cast("double") * step - F.lit(p.radius_s)).otherwise(F.lit(-p.radius_s))


def template_value(g: Column, p: DetectorParams) -> Column:
    """Expected barometer reading at offset g: baseline - drop * normal_pdf(speed * g; mean, sigma)."""
    sigma = math.sqrt(p.variance)
    y = (F.lit(p.speed) * g - F.lit(p.mean)) / F.lit(sigma)
    pdf = F.exp(-(y * y) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi)) / F.lit(sigma)
    return F.lit(p.baseline) - F.lit(p.drop) * pdf


def first_grid_index_above(lo: Column, n_points: Column, p: DetectorParams) -> Column:
    """Smallest j in [0, L-1] with g_j > lo, or L when there is none.

    The estimate from the closed form is exact to within one step; the
    neighbours are checked with the same arithmetic as ``grid_offset`` so the
    boundary matches an explicit scan of the grid.
    """
    est = F.ceil((lo + F.lit(p.radius_s)) * (n_points - 1).cast("double") / F.lit(2.0 * p.radius_s))
    picks = []
    for d in (-2, -1, 0, 1, 2):
        j = est + F.lit(d)
        ok = (j >= 0) & (j <= n_points - 1) & (grid_offset(j, n_points, p) > lo)
        picks.append(F.when(ok, j))
    return F.coalesce(F.least(*picks), n_points.cast("long"))


def last_grid_index_within(hi: Column, n_points: Column, p: DetectorParams) -> Column:
    """Largest j in [0, L-1] with g_j <= hi, or -1 when there is none."""
    est = F.floor((hi + F.lit(p.radius_s)) * (n_points - 1).cast("double") / F.lit(2.0 * p.radius_s))
    picks = []
    for d in (-2, -1, 0, 1, 2):
        j = est + F.lit(d)
        ok = (j >= 0) & (j <= n_points - 1) & (grid_offset(j, n_points, p) <= hi)
        picks.append(F.when(ok, j))
    return F.coalesce(F.greatest(*picks), F.lit(-1).cast("long"))


def resampled_value(i: Column, s: Column, k_kept: Column, j_first: Column, n_points: Column,
                    p: DetectorParams) -> Column:
    """Clipped template stretched to s points, by index: linear interpolation at x = i (K-1) / (s-1)."""
    x = F.when(s == 1, F.lit(0.0)).otherwise(
        (i.cast("long") * (k_kept - 1).cast("long")).cast("double") / (s - 1).cast("double"))
    lo = F.floor(x)
    hi = F.ceil(x)
    y_lo = template_value(grid_offset(j_first + lo, n_points, p), p)
    y_hi = template_value(grid_offset(j_first + hi, n_points, p), p)
    return y_lo + (x - lo) * (y_hi - y_lo)
