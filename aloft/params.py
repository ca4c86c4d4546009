"""Parameters of the crash and dip detector, with the fleet's standard values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DetectorParams:
    """Rule parameters.

    The window is one minute of readings per drone. A drone has crashed when a
    barometer reading falls below ``crash_floor``. A window is scored against the
    dip template only when its lowest reading lies in [candidate_floor,
    candidate_ceiling] and occurs exactly once (see ``ties``); it is malfunctioning when the RMSE
    against the template is strictly below ``max_rmse``.

    The template is ``baseline - drop * pdf(speed * g; mean, variance)`` on a grid
    of offsets g from -radius to +radius around the trough.

    ``ties`` says what to do with a window whose lowest reading occurs several times:
    ``"reject"`` never scores it, ``"first"`` takes the earliest for its trough.

    ``split_s`` is an execution setting, not a rule: each drone-minute is split
    into sub-buckets of this many seconds so that a drone sending at a very high
    rate is spread over many tasks.
    """

    window_s: int = 60
    crash_floor: float = 0.0
    candidate_floor: float = 0.0
    candidate_ceiling: float = 370.0
    radius_s: float = 10.0
    baseline: float = 400.0
    drop: float = 100.0
    speed: float = 2.0
    mean: float = 0.0
    variance: float = 1.0
    max_rmse: float = 11.0
    ties: str = "reject"
    split_s: float = 1.0


DEFAULT = DetectorParams()
