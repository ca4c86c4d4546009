import math

from aloft.operators.detector import Detector

READING_DDL = ("window_start BIGINT, device_id BIGINT, epoch_s DOUBLE, barometric_reading DOUBLE, "
               "gyrometer_x DOUBLE, gyrometer_y DOUBLE, wind_speed DOUBLE, latitude DOUBLE, longitude DOUBLE")


def phi(z):
    return math.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def trace(device_id, baro, n=240, step=0.25, start=0.0):
    """Readings of one drone at 4 per second over one minute (made up for the test)."""
    rows = []
    for k in range(n):
        t = start + k * step
        rows.append((0, device_id, t, float(baro(t)), 0.1, -0.1, 50.0, 40.5, -74.0))
    return rows


def status_by_device(spark, rows, **kw):
    df = spark.createDataFrame(rows, READING_DDL)
    return {r.device_id: r for r in Detector(df, ["window_start", "device_id"], **kw).status().collect()}
