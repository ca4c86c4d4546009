"""Home locations and flight-recorder uploads: lookup, attach, encode and detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aloft import schemas
from aloft.functions.columns import finite_or_null, is_finite

SAMPLE_COLUMNS = ["device_id", "TimeStamp", "barometric_reading", "gyrometer_x", "gyrometer_y", "wind_speed"]


def read_locations_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the home-location file (CSV with a header): its rows, and the lines that cannot be read.

    The columns are ``device_id``, ``latitude`` and ``longitude``. A line with another number of
    fields, or with one that is no number, is broken: it comes back as ``line``, whole, with
    as much of its ``device_id`` as could be read.
    """
    schema = StructType([*schemas.DEVICE_LOCATIONS, StructField("line", StringType())])
    lines = spark.read.options(header=True, columnNameOfCorruptRecord="line", ignoreLeadingWhiteSpace=True,
                               ignoreTrailingWhiteSpace=True).schema(schema).csv(path)
    # Only fields that are asked for are checked, so the generator asks for all of them.
    lines = lines.select(F.inline(F.array(F.struct("*"))))
    return lines.filter("line IS NULL").drop("line"), lines.filter("line IS NOT NULL").select("device_id", "line")


def clean_locations(locations: DataFrame) -> DataFrame:
    """One position per drone: the agreed usable position, or nulls with valid = false.

    A row is usable when both coordinates are present, in range and not both 0.
    A drone is valid when it has usable rows and they all agree. All of this is
    min/max/count per drone, combined before the shuffle.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
              & ~((lat == 0) & (lon == 0)))
    per = locations.groupBy("device_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.count_if(usable).alias("_n_usable"),
        F.min(F.when(usable, lat)).alias("_lat0"), F.max(F.when(usable, lat)).alias("_lat1"),
        F.min(F.when(usable, lon)).alias("_lon0"), F.max(F.when(usable, lon)).alias("_lon1"),
    )
    valid = ((F.col("_n_usable") > 0) & (F.col("_lat0") == F.col("_lat1")) & (F.col("_lon0") == F.col("_lon1")))
    return per.select("device_id", F.when(valid, F.col("_lat0")).alias("latitude"),
                      F.when(valid, F.col("_lon0")).alias("longitude"), valid.alias("valid"), "n_rows")


def attach_locations(samples: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every sample with its drone's home coordinates (null when unknown or not valid).

    A plain left join: adaptive execution broadcasts the lookup when its measured
    size is small and splits a drone with very many samples across tasks otherwise.
    """
    pos = lookup.filter("valid").select("device_id", "latitude", "longitude")
    return samples.select(*SAMPLE_COLUMNS).join(pos, "device_id", "left")


def recorder_readings(attached: DataFrame) -> DataFrame:
    """Located samples as readings: finite barometer only, exact repeated uploads once, epoch_s = TimeStamp."""
    return (attached.filter(is_finite(F.col("barometric_reading"))).dropDuplicates()
            .withColumnRenamed("TimeStamp", "epoch_s"))


def encode_telemetry(attached: DataFrame) -> DataFrame:
    """Located samples with a finite barometer as telemetry messages (key = device id as text).

    Non-finite optional values are written as JSON null, the form every decoder accepts.
    """
    body = F.struct(
        F.col("device_id"), finite_or_null(F.col("latitude")).alias("latitude"),
        finite_or_null(F.col("longitude")).alias("longitude"), F.col("barometric_reading"),
        F.col("TimeStamp"), finite_or_null(F.col("gyrometer_x")).alias("gyrometer_x"),
        finite_or_null(F.col("gyrometer_y")).alias("gyrometer_y"),
        finite_or_null(F.col("wind_speed")).alias("wind_speed"))
    return (attached.filter(is_finite(F.col("barometric_reading")) & is_finite(F.col("TimeStamp")))
            .select(F.col("device_id").cast("string").alias("key"),
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("value")))
