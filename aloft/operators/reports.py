"""Operator incident reports: category counts and agreement with the detector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalise_category(c: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case; null or empty becomes 'unknown'."""
    squeezed = F.lower(F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " "))
    return F.when(c.isNull() | (squeezed == ""), F.lit("unknown")).otherwise(squeezed)


def incident_category_counts(reports: DataFrame) -> DataFrame:
    """Reports and distinct drones per normalised category and label (null label kept as a group)."""
    return (reports.groupBy(normalise_category(F.col("category")).alias("category"), "label")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.countDistinct("device_id").alias("n_devices")))


def detector_report_agreement(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Labelled reports per detector verdict (flagged or not) and operator label."""
    labelled = (reports.filter(F.col("label").isNotNull())
                .select("device_id", F.unix_seconds("window_start").alias("window_start"), "label"))
    flags = status.select("window_start", "device_id",
                          (F.col("malfunctioning") | F.col("crashed")).alias("_flag"))
    return (labelled.join(flags, ["window_start", "device_id"], "left")
            .groupBy(F.coalesce("_flag", F.lit(False)).alias("flagged"), "label")
            .agg(F.count(F.lit(1)).alias("n_reports")))


def window_labels(reports: DataFrame) -> DataFrame:
    """Majority operator label per reported drone-minute; windows whose labels tie are left out."""
    labelled = reports.filter(F.col("label").isNotNull())
    per = labelled.groupBy("device_id", F.unix_seconds("window_start").alias("window_start")).agg(
        F.count_if(F.col("label") == 1).alias("_yes"), F.count_if(F.col("label") != 1).alias("_no"))
    return (per.filter(F.col("_yes") != F.col("_no"))
            .select("window_start", "device_id", (F.col("_yes") > F.col("_no")).cast("int").alias("label")))


def detector_precision_by_category(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Per normalised category: labelled reports, those the detector flagged, and confirmed ones among them."""
    labelled = (reports.filter(F.col("label").isNotNull())
                .select("device_id", F.unix_seconds("window_start").alias("window_start"), "label",
                        normalise_category(F.col("category")).alias("category")))
    flags = status.select("window_start", "device_id", (F.col("malfunctioning") | F.col("crashed")).alias("_flag"))
    joined = labelled.join(flags, ["window_start", "device_id"], "left").withColumn(
        "_flag", F.coalesce("_flag", F.lit(False)))
    return (joined.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.count_if("_flag").alias("n_flagged"),
                 F.count_if(F.col("_flag") & (F.col("label") == 1)).alias("n_flagged_confirmed"))
            .withColumn("precision", F.when(F.col("n_flagged") > 0,
                                            F.col("n_flagged_confirmed") / F.col("n_flagged"))))


def threshold_outcomes(labels: DataFrame, status: DataFrame, in_use: float) -> DataFrame:
    """Malfunctions caught and missed, and false alarms raised and spared, at every useful error threshold.

    ``labels`` has a label per drone-minute (see :func:`window_labels`). A drone-minute is flagged
    when its ``rmse`` is below the threshold, never without one; crashed ones do not count.
    Thresholds are ``in_use`` and, for each drone-minute, the first hundredth above its error.
    ``best`` marks the threshold whose flags go along with the labels most closely.

    Drone-minutes are counted per threshold first, so the running sums go over one row per
    hundredth of error, however many reports there are.
    """
    nearest = F.rint(F.col("rmse") * 100)
    above = F.when(nearest / 100 > F.col("rmse"), nearest).otherwise(nearest + 1) / 100
    judged = labels.join(status.filter("NOT crashed"), ["window_start", "device_id"]).select(above.alias("max_rmse"), "label")
    current = labels.sparkSession.range(1).select(F.lit(float(in_use)).alias("max_rmse"), F.lit(None).cast("int").alias("label"))
    counts = judged.union(current).groupBy("max_rmse").agg(
        F.count_if(F.col("label") == 1).alias("_real"), F.count_if(F.col("label") == 0).alias("_unreal"))
    flagged = Window.orderBy(F.col("max_rmse").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = flagged.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def split(count: str) -> list[Column]:
        below = F.sum(count).over(flagged)
        return [below, F.sum(count).over(every) - below]

    (caught, missed), (false, spared) = split("_real"), split("_unreal")
    outcomes = counts.select("max_rmse", caught.alias("n_caught"), missed.alias("n_missed"), false.alias("n_false"),
                             spared.alias("n_spared")).filter(F.col("max_rmse").isNotNull())
    gain = F.col("n_caught") * F.col("n_spared") - F.col("n_missed") * F.col("n_false")
    return outcomes.withColumn("best", F.row_number().over(Window.orderBy(gain.desc(), "max_rmse")) == 1)
