"""The crash and dip detector over per-drone series, as distributed row operators.

For each series (by default one drone in one minute) with readings (t, b) in
series order (time, then barometer, then the other fields, nulls first):

* ``crashed``: the lowest reading m is below the crash floor (0).
* a window is a *candidate* when 0 <= m <= 370; it is *scored* when it is a
  candidate, m occurs exactly once, and at least two template points survive
  the clip below.
* the *context* is the readings within ``radius`` seconds of the trough time t0
  (strictly); s is their number.
* L, the sampling density, counts readings within ``radius`` of the series'
  middle sample (position floor(n/2)), not of the trough.
* the template on L grid points is clipped to offsets in (lo, hi], the span of
  the context around t0, leaving K points; it is stretched to s points by index
  and compared with the context readings by root mean square error.
* ``malfunctioning``: scored and rmse < max_rmse.

Nothing gathers a series into one row or one task, and few readings are ordered.
One aggregate summarises every series. Only the readings of candidates go further:
they are split into sub-buckets of ``split_s`` seconds, whose counts tell which of
them holds the middle sample. That sub-bucket and the trough context are put in
order, nothing else; every other quantity is an aggregate over the candidates'
readings, joined with a small per-series table on (series, sub-bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aloft.functions.template import (first_grid_index_above, grid_offset, last_grid_index_within,
                                      resampled_value, template_value)
from aloft.operators.ordinal import BUCKET, explode_range
from aloft.params import DEFAULT, DetectorParams

FIELDS = ["epoch_s", "barometric_reading", "gyrometer_x", "gyrometer_y", "wind_speed", "latitude", "longitude"]
TRACE = ["epoch_s", "barometric_reading", "latitude", "longitude"]


def series_order(fields: Sequence[str] = FIELDS) -> list[Column]:
    """Series order: time, then barometer, then the other fields, nulls first."""
    return [F.col(c).asc_nulls_first() for c in fields]


def _t() -> Column:
    return F.col("epoch_s")


def _b() -> Column:
    return F.col("barometric_reading")


class Detector:
    """All detector stages for the series of ``readings`` grouped by ``keys``.

    ``readings`` needs the key columns, ``epoch_s`` and ``barometric_reading``
    (finite). ``fields`` are the columns to carry, in the order that breaks ties of
    time; those that ``readings`` lacks are null. Pass ``FIELDS`` to get all sensors in
    :meth:`context`. Methods return DataFrames built from shared stages. By default
    these columns of the readings, and those of the candidates once more by sub-bucket, are
    persisted (memory, then disk) and computed as soon as a method needs both, so the input is
    read once; pass ``keep=None`` to read it again instead, and only when a result is asked for.
    """

    def __init__(self, readings: DataFrame, keys: Sequence[str], params: DetectorParams = DEFAULT,
                 keep: StorageLevel | None = StorageLevel.MEMORY_AND_DISK, fields: Sequence[str] = TRACE):
        self.keys, self.p, self.keep, self.fields = list(keys), params, keep, list(fields)
        cols = [F.col(c) if c in readings.columns else F.lit(None).cast("double").alias(c) for c in self.fields]
        self._kept: list[DataFrame] = []
        self._cache: dict[str, DataFrame] = {}
        self.readings = self._keep(readings.select(*[F.col(k) for k in self.keys], *cols))

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.keep is not None:
            self._kept.append(df.persist(self.keep))
        return df

    def _filled(self, df: DataFrame) -> DataFrame:
        """Compute a persisted table now, in one job.

        Parts of a query that read it side by side would find it empty, and each executor would compute it for itself.
        """
        if self.keep is not None:
            df.count()
        return df

    def _once(self, name, build):
        """Build a shared table once."""
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def release(self) -> None:
        """Drop every table this detector persisted."""
        while self._kept:
            self._kept.pop().unpersist()

    # ---- per-series tables -------------------------------------------------

    def stats(self) -> DataFrame:
        """keys, n_readings, min/max/sum/sum of squares of readings, latitude, longitude, first_s, last_s."""
        return self._once("stats", lambda: self.readings.groupBy(*self.keys).agg(
            F.count(F.lit(1)).cast("int").alias("n_readings"),
            F.min(_b()).alias("min_reading"),
            F.max(_b()).alias("max_reading"),
            F.sum(_b()).alias("sum_reading"),
            F.sum(_b() * _b()).alias("sumsq_reading"),
            F.count_if(_b() < 390).cast("int").alias("n_below_390"),
            F.count_if(_b() < 380).cast("int").alias("n_below_380"),
            F.count_if(_b() < 0).cast("int").alias("n_below_0"),
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
            F.min(_t()).alias("first_s"),
            F.max(_t()).alias("last_s"),
        ))

    def trough(self) -> DataFrame:
        """keys, trough_s (earliest time at the minimum), min_reading, n_ties for every series.

        Readings are first counted per height, so no series has to be matched with its minimum.
        """
        heights = self.readings.groupBy(*self.keys, "barometric_reading").agg(
            F.count(F.lit(1)).cast("int").alias("n_ties"), F.min(_t()).alias("trough_s"))
        lowest = F.min(F.struct(_b().alias("min_reading"), "n_ties", "trough_s"))
        return heights.groupBy(*self.keys).agg(lowest.alias("_low")).select(*self.keys, "_low.trough_s", "_low.min_reading", "_low.n_ties")

    def candidates(self) -> DataFrame:
        """Series whose lowest reading lies in [candidate_floor, candidate_ceiling]."""
        m = F.col("min_reading")
        return (self.stats().filter((m >= F.lit(self.p.candidate_floor)) & (m <= F.lit(self.p.candidate_ceiling)))
                .select(*self.keys, "n_readings", "min_reading"))

    def _rows(self) -> DataFrame:
        """The candidates' readings with their sub-bucket and their series' size and minimum, placed by sub-bucket."""
        return self._once("rows", lambda: self._filled(self._keep(self._by_bucket(self.candidates()))))

    def _by_bucket(self, series: DataFrame) -> DataFrame:
        bucket = F.floor(_t() / F.lit(float(self.p.split_s)))
        return (self._filled(self.readings).join(series.select(*self.keys, "n_readings", "min_reading"), self.keys)
                .withColumn(BUCKET, bucket).repartition(*self.keys, BUCKET))

    def _counted(self, rows: DataFrame) -> DataFrame:
        """Per sub-bucket: its readings, how many of the series stand before them, and the series' trough."""
        own, at_min = Window.partitionBy(*self.keys), _b() == F.col("min_reading")
        counts = rows.groupBy(*self.keys, BUCKET).agg(
            F.count(F.lit(1)).alias("_count"), F.min(_t()).alias("_tmin"), F.max(_t()).alias("_tmax"),
            F.max("n_readings").alias("n_readings"), F.count_if(at_min).alias("_ties"), F.min(F.when(at_min, _t())).alias("_first"))
        return (counts.withColumn("_before", F.sum("_count").over(own.orderBy(BUCKET)) - F.col("_count"))
                .withColumn("n_ties", F.sum("_ties").over(own).cast("int"))
                .withColumn("trough_s", F.min("_first").over(own)).drop("_ties", "_first"))

    def _buckets(self) -> DataFrame:
        return self._once("buckets", lambda: self._keep(self._counted(self._rows())))

    def _middle(self, rows: DataFrame, buckets: DataFrame) -> DataFrame:
        """keys, n_ties, trough_s and mid_s, the time at position n div 2: only the sub-bucket that holds it is put in order."""
        place = F.floor(F.col("n_readings") / 2) - F.col("_before")
        holds = buckets.filter((place >= 0) & (place < F.col("_count"))).select(*self.keys, BUCKET, place.alias("_place"), "n_ties", "trough_s")
        number = F.row_number().over(Window.partitionBy(*self.keys, BUCKET).orderBy("epoch_s"))
        return (rows.select(*self.keys, BUCKET, "epoch_s").join(holds, [*self.keys, BUCKET]).withColumn("_number", number)
                .filter(F.col("_number") == F.col("_place") + 1).select(*self.keys, "n_ties", "trough_s", F.col("epoch_s").alias("mid_s")))

    def _middles(self) -> DataFrame:
        return self._once("middles", lambda: self._middle(self._rows(), self._buckets()))

    def _onto_rows(self, rows: DataFrame, buckets: DataFrame, facts: DataFrame, *spans: tuple[Column, Column]) -> DataFrame:
        """Join per-series ``facts`` onto the rows through (series, sub-bucket).

        Each span (lo, hi) is over the facts' columns; only sub-buckets that can
        hold times in one of the spans are joined, so only those rows go further.
        """
        near = None
        for lo, hi in spans:
            cond = (F.col("_tmax") > lo) & (F.col("_tmin") < hi)
            near = cond if near is None else (near | cond)
        wanted = buckets.select(*self.keys, BUCKET, "_tmin", "_tmax", "_before").join(facts, self.keys).filter(near)
        return rows.select(*self.keys, BUCKET, *self.fields).join(wanted, [*self.keys, BUCKET])

    def density(self, facts: DataFrame) -> DataFrame:
        """For the candidates in ``facts`` (keys, trough_s, mid_s): L near the middle sample and the trough context.

        Returns the columns of ``facts``, n_points (L), s, ctx_min_t, ctx_max_t, ctx_first (position of the first
        context reading) and first_before (the readings before its sub-bucket).
        """
        r = F.lit(self.p.radius_s)
        t0, tm = F.col("trough_s"), F.col("mid_s")
        rows = self._onto_rows(self._rows(), self._buckets(), facts, (tm - r, tm + r), (t0 - r, t0 + r))
        near_mid = (_t() > tm - r) & (_t() < tm + r)
        in_ctx = (_t() > t0 - r) & (_t() < t0 + r)
        # Of the sub-buckets that begin before the context, only one reaches into it.
        skipped = (_t() <= t0 - r) & (F.col("_tmax") > t0 - r)
        return rows.filter(near_mid | in_ctx | skipped).groupBy(*self.keys).agg(
            F.max("trough_s").alias("trough_s"), F.max("mid_s").alias("mid_s"),
            F.count_if(near_mid).cast("int").alias("n_points"),
            F.count_if(in_ctx).cast("int").alias("s"),
            F.min(F.when(in_ctx, _t())).alias("ctx_min_t"),
            F.max(F.when(in_ctx, _t())).alias("ctx_max_t"),
            F.min(F.when(in_ctx, F.col("_before"))).alias("first_before"),
            F.count_if(skipped).alias("_skipped"),
        ).withColumn("ctx_first", F.col("first_before") + F.col("_skipped")).drop("_skipped")

    def midpoint_density(self) -> DataFrame:
        """keys, mid_s, n_points for every series."""
        rows = self._keep(self._by_bucket(self.stats()))
        buckets = self._counted(rows)
        mid, r = self._middle(rows, buckets).select(*self.keys, "mid_s"), F.lit(self.p.radius_s)
        span = F.col("mid_s") - r, F.col("mid_s") + r
        return self._onto_rows(rows, buckets, mid, span).filter((_t() > span[0]) & (_t() < span[1])).groupBy(*self.keys).agg(
            F.max("mid_s").alias("mid_s"), F.count(F.lit(1)).cast("int").alias("n_points"))

    def clip_bounds(self) -> DataFrame:
        """Candidates with a trough (see ``ties``), with t0, L, s, lo, hi, the first kept grid index and K."""
        def build():
            p = self.p
            single = F.col("n_ties") == 1 if p.ties == "reject" else F.lit(True)
            framed = self.density(self._middles().filter(single).select(*self.keys, "trough_s", "mid_s"))
            L = F.col("n_points")
            framed = (framed.withColumn("lo", F.col("ctx_min_t") - F.col("trough_s"))
                      .withColumn("hi", F.col("ctx_max_t") - F.col("trough_s")))
            return (framed.withColumn("j_first", first_grid_index_above(F.col("lo"), L, p))
                    .withColumn("j_last", last_grid_index_within(F.col("hi"), L, p))
                    .withColumn("k_kept",
                                F.greatest(F.col("j_last") - F.col("j_first") + 1, F.lit(0)).cast("int")))
        return self._once("clip", build)

    def _context_rows(self, series: DataFrame) -> DataFrame:
        """The context readings of ``series`` with their facts and their position i, put in order within sub-buckets."""
        r, t0 = F.lit(self.p.radius_s), F.col("trough_s")
        rows = self._onto_rows(self._rows(), self._buckets(), series, (t0 - r, t0 + r)).filter((_t() > t0 - r) & (_t() < t0 + r))
        number = F.row_number().over(Window.partitionBy(*self.keys, BUCKET).orderBy(*series_order(self.fields))) - 1
        # The first sub-bucket may begin before the context; in all others every reading before is in it.
        earlier = F.when(F.col("_before") > F.col("first_before"), F.col("_before") - F.col("ctx_first")).otherwise(F.lit(0))
        return rows.withColumn("i", (earlier + number).cast("int"))

    # ---- row outputs -----------------------------------------------------------

    def context(self) -> DataFrame:
        """Readings strictly within radius of the trough of single-minimum candidates, with i, offset_s and ``fields``."""
        series = self.clip_bounds().select(*self.keys, "trough_s", "ctx_first", "first_before")
        sensors = [c for c in self.fields if c not in ("latitude", "longitude")]
        return self._context_rows(series).select(*self.keys, "i", (_t() - F.col("trough_s")).alias("offset_s"), *sensors)

    def template(self) -> DataFrame:
        """The dip template of every candidate: one row per grid point j = 0 .. L-1."""
        dens = self.density(self._middles().select(*self.keys, "trough_s", "mid_s")).select(*self.keys, "n_points")
        pts = explode_range(dens, F.col("n_points"), "j", spread_keys=self.keys)
        g = grid_offset(F.col("j"), F.col("n_points"), self.p)
        return pts.select(*self.keys, F.col("j").cast("int").alias("j"), g.alias("offset_s"),
                          template_value(g, self.p).alias("expected"))

    def clipped_template(self) -> DataFrame:
        """Template points with lo < offset <= hi for each single-minimum candidate, numbered k."""
        b = self.clip_bounds()
        pts = explode_range(b, F.col("k_kept"), "k", spread_keys=self.keys)
        j = F.col("j_first") + F.col("k")
        g = grid_offset(j, F.col("n_points"), self.p)
        return pts.select(*self.keys, F.col("k").cast("int").alias("k"), j.cast("int").alias("j"),
                          g.alias("offset_s"), template_value(g, self.p).alias("expected"))

    def resampled(self) -> DataFrame:
        """For scored series (K >= 2): each context reading i with the template value stretched to it."""
        def build():
            scored = (self.clip_bounds().filter(F.col("k_kept") >= 2)
                      .select(*self.keys, "trough_s", "ctx_first", "first_before", "s", "n_points", "j_first", "k_kept"))
            expected = resampled_value(F.col("i"), F.col("s"), F.col("k_kept"), F.col("j_first"), F.col("n_points"), self.p)
            return self._context_rows(scored).select(*self.keys, "i", _b().alias("observed"), expected.alias("expected"), "s")
        return self._once("resampled", build)

    def rmse(self) -> DataFrame:
        """keys, s, rmse for every scored series.

        Squared errors are summed as exact decimals, so the result does not depend
        on how rows were split over tasks: the same window always gets the same
        bits, and a threshold equal to its own rmse never flags it. Where a square is too
        large for that, the sum is taken in doubles and rounded to the precision of a float.
        """
        d = F.col("observed") - F.col("expected")
        square, limit = d * d, F.lit(1e10)
        exact = F.sum(F.when(square < limit, square).cast("decimal(28,17)")).cast("double")
        rough = F.sum(square)
        rough = F.when(rough < F.lit(1e38), rough.cast("float").cast("double")).otherwise(rough)
        return (self.resampled().groupBy(*self.keys)
                .agg(F.max("s").alias("s"), F.when(F.max(square) < limit, exact).otherwise(rough).alias("_sse"))
                .select(*self.keys, F.col("s").cast("int").alias("s"),
                        F.sqrt(F.col("_sse") / F.col("s")).alias("rmse")))

    def status(self) -> DataFrame:
        """keys, latitude, longitude, n_readings, min_reading, rmse, malfunctioning, crashed."""
        p = self.p
        st = self.stats().join(self.rmse().select(*self.keys, "rmse"), self.keys, "left")
        return st.select(
            *self.keys, "latitude", "longitude", "n_readings", "min_reading", "rmse",
            F.coalesce(F.col("rmse") < F.lit(p.max_rmse), F.lit(False)).alias("malfunctioning"),
            (F.col("min_reading") < F.lit(p.crash_floor)).alias("crashed"),
        )
