"""Trip-level models: duration prediction and anomaly scoring.

Both work on completed trips (earliest start and earliest end of each trip)
and keep every statistic distributed: medians come from Spark's percentile
aggregates per group, the candidate comparison is one aggregation, and only
a handful of error figures ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.functions.time import epoch_seconds
from ridewatch.operators.pairs import trip_ends, trip_starts
from ridewatch.operators.sampling import uniform_hash
from ridewatch.operators.trips import earliest_first

EARTH_RADIUS_KM = 6371.0088


def completed_trip_facts(events: DataFrame) -> DataFrame:
    """Per completed trip: city, first start/end times and positions, duration.

    The start facts come from the earliest start (ties by smallest id, NULL
    time last), the end facts from the earliest end. duration_s is whole
    seconds between the two earliest times.
    """
    starts = (trip_starts(events).where(F.col("trip_id").isNotNull()).groupBy("trip_id")
              .agg(F.min_by(F.struct(F.col("city"), F.col("timestamp").alias("start_ts"),
                                     F.col("lat").alias("start_lat"), F.col("lon").alias("start_lon")),
                            earliest_first(F.col("timestamp"), F.col("id"))).alias("s"),
                   F.min("timestamp").alias("first_start")))
    ends = (trip_ends(events).where(F.col("trip_id").isNotNull()).groupBy("trip_id")
            .agg(F.min_by(F.struct(F.col("lat").alias("end_lat"), F.col("lon").alias("end_lon")),
                          earliest_first(F.col("timestamp"), F.col("id"))).alias("e"),
                 F.min("timestamp").alias("first_end")))
    j = starts.join(ends, "trip_id")
    return j.select(
        "trip_id", F.col("s.city").alias("city"), "first_start", "first_end",
        F.col("s.start_lat").alias("start_lat"), F.col("s.start_lon").alias("start_lon"),
        F.col("e.end_lat").alias("end_lat"), F.col("e.end_lon").alias("end_lon"),
        (epoch_seconds(F.col("first_end")) - epoch_seconds(F.col("first_start"))).alias("duration_s"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


# -- duration model -----------------------------------------------------------

@dataclass
class MedianModel:
    """Per-city medians shrunk toward the overall median.

    ``shrinkage`` is the pseudo-count of the overall median in each city's
    estimate: 0 keeps the city median, large values approach the overall
    median.
    """
    city_medians: DataFrame
    overall_median: Column
    shrinkage: float

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add predicted_minutes to trips with a city column."""
        j = trips.join(self.city_medians, "city", "left")
        n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
        city = F.coalesce(F.col("_median"), self.overall_median)
        lam = F.lit(float(self.shrinkage))
        pred = F.when(n + lam > 0, (n * city + lam * self.overall_median) / (n + lam)) \
            .otherwise(self.overall_median)
        return j.withColumn("predicted_minutes", pred).drop("_n", "_median")


@dataclass
class TreeModel:
    """Gradient-boosted trees (absolute loss) over city, start time and position.

    The city enters as its training median (a numeric target encoding), so
    the number of city spellings never limits the trees.
    """
    pipeline: object
    city_medians: DataFrame
    overall_median: Column

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add predicted_minutes to trips with city, first_start and start position."""
        out = self.pipeline.transform(_features(trips, self.city_medians, self.overall_median))
        return out.withColumnRenamed("prediction", "predicted_minutes").drop(
            "features", "_city", "_hour", "_weekday", "_lat", "_lon", "_median", "_n")


@dataclass
class DurationModel:
    """The candidate with the lowest validation error, refitted on all training trips."""
    chosen: object
    validation_mae: dict

    def predict(self, trips: DataFrame) -> DataFrame:
        """Predict with the chosen candidate."""
        return self.chosen.predict(trips)


def duration_training_rows(events: DataFrame) -> DataFrame:
    """Completed trips with a known duration, labelled in minutes."""
    return (completed_trip_facts(events).where(F.col("duration_s").isNotNull())
            .withColumn("label", F.col("duration_s") / F.lit(60.0)))


def _medians(train: DataFrame) -> DataFrame:
    # Exact median; the aggregate counts distinct values, and durations are
    # whole seconds, so its buffer is bounded by the range of durations.
    return train.groupBy("city").agg(F.median("label").alias("_median"),
                                     F.count(F.lit(1)).alias("_n"))


def _fit_medians(train: DataFrame, shrinkage: float) -> MedianModel:
    return MedianModel(_medians(train), train.agg(F.median("label")).scalar(), shrinkage)


def _features(trips: DataFrame, medians: DataFrame, overall: Column) -> DataFrame:
    ts = F.col("first_start")
    return trips.join(medians, "city", "left").select(
        "*", F.coalesce(F.col("_median"), overall).alias("_city"),
        (F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600.0)).alias("_hour"),
        F.weekday(ts).cast("double").alias("_weekday"),
        _finite_or_zero(F.col("start_lat")).alias("_lat"),
        _finite_or_zero(F.col("start_lon")).alias("_lon"))


def _finite_or_zero(c: Column) -> Column:
    # NULL, NaN and infinite positions become 0 so the trees see finite features.
    return F.coalesce(F.when(F.abs(c) < F.lit(float("inf")), c), F.lit(0.0))


def _fit_trees(train: DataFrame, seed: int, iterations: int) -> TreeModel:
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor
    medians, overall = _medians(train), train.agg(F.median("label")).scalar()
    stages = [
        VectorAssembler(inputCols=["_city", "_hour", "_weekday", "_lat", "_lon"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                     maxIter=iterations, maxDepth=4, stepSize=0.1, seed=seed),
    ]
    pipeline = Pipeline(stages=stages).fit(_features(train, medians, overall))
    return TreeModel(pipeline, medians, overall)


def _mae(model, valid: DataFrame):
    return model.predict(valid).agg(
        F.avg(F.abs(F.col("label") - F.col("predicted_minutes")))).first()[0]


def fit_duration_model(train: DataFrame, validation_fraction: float = 0.3, seed: int = 11,
                       shrinkages=(0.0, 2.0, 5.0, 10.0, 25.0, 50.0, 100.0, 1e9),
                       try_trees: bool = True, tree_iterations: int = 20,
                       tree_margin: float = 0.02) -> DurationModel:
    """Pick a model on a hash-split validation set, then refit it on all training trips.

    Candidates are the shrunk medians for each ``shrinkage`` and, with
    ``try_trees``, gradient-boosted trees. Trees must beat the best median
    model by ``tree_margin`` (relative) to be chosen, so noise alone never
    swaps in the more complex model.
    """
    held = uniform_hash(seed, F.col("trip_id")) < F.lit(validation_fraction)
    fit, valid = train.where(~held).persist(), train.where(held).persist()
    try:
        overall_fit = fit.agg(F.median("label")).scalar()
        j = valid.join(_medians(fit), "city", "left")
        n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
        city = F.coalesce(F.col("_median"), overall_fit)
        errors = []
        for lam in shrinkages:
            pred = F.when(n + F.lit(lam) > 0, (n * city + F.lit(lam) * overall_fit) / (n + F.lit(lam))) \
                .otherwise(overall_fit)
            errors.append(F.avg(F.abs(F.col("label") - pred)).alias(f"s{len(errors)}"))
        row = j.agg(*errors).first()
        maes = {f"median:{lam:g}": row[f"s{i}"] for i, lam in enumerate(shrinkages)}
        scored = {k: v for k, v in maes.items() if v is not None}
        best = min(scored, key=scored.get) if scored else "median:0"
        if try_trees and scored and not fit.isEmpty():
            maes["trees"] = _mae(_fit_trees(fit, seed, tree_iterations), valid)
            if maes["trees"] is not None and maes["trees"] < scored[best] * (1 - tree_margin):
                best = "trees"
    finally:
        fit.unpersist()
        valid.unpersist()
    chosen = (_fit_trees(train, seed, tree_iterations) if best == "trees"
              else _fit_medians(train, float(best.split(":")[1])))
    return DurationModel(chosen, maes)


def predict_held_out(events: DataFrame, is_test: Column) -> DataFrame:
    """Fit on the trips where ``is_test`` is false; predict the others."""
    rows = duration_training_rows(events).withColumn("_test", is_test)
    model = fit_duration_model(rows.where(~F.col("_test")))
    return model.predict(rows.where(F.col("_test"))).select("trip_id", "predicted_minutes")


# -- anomaly scores -----------------------------------------------------------

def _join_city(rows: DataFrame, per_city: DataFrame) -> DataFrame:
    """Add each city's statistics; rows without a city are a group of their own."""
    stats = per_city.withColumnRenamed("city", "_city")
    return rows.join(stats, rows["city"].eqNullSafe(stats["_city"]), "left").drop("_city")


def trip_anomaly_scores(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Robust z-scores of duration and displacement per city, combined.

    Each measure is centred on its city median and scaled by its median
    absolute deviation (both from bounded percentile sketches). The score
    is the Euclidean norm of the two z-scores; a missing measure adds 0.
    """
    facts = completed_trip_facts(events).withColumn(
        "displacement_km", haversine_km(F.col("start_lat"), F.col("start_lon"),
                                        F.col("end_lat"), F.col("end_lon")))
    facts = facts.withColumn("displacement_km", F.when(F.isnan("displacement_km"), None)
                             .otherwise(F.col("displacement_km")))
    measures = ["duration_s", "displacement_km"]
    centre = facts.groupBy("city").agg(*[
        F.percentile_approx(F.col(m).cast("double"), 0.5, accuracy).alias(f"{m}_med") for m in measures])
    dev = _join_city(facts, centre)
    spread = dev.groupBy("city").agg(*[
        F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, accuracy).alias(f"{m}_mad")
        for m in measures])
    scored = _join_city(dev, spread)

    def z(m):
        mad = F.col(f"{m}_mad")
        return F.when(mad > 0, F.lit(0.6745) * (F.col(m) - F.col(f"{m}_med")) / mad)

    scored = scored.select("trip_id", "city", "duration_s", "displacement_km",
                           z("duration_s").alias("duration_z"), z("displacement_km").alias("displacement_z"))
    score = F.sqrt(F.pow(F.coalesce(F.col("duration_z"), F.lit(0.0)), 2)
                   + F.pow(F.coalesce(F.col("displacement_z"), F.lit(0.0)), 2))
    return scored.withColumn("anomaly_score", score)
