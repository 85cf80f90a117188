"""Hours forecast for open jobs, learned from completed ones.

The model is a small median tree over the job description: completed jobs
are grouped by their normalised description (the kind of work and object),
and each group's median recorded hours is its prediction; descriptions with
too few completed jobs fall back to the group of their first word (the kind
of work), then to the overall median. Estimates and rates carry no signal in
the recorded hours, so they are not used. Medians minimise absolute error inside each group, so on the training
jobs the model does no worse than the overall median, and every step is a
group-by over jobs, not a Python loop. Medians come from a bounded quantile
sketch, so no group's labels are ever held in memory together.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobledger.functions import times as T
from jobledger.functions.ordering import number_all
from jobledger.operators.entries import closed_positive_entries
from jobledger.session import stored

MIN_GROUP = 5  # completed jobs a group needs before its own median is trusted


def job_labels(entries: DataFrame) -> DataFrame:
    """Recorded hours per job: closed entries with positive duration."""
    return closed_positive_entries(entries).groupBy("job_id").agg(T.micros_to_hours(F.sum("duration_us")).alias("label"))


def _description_key(description: Column) -> Column:
    return F.lower(F.regexp_replace(F.trim(description), r"\s+", " "))


def _features(jobs: DataFrame) -> DataFrame:
    key = _description_key(F.col("description"))
    return jobs.select(
        F.col("id").alias("job_id"),
        "status",
        key.alias("desc_key"),
        F.split(key, " ").getItem(0).alias("work_key"),
    )


def fit_hours_model(jobs: DataFrame, entries: DataFrame) -> dict[str, DataFrame]:
    """Medians of recorded hours of completed jobs: per description, per kind of work, overall."""
    train = (
        _features(jobs)
        .where(F.col("status") == "Completed")
        .join(job_labels(entries), "job_id", "inner")
        .where(F.col("label") > 0)
    )
    fine = (
        train.groupBy("desc_key")
        .agg(F.percentile_approx("label", 0.5, 10_000).alias("fine_median"), F.count(F.lit(1)).alias("fine_n"))
        .where(F.col("fine_n") >= MIN_GROUP)
    )
    coarse = (
        train.groupBy("work_key")
        .agg(F.percentile_approx("label", 0.5, 10_000).alias("coarse_median"), F.count(F.lit(1)).alias("coarse_n"))
        .where(F.col("coarse_n") >= MIN_GROUP)
    )
    overall = train.agg(F.percentile_approx("label", 0.5, 10_000).alias("overall_median"))
    return {"train": train, "fine": fine, "coarse": coarse, "overall": overall}


def predict_hours(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Predicted hours (never negative) for rows with ``job_id``, ``desc_key`` and ``work_key``.

    The group tables hold one row per distinct description or kind of work,
    far fewer than jobs; the join strategy is left to the planner's size
    checks. The overall median is a single number, read once and used as a constant.
    """
    overall = model["overall"].first()[0]
    j = rows.join(model["fine"], "desc_key", "left").join(model["coarse"], "work_key", "left")
    pred = F.coalesce(F.col("fine_median"), F.col("coarse_median"), F.lit(overall).cast("double"), F.lit(0.0))
    return j.select("job_id", F.greatest(pred, F.lit(0.0)).cast("double").alias("predicted_hours"))


def job_hours_forecast(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Forecast hours for every Active or Pending job."""
    model = fit_hours_model(jobs, entries)
    open_jobs = _features(jobs).where(F.col("status").isin("Active", "Pending"))
    return predict_hours(model, open_jobs)


def training_error(jobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Mean absolute error on the completed jobs, of the model and of always predicting their median."""
    model = fit_hours_model(jobs, entries)
    train = model["train"]
    predicted = predict_hours(model, train).join(train.select("job_id", "label"), "job_id")
    overall = model["overall"].first()["overall_median"]
    return predicted.agg(
        F.avg(F.abs(F.col("predicted_hours") - F.col("label"))).alias("model_mae"),
        F.avg(F.abs(F.lit(overall) - F.col("label"))).alias("median_mae"),
    )


def surveyed_features(jobs: DataFrame, surveys: DataFrame) -> DataFrame:
    """(job_id, features): what the latest survey that states it says of each job's size and site.

    Texts and difficulties are hashed into a vector of fixed length, so new
    kinds of work need no list. A job without a survey has features of its own.
    """
    tidy = lambda name: F.lower(F.trim(F.col(name)))
    said = surveys.select(
        "job_id", F.struct("surveyed_at", "id").alias("_at"), F.when(F.col("area_m2") > 0, F.log("area_m2")).alias("log_area"),
        tidy("work_type").alias("work_type"), tidy("access").alias("access"), F.col("difficulty").cast("string").alias("difficulty"),
    )
    names = ["log_area", "work_type", "access", "difficulty"]
    latest = said.groupBy("job_id").agg(*[F.max_by(n, F.when(F.col(n).isNotNull(), F.col("_at"))).alias(n) for n in names])
    rows = jobs.select(F.col("id").alias("job_id")).join(latest, "job_id", "left")
    rows = rows.withColumn("has_area", F.col("log_area").isNotNull().cast("string"))
    rows = rows.fillna("unknown", ["work_type", "access", "difficulty"])
    hasher = FeatureHasher(numFeatures=512, inputCols=[*names, "has_area"], outputCol="features")
    return hasher.transform(rows).select("job_id", "features")


def exact_median(values: DataFrame, column: str) -> float | None:
    """The median of a column, found by position, so that no task holds all values."""
    ranked = number_all(values.select(column), [F.col(column).asc()])
    n = values.count()
    return ranked.where(F.col("position").isin((n + 1) // 2, n // 2 + 1)).agg(F.avg(column)).first()[0]


def forecast_held_out(jobs: DataFrame, entries: DataFrame, surveys: DataFrame, held_from: str) -> DataFrame:
    """Forecast and actual hours of the completed jobs created at or after ``held_from``.

    Learns from the completed jobs before. Size, kind of work and site each
    multiply the hours, so the model is linear in their logarithm.
    ``baseline_hours`` is the median of the training jobs; without any, it is
    NULL and the forecast 0.
    """
    done = jobs.where("status = 'Completed'").select("id", "creation_date")
    labelled = done.join(job_labels(entries), done["id"] == F.col("job_id")).drop("job_id").where("label > 0")
    features = surveyed_features(done, surveys)
    rows = stored(labelled.join(features, labelled["id"] == features["job_id"]).drop("id"), "forecast-jobs")
    is_held = F.col("creation_date") >= T.instant_literal(held_from)
    held, training = rows.where(is_held), rows.where(~is_held).withColumn("log_hours", F.log("label"))
    baseline = exact_median(training, "label")
    if baseline is None:
        predicted = held.withColumn("predicted", F.lit(0.0))
    else:
        model = LinearRegression(labelCol="log_hours", predictionCol="log_predicted", regParam=0.001, solver="normal").fit(training)
        predicted = model.transform(held).withColumn("predicted", F.exp("log_predicted"))
    return predicted.select(
        "job_id", F.col("label").alias("actual_hours"), F.col("predicted").alias("predicted_hours"),
        F.lit(baseline).cast("double").alias("baseline_hours"),
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Mean absolute error, in hours, of the forecast and of always taking the median."""
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("actual_hours")))
    return forecast.agg(error("predicted_hours").alias("forecast_error"), error("baseline_hours").alias("median_error"))
