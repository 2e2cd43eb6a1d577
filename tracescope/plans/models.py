"""Learned reports: hourly latency anomalies and failure prediction.

Both are ordinary distributed Spark jobs: the anomaly profile is a grouped
robust statistic (median and median absolute deviation from
``percentile_approx``), and the failure model is a Spark ML pipeline trained
on earlier days and scored on later ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracescope.functions.header import entry_type, h, hour_of
from tracescope.operators.filters import successful
from tracescope.operators.validate import accepted
from tracescope.plans.reports import TRACE_TIME, trace_shape

# Robust z-score above which a service-hour counts as anomalous.
ANOMALY_SCORE = 3.5
# Scale turning a median absolute deviation into a standard deviation.
MAD_SCALE = 1.4826


def service_hours(traces: DataFrame) -> DataFrame:
    """Per service, day and hour of day: calls and mean call time of successful traces."""
    t = successful(accepted(traces, timing=True))
    rows = t.select(h("processDate").alias("processdate"), hour_of(h("processTime")).alias("hour"),
                    F.inline(F.expr("transform(sp, x -> named_struct('servicename', x.name, 'ms', x.incl))")))
    return (rows.where(F.col("hour").isNotNull())
            .groupBy("servicename", "processdate", "hour")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("ms").alias("total_ms"))
            .withColumn("mean_ms", F.col("total_ms") / F.col("calls")))


def latency_anomalies(traces: DataFrame, min_days: int = 5, threshold: float = ANOMALY_SCORE) -> DataFrame:
    """Service-hours whose mean call time departs from that service's usual time at that hour.

    The profile of a service and hour of day is the median of its daily mean
    call times and their median absolute deviation, computed as window
    aggregates over the service-hour rows (one row per day, already
    aggregated).  Every service-hour is scored; ``anomalous`` marks robust
    scores above the threshold when the profile rests on at least
    ``min_days`` days.
    """
    w = Window.partitionBy("servicename", "hour")
    sh = (service_hours(traces)
          .withColumn("baseline_ms", F.percentile_approx("mean_ms", 0.5, 10000).over(w))
          .withColumn("days", F.count(F.lit(1)).over(w)))
    sh = sh.withColumn("absdev", F.abs(F.col("mean_ms") - F.col("baseline_ms")))
    scored = sh.withColumn("spread_ms", F.percentile_approx("absdev", 0.5, 10000).over(w) * MAD_SCALE)
    score = F.when(F.col("spread_ms") > 0,
                   (F.col("mean_ms") - F.col("baseline_ms")) / F.col("spread_ms"))
    return scored.select(
        "servicename", "processdate", "hour", "calls", F.col("mean_ms").cast("double"),
        F.col("baseline_ms").cast("double"), F.col("spread_ms").cast("double"), "days",
        score.cast("double").alias("score"),
        F.coalesce((F.abs(score) > threshold) & (F.col("days") >= min_days), F.lit(False)).alias("anomalous"))


FEATURES = ["spans", "depth", "width", "duration_ms", "failed_calls", "unknown_calls",
            "operations", "hour"]


def trace_features(traces: DataFrame) -> DataFrame:
    """Per trace: structure and timing features and the failure label, null if the outcome is unknown.

    All features come from one pass over each trace's own row.
    """
    t = accepted(traces, timing=True).where(F.size("sp") > 0).select(
        "file_path", "line_no", h("processDate").alias("processdate"),
        F.coalesce(hour_of(h("processTime")), F.lit(0)).alias("hour"),
        entry_type().alias("entrytype"), h("processState").alias("state"),
        F.expr(TRACE_TIME).alias("duration_ms"),
        F.expr("size(filter(sp, x -> x.rc is not null and x.rc != 0))").alias("failed_calls"),
        F.expr("size(filter(sp, x -> x.rc is null))").alias("unknown_calls"),
        F.expr("aggregate(sp, 0, (a, x) -> a + size(filter(coalesce(x.queries, array()), "
               "q -> coalesce(q.isExecuted, false))) + size(filter(coalesce(x.poms, array()), "
               "q -> coalesce(q.isExecuted, false))))").alias("operations"),
        "sp")
    f = trace_shape(t, ["file_path", "line_no", "processdate", "hour", "entrytype", "state",
                        "duration_ms", "failed_calls", "unknown_calls", "operations"])
    return (f.withColumnRenamed("n", "spans")
            .withColumn("label", (F.col("state") != 3).cast("double"))
            .select("file_path", "line_no", "processdate", "entrytype", "label",
                    *[F.col(c).cast("double").alias(c) for c in FEATURES]))


def failure_model(train: DataFrame):
    """Logistic regression on scaled trace features and the one-hot entry type."""
    enc = OneHotEncoder(inputCols=["entrytype"], outputCols=["entry_vec"], handleInvalid="keep")
    asm = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="scaled")
    asm2 = VectorAssembler(inputCols=["scaled", "entry_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[enc, asm, scale, asm2, lr]).fit(train)


def failure_prediction(traces: DataFrame, train_share: float = 0.75) -> DataFrame:
    """Train on the earliest days' traces and score the later ones.

    The split is by processing date (a time-ordered hold-out), so scores are
    for traces the model has not seen.  Later traces without an outcome are
    scored too, as it is they that need a prediction.  Output: one row per scored
    trace with its label (null if unknown), failure probability and predicted outcome.
    Without two known outcomes on the earliest days there is nothing to learn, and no row.
    """
    # One small row per trace; kept for the optimizer's passes instead of
    # re-reading and re-parsing the traces on every iteration.
    f = trace_features(traces).where(F.col("processdate").rlike("^[0-9]{8}$")).persist(
        StorageLevel.MEMORY_AND_DISK)
    cutoff = f.select(F.percentile_approx(F.col("processdate").cast("long"), train_share, 10000)
                      .cast("string").alias("c")).first()["c"]
    f = f.withColumn("train", F.col("processdate") <= F.lit(cutoff))
    known = f.where("train and label is not null")
    if known.select("label").distinct().count() < 2:
        return traces.sparkSession.createDataFrame([], (
            "file_path string, line_no long, processdate string, failed int, failure_probability double, predicted int"))
    model = failure_model(known)
    scored = model.transform(f.where(~F.col("train")))
    return scored.select("file_path", "line_no", "processdate", F.col("label").cast("int").alias("failed"),
                         vector_to_array("probability")[1].alias("failure_probability"),
                         F.col("prediction").cast("int").alias("predicted"))
