"""Client behaviour features, clustering, scanner scoring and forecasting.

Features are one row per client, computed by hash aggregation. Model
fitting uses Spark ML (distributed) or small driver-side state that is
bounded by the number of clusters or features, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.numbers import is_error
from logtide.functions.timefmt import MICROS_PER_SECOND, floor_div, floor_timestamp, utc_date
from logtide.operators.routes import match_routes, with_probe_flag

FEATURES = ["f1", "f2", "f3", "f4"]


def client_features(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per ip: f1 = ln(1+requests), f2 = error share, f3 = probe share,
    f4 = ln(1+distinct paths) (unstandardised)."""
    flagged = with_probe_flag(requests, catalog)
    return flagged.groupBy("ip").agg(
        F.log1p(F.count(F.lit(1))).alias("f1"),
        F.avg(is_error(F.col("status")).cast("double")).alias("f2"),
        F.avg(F.col("is_probe").cast("double")).alias("f3"),
        F.log1p(F.countDistinct("path")).alias("f4"),
    )


def standardise(df: DataFrame, cols: list[str]) -> DataFrame:
    """Subtract the mean and divide by the population s.d. (0 when s.d. is 0)."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out = out.withColumn(c, F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s))
    return out


def _sq_dist(cols: list[str], centre: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(v)) * (F.col(c) - F.lit(v)) for c, v in zip(cols, centre)), F.lit(0.0))


def _assign(df: DataFrame, cols: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (first on ties)."""
    dists = [_sq_dist(cols, c) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def kmeans(points: DataFrame, cols: list[str], k: int, checkpoint, still: float = 1e-10) -> DataFrame:
    """Lloyd's k-means on a (checkpointed) table of points; returns the
    points with ``cluster``. Seeding is farthest-first from the point with
    the smallest hash, one aggregation per seed; each round assigns points
    to the nearest centre (narrow) and averages per cluster (k rows). A
    cluster left empty is reseeded with the point farthest from its centre.
    Goes on until no centre moves by more than ``still`` (sums in another order
    differ by less), so every point is nearest to the mean of its own cluster.
    Each round lowers the total distance, so it ends."""
    pts = checkpoint(points.withColumn("__h", F.xxhash64(*[F.col(c) for c in points.columns])))
    first = pts.orderBy("__h").select(*cols).first()
    centres = [[float(first[c]) for c in cols]]
    while len(centres) < k:
        nearest = F.least(*[_sq_dist(cols, c) for c in centres]) if len(centres) > 1 else _sq_dist(cols, centres[0])
        far = pts.select(*cols, nearest.alias("__d"), "__h").orderBy(F.desc("__d"), "__h").first()
        if far is None or far["__d"] <= 0:
            break
        centres.append([float(far[c]) for c in cols])
    while True:
        assigned = pts.withColumn("cluster", _assign(pts, cols, centres))
        means = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(c) for c in centres]
        present = set()
        for r in means:
            new[r["cluster"]] = [float(r[c]) for c in cols]
            present.add(r["cluster"])
        for i in range(len(centres)):
            if i not in present:
                own = F.least(*[_sq_dist(cols, c) for c in centres + new])
                far = pts.select(*cols, own.alias("__d"), "__h").orderBy(F.desc("__d"), "__h").first()
                new[i] = [float(far[c]) for c in cols]
        if max(abs(a - b) for old, moved in zip(centres, new) for a, b in zip(old, moved)) <= still:
            break
        centres = new
    return pts.withColumn("cluster", _assign(pts, cols, centres)).drop("__h")


def scanner_features(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per ip: behaviour features used to score scanners."""
    matched = match_routes(with_probe_flag(requests, catalog).drop("path"), catalog)
    s = F.col("status")
    return matched.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.log1p(F.count(F.lit(1))).alias("volume"),
        F.avg(is_error(s).cast("double")).alias("error_share"),
        F.avg((s == "404").cast("double")).alias("not_found_share"),
        F.avg(F.col("is_probe").cast("double")).alias("probe_share"),
        F.avg(F.col("route_id").isNull().cast("double")).alias("unknown_share"),
        F.log1p(F.countDistinct("path")).alias("path_variety"),
        F.avg((F.upper("method") != "GET").cast("double")).alias("non_get_share"),
    )


SCANNER_FEATURES = ["volume", "error_share", "not_found_share", "probe_share", "unknown_share", "path_variety", "non_get_share"]


def score_scanners(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Train logistic regression on labelled clients (label 'scanner' = 1)
    and score every client: score in [0, 1], predicted, labelled."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = features.join(labels.select("ip", "label"), "ip", "left")
    train = data.filter(F.col("label").isNotNull()).withColumn("y", (F.col("label") == "scanner").cast("double"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SCANNER_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(labelCol="y", featuresCol="features", regParam=0.01, maxIter=200),
    ])
    model = pipeline.fit(train)
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "ip", "score",
        F.when(F.col("score") >= 0.5, "scanner").otherwise("normal").alias("predicted"),
        F.col("label").isNotNull().alias("labelled"),
    )


def hourly_forecast(requests: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day hourly request forecast per service: for each hour of day,
    the mean count at that hour over the last ``history_days`` days (missing
    hours count 0). The horizon starts at the day after the latest arrival."""
    hour = floor_timestamp(F.col("event_time"), 3600)
    counts = requests.groupBy("service", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    day_us = 86400 * MICROS_PER_SECOND
    last = requests.agg(F.max(F.unix_micros("broker_time")).alias("t")).first()["t"]
    end_us = F.lit((last // day_us + 1) * day_us)
    hist = counts.filter(
        (F.unix_micros("hour") >= end_us - F.lit(history_days * day_us)) & (F.unix_micros("hour") < end_us)
    )
    hod = F.pmod(floor_div(F.unix_micros("hour"), 3600 * MICROS_PER_SECOND), F.lit(24))
    per_hod = hist.groupBy("service", hod.cast("int").alias("hod")).agg(F.sum("n").alias("total"))
    services = requests.select("service").distinct()
    grid = services.select("service", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    return grid.join(per_hod, ["service", "hod"], "left").select(
        "service",
        F.timestamp_micros(end_us + F.col("hod").cast("bigint") * F.lit(3600 * MICROS_PER_SECOND)).alias("hour"),
        (F.coalesce(F.col("total"), F.lit(0)) / F.lit(float(history_days))).alias("forecast"),
    )
