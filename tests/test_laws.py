"""Laws that jobs without a fixed result must satisfy."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from logtide.operators import synth
from logtide.operators.parse import parse_messages
from logtide.operators.validate import accepted_requests
from logtide.plans import models, tables_jobs
from logtide.plans.common import route_catalog
from logtide.sources.topics import assign_offsets
from tests.compare import normalise
from tests.conftest import tables_dir

N = 100_000


def _shares(df, col):
    total = df.count()
    return {r[col]: r["n"] / total for r in df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_uniform_profile_bounds(spark):
    folder = tables_dir("sf0.001")
    df = synth.uniform_records(spark, route_catalog(spark, folder), N, seed=11).cache()
    assert df.count() == 3 * N
    for col, k in [("method", 7), ("status", 7)]:
        for share in _shares(df, col).values():
            assert abs(share - 1 / k) < 0.01
    mean = df.agg(F.avg(F.col("byte").cast("double"))).first()[0]
    assert abs(mean - 5499.5) < 3
    assert df.filter(~F.col("byte").cast("int").between(5000, 5999)).count() == 0


def test_weighted_profile_bounds(spark):
    folder = tables_dir("sf0.001")
    df = synth.weighted_records(spark, route_catalog(spark, folder), N, seed=11).cache()
    methods = _shares(df, "method")
    assert abs(methods["GET"] - 0.7) < 0.01 and all(abs(methods[m] - 0.1) < 0.01 for m in ["POST", "PUT", "DELETE"])
    statuses = _shares(df, "status")
    for code, w in synth.WEIGHTED_STATUSES:
        assert abs(statuses[code] - w) < 0.01
    stats = df.agg(F.avg(F.col("byte").cast("double")), F.stddev_pop(F.col("byte").cast("double"))).first()
    assert abs(stats[0] - 5000) < 1 and abs(stats[1] - 50) < 2


def test_synthetic_rows_do_not_depend_on_partitioning(spark):
    folder = tables_dir("sf0.001")
    cat = route_catalog(spark, folder)
    a = synth.uniform_records(spark, cat, 2000, seed=5).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = synth.uniform_records(spark, cat.repartition(5), 2000, seed=5).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert normalise(a) == normalise(b)


def test_published_traffic_parses_and_follows_route_weights(spark):
    folder = tables_dir("sf0.001")
    cat = route_catalog(spark, folder)
    msgs = synth.synthetic_messages(spark, cat, N, seed=3).withColumn("broker_time", F.current_timestamp())
    msgs = msgs.withColumn("key", F.lit(None).cast("binary")).cache()
    assert msgs.count() == 3 * N
    dense = msgs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("hi"))
    assert dense.filter(F.col("hi") != F.col("n") - 1).count() == 0
    assert accepted_requests(msgs).count() == 3 * N
    path = F.regexp_extract("url", r"https://[^/]+(/[^?]*)", 1)
    path = F.regexp_replace(path, r"/[0-9]+(?=/|\z)", "/{id}")
    paths = parse_messages(msgs).select("topic", path.alias("path"))
    weights = cat.filter(F.col("weight") > 0).groupBy("service", "path").agg(F.sum("weight").alias("w"))
    totals = weights.groupBy("service").agg(F.sum("w").alias("t"))
    expected = {(r.service, r.path): r.w / r.t for r in weights.join(totals, "service").collect()}
    got = paths.groupBy("topic", "path").agg(F.count(F.lit(1)).alias("n")).collect()
    for r in got:
        # Routes differing only by query share a path; their weights add up.
        assert abs(r.n / N - expected[(r.topic, r.path)]) < 0.02


def test_topic_sink_laws(spark):
    folder = tables_dir("odd")
    out = tables_jobs.topic_sink_job(spark, folder)
    src = tables_jobs.avro_messages(spark, folder).filter(F.col("value").isNotNull())
    assert normalise(out.select("topic", "value").collect()) == normalise(src.select("topic", "value").collect())
    assert out.count() == out.select("topic", "partition", "offset").distinct().count()
    w = Window.partitionBy("topic", "partition")
    gaps = out.withColumn("n", F.count(F.lit(1)).over(w)).withColumn("hi", F.max("offset").over(w))
    assert gaps.filter((F.col("hi") != F.col("n") - 1) | (F.col("offset") < 0)).count() == 0


def test_assign_offsets_continue_after_base(spark):
    rows = [("t", bytes([i % 7])) for i in range(50)]
    df = spark.createDataFrame(rows, "topic string, value binary")
    first = assign_offsets(df, 2).cache()
    second = assign_offsets(df, 2, base=first)
    both = first.unionByName(second)
    per = both.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.max("offset").alias("hi"), F.countDistinct("offset").alias("d"))
    for r in per.collect():
        assert r.hi == r.n - 1 and r.d == r.n


def test_kmeans_laws(spark):
    folder = tables_dir("sf0.01")
    df = models.client_kmeans_job(spark, folder, k=4).collect()
    feats = ["f1", "f2", "f3", "f4"]
    clusters = {}
    for r in df:
        clusters.setdefault(r.cluster, []).append([r[f] for f in feats])
    assert sorted(clusters) == [0, 1, 2, 3]
    centres = {c: [sum(v[i] for v in pts) / len(pts) for i in range(4)] for c, pts in clusters.items()}
    for c, pts in clusters.items():
        for p in pts:
            own = sum((a - b) ** 2 for a, b in zip(p, centres[c]))
            best = min(sum((a - b) ** 2 for a, b in zip(p, centres[o])) for o in centres)
            assert own <= best + 1e-9


def test_scanner_classifier_quality(spark):
    folder = tables_dir("sf0.01")
    scores = models.scanner_classifier_job(spark, folder)
    labels = models.client_labels(spark, folder)
    volume = accepted_requests(models.raw_messages(spark, folder)).groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
    checked = scores.join(labels, "ip").join(volume, "ip").filter(F.col("n") >= 5).collect()
    assert checked
    agree = sum(r.predicted == r.label for r in checked) / len(checked)
    scanners = [r for r in checked if r.label == "scanner"]
    assert agree >= 0.9
    if scanners:
        assert sum(r.predicted == "scanner" for r in scanners) / len(scanners) >= 0.8
    assert all(0.0 <= r.score <= 1.0 for r in checked) and not any(math.isnan(r.score) for r in checked)
