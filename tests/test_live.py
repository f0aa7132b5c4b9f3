"""Live (streamed) reports against the same reports computed in batch.

A bounded replay of one table is a single micro-batch, so no request is
late and the stream's final result must equal the batch result exactly."""

from pyspark.sql import functions as F

from logtide.functions.numbers import is_error
from logtide.functions.timefmt import floor_timestamp
from logtide.operators import sessions, traffic
from logtide.operators.validate import accepted_requests
from logtide.plans import streams
from logtide.plans.common import raw_messages
from tests.compare import normalise, spark_rows
from tests.conftest import tables_dir


def test_windowed_counts_equal_batch(spark):
    folder = tables_dir("sf0.001")
    got = streams.windowed_counts_stream_job(spark, folder)
    req = accepted_requests(raw_messages(spark, folder))
    want = req.groupBy("service", floor_timestamp(F.col("event_time"), 60).alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("byte").alias("bytes"),
        F.count(F.when(is_error(F.col("status")), 1)).alias("errors"),
    )
    cols = ["service", "window_start", "requests", "bytes", "errors"]
    assert normalise(spark_rows(got, cols)) == normalise(spark_rows(want, cols))


def test_session_stream_equals_batch_sessions(spark):
    folder = tables_dir("sf0.001")
    got = streams.sessions_stream_job(spark, folder)
    want = sessions.client_sessions(accepted_requests(raw_messages(spark, folder)))
    cols = ["ip", "session_start", "session_end", "requests"]
    assert normalise(spark_rows(got, cols)) == normalise(spark_rows(want, cols))


def test_live_totals_equal_summary(spark):
    folder = tables_dir("sf0.001")
    got = streams.live_service_totals_stream_job(spark, folder)
    want = traffic.service_summary(accepted_requests(raw_messages(spark, folder)))
    cols = ["service", "requests", "bytes", "errors"]
    assert normalise(spark_rows(got, cols)) == normalise(spark_rows(want, cols))
