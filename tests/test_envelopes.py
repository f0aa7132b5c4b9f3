"""JSON envelopes: unwrapping, wrapping, and the law that they invert."""

import json

from pyspark.sql import functions as F

from logtide.operators.parse import unwrap_envelope_expr, wrap_envelope

LINE = '10.0.0.1 - - [2026-03-02T09:11:06.984891Z] "GET /x?q=a+b HTTP/1.1" 200 4992\n'


def test_unwrap_cases(spark):
    rows = [
        (json.dumps({"log": LINE}), LINE, True),
        ("  " + json.dumps({"log": LINE, "host": "h"}) + "\n", LINE, True),
        ('{"log": "caf\\u00e9 \\"q\\""}', 'café "q"', True),
        ('{"log": 5}', '{"log": 5}', False),
        ('{"log": null}', '{"log": null}', False),
        ('["log"]', '["log"]', False),
        ("{not json", "{not json", False),
        (LINE, LINE, False),
        (None, None, False),
    ]
    df = spark.createDataFrame(rows, "t string, want string, wrapped boolean")
    line, wrapped = unwrap_envelope_expr(F.col("t"))
    for r in df.select("want", "wrapped", line.alias("line"), wrapped.alias("w")).collect():
        assert r.line == r.want and r.w == r.wrapped


def test_wrap_then_unwrap_gives_line_back(spark):
    lines = [LINE, "tab\there\n", "quote \" backslash \\ é �", "\u0001control\n", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    wrapped = df.select("line", wrap_envelope(F.col("line")).alias("v"))
    for r in wrapped.collect():
        text = bytes(r.v).decode("utf-8")
        assert json.loads(text) == {"log": r.line}
    back = wrapped.select("line", unwrap_envelope_expr(F.col("v").cast("string"))[0].alias("back"))
    for r in back.collect():
        assert r.back == r.line
