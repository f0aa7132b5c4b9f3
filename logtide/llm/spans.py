"""Where a pattern matches in a text, with SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string>"
#: The last word, and up to four characters that aren't letters after it.
LAST_WORD = r"(?<!\p{L})\p{L}++[^\p{L}]{0,4}+$"
#: Matches that are added up together. Appending to an array copies it, so long
#: lists of matches are put together from short ones.
CHUNK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, kind: str, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Array of what ``add`` makes of the element before and the next value, of
    type ``kind`` and beginning with ``start``."""
    begin = F.struct(start.alias("last"), F.array().cast(f"array<{kind}>").alias("all"))
    return F.aggregate(values, begin, lambda done, value: let(add(done["last"], value), lambda new: F.struct(
        new.alias("last"), F.concat(done["all"], F.array(new)).alias("all"))), lambda done: done["all"])


def located(text: Column, pattern: str) -> Column:
    """Array of the leftmost non-overlapping matches: start and end in code
    points, end exclusive, the value, and the last word before it, if that
    follows the match before.

    The matches and the texts between them, which are what splitting by the
    pattern gives, have lengths that add up to every position. ``pattern``
    must not match an empty string."""
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)).alias("value"), F.split(text, pattern, -1).alias("gap"))
    nowhere = F.struct(*[F.lit(0).alias(c) for c in ("start", "end")], *[F.lit("").alias(c) for c in ("value", "before")])

    def after(last: Column, part: Column) -> Column:
        start = last["end"] + F.length(part["gap"])
        return F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
                        F.regexp_extract(part["gap"], LAST_WORD, 0).alias("before"))

    def chunks(parts: Column) -> Column:
        count = F.floor((F.size(parts) + CHUNK - 1) / CHUNK).cast("int")
        cut = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.slice(parts, i * CHUNK + 1, F.lit(CHUNK)))
        return F.transform(cut, lambda chunk: running(chunk, SPAN, nowhere, after))

    def shifted(chunks: Column) -> Column:
        ends = running(chunks, "int", F.lit(0), lambda last, chunk: last + F.element_at(chunk, -1)["end"])
        return let(ends, lambda ends: F.flatten(F.transform(chunks, lambda chunk, i: let(F.when(i > 0, F.get(ends, i - 1)).otherwise(0), lambda by: F.transform(
            chunk, lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"].alias("value"), s["before"].alias("before")))))))

    spans = let(F.filter(parts, lambda p: p["value"].isNotNull()), lambda found: let(chunks(found), shifted))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def without_overlaps(spans: DataFrame, weak: str) -> DataFrame:
    """Rows (row, span) without the spans of kind ``weak`` that overlap one of
    another kind in the same row. Each is compared with what ends last before
    it and with what begins next, not with every other one."""
    strong = F.col("span.kind") != weak
    rising = Window.partitionBy("row").orderBy("span.start")
    falling = Window.partitionBy("row").orderBy(F.desc("span.start"))
    return spans.withColumn("reached", F.max(F.when(strong, F.col("span.end"))).over(rising)) \
        .withColumn("next", F.min(F.when(strong, F.col("span.start"))).over(falling)) \
        .where(strong | ~(F.coalesce(F.col("reached") > F.col("span.start"), F.lit(False)) | F.coalesce(F.col("next") < F.col("span.end"), F.lit(False)))) \
        .drop("reached", "next")


def of_kind(spans: Column, kind: str, order: int, keep: Callable[[Column], Column] | None = None) -> Column:
    """The spans whose value passes ``keep``, with their kind."""
    kept = F.filter(spans, lambda s: keep(s["value"])) if keep else spans
    return F.transform(kept, lambda s: F.struct(s["start"], F.lit(order).alias("order"), s["end"], F.lit(kind).alias("kind"), s["value"], s["before"]))


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then order of kinds, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
