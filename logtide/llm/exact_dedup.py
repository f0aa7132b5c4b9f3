"""Exact duplicate documents by naming blocks with integers.

Every text is cut into blocks of a fixed size. Sorting all blocks of the corpus
puts equal ones side by side, so each distinct block can be given an integer
name. Then adjacent names of a text are paired, the pairs are sorted and named
in the same way, and so on until one name stands for the whole text. Two texts
have the same number of blocks and the same last name exactly if they are
equal: names come from comparing content, so no hash collision can join two
texts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructType

from logtide.llm.tables import forget, keep
from logtide.sources.tables import read_table

#: Bytes of normalised text in a block.
BLOCK = 1 << 14
#: What normalising deletes: the characters of [\x20\x09-\x0D].
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Names of a partition start at its number shifted by this many bits.
PARTITION_SHIFT = 40
#: Rows of a partition are cut into Arrow batches of about this many bytes.
BATCH_BYTES = 1 << 23

CUT = "id long, chars long, sha256 string, blocks long, place long, content binary"


def cut_texts(size: int):
    """Rows (id, chars, text) to one row for each block of the normalised text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        names = [f.split()[0] for f in CUT.split(", ")]
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))],
                names=names,
            )

        for given in batches:
            for key, chars, text in zip(*given.columns):
                content = (text.as_py() or b"").translate(None, WHITE_SPACE)
                digest, count = hashlib.sha256(content).hexdigest(), max(1, -(-len(content) // size))
                for place in range(count):
                    rows.append((key.as_py(), chars.as_py(), digest, count, place, content[place * size : (place + 1) * size]))
                    held += len(rows[-1][-1])
                    if held > BATCH_BYTES:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()

    return cut


def name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the distinct contents of a sorted partition by counting them.

    Input: carried columns, then order, content. Output: carried columns, name,
    edge. A content whose order value is the first or last of the partition may
    go on in a neighbouring one, so a further row gives its name and, as edge,
    the content itself."""
    name = (TaskContext.get().partitionId() << PARTITION_SHIFT) - 1
    first = order = content = schema = None
    edges: list[tuple[int, bytes]] = []  # of the present order value
    outer: list[tuple[int, bytes]] = []  # of the first one
    for batch in batches:
        carried, names = batch.columns[:-2], []
        schema = pa.schema([*list(batch.schema)[:-2], pa.field("name", pa.int64()), pa.field("edge", pa.binary())])
        for here, text in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1)):
            text = text.as_py()
            if here != order or text != content:
                name += 1
                if here != order:
                    if order is not None and order == first:
                        outer = edges
                    first = here if first is None else first
                    order, edges = here, []
                content = text
                edges.append((name, content))
            names.append(name)
        yield pa.RecordBatch.from_arrays([*carried, pa.array(names, pa.int64()), pa.nulls(len(names), pa.binary())], schema=schema)
    if schema is not None:
        edges = outer + edges
        empty = [pa.nulls(len(edges), f.type) for f in list(schema)[:-2]]
        yield pa.RecordBatch.from_arrays([*empty, pa.array([n for n, _ in edges], pa.int64()), pa.array([c for _, c in edges], pa.binary())], schema=schema)


def name_contents(rows: DataFrame, spread_by: str) -> DataFrame:
    """Replace the binary column ``content`` by the long column ``name``: equal
    contents get the same name, different ones different names.

    Rows are ordered by a hash of the content, then the content. The range
    partitioning also looks at ``spread_by``, so a content that fills a third
    of all rows spreads over many partitions. Each partition names what it
    holds, and names of one content in neighbouring partitions are then
    replaced by the smallest: that table has a few rows for each partition."""
    carried = [c for c in rows.columns if c != "content"]
    schema = StructType([f for f in rows.schema if f.name != "content"]).add("name", LongType()).add("edge", BinaryType())
    ordered = rows.select(*carried, F.xxhash64("content").alias("order"), "content") \
        .repartitionByRange("order", spread_by).sortWithinPartitions("order", "content")
    named = keep(ordered.mapInArrow(name_sorted, schema), "dedup-names")
    edges = named.where("edge is not null").select("name", "edge")
    same = edges.groupBy("edge").agg(F.min("name").alias("lowest"), F.collect_set("name").alias("names")) \
        .where(F.size("names") > 1).select("lowest", F.explode("names").alias("name"))
    return named.where("edge is null").drop("edge").join(keep(same, "dedup-edges"), "name", "left") \
        .withColumn("name", F.coalesce("lowest", "name")).drop("lowest")


def whole_text_names(docs: DataFrame, key: str, text: str, block: int) -> DataFrame:
    """(id, chars, sha256, blocks, name) for each row: blocks and name together
    are the identity of its normalised text."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.length(text), F.lit(0)).cast("long").alias("chars"),
                        F.col(text).cast("binary").alias("text"))
    named = keep(name_contents(texts.mapInArrow(cut_texts(block), CUT), "id"), "dedup-blocks")
    whole = named.where("blocks = 1").drop("place")
    # Texts of several blocks. Rows with the same id and text have the same names, so they go together.
    longer, ids = named.where("blocks > 1 and place = 0").drop("place", "name"), ["id", "sha256"]
    parts, final = named.where("blocks > 1").select(*ids, "blocks", "place", "name"), None
    while not parts.isEmpty():
        half = F.shiftright("place", 1).alias("place")
        pairs = parts.groupBy(*ids, "blocks", half).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.max(F.when(F.col("place") % 2 == 1, F.col("name"))).alias("right"),
        )
        pairs = pairs.select(*ids, F.shiftright(F.col("blocks") + 1, 1).alias("blocks"), "place",
                             F.concat_ws(",", "left", "right").cast("binary").alias("content"))
        level = keep(name_contents(pairs, "id"), "dedup-pairs")
        ended = level.where("blocks = 1").select(*ids, "name")
        final = final.unionByName(ended) if final else ended
        parts = level.where("blocks > 1")
    if final is None:
        return whole
    return whole.unionByName(longer.join(final, longer["id"].eqNullSafe(final["id"]) & (longer["sha256"] == final["sha256"]))
                             .select(*[longer[c] for c in longer.columns], final["name"]))


def exact_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", block: int = BLOCK) -> DataFrame:
    """(``key``, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical without their ASCII white space; a
    null text counts as empty. Of equal texts the one with most characters
    stays, then the one with the smallest key; null keys come last. Rows that
    repeat a key and its text count one by one in group_size and share their
    decision. text_sha256 is that of the normalised text. Other columns are not
    looked at."""
    rows = keep(whole_text_names(docs, key, text, block), "dedup-texts")
    best = F.max(F.struct("chars", F.bitwise_not("id").alias("inverse")))
    groups = keep(
        rows.groupBy("blocks", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("blocks", "name", F.bitwise_not("best.inverse").alias("keep_id"), "group_size"),
        "dedup-groups",
    )
    return rows.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"),
    )


def exact_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Find the documents that are equal but for white space, and which of each group stays."""
    return exact_duplicates(read_table(spark, tables, "documents"))
