"""Prefix trie of conversations: what conversations with equal beginnings save.

Conversations are sequences of turns. Every distinct beginning is a node of the
trie. Distinct conversations are sorted and cut into ranges. A task holds one
range in ternary search trees, one for the turns that can follow each beginning,
over turns numbered within the range. A node whose conversations lie on both
sides of a cut is on the path that the two at the cut share, so only those few
are merged between tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.tables import keep
from logtide.sources.tables import read_table

#: Bytes that identify a turn, or the beginning that leads to a node.
WIDTH = 16
ROOT = bytes(WIDTH)
NODE = "node binary, parent binary, above long, depth long, smallest long, n_convs long, n_children long, n_leaves long, saved long, ends string, open boolean"
EDGE = "shard long, first binary, last binary, last_sizes array<long>"
#: Turns of the distinct conversations in a range.
RANGE = 1 << 16
#: Digest of no conversations.
NOBODY = hashlib.sha256(b"").hexdigest()


def identity(turn: Column) -> Column:
    return F.substring(F.unhex(F.sha2(turn, 256)), 1, WIDTH)


def turn_lists(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """(conv, turns) with each conversation's turns in order, as identity and
    bytes of text. Turns of one number are put in order of their content."""
    said = F.coalesce(F.col(text), F.lit(""))
    speaker = F.coalesce(F.col(role), F.lit(""))
    turn = F.struct(F.col(order).cast("long").alias("turn"), identity(F.concat_ws(":", F.length(speaker), speaker, said)).alias("id"),
                    F.octet_length(said).cast("long").alias("size"))
    return turns.groupBy(F.col(key).cast("long").alias("conv")).agg(F.array_sort(F.collect_list(turn)).alias("turns")) \
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["size"].alias("size"))))


def branched(lists: DataFrame, family: int, most: int) -> DataFrame:
    """``lists`` with the beginnings of alternative answers to one conversation
    restored: of every ``family`` conversations in a row, all begin like the
    first one, for as many turns as a hash of their own number says (below
    ``most``), and go on with their own."""
    heads = lists.where(F.col("conv") % family == 0).select(F.col("conv").alias("head"), F.slice("turns", 1, most).alias("start"))
    shared = (F.crc32(F.col("conv").cast("string")) % most).cast("int")
    own = F.slice("turns", shared + 1, F.greatest(F.size("turns"), F.lit(1)))
    start = F.slice(F.coalesce("start", F.slice("turns", 1, 0)), 1, shared)
    return lists.withColumn("head", F.col("conv") - F.col("conv") % family).join(heads, "head", "left").select("conv", F.concat(start, own).alias("turns"))


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (path, conv) in order to one row for each path: its conversations'
    smallest number, how many there are, and a digest of all their numbers. They
    stream through the digest, so a path's conversations are never held."""
    path = first = count = digest = None

    def row(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))], names=["conv", "count", "ends"])

    for batch in batches:
        rows = []
        for here, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if here != path:
                if path is not None:
                    rows.append((first, count, digest.hexdigest()))
                path, first, count, digest = here, conv, 0, hashlib.sha256()
            digest.update((b"," if count else b"") + str(conv).encode())
            count += 1
        if rows:
            yield row(rows)
    if path is not None:
        yield row([(first, count, digest.hexdigest())])


@dataclass
class Trees:
    """Ternary search trees: ``below`` leads to smaller turns, ``above`` to
    greater ones, ``inside`` to the tree of the turns that follow. Entry 0 is
    the root of the trie, which holds no turn."""

    turn: list[int] = field(default_factory=lambda: [-1])
    below: list[int] = field(default_factory=lambda: [0])
    above: list[int] = field(default_factory=lambda: [0])
    inside: list[int] = field(default_factory=lambda: [0])
    parent: list[int] = field(default_factory=lambda: [0])

    def insert(self, turns: list[int]) -> int:
        """The node that the turns lead to; missing ones are added."""
        node = 0
        for turn in turns:
            links, at = self.inside, node
            while (here := links[at]) and self.turn[here] != turn:
                links, at = self.below if turn < self.turn[here] else self.above, here
            if not here:
                here = links[at] = len(self.turn)
                for column, value in ((self.turn, turn), (self.below, 0), (self.above, 0), (self.inside, 0), (self.parent, node)):
                    column.append(value)
            node = here
        return node


def median_first(count: int) -> Iterator[int]:
    """0 ... count - 1, from the middle of each range to those of its halves."""
    ranges = [(0, count)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def range_nodes(rows: list[dict]) -> Iterator[tuple]:
    """The nodes of one range of distinct conversations, in order of their
    paths. A node that the first or last one passes is open: others may add to
    it, so what is ``above`` its children isn't known yet."""
    cut = [[r["path"][i : i + WIDTH] for i in range(0, len(r["path"]), WIDTH)] for r in rows]
    number = {turn: i for i, turn in enumerate(sorted(set().union(*cut)))}
    names = list(number)
    trees, ended, size = Trees(), {}, {}
    for at in median_first(len(rows)):
        node = trees.insert([number[turn] for turn in cut[at]])
        ended[node] = rows[at]
        for bytes_ in reversed(rows[at]["sizes"]):
            if node in size:
                break
            size[node], node = bytes_, trees.parent[node]
    total = len(trees.turn)
    members, children, leaves, saved = [0] * total, [0] * total, [0] * total, [0] * total
    smallest, depth, name, open_ = [None] * total, [0] * total, [ROOT] * total, [False] * total
    # A parent is always added before its children.
    for node in range(1, total):
        parent = trees.parent[node]
        depth[node] = depth[parent] + 1
        name[node] = hashlib.sha256(name[parent] + names[trees.turn[node]]).digest()[:WIDTH]
    for node in range(total - 1, -1, -1):
        if node in ended:
            own = ended[node]
            members[node] += own["count"]
            smallest[node] = own["conv"] if smallest[node] is None else min(smallest[node], own["conv"])
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * size.get(node, 0)
        if node:
            parent = trees.parent[node]
            members[parent] += members[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
            smallest[parent] = smallest[node] if smallest[parent] is None else min(smallest[parent], smallest[node])
    for edge in (cut[0], cut[-1]):
        node = trees.insert([number[turn] for turn in edge])
        while not open_[node]:
            open_[node], node = True, trees.parent[node]
    for node in range(total):
        parent = trees.parent[node]
        yield (name[node], name[parent] if node else None, None if open_[parent] else smallest[parent], depth[node], smallest[node], members[node], children[node], leaves[node],
               saved[node], ended[node]["ends"] if node in ended else None, open_[node])


def frame(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def range_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a range, and in a last row where it begins and ends."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    text, number, binary = pa.string(), pa.int64(), pa.binary()
    schema = pa.schema(list(zip([c.split()[0] for c in f"{NODE}, {EDGE}".split(", ")],
                                [binary, binary, *[number] * 7, text, pa.bool_(), number, binary, binary, pa.list_(number)])))
    if rows:
        nodes = [(*node, None, None, None, None) for node in range_nodes(rows)]
        for start in range(0, len(nodes), 1 << 14):
            yield frame(nodes[start : start + (1 << 14)], schema)
        yield frame([(*[None] * 11, TaskContext.get().partitionId(), rows[0]["path"], rows[-1]["path"], rows[-1]["sizes"])], schema)


def seam_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the ranges on both sides of a cut counted twice: for each node that
    the conversations at the cut share, corrections of its sums."""
    schema = pa.schema([("node", pa.binary()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            left, right, shared = row["last"], row["next"], 0
            while shared < min(len(left), len(right)) and left[shared : shared + WIDTH] == right[shared : shared + WIDTH]:
                shared += WIDTH
            shared //= WIDTH
            # The left one's end is no leaf if the right one goes on from it.
            leaf, name, saved, rows = -int(shared * WIDTH == len(left)), ROOT, sum(row["last_sizes"][:shared]), []
            for depth in range(shared + 1):
                rows.append((name, -int(depth < shared), leaf, saved))
                if depth < shared:
                    name = hashlib.sha256(name + left[depth * WIDTH : (depth + 1) * WIDTH]).digest()[:WIDTH]
                    saved -= row["last_sizes"][depth - 1] if depth else 0
            yield frame(rows, schema)


def prefix_trie(lists: DataFrame, turns: int = RANGE) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``lists``
    (conv, turns), the empty one included: conv_id and parent_conv_id (smallest
    members of the node and its parent), depth, n_convs, n_children, n_leaves,
    saved_tokens (bytes of text in the node's subtree that further members
    repeat) and ends_sha256 (digest of the members that end here).

    A task holds the distinct conversations of a range, of about ``turns`` turns,
    and all turns of one conversation. How often one is repeated doesn't matter."""
    paths = keep(lists.select("conv", F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "").alias("path"), F.col("turns.size").alias("sizes"))
                 .withColumn("path", F.unhex("path")), "trie-paths")
    ends = paths.select(F.sha2("path", 256).alias("key"), "conv").repartition("key").sortWithinPartitions("key", "conv") \
        .mapInArrow(digest_ends, "conv long, count long, ends string")
    distinct = keep(paths.join(ends, "conv"), "trie-distinct")
    total = distinct.agg(F.sum(F.size("sizes"))).first()[0] or 0
    found = keep(distinct.repartitionByRange(1 + total // turns, "path").sortWithinPartitions("path").mapInArrow(range_tries, f"{NODE}, {EDGE}"), "trie-nodes")
    nodes = found.where("node is not null").select(*[c.split()[0] for c in NODE.split(", ")])
    # One row for each range.
    seams = found.where("node is null").select("last", "last_sizes", F.lead("first").over(Window.orderBy("shard")).alias("next")).where("next is not null")
    extra = seams.mapInArrow(seam_nodes, "node binary, n_children long, n_leaves long, saved long")
    merged = keep(
        nodes.where("open").drop("open").unionByName(extra, allowMissingColumns=True).groupBy("node").agg(
            F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("smallest").alias("smallest"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.max("ends").alias("ends")),
        "trie-merged")
    closed, parents = nodes.where("not open").drop("open"), merged.select(F.col("node").alias("parent"), F.col("smallest").alias("above"))
    under_merged = closed.where("above is null").drop("above").unionByName(merged).join(parents, "parent", "left")
    return closed.where("above is not null").unionByName(under_merged).select(
        F.col("smallest").alias("conv_id"), "depth", F.col("above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NOBODY)).alias("ends_sha256"))


def conversation_trie_job(spark: SparkSession, tables: str) -> DataFrame:
    """The prefix trie of all conversations, each with the beginning it shares
    with the first of its group of five."""
    lists = turn_lists(read_table(spark, tables, "conversations"), "conv_id", "turn", "role", "text")
    return prefix_trie(branched(lists, 5, 9))
