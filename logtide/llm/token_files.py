"""Writing a corpus as compact token files, and reading them back.

The files hold the token ids of all documents in order of their keys. A file is
Parquet; each row is a segment of whole documents: their keys and lengths, and
their ids as one range-coded payload of checksummed blocks."""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.llm import range_coder
from logtide.llm.bpe import byte_of_sign, tokenizer_file
from logtide.llm.words import slices
from logtide.session import checkpoint_root
from logtide.sources.tables import read_table

#: Ids in a segment, or more if its last document is longer.
SEGMENT = 1 << 23
#: Pieces of words whose ids a worker remembers between batches.
REMEMBERED = 500_000

#: A pattern of byte-level BPE files that cuts words into runs of letters, digits and runs of signs.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Signs that it cuts off the letters before them, which the apostrophe isn't always.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters that normalising leaves as they are, but for their case.
LETTERS = "".join(map(chr, (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))))
#: What the pattern leaves whole: such letters only, or such signs only.
PIECE = re.compile(f"[{LETTERS}]+|[{re.escape(SIGNS)}]+")
#: How byte-level vocabularies write each byte.
WRITTEN = {ord(byte): sign for sign, byte in byte_of_sign().items()}

SEGMENTS = "part long, place long, n_ids long, keys array<long>, lengths array<long>, payload binary"


def cuts_plainly(spec: dict) -> bool:
    """Whether a ``tokenizers`` file does nothing to plain words but lower their
    case and cut them by ``PATTERN``."""
    normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return normal == ["NFC", "Replace", "Lowercase"] and spec["normalizer"]["normalizers"][1]["pattern"] == {"Regex": r"\s+"} \
        and (split.get("pattern"), split.get("behavior"), split.get("invert")) == ({"Regex": PATTERN}, "Removed", True) \
        and [(r["type"], r.get("add_prefix_space"), r.get("use_regex")) for r in rest] == [("ByteLevel", False, False)] \
        and all(re.search("[^A-Za-z][A-Za-z]", t["content"]) for t in spec["added_tokens"])  # no plain word holds one


def join(ids: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of runs of ids, of which each starts where the one before ends, those at
    these places one after the other, and where each of them starts."""
    sizes = np.diff(starts)[places]
    found = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.arange(found[-1]) + np.repeat(starts[places] - found[:-1], sizes)], found


class WordIds:
    """Token ids by a ``tokenizers`` file that always splits at white space, so
    that the library encodes each distinct word once. Plain words are letters and
    signs behind them, and of these it encodes each distinct piece once."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.plain = Tokenizer.from_str(spec), cuts_plainly(json.loads(spec))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.numbers, self.ids, self.starts = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def keep(self, pieces: list[str]) -> None:
        """Forget all but these."""
        kept = [p for p in pieces if p in self.numbers]
        self.ids, self.starts = join(self.ids, self.starts, np.fromiter(map(self.numbers.__getitem__, kept), np.int64, len(kept)))
        self.numbers = dict(zip(kept, range(len(kept))))

    def cut(self, words: pa.Array) -> pa.Array:
        """The letters of all plain words, in lower case, and all other words as they
        are; then the signs behind the letters, or an empty text."""
        letters = pc.ascii_rtrim(words, SIGNS)
        plain = pc.and_(pc.match_substring_regex(letters, f"^[{LETTERS}]+$"), self.plain)
        return pa.concat_arrays([pc.if_else(plain, pc.utf8_lower(letters), words), pc.if_else(plain, pc.utf8_ltrim(words, LETTERS), "")])

    def look_up(self, words: list[str]) -> list[bytes]:
        """The library's ids of each word, as 32-bit numbers. Words of one piece go
        straight to its BPE model, which saves normalising and cutting each alone."""
        model, whole = self.tokenizer.model, [bool(self.plain and PIECE.fullmatch(w)) for w in words]
        others = iter(self.tokenizer.encode_batch_fast([w for w, one in zip(words, whole) if not one], add_special_tokens=False))
        written = (w.lower() if w.isascii() else w.lower().encode().decode("latin-1").translate(WRITTEN) for w in words)
        return [array("I", [t.id for t in model.tokenize(w)] if one else next(others).ids).tobytes() for w, one in zip(written, whole)]

    def encode(self, texts: list[str | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by ``end``, and the count of each."""
        split = pc.ascii_split_whitespace(pa.array([t or "" for t in texts], pa.large_string()))
        words = split.flatten().dictionary_encode()
        pieces = self.cut(words.dictionary).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) > REMEMBERED:
            self.keep(distinct)
        known, number = len(self.numbers), self.numbers.setdefault
        places = np.array([number(p, len(self.numbers)) for p in distinct], np.int64)
        ids = self.look_up([distinct[i] for i in np.flatnonzero(places >= known)])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])

        ids, starts = join(self.ids, self.starts, places[pieces.indices.to_numpy()].reshape(2, -1).T.ravel())
        ids, starts = join(ids, starts[::2], words.indices.to_numpy())
        behind = starts[np.cumsum(pc.list_value_length(split).to_numpy())]
        return np.insert(ids, behind, end), np.diff(behind, prepend=0) + 1


@lru_cache(maxsize=1)
def word_ids(spec: str) -> WordIds:
    """One for each worker process."""
    return WordIds(spec)


def write_token_files(docs: DataFrame, path: str, *, end: int, tokenizer: str | None = None, key: str = "doc_id",
                      text: str = "text", segment: int = SEGMENT) -> None:
    """Encode every row of ``docs`` and write its ids and the id ``end`` to new
    files at ``path``, in ascending order of ``key`` (a long; null comes first).

    The tokenizer file must split at white space. A null text counts as empty.
    Rows that repeat a key follow each other in order of their texts. Other
    columns are not looked at."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, part, place = word_ids(spec.value), TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def row() -> pd.DataFrame:
            payload = range_coder.encode(np.concatenate(ids))
            return pd.DataFrame({"part": [part], "place": [place], "n_ids": [held], "keys": [keys], "lengths": [lengths], "payload": [payload]})

        for batch in batches:
            texts, names = batch["text"].tolist(), [None if pd.isna(k) else int(k) for k in batch["key"]]
            for a, b in slices(texts):
                found, counts = coder.encode(texts[a:b], end)
                at = 0
                for name, count in zip(names[a:b], counts.tolist()):
                    keys.append(name)
                    lengths.append(count)
                    ids.append(found[at : at + count])
                    at, held = at + count, held + count
                    if held >= segment:
                        yield row()
                        keys, lengths, ids, held, place = [], [], [], 0, place + 1
        if keys:
            yield row()

    docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key", "text") \
        .mapInPandas(encode, SEGMENTS).write.option("compression", "none").parquet(path)


def segment_starts(files: DataFrame) -> DataFrame:
    """(part, place, before): the ids before each segment. Sums run within the
    parts; only one row for each part is brought together."""
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("ids")) \
        .select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("earlier"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("place")) - F.col("n_ids")
    return files.select("part", "place", within.alias("within")).join(parts, "part") \
        .select("part", "place", (F.col("earlier") + F.col("within")).alias("before"))


def read_token_files(spark: SparkSession, path: str, read: str, each) -> DataFrame:
    """Apply ``each`` to the ids (numpy, unsigned 32 bits) of every document in
    the files. Columns: key, start (ids of all documents before it), n_tokens,
    and those that ``read`` names, one for each value that ``each`` returns.
    A damaged block is an error."""
    files = spark.read.schema(SEGMENTS).parquet(path)
    names = [field.split()[0] for field in read.split(",")]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = range_coder.decode(row.payload), np.cumsum(row.lengths)
                starts = ends - row.lengths
                values = zip(*[each(ids[a:b]) for a, b in zip(starts, ends)])
                yield pd.DataFrame({"part": row.part, "place": row.place, "key": pd.array(row.keys, "Int64"), "inner": starts,
                                    "n_tokens": row.lengths} | dict(zip(names, values)))

    found = files.select("part", "place", "keys", "lengths", "payload") \
        .mapInPandas(decode, f"part long, place long, key long, inner long, n_tokens long, {read}")
    return found.join(segment_starts(files), ["part", "place"]) \
        .select("key", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", *names)


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files closed by id 2, and read from the
    files where each document lies and the checksum of its ids."""
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/tokens-{uuid.uuid4().hex}"
    write_token_files(read_table(spark, tables, "documents"), path, end=2)
    return read_token_files(spark, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),)) \
        .withColumnRenamed("key", "doc_id")
