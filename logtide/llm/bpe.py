"""BPE encoding and decoding by walking a trie of the distinct words.

The BPE encoding of a prefix is fixed by its last token: what stands before is
the encoding of a shorter prefix. So the distinct words of a batch form a trie,
and a depth-first walk carries the last token of each prefix from node to node.
A prefix that many words share is encoded once. The words in sorted order are
that walk: each word shares a path with the one before, and the walk's stack
holds the states along the path."""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.tables import once_in_worker
from logtide.llm.words import parts, slices, split_words
from logtide.sources.tables import read_table

#: Marks the last symbol of a word; words are held as one character for each byte.
END = "Ā"
#: Words whose encoding a worker remembers between batches.
REMEMBERED = 150_000


def byte_of_sign() -> dict[str, str]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others, in order, as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes as a ``tokenizers`` BPE file says that splits at white space,
    lower-cases, works on bytes and marks the ends of words."""

    def __init__(self, spec: str, as_text: bool = True):
        spec = json.loads(spec)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        normal = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *rest = spec["pre_tokenizer"]["pretokenizers"]
        if not suffix or spec["decoder"] or normal != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed" \
                or not split["invert"] or [r["type"] for r in rest] != ["ByteLevel"]:
            raise ValueError("only lower-casing BPE files with word ends and no decoder are supported")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) + ")") if spec["added_tokens"] else None
        signs = byte_of_sign()

        def inner(token: str) -> str:
            word = token.removesuffix(suffix)
            return "".join(signs[c] for c in word) + (END if word != token else "")

        self.as_text = as_text
        self.names = {i: t for t, i in model["vocab"].items()} if as_text else {}
        ids = model["vocab"]
        self.rank, self.halves, self.made = {}, {}, dict.fromkeys(ids.values(), -1)
        for order, (a, b) in enumerate(model["merges"]):
            pair, whole = (ids[a], ids[b]), ids[a + b]
            self.rank[pair], self.halves[whole], self.made[whole] = order, pair, order
        formed = set()
        for i in sorted(ids.values(), key=self.made.get):
            if i not in self.halves or formed.issuperset(self.halves[i]) and self.apart(*self.halves[i], self.made[i]):
                formed.add(i)
        self.vocab = {inner(t): i for t, i in ids.items() if i in formed}
        self.length = {i: len(t.rstrip(END)) for t, i in self.vocab.items()}
        self.lengths: dict[str, list[int]] = {}  # of the tokens that end in these three symbols, longest first
        for token in sorted(self.vocab, key=len, reverse=True):
            if (size := len(token.rstrip(END))) > 2:
                sizes = self.lengths.setdefault(token[size - 3 :], [])
                if size not in sizes:
                    sizes.append(size)
        self.fits = lru_cache(maxsize=1 << 18)(self.apart)
        self.names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.known = self.specials = {(t["content"],): self.written([t["id"]]) for t in spec["added_tokens"]}

    def apart(self, left: int, right: int, before: float = inf) -> bool:
        """Whether no merge joins the two tokens across their seam earlier than
        merge number ``before``. The merges that formed them are undone, latest
        first, and at each point the symbols at the seam must not have been next."""
        inclusive = False
        while True:
            joined = self.rank.get((left, right), inf)
            if joined < before or inclusive and joined == before:
                return False
            if self.made[left] < 0 and self.made[right] < 0:
                return True
            if self.made[left] > self.made[right]:
                before, left, inclusive = self.made[left], self.halves[left][1], False
            else:  # of equal merges the left one comes first
                before, right, inclusive = self.made[right], self.halves[right][0], True

    def last_token(self, word: str, size: int, end: str, path: list[int]) -> int:
        """The last token of the encoding of the first ``size`` symbols."""
        for length in (*self.lengths.get(word[max(0, size - 3) : size] + end, ()), 2, 1):
            if length <= size:
                start = size - length
                token = self.vocab.get(word[start:size] + end)
                if token is not None and (not start or self.fits(path[start], token)):
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, token ids) of distinct words, given as one character for each byte."""
        path, before = [-1], ""
        for word in sorted(words):
            shared, most = 0, min(len(path), len(word)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1 :]
            for size in range(shared + 1, len(word)):
                path.append(self.last_token(word, size, "", path))
            at, tokens = len(word), [self.last_token(word, len(word), END, path)]
            while at := at - self.length[tokens[-1]]:
                tokens.append(path[at])
            yield word, tokens[::-1]
            before = word

    def split(self, text: str) -> list:
        """Words in lower case; a special token stands as a tuple."""
        if self.special and "<" in text:
            parts = self.special.split(text)
            return [w for i, p in enumerate(parts) for w in ([(p,)] if i % 2 else split_words(self.lower(p)))]
        return split_words(self.lower(text))

    @staticmethod
    def lower(text: str) -> str:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
            if "Σ" in text:  # str.lower looks at what follows it
                return "".join(map(str.lower, text))
        return text.lower()

    def written(self, tokens: list[int]):
        """What is remembered of a word: ids and tokens as text, or ids as 32-bit numbers."""
        return (" ".join(map(str, tokens)), " ".join([self.names[t] for t in tokens])) if self.as_text else array("i", tokens).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode words and remember them."""
        cut = {w: [p.encode().decode("latin-1") for p in self.pieces.findall(w)] for w in words}
        ids = dict(self.encode_words({p for pieces in cut.values() for p in pieces}))
        for word, pieces in cut.items():
            self.known[word] = self.written([t for p in pieces for t in ids[p]])

    def encode(self, texts: list[str | None]) -> Iterator[list]:
        """What is remembered of each text's words."""
        split = [self.split(t or "") for t in texts]
        words = set().union(*split)
        if len(self.known) > REMEMBERED:  # go on with the frequent ones
            self.known = {w: known for w, known in self.known.items() if w in words} | self.specials
        self.learn(words.difference(self.known))
        find = self.known.__getitem__
        for words in split:
            yield list(map(find, words))


def tokenizer_file(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file, read where the job is started, so that the
    other machines don't need it. The folder TOKENIZER_DIR names is the default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, *, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, token_ids, decoded) for every row of ``docs``.

    token_ids holds the decimal ids and decoded the text that decoding them
    gives, special tokens included. A null or empty text has no tokens and two
    empty strings. Repeated rows each keep their row, and other columns are not
    looked at. The tokenizer file, of a few megabytes, is broadcast."""
    spec, name = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer)), uuid.uuid4().hex

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = once_in_worker(name, lambda: TrieEncoder(spec.value))
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts, 1 << 22):
                found = [[" ".join(part) for part in zip(*words)] or ["", ""] for words in coder.encode(texts[a:b])]
                yield pd.DataFrame(found, columns=["token_ids", "decoded"]).assign(key=batch["key"].to_numpy()[a:b])[["key", "token_ids", "decoded"]]

    encoded = docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .mapInPandas(encode, f"key {dict(docs.dtypes)[key]}, token_ids string, decoded string")
    count = F.when(F.col("token_ids") == "", 0).otherwise(F.length("token_ids") - F.length(F.translate("token_ids", " ", "")) + 1)
    return encoded.select(F.col("key").alias(key), count.cast("long").alias("n_tokens"), "token_ids", "decoded")


def token_arrays(docs: DataFrame, *, tokenizer: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_tokens, token_ids) like ``encode_documents``, with the ids as an
    array and without decoding them."""
    spec, name = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer)), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = once_in_worker(name, lambda: TrieEncoder(spec.value, as_text=False))
        for batch in batches:
            for start, texts in parts(batch.column(1)):
                found = [b"".join(words) for words in coder.encode(texts)]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), ids], names=["key", "token_ids"])

    encoded = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(encode, f"key {dict(docs.dtypes)[key]}, token_ids array<int>")
    return encoded.select(F.col("key").alias(key), F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


def encode_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
