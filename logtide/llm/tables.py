"""Reading inputs and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.session import checkpoint_root


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder and
    read it back.

    This cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and joins see a plain scan whose skewed partitions adaptive
    execution can split."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_held: dict[str, Any] = {}


def once_in_worker(name: str, make: Callable[[], Any]) -> Any:
    """``make()``, called by a Python worker in the first of its tasks that asks
    for ``name`` and kept for the next ones, until another name is asked for.

    A worker runs many tasks, and each would otherwise load a model again."""
    if name not in _held:
        _held.clear()
        _held[name] = make()
    return _held[name]


def forget() -> None:
    """Let go of what ``once_in_worker`` keeps. Tasks that need memory for other
    work call this, as workers outlive the job that filled them."""
    _held.clear()


def free_name(name: str, taken: list[str]) -> str:
    """``name``, made longer until no column in ``taken`` has it."""
    while name.lower() in {c.lower() for c in taken}:
        name += "_"
    return name


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents kept for measuring models: those whose
    crc32 of the decimal id is divisible by 5. Null for a null id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
