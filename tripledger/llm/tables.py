"""Intermediate tables and size-checked joins that the operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.session import new_output_dir

# A side of at most this many rows of a few numbers each (about 100 MB as a hash table) is sent
# to every executor; beyond it both sides are shuffled.
BROADCAST_ROWS = 4_000_000

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet to the shared folder and read it back: later steps, and tasks that run
    again after an executor is lost, read the files instead of computing the plan again. Shuffle
    files of the job go once it is done, so a chain of steps needs the disk of its largest one."""
    path = new_output_dir(df.sparkSession, name)
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES, None)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(REMOVE_SHUFFLES) if before is None else conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(saved_rows: DataFrame) -> DataFrame:
    """A saved table of short rows as the small side of a join: broadcast after its row count has
    been checked, left to a shuffled join beyond BROADCAST_ROWS."""
    return F.broadcast(saved_rows) if saved_rows.count() <= BROADCAST_ROWS else saved_rows


def fresh_name(df: DataFrame, wish: str) -> str:
    """A column name that df doesn't have."""
    taken = {c.lower() for c in df.columns}
    return wish if wish.lower() not in taken else f"{wish}_{uuid.uuid4().hex}"


def rename_clashing(df: DataFrame, names: tuple[str, ...]) -> tuple[DataFrame, dict[str, str]]:
    """df with new names for columns that are called like one of ``names``, which an operator needs
    for itself, and the old names by the new ones, to rename them back in the end."""
    clashing = {c: fresh_name(df, c) for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(clashing), {new: old for old, new in clashing.items()}


def keep_texts(docs: DataFrame, text_column: str, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of docs, with all their columns, for whose texts ``judge`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch.filter(pa.array(judge(batch.column(text_column))))

    return docs.mapInArrow(run, docs.schema)
