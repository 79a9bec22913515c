"""What the corpus operators share: staged tables, passing rows through Arrow, and name-safe selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from roadwatch.session import scratch_folder

SLICE_BYTES = 1 << 22
CACHED_WORDS = 1 << 16  # that a Python worker remembers for each purpose; only speed depends on it


def column(name: str) -> Column:
    """The column of exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def staged(df: DataFrame, purpose: str, codec: str = "snappy") -> DataFrame:
    """The rows of ``df`` as a Parquet table in the cluster's shared checkpoint folder.

    Cuts the lineage: whatever reads the result again, or recomputes a lost part of it, starts
    from the files.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``SLICE_BYTES`` of column ``text``, so that few texts are Python strings at once."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def append_from_text(
    docs: DataFrame, text: str, added: StructType, compute: Callable[[list], list[pa.Array]], keep_text: bool = True
) -> DataFrame:
    """``docs`` with the columns ``added``, computed from the column ``text`` batch by batch.

    ``compute`` takes a list of texts (null: None) and returns one Arrow array per added column.
    Rows, their order and their other columns pass through; a column of ``docs`` with the name of
    an added one gives way to it. Each batch is independent, so a lost task is simply run again.
    Whoever doesn't need the texts any more sets ``keep_text`` to False, so that they don't come back
    from the Python workers.
    """
    kept = [name for name in docs.columns if name not in added.names and (keep_text or name != text)]
    schema = StructType([docs.schema[name] for name in kept] + added.fields)
    inputs, width = [column(name) for name in kept], len(kept)
    if text in kept and docs.schema[text].dataType == StringType():
        at = kept.index(text)  # texts are most of a batch, so they are sent only once
    else:
        at = width
        inputs.append(column(text).cast("string"))
    source = docs.select(*[value.alias(f"c{i}") for i, value in enumerate(inputs)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                arrays = compute(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *arrays], names=schema.names)

    return source.mapInArrow(run, schema)
