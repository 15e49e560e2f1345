"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tributary.session import run_dir


def shared_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Cuts lineage where several later steps need the same rows; the files
    survive the loss of executors.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    df: DataFrame,
    text: str,
    compute: Callable[[list[bytes | None]], list],
    outputs: str,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from each row's UTF-8 text, an Arrow batch at a time.

    ``compute`` gets the texts of a batch as bytes (null: None) and returns
    one list or Arrow array per column of the DDL string ``outputs``.
    ``keep`` names the input columns to return, all when None; an input
    column with the name of an output is replaced.
    """
    added = T.StructType.fromDDL(outputs)
    kept = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([df.schema[c] for c in kept] + added.fields)
    # A text that is returned travels once; else it goes ahead under a name of its own.
    ahead = [] if text in kept else [df[text].alias("\0 text")]
    first = len(ahead)
    at = 0 if ahead else kept.index(text)
    source = df.select(*ahead, *[df[c] for c in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for batch in batches:
            made = compute(batch.column(at).cast(pa.binary()).to_pylist())
            columns = batch.columns[first:] + [
                x if isinstance(x, pa.Array) else pa.array(x, target.field(len(kept) + i).type) for i, x in enumerate(made)
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)
