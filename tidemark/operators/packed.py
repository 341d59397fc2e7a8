"""Groups of rows packed into a few compact records, one per column.

A group's rows are read as a stream and kept as numbers in the order of their keys. Each column holds its distinct
values once and a small code for every row, so a group can be sent to many tasks and unpacked there column by column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pack_groups(rows: DataFrame, by: Sequence[str], keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``by`` + ``column, values, codes``: a record for each of the ``columns``, which are read as doubles."""
    by, n_keys = list(by), len(keys)
    schema = T.StructType([
        *(rows.schema[c] for c in by), T.StructField("column", T.IntegerType()), T.StructField("values", T.BinaryType()),
        T.StructField("codes", T.BinaryType()),
    ])
    source = rows.select(
        *by, *[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)], *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)]
    )

    def pack(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, parts = [], [[] for _ in columns]
        for batch in batches:
            order.append(_copied(batch, [f"k{i}" for i in range(n_keys)]))
            for i, part in enumerate(parts):
                part.append(_coded(batch.column(f"x{i}").to_numpy(zero_copy_only=False)))
        # Equal keys keep the order in which their rows came.
        places = pc.sort_indices(pa.Table.from_batches(order), sort_keys=[(f"k{i}", "ascending") for i in range(n_keys)]).to_numpy()
        order.clear()
        for i in range(len(parts)):
            values = np.unique(np.concatenate([v for v, _ in parts[i]]))
            kind = np.min_scalar_type(len(values))
            codes = np.concatenate([np.searchsorted(values, v).astype(kind)[c] for v, c in parts[i]])[places]
            parts[i] = None
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([k.as_py()], k.type) for k in key), pa.array([i], pa.int32()), pa.array([values.tobytes()]), pa.array([codes.tobytes()])],
                [*by, "column", "values", "codes"],
            )

    return spread_groups(source, by, rows.select(*by).distinct().count()).groupBy(*by).applyInArrow(pack, schema=schema)


def _copied(batch: pa.RecordBatch, names: list[str]) -> pa.RecordBatch:
    """Some columns of a batch; merely selected, they would keep all the others in memory."""
    return batch.select(names).take(pa.array(np.arange(len(batch))))


def _coded(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a batch, and each row's place among them in few bytes."""
    values, codes = np.unique(column, return_inverse=True)
    return values, codes.astype(np.min_scalar_type(len(values)))


def spread_groups(rows: DataFrame, by: Sequence[str], groups: int) -> DataFrame:
    """``rows`` with each group in one partition and few groups to a partition.

    The partitions' number is explicit, as they hold few bytes for the work they cause and would be put together.
    """
    return rows.repartition(max(1, min(4 * groups, 16 * rows.sparkSession.sparkContext.defaultParallelism)), *by)


def unpack(records: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each column's distinct values, ascending with NaN last, and its rows' codes."""
    out = []
    for r in records.sort_values("column").itertuples(index=False):
        values = np.frombuffer(r.values, np.float64)
        out.append((values, np.frombuffer(r.codes, np.min_scalar_type(len(values)))))
    return out
