"""Applying array code to the texts of a DataFrame, a few megabytes at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyfs.llm.words import SLICE_BYTES, text_slices
from tallyfs.session import ship_package


def parse_fields(schema: str) -> list[StructField]:
    """The fields of a DDL string such as ``'n long, score double'``."""
    return list(StructType.fromDDL(schema))


def value_slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a string or list column that hold a few megabytes each."""
    if not pa.types.is_list(column.type):
        yield from text_slices(column)
        return
    bounds, at = column.offsets.to_numpy(), 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES // 4, "right")) - 1)
        yield at, to
        at = to


def release_memory() -> None:
    """Hand freed memory back to the system, so that workers that wait for their next task don't hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def with_computed(df: DataFrame, columns: str | list[str], schema: str,
                  make: Callable[..., list]) -> DataFrame:
    """``df`` with the columns of ``schema`` computed from its ``columns``.

    The first column holds texts or lists. ``make`` gets Arrow slices of the columns and
    returns one array for each new column. Slices hold a few megabytes, or a single longer value, so a
    task's memory doesn't depend on the number of rows. A new column takes the
    place of one with the same name.
    """
    ship_package(df.sparkSession)
    columns = [columns] if isinstance(columns, str) else columns
    new = parse_fields(schema)
    names = {f.name for f in new}
    kept = [f for f in df.schema if f.name not in names]
    arrow = to_arrow_schema(StructType(kept + new))
    keep = [f.name for f in kept]

    def compute(batches):
        for batch in batches:
            for a, b in value_slices(batch.column(columns[0])):
                out = [batch.column(c).slice(a, b - a) for c in keep]
                out += make(*[batch.column(c).slice(a, b - a) for c in columns])
                yield pa.RecordBatch.from_arrays(
                    [c if c.type == f.type else c.cast(f.type) for c, f in zip(out, arrow)], schema=arrow)

    def run(batches):
        # the last batch is freed with the inner generator, before memory is handed back
        yield from compute(batches)
        release_memory()

    source = df.select(*[f"`{c}`" for c in dict.fromkeys([*keep, *columns])])
    return source.mapInArrow(run, StructType(kept + new))
