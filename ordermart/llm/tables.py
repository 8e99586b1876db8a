"""Saving intermediate tables, and adding columns that are worked out from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordermart.llm.words import PIECE_BYTES, pieces
from ordermart.session import scratch_path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Later steps then start from files that survive the loss of any executor, instead of
    computing the frame again.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def append(
    frame: DataFrame, column: str, added: str, compute: Callable[[pa.Array], list[pa.Array]], piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Add columns worked out from one text column, about ``piece_bytes`` of text at a time.

    added: the new columns as a DDL string; a column of frame with such a name is replaced.
    compute: from the texts to one Arrow array for each new column. Only the texts are sent to
    Python; all other columns stay where they are.
    """
    new = StructType.fromDDL(added)

    def found(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            batch = pa.RecordBatch.from_arrays([array], ["text"])
            parts = [pa.StructArray.from_arrays(compute(piece.column("text")), new.names) for piece in pieces([batch], "text", piece_bytes)]
            yield pa.concat_arrays(parts) if parts else pa.array([], to_arrow_type(new))
            pa.default_memory_pool().release_unused()

    # Without this mark, a filter on the result could make Spark compute it twice.
    once = F.arrow_udf(found, new).asNondeterministic()
    kept = [name for name in frame.columns if name not in new.names]
    computed = frame.select(*kept, once(frame[column]).alias("_found"))
    return computed.select(*kept, *(F.col("_found")[name].alias(name) for name in new.names))
