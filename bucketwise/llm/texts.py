"""Running batch functions over a text column, and keeping their results on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bucketwise.storage import fresh_folder

#: Bytes of text that a batch function sees at once; one longer text comes alone, whole.
SLICE_BYTES = 2_000_000

_SPARK_TYPES = {
    pa.int64(): T.LongType(),
    pa.int32(): T.IntegerType(),
    pa.float64(): T.DoubleType(),
    pa.bool_(): T.BooleanType(),
    pa.string(): T.StringType(),
    pa.binary(): T.BinaryType(),
}


def spark_type(kind: pa.DataType) -> T.DataType:
    return T.ArrayType(spark_type(kind.value_type)) if pa.types.is_list(kind) else _SPARK_TYPES[kind]


def slices(batch: pa.RecordBatch, texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows whose texts take about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield start, stop - start
        start = stop


def unused_name(wanted: str, columns: Iterable[str]) -> str:
    """``wanted``, lengthened until no column has that name in either case."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict[str, object]],
    fields: dict[str, pa.DataType],
    *,
    keep: Sequence[str] = ("doc_id",),
    into: str | None = None,
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of ``docs`` followed by what ``compute`` finds in each text.

    ``compute`` gets an Arrow string array (nulls included) and returns one
    value per text for every name in ``fields``. With ``into`` the results
    form one struct column of that name, so that they cannot clash with kept
    columns.
    """
    whole = unused_name("whole_text", keep)
    source = docs.select(*[F.col(f"`{k}`") for k in keep], F.col(f"`{text}`").cast("string").alias(whole))
    found = [T.StructField(n, spark_type(t)) for n, t in fields.items()]
    schema = T.StructType(source.schema.fields[:-1] + ([T.StructField(into, T.StructType(found))] if into else found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in slices(batch, batch.column(batch.num_columns - 1)):
                part = batch.slice(start, length)
                *kept, texts = part.columns
                values = compute(texts)
                new = [v if isinstance(v := values[n], pa.Array) else pa.array(v, type=t) for n, t in fields.items()]
                if into:
                    new = [pa.StructArray.from_arrays(new, names=list(fields))]
                yield pa.RecordBatch.from_arrays(kept + new, names=schema.names)
        pa.default_memory_pool().release_unused()  # the worker lives on for other tasks

    return source.mapInArrow(run, schema)


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet on shared storage and read back.

    Several consumers can read the copy without computing it again, also
    after executors are lost.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of a text for word lists that join letters A-Z in either case, digits
#: and everything beyond ASCII; every other byte parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split() if text else []
