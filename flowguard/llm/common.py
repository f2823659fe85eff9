"""Helpers shared by the document operators: reading the tables, walking texts
in Arrow batches and storing intermediate tables where all executors see them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowguard.session import fresh_location

# ASCII white space.  ``bytes.split()`` and ``bytes.strip()`` without arguments
# use exactly these characters, so words are taken on the UTF-8 bytes.
SPACES = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_text_bytes(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns and ``text`` as UTF-8 bytes; a null text is empty."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return documents.select(*columns, text.alias("text"))


def map_batches(df: DataFrame, rows: Callable[[dict], dict], schema: str,
                at_once: int = 1000) -> DataFrame:
    """Apply ``rows``, which turns a dict of column lists into another, to the
    rows of ``df``, at most ``at_once`` of them at a time.  Arrays of numbers
    without nulls come as numpy arrays."""
    arrow = arrow_schema(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                values = {name: column_values(part.column(name)) for name in part.schema.names}
                yield pa.RecordBatch.from_pydict(rows(values), schema=arrow)

    return df.mapInArrow(run, schema)


def column_values(column: pa.Array) -> list:
    numbers = pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type)
    if not numbers or column.null_count or column.values.null_count:
        return column.to_pylist()
    values = column.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in pairwise(column.offsets.to_pylist())]


def arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(schema))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The copy outlives lost executors, is not computed again by later steps,
    and its file sizes tell Spark which joins may broadcast it.
    """
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
