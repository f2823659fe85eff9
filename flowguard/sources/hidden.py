"""Landed objects that Spark's file sources pass over.

Spark takes names that begin with ``_`` or ``.`` for files still being written, and so
do many uploaders.  Objects that bear such a name for good would be lost without a
word.  Here they are listed, and their lines can be read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BufferedReader
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

LINES_AT_ONCE = 10_000


def hidden_objects(spark: SparkSession, root: str) -> DataFrame:
    """``object_path`` and ``bytes`` of all objects below ``root`` that are hidden by their own name
    or by that of a folder.  Only these reach Python; the listing stays in the JVM."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    below = re.sub(r"([\\*?\[\]{}])", r"\\\1", root.rstrip("/"))
    files = hadoop.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    while files.globStatus(hadoop.Path(f"{below}/*")):
        for status in files.globStatus(hadoop.Path(f"{below}/[_.]*")):
            # A folder such as _day=1 is a partition, which Spark does read.
            if status.getPath().getName().startswith("_") and "=" in status.getPath().getName():
                continue
            inside = files.listFiles(status.getPath(), True)
            while inside.hasNext():
                leaf = inside.next()
                found[leaf.getPath().toString()] = leaf.getLen()
        below += "/*"
    return spark.createDataFrame(sorted(found.items()), "object_path string, bytes long")


def _opened(path: str) -> BufferedReader:
    """The object's bytes, unpacked if its name ends like that of a compressed file."""
    scheme, rest = re.fullmatch("(?:([A-Za-z][A-Za-z0-9+.-]*):)?(.*)", path, re.DOTALL).groups()
    if scheme in (None, "file"):
        store, name = fs.LocalFileSystem(), "/" + rest.lstrip("/")
    else:
        host, _, name = rest.removeprefix("//").partition("/")
        store, start = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}/")
        name = f"{start.rstrip('/')}/{name}"
    return BufferedReader(store.open_input_stream(name, compression="detect"))


def read_hidden_lines(objects: DataFrame) -> DataFrame:
    """``object_path`` and ``value``, one row per line of the ``objects``.  Lines end at line
    feeds only.  Objects are read in the tasks, a few thousand lines at a time."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["object_path"]:
                with _opened(path) as stream:
                    while chunk := list(islice(stream, LINES_AT_ONCE)):
                        texts = [line.removesuffix(b"\n").decode(errors="replace") for line in chunk]
                        yield pd.DataFrame({"object_path": path, "value": texts})

    return (objects.select("object_path").repartition("object_path")
            .mapInPandas(lines, "object_path string, value string"))
