"""File names of landed objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of an object path, exactly as stored.

    No decoding and no trimming: spaces, '+', '%' and non-ASCII characters
    are kept.  A path without '/' is its own base name.
    """
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def object_path() -> Column:
    """Path of the object a row was read from, as the store names it.

    Spark reports it percent-encoded; a '+' in it is a plain character.
    """
    encoded = F.col("_metadata.file_path")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
