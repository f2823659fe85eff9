"""Relay request bodies as schemaless JSON events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.session import allow_duplicate_json_keys

# Numbers that VARIANT would round: more than 38 digits, or an exponent of three.
WIDE_NUMBER = "[0-9]{39}|[eE][+-]?[0-9]{3}"


def event_of(body: Column) -> Column:
    """The leading JSON object of a body as a VARIANT, else NULL.

    White space before the object is skipped and text after it is ignored.  A
    repeated key keeps its last value.  Arrays, JSON null, empty and malformed
    bodies give NULL.
    """
    return F.when(body.rlike("^[ \\t\\n\\r]*\\{"), F.try_parse_json(body))


def leading_object(body: Column) -> Column:
    """The text of the JSON object that ``body`` starts with, as it was written.

    It ends at the same closing brace, by count, as Spark's own copy of the
    object.  Where a brace is written as an escape the counts differ, and that
    copy is taken instead.
    """
    copy = F.get_json_object(body, "$")
    braces = F.length(F.regexp_replace(copy, "[^}]", ""))
    text = F.concat(F.call_function("substring_index", body, F.lit("}"), braces), F.lit("}"))
    return F.when(body.rlike("\\\\u007[dD]"), copy).otherwise(F.regexp_replace(text, "^\\s+", ""))


def event_text(body: Column) -> Column:
    """The event of a body as JSON text, ``null`` where it has none.  Numbers too
    wide for a VARIANT keep every digit."""
    event = event_of(body)
    text = F.when(body.rlike(WIDE_NUMBER), leading_object(body)).otherwise(F.to_json(event))
    return F.when(event.isNull(), "null").otherwise(text)


def decode_events(df: DataFrame, body_col: str = "body",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``event`` (VARIANT) and ``event_json`` (its text) decoded from
    ``body_col``; undecodable bodies are kept as NULL events so they still take
    a batch slot."""
    allow_duplicate_json_keys(df.sparkSession)
    cols = [F.col(c) for c in keep] if keep is not None else [F.col("*")]
    body = F.col(body_col)
    return df.select(*cols, event_of(body).alias("event"), event_text(body).alias("event_json"))
