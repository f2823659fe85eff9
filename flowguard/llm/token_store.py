"""Token ids of a corpus, stored in bit-shuffled chunks.

A chunk holds the ids of some whole documents in order.  Its ids are cut into
blocks of fixed size; each block is transposed so that all first bytes come
first, then all second bytes and so on, and every such plane is compressed on
its own.  High bytes are nearly constant, so their planes shrink to almost
nothing.  A chunk carries an index of its planes and of its documents.  Chunks
are rows of Parquet files: Spark commits them atomically, also when a task has
to run twice, and they can be read from any store.
"""

from __future__ import annotations

import itertools
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import arrow_schema, map_batches, read_table, with_text_bytes
from flowguard.session import fresh_location

END_OF_DOCUMENT = 1
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20  # ids from which a chunk is closed; a document is never cut
KNOWN_BYTES = 50_000_000  # what each worker remembers of encoded words
PARTS_BYTES = 100_000_000  # and of their parts, from which forgotten words are soon put together again
ENTRY_BYTES = 120  # of a word or part in memory, besides its characters and ids
ENCODED_AT_ONCE = 2000
SIGNS = ".,:;!?#*$%&|"
CHUNK = ("part int, chunk int, doc_ids array<long>, lengths array<long>, "
         "plane_ends array<long>, planes binary")


def cut_signs(word: bytes) -> tuple[str, str]:
    """A word without the signs at its end, and these signs.  The tokenizer splits
    there anyway and ignores case, so many words have the same first part."""
    text = word.decode("utf-8", "replace")
    core = text.rstrip(SIGNS)
    # Lower case can end in a combining mark, which belongs to the sign after it.
    if not core or not core[-1].lower()[-1].isalnum():
        core = text
    return core.lower() if core.isascii() else core, text[len(core):]


@lru_cache(maxsize=2)
def word_encoder(path: str):
    """Function from texts (bytes) to their ids (arrays), by the tokenizer file
    ``path``, for lower-case vocabularies that never join characters across white
    space: each part of a word is encoded once and remembered."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Lower-case ASCII letters need no normalizing or splitting.  The vocabulary is shared.
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    known: dict[bytes, bytes] = {}
    parts: dict[str, bytes] = {}
    held = held_parts = 0

    def learn(words: set[bytes]) -> None:
        nonlocal held, held_parts
        cuts = [cut_signs(word) for word in words]
        new = {part for cut in cuts for part in cut if part not in parts}
        letters = {part for part in new if part.isascii() and part.isalpha()}
        for encoder, some in ((plain, letters), (tokenizer, new - letters)):
            # An encoding takes far more memory than its ids, so few are held at once.
            for group in itertools.batched(some, ENCODED_AT_ONCE):
                found = encoder.encode_batch_fast(group, add_special_tokens=False)
                parts.update((part, array("I", e.ids).tobytes()) for part, e in zip(group, found))
        known.update((word, parts[a] + parts[b]) for word, (a, b) in zip(words, cuts))
        # About one id for three characters.
        held += ENTRY_BYTES * len(words) + 2 * sum(map(len, words))
        held_parts += ENTRY_BYTES * len(new) + 2 * sum(map(len, new))

    def encode(texts: list[bytes]) -> Iterator[np.ndarray]:
        nonlocal held, held_parts
        for text in texts:
            words = text.lower().split()  # the tokenizer ignores case
            if new := set(words).difference(known):
                learn(new)
            yield np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4")
            if held > KNOWN_BYTES:
                known.clear()
                held = 0
            if held_parts > PARTS_BYTES:
                parts.clear()
                held_parts = 0

    return encode


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed byte planes of ``ids``, block by block, and where each ends."""
    compressor = zstandard.ZstdCompressor(level=3)
    planes = [compressor.compress(np.ascontiguousarray(plane).tobytes())
              for at in range(0, len(ids), BLOCK_IDS)
              for plane in ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return np.cumsum([len(p) for p in planes], dtype=np.int64).tolist(), b"".join(planes)


def unpack(ends: list[int], planes: bytes) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.frombuffer(decompressor.decompress(planes[a:b]), np.uint8)
             for a, b in zip([0, *ends], ends)]
    blocks = [np.stack(parts[i:i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(parts), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_tokens(documents: DataFrame, tokenizer: str, location: str, partitions: int) -> None:
    """Encode all rows of ``documents`` and write their chunks to ``location``,
    in ascending order of ``doc_id`` (null first) and text over ``partitions`` parts.

    Each document ends with :data:`END_OF_DOCUMENT`; a null text has only that.
    """
    schema = arrow_schema(documents.sparkSession, CHUNK)
    documents.sparkSession.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(SparkFiles.get(name))
        number, part, doc_ids, ids, size = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            ends, planes = pack(np.concatenate(ids))
            return pa.RecordBatch.from_pylist([{
                "part": part, "chunk": number, "doc_ids": doc_ids, "lengths": list(map(len, ids)),
                "plane_ends": ends, "planes": planes}], schema=schema)

        for rows in (b.slice(at, 500).to_pydict() for b in batches for at in range(0, b.num_rows, 500)):
            for doc_id, part, found in zip(rows["doc_id"], rows["part"], encode(rows["text"])):
                doc_ids.append(doc_id)
                ids.append(np.append(found, np.uint32(END_OF_DOCUMENT)))
                size += len(found) + 1
                if size >= CHUNK_IDS:
                    yield close()
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if doc_ids:
            yield close()

    ordered = (with_text_bytes(documents, "doc_id").repartitionByRange(partitions, "doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    ordered.mapInArrow(chunks, CHUNK).write.option("compression", "none").parquet(location)


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of
    every document below ``location``."""
    chunks = spark.read.schema(CHUNK).parquet(location)
    sizes = chunks.select("part", "chunk", F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    # One total per part, so as many rows as the writing job had tasks.
    totals = sizes.groupBy("part").agg(F.sum("size").alias("size")).orderBy("part").collect()
    before = itertools.accumulate((row["size"] for row in totals), initial=0)
    parts = spark.createDataFrame([(row.part, n) for row, n in zip(totals, before)],
                                  "part int, part_start long")
    earlier = (Window.partitionBy("part").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .join(parts, "part")
              .select("part", "chunk", (F.col("before") + F.col("part_start")).alias("start")))

    def rows(batch: dict) -> dict:
        out: dict[str, list] = {"doc_id": [], "start": [], "ids": []}
        for start, doc_ids, lengths, ends, planes in zip(*(batch[c] for c in (
                "start", "doc_ids", "lengths", "plane_ends", "planes"))):
            bounds = np.cumsum([0, *lengths])
            out["doc_id"] += list(doc_ids)
            out["start"] += (start + bounds[:-1]).tolist()
            out["ids"] += np.split(unpack(ends, planes).astype(np.int32), bounds[1:-1])
        return out

    return map_batches(chunks.join(starts, ["part", "chunk"]), rows,
                       "doc_id long, start long, ids array<int>", at_once=1)


def token_store_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all stored documents, read them back and return
    each document's place, length and checksum."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, folder, "documents")
    location = fresh_location(spark, "token-ids")
    scanned = documents.rdd.getNumPartitions()  # grows with the table
    write_tokens(documents, path, location, max(scanned, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def rows(batch: dict) -> dict:
        ids = [np.asarray(i, "<u4") for i in batch["ids"]]
        return {"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": list(map(len, ids)),
                "ids_crc32": [zlib.crc32(i.tobytes()) for i in ids]}

    return map_batches(read_tokens(spark, location), rows,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")
