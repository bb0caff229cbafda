"""Token ids of a corpus as compressed files in document order.

Texts are encoded once. The ids' counts over the whole corpus give one static
frequency table, and each stretch of documents becomes an entropy-coded frame.
Frames are independent and carry a checksum and the documents they hold, so
they are checkpoints from which readers start anywhere, in parallel. They are
written as rows of Parquet files, which any executor can write and read
wherever the cluster keeps its data. The id counts, from which readers make the
frequency table, lie beside the frames.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.rans import FrequencyTable, decode_frame, encode_frame
from skytrace.llm.stored import stored
from skytrace.llm.subwords import encoder
from skytrace.llm.workers import map_batches, map_groups

#: A frame ends with the document that brings it to this many tokens.
FRAME_TOKENS = 1 << 18


def _token_rows(docs: DataFrame, path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id, ids (two bytes each where the vocabulary allows) and whether the row follows the one before."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, before = encoder(path), None
        kind = "<u2" if encode_text.ids.max() < 1 << 16 else "<u4"
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, follows = part.column(0).to_pylist(), []
                for doc_id in ids:
                    follows.append(before is None or doc_id > before)
                    before = doc_id
                data = [np.append(encode_text(text.as_py() or ""), end_id).astype(kind).tobytes() for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(data, pa.binary()), pa.array(follows)], ["doc_id", "ids", "follows"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, encode, "doc_id long, ids binary, follows boolean").withColumn("part", F.spark_partition_id())


def _in_order(tokens: DataFrame) -> DataFrame:
    """The rows in parts that follow each other by doc_id; sorted anew only if they do not already."""
    parts = tokens.groupBy("part").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.min("follows").alias("sorted"))
    before = F.lag("hi").over(Window.orderBy("lo"))  # one row for each part
    if parts.select((F.col("sorted") & F.coalesce(before < F.col("lo"), F.lit(True))).alias("ok")).where("not ok").isEmpty():
        return tokens
    ordered = tokens.drop("part").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.withColumn("part", F.spark_partition_id()), "token-rows")


def _id_counts(tokens: DataFrame, vocabulary: int, kind: str) -> np.ndarray:
    """How often each id occurs in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                total += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=vocabulary)
        yield pa.RecordBatch.from_pydict({"one": pa.array([1], pa.int32()), "counts": [total.tobytes()]})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in parts.column("counts"))
        return pa.table({"one": pa.array([1], pa.int32()), "counts": [total.tobytes()]})

    found = map_groups(map_batches(tokens.select("ids"), count, "one int, counts binary"), ["one"], add, "one int, counts binary").first()
    return np.frombuffer(found["counts"], np.int64) if found else np.zeros(vocabulary, np.int64)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, end_id: int, out_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of every text, each followed by `end_id`, in ascending order of
    their ids, to a new folder `out_path`: `frames`, and the `counts` needed to read them.

    Null texts count as empty. Rows repeated with their id follow each other;
    rows without an id have no place in the order and are left out.
    """
    tokens = _in_order(stored(_token_rows(docs, tokenizer_path, end_id, id_col, text_col), "token-rows", "zstd"))
    encode_text = encoder(tokenizer_path)
    vocabulary = max(int(encode_text.ids.max()), end_id) + 1
    kind = "<u2" if encode_text.ids.max() < 1 << 16 else "<u4"
    counts = _id_counts(tokens, vocabulary, kind)
    docs.sparkSession.createDataFrame([(counts.tolist(),)], "counts array<long>").coalesce(1).write.parquet(f"{out_path}/counts")
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable(shared.value)
        held, size, now = [], 0, None

        def frame() -> pa.RecordBatch:
            ids = np.concatenate([np.frombuffer(data, kind) for _, data in held])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([now], pa.int32()), "first_doc": pa.array([held[0][0]], pa.int64()),
                "doc_ids": pa.array([[doc for doc, _ in held]], pa.list_(pa.int64())),
                "lengths": pa.array([[len(data) // np.dtype(kind).itemsize for _, data in held]], pa.list_(pa.int64())),
                "n_tokens": pa.array([len(ids)], pa.int64()), "frame": pa.array([encode_frame(ids, table)], pa.binary()),
            })

        for batch in batches:
            for doc, data, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "ids", "part"))):
                if held and (part != now or size >= FRAME_TOKENS):
                    yield frame()
                    held, size = [], 0
                now = part
                held.append((doc, data))
                size += len(data) // np.dtype(kind).itemsize
        if held:
            yield frame()

    schema = "part int, first_doc long, doc_ids array<long>, lengths array<long>, n_tokens long, frame binary"
    map_batches(tokens.select("doc_id", "ids", "part"), frames, schema).write.option("compression", "none").parquet(f"{out_path}/frames")


def read_token_files(spark, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document in the files at `path`.

    `start` counts the ids of all documents before. It is summed in two steps,
    over the parts and within each part, from the frames' sizes alone.
    """
    frames = spark.read.parquet(f"{path}/frames")
    sizes = frames.groupBy("part").agg(F.sum("n_tokens").alias("n"), F.min("first_doc").alias("lo"))
    earlier = F.sum("n").over(Window.orderBy("lo").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1))
    starts = frames.select("part", "first_doc", F.coalesce(inside, F.lit(0)).alias("inside")).join(parts, "part").select(
        "part", "first_doc", (F.col("before") + F.col("inside")).alias("start")
    )
    counts = spark.read.parquet(f"{path}/counts").first()["counts"]
    shared = spark.sparkContext.broadcast(FrequencyTable(np.array(counts, np.int64)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, frame = (batch.column(c)[row].as_py() for c in ("doc_ids", "lengths", "frame"))
                ids = memoryview(decode_frame(frame, shared.value).astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[4 * (end - n) : 4 * end]) for end, n in zip(ends.tolist(), lengths)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(docs, pa.int64()), "part": pa.array([batch.column("part")[row].as_py()] * len(docs), pa.int32()),
                    "first_doc": pa.array([batch.column("first_doc")[row].as_py()] * len(docs), pa.int64()),
                    "inner": pa.array(ends - lengths), "n_tokens": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
                })

    found = map_batches(frames, decode, "doc_id long, part int, first_doc long, inner long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "first_doc"]).select(
        "doc_id", (F.col("start") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32"
    )
