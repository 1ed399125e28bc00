"""Pack tokenised documents into training sequences of one length.

All documents are laid end to end and cut every ``length`` ids.  A first pass encodes
the texts and numbers the ids within each partition; prefix sums over the partitions'
totals then give every document its place in the whole, and the second pass cuts.
Only the last sequence is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrow.llm.tokenize import encoder, tokenizer_path
from skyrow.llm.words import chunks, small_batches
from skyrow.session import scratch_dir


def pack_sequences(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it lies there and in its sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``ids``
    (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``,
    ``offset``, and ``continues``, which marks a piece cut off at the sequence's end.
    ``end_id`` closes every document.  A null text is empty, repeated rows are packed
    each on their own, and other columns are ignored.
    """
    small_batches(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in chunks(batch):
                found = encoder(tokenizer).encode(piece.column("text"))
                sizes = np.array([len(ids) + 1 for ids in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.array([number] * len(found), pa.int32()), pa.array(start + np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array([np.append(ids, np.uint32(end_id)).astype("<u4").tobytes() for ids in found], pa.binary())],
                    names=["doc_id", "part", "place", "doc_tokens", "ids"])
                start += int(sizes.sum())

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    spark, table = docs.sparkSession, scratch_dir(docs.sparkSession, "encoded")
    (rows.mapInArrow(encode, f"doc_id {kind}, part int, place long, doc_tokens long, ids binary")
     .write.option("compression", "lz4_raw").parquet(table))
    encoded = spark.read.parquet(table)
    # one row per partition, so that the running sum and the broadcast stay small
    before = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = encoded.join(F.broadcast(before), "part").withColumn("place", F.col("place") + F.col("before"))
    last = F.col("place") + F.col("doc_tokens")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(
        F.floor(F.col("place") / length), F.floor((last - 1) / length))))
    begin = F.greatest("place", F.col("sequence_id") * length)
    end = F.least(last, (F.col("sequence_id") + 1) * length)
    return (pieces.withColumns({"start": begin - F.col("place"), "size": end - begin})
            .select("doc_id", "start",
                    F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * size as int))").alias("ids"),
                    "doc_tokens", "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"), (end < last).alias("continues")))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens, with digests of the ids."""
    return piece_digests(pack_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_path()))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "continues")
