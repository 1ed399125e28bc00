"""Token ids of documents in seekable compressed files.

Each document is one zstandard frame of little-endian unsigned 32-bit ids.  A file
ends with a seek table in a skippable frame, as the zstandard seekable format lays
down: compressed size, size and checksum of every frame, then their number.  Any
zstandard tool can unpack the whole file, and ``read_tokens`` unpacks single frames.
The folder ``index`` beside the files says which frame holds which document.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrow.llm.tokenize import encoder, tokenizer_path
from skyrow.llm.words import chunks, keyed, small_batches
from skyrow.session import scratch_dir

#: Magic numbers of a skippable frame and of a seek table; the flag says that frames have checksums.
SKIPPABLE, SEEKABLE, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The skippable frame that lists (compressed size, size, checksum) of each frame."""
    body = b"".join(_ENTRY.pack(*f) for f in frames) + _FOOTER.pack(len(frames), WITH_CHECKSUMS, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_frames(file: pa.NativeFile, wanted: list[int]) -> Iterator[bytes]:
    """The unpacked content of the given frames; raises ``ValueError`` on damage."""
    size = file.size()
    count, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, size - _FOOTER.size))
    if magic != SEEKABLE or flags != WITH_CHECKSUMS:
        raise ValueError("no seek table with checksums at the end of the file")
    table = np.frombuffer(file.read_at(count * _ENTRY.size, size - _FOOTER.size - count * _ENTRY.size), "<u4").reshape(-1, 3)
    start = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
    unpack = zstandard.ZstdDecompressor()
    for i in wanted:
        data = unpack.decompress(file.read_at(int(table[i, 0]), int(start[i])), max_output_size=int(table[i, 1]) or 1)
        if len(data) != table[i, 1] or _checksum(data) != table[i, 2]:
            raise ValueError(f"frame {i} does not match its checksum")
        yield data


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode every text, append ``end_id``, and write the ids in ascending doc_id order.

    Returns the index: ``doc_id, file, frame, start, n_tokens``, where ``start`` counts
    the ids of all documents before.  A null text is empty; a null doc_id comes first;
    documents that share an id are all kept; other columns are ignored.  ``folder`` is
    a new folder that all executors see.  A task that runs again replaces its file as
    a whole.
    """
    small_batches(docs)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        system, path = _open_folder(folder)
        name, draft = f"tokens-{part:06d}.zst", f"{path}/.{uuid.uuid4().hex}"
        pack, frames, start = zstandard.ZstdCompressor(level=3), [], 0
        with system.open_output_stream(draft) as out:
            for batch in batches:
                for piece in chunks(batch):
                    first, before, sizes = len(frames), start, []
                    for ids in encoder(tokenizer).encode(piece.column("text")):
                        data = np.append(ids, np.uint32(end_id)).astype("<u4").tobytes()
                        packed = pack.compress(data)
                        out.write(packed)
                        frames.append((len(packed), len(data), _checksum(data)))
                        sizes.append(len(data) // 4)
                    start += sum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("doc_id"), pa.array([name] * len(sizes)), pa.array(range(first, len(frames)), pa.int32()),
                         pa.array(before + np.cumsum(sizes) - sizes, pa.int64()), pa.array(sizes, pa.int64())],
                        names=["doc_id", "file", "frame", "start", "n_tokens"])
            out.write(seek_table(frames))
        system.move(draft, f"{path}/{name}")

    rows = keyed(docs)
    kind = rows.schema["doc_id"].dataType.simpleString()
    spark = docs.sparkSession
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "row_key")
     .mapInArrow(write, f"doc_id {kind}, file string, frame int, start long, n_tokens long").write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")
    # one row per file, so that this running sum stays small
    before = index.groupBy("file").agg(F.sum("n_tokens").alias("total")).withColumn(
        "before", F.sum("total").over(Window.orderBy("file")) - F.col("total"))
    return index.join(before, "file").select("doc_id", "file", "frame", (F.col("start") + F.col("before")).alias("start"), "n_tokens")


def read_tokens(index: DataFrame, folder: str) -> DataFrame:
    """The ids of the documents in ``index`` (all or a selection): ``doc_id, start, ids``.

    Only the frames of those documents are read.  ``ids`` is binary.
    """
    kind = index.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, wanted in zip(batch.column("file").to_pylist(), batch.column("wanted")):
                rows = wanted.values
                with system.open_input_file(f"{path}/{name}") as file:
                    for at in range(0, len(rows), 512):
                        some = rows.slice(at, 512)
                        yield pa.RecordBatch.from_arrays(
                            [some.field("doc_id"), some.field("start"),
                             pa.array(read_frames(file, some.field("frame").to_pylist()), pa.binary())],
                            names=["doc_id", "start", "ids"])

    files = index.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("frame", "start", "doc_id"))).alias("wanted"))
    return files.mapInArrow(read, f"doc_id {kind}, start long, ids binary")


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and digest each document's ids."""
    folder = scratch_dir(spark, "tokens")
    index = write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer_path(), end_id=0)
    return read_tokens(index, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
