"""Token ids in Arrow files of equal-length sequences, for training loaders.

Documents follow each other in ascending order of their id, each closed by an
end token, as one stream of token ids. The stream is cut into sequences of
equal length and written as Arrow IPC files whose record batches hold two
fixed-size-list columns: ``tokens``, and ``mask``, a bit per token, 1 for real
tokens and 0 for the padding at a file's end. A memory-mapped file gives
any sequence, or any stretch of tokens, without copying or decoding
(:class:`TokenFile`). Beside each file, an index file says where each document
lies. Every file starts a new sequence, so tasks write files independently.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.bpe import encoder
from stridekit.llm.storage import id_text

#: Sequences in a record batch.
BATCH = 256


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Hadoop writes local ones as ``file:/path``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


class _Writer:
    """Writes a stream of token ids as fixed-size-list batches."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.uint8(), -(-length // 8)))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        size = BATCH * self.length
        if self.held >= size:
            ids = np.concatenate(self.waiting)
            full = len(ids) - len(ids) % size
            for at in range(0, full, size):
                self._batch(ids[at:at + size], size)
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.packbits((np.arange(len(ids)) < real).reshape(-1, self.length), axis=1, bitorder="little")
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask.ravel()), mask.shape[1])], schema=self.schema))

    def close(self) -> None:
        if self.held:
            ids = np.concatenate(self.waiting)
            self._batch(np.concatenate([ids, np.zeros(-len(ids) % self.length, self.dtype)]), len(ids))
        self.file.close()


class TokenFile:
    """Random access to a written file; a local file is memory-mapped."""

    def __init__(self, path: str) -> None:
        system, inner = _open(path)
        source = pa.memory_map(inner) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(inner)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("tokens").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of one sequence, and its mask; both are views of the file.

        The mask has a bit for each token, 1 if it is real, the first token in the lowest bit
        (``np.unpackbits(mask, count=length, bitorder="little")`` gives them one by one).
        """
        batch = self.file.get_batch(number // BATCH)
        row = number % BATCH
        return batch["tokens"][row].values.to_numpy(), batch["mask"][row].values.to_numpy()

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` to ``stop``; a view where one batch holds them all."""
        size = BATCH * self.length
        parts = []
        while start < stop:
            values = self.file.get_batch(start // size)["tokens"].flatten().to_numpy()
            parts.append(values[start % size:start % size + stop - start])
            start += len(parts[-1])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, "u4")])


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str, *, id: str = "doc_id", text: str = "text",
                      end_id: int = 1, length: int = 1024) -> DataFrame:
    """Encode ``docs`` into token files in ``folder``, a new folder that all executors share.

    Returns the written list of files: ``part`` (their order), ``path``,
    ``index_path``, ``n_docs`` and ``n_tokens``. A null or empty text is the end
    token alone; null ids come first; rows with equal ids follow each other by
    text. Files appear under their names only when complete, and a task that
    runs again writes the same ones, so lost executors do no harm.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    _, inner = _open(folder)
    system = _open(folder)[0]
    system.create_dir(inner, recursive=True)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = encoder(shared.value)
        end = np.array([end_id], enc.dtype)
        part = TaskContext.get().partitionId()
        writer, files, doc_ids, starts = None, None, [], []
        for frame in frames:
            if writer is None:
                files, inner = _open(folder)
                names = [f"{inner}/part-{part:06d}{kind}.arrow" for kind in ("", ".index")]
                drafts = [f"{name}.{uuid.uuid4().hex}.draft" for name in names]
                sink = files.open_output_stream(drafts[0])
                writer = _Writer(sink, length, enc.dtype)
            for doc_id, content in zip(frame["doc_id"].tolist(), frame["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                starts.append(writer.total)
                writer.add(enc.encode(content))
                writer.add(end)
        if writer is None:
            return
        writer.close()
        sink.close()
        index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(starts, pa.int64()),
                          "stop": pa.array([*starts[1:], writer.total], pa.int64())})
        with files.open_output_stream(drafts[1]) as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index)
        for draft, name in zip(drafts, names, strict=True):
            files.move(draft, name)
        base = f"{folder}/part-{part:06d}"
        yield pd.DataFrame({"part": [part], "path": [f"{base}.arrow"], "index_path": [f"{base}.index.arrow"],
                            "n_docs": [len(doc_ids)], "n_tokens": [writer.total]})

    files = (
        docs.select(F.col(id).cast("long").alias("order"), id_text(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .repartitionByRange("order").sortWithinPartitions("order", "text").select("doc_id", "text")
        .mapInPandas(write, "part int, path string, index_path string, n_docs long, n_tokens long")
    )
    files.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files, as its tokens lie in them.

    One row per document: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` (end token included) and ``ids_crc32`` (CRC-32 of its ids
    as little-endian unsigned 32-bit integers).
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                tokens = TokenFile(row.path)
                system, inner = _open(row.index_path)
                with system.open_input_file(inner) as source:
                    index = pa.ipc.open_file(source).read_all()
                starts, stops = index["start"].to_numpy(), index["stop"].to_numpy()
                sums = [zlib.crc32(tokens.tokens(a, b).astype("<u4").tobytes())
                        for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                yield pd.DataFrame({"doc_id": pd.array(index["doc_id"].to_pylist(), dtype="Int64"),
                                    "start": starts + row.before, "n_tokens": stops - starts, "ids_crc32": sums})

    # One row per file: a list as short as the writing stage had tasks.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    return placed.repartition(max(1, files.count()), "part").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
