"""Token ids stored as compressed byte planes.

Token ids of one corpus rarely need all four bytes of an integer, and bytes of the same
significance resemble each other more than neighbouring bytes do. Ids are therefore cut
into blocks of ``BLOCK`` ids, each block is transposed into four planes (all lowest
bytes, then all second bytes, and so on), and every plane is compressed with zstandard.

The files are a Parquet dataset, so any store Spark can write to will do, and a task that
is run again leaves no half-written file. A row is a chunk of whole documents with its
own index: the documents' ids and lengths, the file's part number and the chunk's first
position in that part. Parts are numbered in ascending order of document ids.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosewater.llm.byte_bpe import byte_letters
from rosewater.llm.pieces import PieceIds, encode_text, latin_pieces
from rosewater.plans.tables import read_table
from rosewater.session import fresh_dir

BLOCK = 1 << 16
CHUNK_IDS = 1 << 19
CHUNKS = (
    "part int, chunk int, first_position long, n_ids long, "
    "doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"
)
DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of 32-bit ids, four for each block of ``BLOCK`` ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK] for i in range(0, len(ids), BLOCK))
    return [pack(plane.tobytes()) for b in blocks for plane in b.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids behind :func:`to_planes`."""
    unpack = zstandard.ZstdDecompressor().decompress
    out = []
    for i in range(0, len(planes), 4):
        rows = [np.frombuffer(unpack(p), dtype=np.uint8) for p in planes[i : i + 4]]
        out.append(np.stack(rows, axis=1).reshape(-1).view("<u4"))
    return np.concatenate(out) if out else np.zeros(0, dtype="<u4")


@lru_cache(maxsize=1)
def library_encoder(spec: str) -> tuple[PieceIds, dict[str, int]]:
    """Ids by the tokenizers library for each piece of text, and its special tokens. Kept by
    a Python worker from one task to the next."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    merge, letters = tokenizer.model.tokenize, dict(enumerate(byte_letters()))

    def ids_of_word(word: str) -> bytes:
        # A single word needs only the library's merges, not its splitter.
        return array("i", [t.id for t in merge(word.encode().decode("latin-1").translate(letters))]).tobytes()

    def ids_of_piece(piece: str) -> bytes:
        return array("i", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    return latin_pieces(ids_of_word, ids_of_piece), special


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encodes ``docs(doc_id, text)`` with the tokenizer file ``tokenizer``, appends
    ``end_id`` to each document and writes the ids to ``folder`` in ascending order of
    ``doc_id`` (rows without one first, equal ids by text). NULL texts are empty."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = array("i", [end_id]).tobytes()

    def chunks(batches):
        part = TaskContext.get().partitionId()
        pieces, special = library_encoder(spec.value)
        chunk, position, doc_ids, packed, size = 0, 0, [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(p) // 4 for p in packed]
            planes = to_planes(np.frombuffer(b"".join(packed), dtype="<u4"))
            values = [part, chunk, position, sum(lengths), doc_ids, lengths, planes]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            kinds += [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
            columns = [pa.array([v], k) for v, k in zip(values, kinds)]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in CHUNKS.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                packed.append(encode_text(text.as_py() or "", pieces, special) + end)
                size += len(packed[-1]) // 4
                if size >= CHUNK_IDS:
                    yield row()
                    chunk, position, doc_ids, packed, size = chunk + 1, position + size, [], [], 0
        if doc_ids:
            yield row()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(chunks, CHUNKS).write.option("compression", "uncompressed").parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder``: ``doc_id``, ``start`` (number of ids in all documents
    before it), ``n_tokens`` and ``ids`` (packed little-endian 32-bit integers)."""

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"])
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first_position"]),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in DOCUMENTS.split(", ")])

    chunks = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    offsets = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("before_part"))
    # Joined while the ids are still compressed, a row for each chunk.
    placed = chunks.join(offsets, "part").withColumn("first_position", F.col("before_part") + F.col("first_position"))
    return placed.select(*chunks.columns).mapInArrow(documents, DOCUMENTS)


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Where does each document lie in the tokenized corpus? Writes the token files of all
    documents, reads them back and returns every document's position, length and the
    checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), folder, path, end_id)
    return read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
