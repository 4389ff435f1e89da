"""Byte-level BPE encoding and decoding with a published vocabulary.

A word is held as a contiguous array of parts with the merge ranks of neighbouring
parts beside it. The lowest rank is found by scanning the array, the boundary there is
deleted and only the two ranks next to it are looked up again. Scanning is fastest for
the short words that make up text; a piece of more than ``SCAN_LIMIT`` bytes (a long
URL, base64 data) keeps its ranks in a heap instead, with the same result in
``n log n`` steps.

Encoding runs in Arrow batches inside tasks and moves no rows. A task works on
``SLICE_ROWS`` texts at a time and remembers the ids of up to ``REMEMBERED`` short pieces and as
many words, some 60 MB, which bounds its memory. A NULL text counts as empty; an empty text
has no ids.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import pre_tokenizers

from rosewater.llm.pieces import PieceIds, encode_text, id_lists, latin_pieces
from rosewater.plans.tables import read_table

SCAN_LIMIT = 200
SLICE_ROWS = 500
REMEMBERED = 200_000
_SHIFT = 24
_MASK = (1 << _SHIFT) - 1
_NONE = 1 << 62


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte: itself if
    printable, else the next free code point from 256 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(free)) for b in range(256)]


@dataclass(eq=False)
class Vocabulary:
    """``merges`` maps a pair of ids, packed in one integer, to ``rank << 24 | merged id``."""

    byte_ids: list[int]
    merges: dict[int, int]
    tokens: list[bytes]
    special: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a byte-level BPE vocabulary in the tokenizers library's JSON format."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids: dict[str, int] = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    to_byte = {ord(c): b for b, c in enumerate(letters)}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for word, i in ids.items():
        tokens[i] = bytes(to_byte[ord(c)] for c in word)
    for word, i in special.items():
        tokens[i] = word.encode()
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges.setdefault(ids[left] << _SHIFT | ids[right], rank << _SHIFT | ids[left + right])
    return Vocabulary([ids[c] for c in letters], merges, tokens, special)


def merge_by_scan(parts: list[int], merges: dict[int, int]) -> list[int]:
    """Merges ``parts`` in place: scan for the lowest rank, delete that boundary, refresh
    the ranks beside it, until no neighbours can merge."""
    rank_of = merges.get
    ranks = [rank_of(a << _SHIFT | b, _NONE) for a, b in zip(parts, parts[1:])]
    while ranks and (best := min(ranks)) != _NONE:
        i = ranks.index(best)
        parts[i] = best & _MASK
        del parts[i + 1], ranks[i]
        if i:
            ranks[i - 1] = rank_of(parts[i - 1] << _SHIFT | parts[i], _NONE)
        if i < len(ranks):
            ranks[i] = rank_of(parts[i] << _SHIFT | parts[i + 1], _NONE)
    return parts


def merge_by_heap(parts: list[int], merges: dict[int, int]) -> list[int]:
    """The result of :func:`merge_by_scan` for long pieces: parts are linked to their
    neighbours, and a heap yields the lowest rank, leftmost first."""
    n = len(parts)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    queue = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n:
            found = merges.get(parts[i] << _SHIFT | parts[after[i]])
            if found is not None:
                heapq.heappush(queue, (found, i, parts[i], parts[after[i]]))

    for i in range(n):
        offer(i)
    while queue:
        found, i, left, right = heapq.heappop(queue)
        j = after[i]
        if parts[i] != left or j >= n or parts[j] != right:
            continue
        parts[i], parts[j] = found & _MASK, -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [p for p in parts if p >= 0]


@lru_cache(maxsize=1)
def piece_encoder(vocabulary: Vocabulary) -> PieceIds:
    """The remembered ids of pieces between white space, kept by a Python worker from
    one task to the next. The library's own splitter cuts pieces beyond Latin letters."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
    byte_ids = vocabulary.byte_ids
    letter_ids = dict(zip(byte_letters(), byte_ids))

    def merged(parts: list[int]) -> bytes:
        merge = merge_by_scan if len(parts) <= SCAN_LIMIT else merge_by_heap
        return array("i", merge(parts, vocabulary.merges)).tobytes()

    def merged_word(word: str) -> bytes:
        return merged([byte_ids[b] for b in word.encode()])

    def merged_piece(piece: str) -> bytes:
        return b"".join([merged([letter_ids[c] for c in word]) for word, _ in split(piece)])

    return latin_pieces(merged_word, merged_piece, REMEMBERED)


def encode(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", decoded: str | None = None
) -> DataFrame:
    """``df`` with the BPE ids of column ``text`` as an array column ``ids``, which takes
    the place of a column of that name (``text`` itself, if the texts are not needed).
    With ``decoded``, a column of that name holds what the ids decode to, in the same pass."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    added = [ids] if decoded is None else [ids, decoded]
    kept = df.drop(*added)
    columns = [F.col(f"`{c}`") for c in kept.columns]

    def add_ids(batches):
        pieces, special = piece_encoder(shared.value), shared.value.special
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            texts = batch.column(batch.num_columns - 1)
            coded = id_lists([encode_text(t.as_py() or "", pieces, special) for t in texts])
            found = [coded] if decoded is None else [coded, texts_of(coded, shared.value.tokens)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], names=names)

    names = [*kept.columns, *added]
    fields = [StructField(ids, ArrayType(IntegerType())), StructField(decoded or "", StringType())]
    schema = StructType([*kept.schema.fields, *fields[: len(added)]])
    return df.select(*columns, F.col(text).cast("string").alias(ids)).mapInArrow(add_ids, schema)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the text of the id array ``ids`` as column ``text``. Bytes that are no
    UTF-8 become U+FFFD; NULL ids make an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("string")
    def text_of(lists):
        return texts_of(lists, shared.value)

    return df.withColumn(text, text_of(F.col(ids)))


def texts_of(lists: pa.Array, tokens: list[bytes]) -> pa.Array:
    """The text of each list of ids."""
    token = tokens.__getitem__
    return pa.array([b"".join(map(token, i)).decode("utf-8", "replace") for i in _rows(lists)], pa.string())


def _rows(lists: pa.Array) -> Iterator[list[int]]:
    """The id lists of an Arrow array one by one, so that one row's ids are held as Python
    integers at a time; NULL becomes an empty list."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    flat, end = lists.flatten().to_numpy(zero_copy_only=False), 0
    for size in sizes.tolist():
        start, end = end, end + size
        yield flat[start:end].tolist()


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Do texts survive tokenization? Encodes and decodes every document and returns its
    number of ids with digests of the ids and of the decoded text, so that two versions
    of a tokenized corpus can be compared without its texts."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = load_vocabulary(path)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = encode(docs, vocabulary, decoded="text")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
