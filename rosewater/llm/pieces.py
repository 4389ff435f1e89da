"""Splitting of text into the pieces a byte-level BPE tokenizer merges independently.

A byte-level tokenizer first cuts a text at white space (one leading space stays with
the word after it) and merges bytes only inside those pieces, so the ids of a piece do
not depend on its surroundings and can be remembered. :class:`PieceIds` is that memory:
a bounded dictionary from a piece to its ids, packed as little-endian 32-bit integers.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: The characters with Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"

#: A word with at most one leading space, or a run of white space. A run before a word
#: leaves its last character to the word, or to a piece of its own.
PIECE = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


#: Letters and digits below U+0250, where one pattern cuts words as the library does.
_L, _N = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
LATIN = re.compile(" ?[!-~¡-ɏ]+")
LATIN_WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_L}]+| ?[{_N}]+| ?[^ {_L}{_N}]+")


class PieceIds(dict):
    """Packed ids by piece, computed by ``encode_piece`` on first use.

    Up to ``limit`` short pieces are remembered; further ones are computed each time,
    which bounds a task's memory and changes no result.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], limit: int = 500_000):
        super().__init__()
        self._encode = encode_piece
        self._limit = limit

    def __missing__(self, piece: str) -> bytes:
        packed = self._encode(piece)
        if len(piece) <= 64 and len(self) < self._limit:
            self[piece] = packed
        return packed


def latin_pieces(
    encode_word: Callable[[str], bytes], encode_piece: Callable[[str], bytes], limit: int = 500_000
) -> PieceIds:
    """A memory that cuts pieces of Latin letters, digits and signs into words, which recur
    more often than pieces do, and leaves any other piece to ``encode_piece``. Up to
    ``limit`` pieces and as many words are remembered."""
    words = PieceIds(encode_word, limit)

    def encode(piece: str) -> bytes:
        if LATIN.fullmatch(piece):
            return b"".join(map(words.__getitem__, LATIN_WORD.findall(piece)))
        return encode_piece(piece)

    return PieceIds(encode, limit)


def encode_text(text: str, pieces: PieceIds, special: dict[str, int]) -> bytes:
    """Packed ids of a whole text. Strings in ``special`` stand for one id each; the
    text between them is encoded on its own, as the tokenizers library does."""
    for word, token in special.items():
        if word in text:
            rest = {k: v for k, v in special.items() if k != word}
            mark = np.array([token], dtype="<i4").tobytes()
            return mark.join([encode_text(part, pieces, rest) for part in text.split(word)])
    return b"".join(map(pieces.__getitem__, PIECE.findall(text)))


def id_lists(packed: list[bytes]) -> pa.Array:
    """An Arrow array of int lists from packed ids, one list per text."""
    ends = np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4
    values = pa.array(np.frombuffer(b"".join(packed), dtype="<i4"))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)
