"""Training sequences packed by the harmonic method.

A sequence holds ``capacity`` tokens.  Pieces of a document are classed by how many of them fit
into one sequence: class k has lengths above ``capacity / (k + 1)`` and up to ``capacity / k``,
and each of its sequences takes exactly k pieces.  No piece needs to know of other sequences,
so every task fills its own and nothing is shuffled.

Documents are cut so that pieces nearly fill their share: whole sequences first, then the
largest share that the rest holds, twice, then what is left, whose class is narrow.  The
pieces that a task's unfinished sequences hold at its end are laid end to end and cut into
full sequences, the last of them into powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickwise.llm.tables import row_batches, utf8

# Words kept with their token ids in each Python process.
CACHED_WORDS = 600_000
# What may close a word; ">" may end a special token.
CLOSING = "!\"#$%&'()*+,-./:;<=?@[\\]^_`{|}~"
# Task number and sequence number share the 63 bits of a sequence id.
SEQUENCES_PER_TASK = 1 << 40

PIECE_COLUMNS = ("start long", "length long", "ids_crc32 long", "doc_tokens long",
                 "sequence_id long", "offset long")


def packed(documents: DataFrame, id_column: str, text_column: str, tokenizer_json: str,
           capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    ``tokenizer_json`` is the content of a tokenizer file that lowers letters, parts them from
    white space and all else, and merges the bytes of each part.
    A document's ids are its tokens, without special ones added, then ``end_id``; a null or
    empty text has the last only.  ``start`` counts the document's ids before the piece,
    ``offset`` those before it in its sequence, and the checksum covers the ids as unsigned
    little-endian 32-bit numbers.  Repeated rows are packed each.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = pa.schema([("id", to_arrow_type(rows.schema["id"].dataType)), *(
        (column.split()[0], pa.int64()) for column in PIECE_COLUMNS)])
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = _Sequences(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        tokens = _word_tokens(shared.value)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for key, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                    yield from sequences.add(key, tokens.ids(text or b"") + end)
            yield from sequences.rest()

        yield from row_batches(pieces(), schema)

    return rows.mapInArrow(pack, StructType(
        [rows.schema["id"], *StructType.fromDDL(", ".join(PIECE_COLUMNS)).fields]))


class _Sequences:
    """The unfinished sequences of one task, by how many pieces theirs take."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}

    def add(self, key, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        for length in self.cuts(total):
            piece = (key, start, ids[4 * start:4 * (start + length)], total)
            fits = self.capacity // length
            mates = self.open.setdefault(fits, [])
            mates.append(piece)
            if len(mates) == fits:
                yield from self.laid(self.open.pop(fits))
            start += length

    def cuts(self, length: int) -> list[int]:
        """Lengths of a document's pieces: whole sequences, two shares, and what is left."""
        whole, rest = divmod(length, self.capacity)
        cuts = [self.capacity] * whole
        for _ in range(2):
            if rest:
                fits = self.capacity // rest
                share = rest if self.capacity // fits == rest else self.capacity // (fits + 1)
                cuts.append(share)
                rest -= share
        return [*cuts, rest] if rest else cuts

    def rest(self) -> Iterator[tuple]:
        """What is unfinished, end to end in full sequences and a last few of 2^n tokens."""
        pieces = [piece for fits in sorted(self.open) for piece in self.open[fits]]
        self.open = {}
        left = sum(len(ids) for _, _, ids, _ in pieces) // 4
        sequence, room = [], 0
        for key, start, ids, total in pieces:
            while ids:
                room = room or min(self.capacity, 1 << (left.bit_length() - 1))
                part = ids[:4 * room]
                taken = len(part) // 4
                sequence.append((key, start, part, total))
                ids, start, room, left = ids[4 * taken:], start + taken, room - taken, left - taken
                if not room:
                    yield from self.laid(sequence)
                    sequence = []

    def laid(self, pieces: list[tuple]) -> Iterator[tuple]:
        """The rows of one finished sequence."""
        offset = 0
        for key, start, ids, total in pieces:
            yield key, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> _WordTokens:
    """One per Python process, so that later tasks find the words of earlier ones."""
    return _WordTokens(tokenizer_json)


class _WordTokens(dict):
    """Token ids by what stands between white space, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def ids(self, text: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        # The tokenizer lowers letters itself; only special tokens depend on their case.
        words = text.split() if b"<|" in text else text.lower().split()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        stem = text.rstrip(CLOSING)
        # Punctuation behind a letter or digit always begins a token of its own.
        if stem != text and stem and stem[-1].isalnum():
            ids = self[stem.encode()] + self[text[len(stem):].encode()]
        else:
            ids = np.array(self.found(text), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def found(self, text: str) -> list[int]:
        """The tokenizer's ids.  Lower-case letters alone need only the last of its steps, the merges."""
        if text.isalpha() and text.islower() and text == text.lower():
            if text.isascii():
                return [token.id for token in self.merges.tokenize(text)]
            if max(text) < "\u0500" and is_normalized("NFC", text):
                return [token.id for token in self.merges.tokenize(self.as_bytes(text)[0][0])]
        return self.tokenizer.encode(text, add_special_tokens=False).ids
