"""Language identification by prediction with partial matching (PPM).

For each language a tree of byte contexts, up to ``ORDER`` bytes deep, tells how often each byte
follows each context.  A byte that the longest context has not seen costs an escape and is
looked up in the next shorter one, without the bytes that the longer one has ruled out.  The
language whose tree codes a text in the fewest bits wins.

Each language has symbols for the bytes that are commonest in it and spells the others by their
number, so every byte counts in every language, whatever script the rest of the input is in.

The statistics are frozen after training, so the cost of a byte depends on it and the bytes
before it alone.  All costs therefore lie in one table, and a text's code length is a sum of
lookups.  The table's size depends on the number of languages, not on the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.tables import utf8

ORDER, SYMBOL_BITS = 3, 5
SYMBOLS = 1 << SYMBOL_BITS
CONTEXTS = SYMBOLS ** ORDER
BYTES_AT_ONCE = 1 << 20
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """By language, the symbol of each byte and the bits that a symbol costs behind each context."""

    languages: list[str]
    alphabets: list[bytes]
    bits: np.ndarray  # one row per language, one column per context and symbol

    def lengths(self, text: bytes) -> np.ndarray:
        """The code length of ``text`` in bits by language."""
        text = text.lower()
        return np.array([sum(bits.take(keys).sum(dtype=np.float64) for keys in _keys(_spelled(text, alphabet)))
                         for alphabet, bits in zip(self.alphabets, self.bits)])

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and its probability when all languages are equally likely before."""
        if not text or not self.languages or not LETTER.search(text.decode()):
            return UNDETERMINED, 0.0
        lengths = self.lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.minimum(0, lengths[best] - lengths)).sum())


def train_languages(documents: DataFrame, text_column: str, language_column: str) -> LanguageModel:
    """Learn from every row with a text and a language.

    Tasks add up their counts before these are shuffled.  What reaches the driver is bounded
    by the number of languages times the number of contexts.  A language's 31 commonest bytes
    (A-Z lowered) have symbols of their own; the others take three symbols each.
    """
    rows = documents.select(F.col(text_column), F.col(language_column).cast("string")).dropna()

    def bytes_used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                held = totals.setdefault(language, np.zeros(256, np.int64))
                held += np.bincount(np.frombuffer(text.lower(), np.uint8), minlength=256)
        for language, held in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * 256, pa.string()), pa.array(range(256), pa.int32()), pa.array(held)],
                names=["language", "byte", "n"])

    used = (rows.mapInArrow(bytes_used, "language string, byte int, n long")
            .groupBy("language", "byte").agg(F.sum("n").alias("n")).collect())
    commonest: dict[str, list[tuple[int, int]]] = {}
    for row in used:
        commonest.setdefault(row["language"], []).append((-row["n"], row["byte"]))
    alphabets = {}
    for language, found in commonest.items():
        table = bytearray(256)
        for symbol, (_, byte) in enumerate(sorted(found)[:SYMBOLS - 1], 1):
            table[byte] = symbol
        alphabets[language] = bytes(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def settle(language: str) -> None:
            keys = np.concatenate(waiting.pop(language))
            counts.setdefault(language, np.zeros(CONTEXTS * SYMBOLS, np.int64))
            counts[language] += np.bincount(keys, minlength=CONTEXTS * SYMBOLS)

        def out() -> Iterator[pa.RecordBatch]:
            for language, held in counts.items():
                seen = np.flatnonzero(held)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(seen), pa.string()), pa.array(seen),
                     pa.array(held[seen])], names=["language", "key", "n"])

        for batch in batches:
            for text, language in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                for keys in _keys(_spelled(text.lower(), alphabets[language])):
                    waiting.setdefault(language, []).append(keys)
                    if sum(map(len, waiting[language])) >= BYTES_AT_ONCE or len(waiting[language]) > 500:
                        settle(language)
            if len(counts) > 20:
                yield from out()
                counts.clear()
        for language in list(waiting):
            settle(language)
        yield from out()

    counts = (rows.mapInArrow(count, "language string, key long, n long")
              .groupBy("language", "key").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(alphabets)
    names, keys, n = (counts[name].to_numpy() for name in ("language", "key", "n"))
    bits = np.zeros((len(languages), CONTEXTS * SYMBOLS), np.float32)
    for at, language in enumerate(languages):
        own = names == language
        seen = np.zeros(CONTEXTS * SYMBOLS)
        seen[keys[own]] = n[own]
        bits[at] = _code_lengths(seen)
    return LanguageModel(languages, [alphabets[language] for language in languages], bits)


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str,
                       text_column: str) -> DataFrame:
    """Columns id, language and score (0 to 1) for the whole text of every row.

    A null text, one without a letter, or a model without languages gives ``und`` and 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["id", "language", "score"])

    return rows.mapInArrow(predict, StructType([rows.schema["id"]]).add("language", "string")
                           .add("score", "double"))


def _spelled(text: bytes, alphabet: bytes) -> np.ndarray:
    """The symbols of ``text``; a byte without its own is 0 and two digits of its number."""
    symbols = np.frombuffer(text.translate(alphabet), np.uint8)
    others = np.flatnonzero(symbols == 0)
    numbers = np.frombuffer(text, np.uint8)[others]
    digits = np.stack([numbers >> SYMBOL_BITS, numbers & (SYMBOLS - 1)], 1).ravel()
    return np.insert(symbols, np.repeat(others + 1, 2), digits) if len(others) else symbols


def _keys(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """The number of each symbol with the ``ORDER`` symbols before it; a text starts after zeros."""
    padded = np.concatenate([np.zeros(ORDER, np.uint8), symbols])
    for at in range(0, len(symbols), BYTES_AT_ONCE):
        part = padded[at:at + BYTES_AT_ONCE + ORDER].astype(np.int32)
        size = len(part) - ORDER
        keys = part[:size].copy()
        for step in range(1, ORDER + 1):
            keys <<= SYMBOL_BITS
            keys |= part[step:step + size]
        yield keys


def _code_lengths(seen: np.ndarray) -> np.ndarray:
    """Bits for each context and symbol, from how often the symbol followed the context.

    A context seen n times with d symbols gives a symbol count / (n + d) and the escape
    d / (n + d); behind all contexts every symbol is equally likely.
    """
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        counts = seen.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(0)
        new = counts > 0
        kinds = new.sum(1, keepdims=True)
        # The last ``order - 1`` symbols name the shorter context.
        shorter = np.tile(chance.reshape(-1, SYMBOLS), (SYMBOLS if order else 1, 1))
        shorter = np.where(new, 0, shorter)
        left = shorter.sum(1, keepdims=True)
        total = counts.sum(1, keepdims=True) + np.where(left > 0, kinds, 0)
        escape = np.where(total > 0, kinds / np.maximum(total, 1), 1)
        chance = np.where(new, counts / np.maximum(total, 1),
                          escape * shorter / np.where(left > 0, left, 1))
    return -np.log2(chance).ravel()
