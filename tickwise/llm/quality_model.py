"""Quality rules: counts with fixed limits, and a classifier on hashed n-grams.

The classifier is a logistic regression on the shares of a text's words, word pairs and byte
triples, each hashed into a slot.  It is trained on labelled documents, its probabilities are
calibrated on labelled documents that training left out, and texts are kept above a fixed
threshold.  Whole texts are read, both for training and for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.tables import utf8

SLOT_BITS = 17  # Slots for each of the three kinds of n-grams.
SLOTS = 1 << SLOT_BITS
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
WORDS_KNOWN = 1 << 18
MIX = np.uint32(0x9E3779B1)  # Multiplier that spreads keys over their upper bits.

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityModel:
    """Weights by slot, with the calibration of their sum; without labels it has no weights."""

    weights: np.ndarray | None
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, slots: list[np.ndarray]) -> float:
        """The chance that a text with these n-grams is of good quality."""
        if self.weights is None:
            return 1.0
        score = sum(float(self.weights.take(part).mean()) for part in slots if len(part))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50))))


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class TextReader:
    """Words of texts as numbers, which stay the same within a text."""

    def __init__(self):
        self.numbers = _Numbers()
        self.hashes = np.zeros(1024, np.uint32)

    def words(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The number and the hash of every word of ``text``."""
        if len(self.numbers) > WORDS_KNOWN:
            self.numbers = _Numbers()
        words, numbers = text.split(), self.numbers
        known = len(numbers)
        found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        if len(numbers) > known:
            if len(numbers) > len(self.hashes):
                self.hashes = np.resize(self.hashes, 2 * len(numbers))
            new = np.flatnonzero(found >= known)
            _, first = np.unique(found[new], return_index=True)
            self.hashes[known:len(numbers)] = [
                xxhash.xxh32_intdigest(words[at]) for at in new[first].tolist()]
        return found, self.hashes[found]


def base_counts(text: bytes, numbers: np.ndarray) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text whose words have these numbers."""
    n_bytes = len(text) - len(text.translate(None, BLANKS))
    code_points = len(text) if text.isascii() else len(text.decode())
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return (len(numbers), code_points - n_bytes, len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(numbers))


def _repeated_words(numbers: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(numbers) < 4:
        return 0
    width = int(numbers.max()) + 1
    keys = numbers[:-1] * width + numbers[1:]
    if width > 2_000_000:
        keys = np.unique(keys, return_inverse=True)[1]
    keys = keys[:-1] * width + numbers[2:]
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(np.diff(keys[order]) == 0)
    inside = np.zeros(len(numbers), bool)
    places = np.concatenate([order[same], order[same + 1]])
    for step in range(3):
        inside[places + step] = True
    return int(inside.sum())


def ngram_slots(text: bytes, hashes: np.ndarray) -> list[np.ndarray]:
    """The slots of a text's words, word pairs and byte triples."""
    shift = np.uint32(32 - SLOT_BITS)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    triples = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * MIX
    pairs = (hashes[:-1] * np.uint32(31) + hashes[1:]) * MIX
    return [hashes >> shift, (pairs >> shift) + SLOTS, (triples >> shift) + 2 * SLOTS]


class _Examples:
    """Labelled texts with the slots of their n-grams and the share of each."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        slots, shares = (pa.concat_arrays(table[name].chunks or [pa.array([], table[name].type)])
                         for name in ("slots", "shares"))
        self.good = table["good"].to_numpy().astype(bool)
        self.slots, self.shares = slots.flatten().to_numpy(), shares.flatten().to_numpy()
        self.row = np.repeat(np.arange(len(self.good)), np.diff(slots.offsets.to_numpy()))

    def one_sided(self) -> bool:
        return len(set(self.good.tolist())) < 2

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.slots] * self.shares, len(self.good))


def train_quality(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str,
                  quality_column: str, most_rows: int = 3000) -> QualityModel:
    """Fit on ``most_rows`` labelled documents at most, those with the smallest id hashes.

    One in four of them calibrates.  Labels are 0 or 1; rows without a label or text are left
    out.  Without both labels the model has no weights and finds every text good.
    """
    chosen = labels.filter(F.col(quality_column).isin(0, 1)).select(
        F.col(id_column).alias("labelled"), F.col(quality_column).cast("int").alias("good")
    ).orderBy(F.xxhash64("labelled"), "good").limit(most_rows)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("labelled")).filter("text is not null").select(
            (F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(4)) == 0).alias("held"), "good", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TextReader()
        for batch in batches:
            slots, shares = [], []
            for text in utf8(batch.column(2)):
                parts = ngram_slots(text, reader.words(text)[1])
                slot, count = np.unique(np.concatenate(parts), return_counts=True)
                sizes = np.array([max(1, len(part)) for part in parts])
                slots.append(slot.astype(np.int32))
                shares.append((count / sizes[slot // SLOTS]).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(slots, pa.list_(pa.int32())),
                 pa.array(shares, pa.list_(pa.float32()))], names=["held", "good", "slots", "shares"])

    table = rows.mapInArrow(
        features, "held boolean, good int, slots array<int>, shares array<float>").toArrow()
    held = table["held"]
    train, rest = (_Examples(table.filter(part)) for part in (pc.invert(held), held))
    del table, held
    if train.one_sided():
        return QualityModel(None)
    weights = _fitted(train)
    calibrate = train if rest.one_sided() else rest
    return QualityModel(weights.astype(np.float32),
                        *_calibrated(calibrate.scores(weights), calibrate.good))


def judge_quality(documents: DataFrame, model: QualityModel, id_column: str, text_column: str,
                  least_words: int = 50, most_repeated: float = 0.5,
                  least_probability: float = 0.5, keep_text: bool = False) -> DataFrame:
    """Columns id, the base counts, base_failed, probability and kept for every row.

    Words are what white space (ASCII) separates.  ``word_chars`` are their code points,
    ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words`` words
    in three-word windows that occur twice or more in the text.  A text fails with fewer than
    ``least_words`` words or a larger part of repeated words than ``most_repeated``; otherwise
    the classifier decides.  A null text has no words.  ``keep_text`` adds the text as a column.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(", ".join(
        [*(f"{name} long" for name in COUNTS), "base_failed boolean", "probability double",
         "kept boolean"])).fields, *[rows.schema["text"]][:keep_text]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TextReader()
        for batch in batches:
            counts, failed, chances = [], [], []
            for text in utf8(batch.column(1)):
                text = text or b""
                numbers, hashes = reader.words(text)
                counts.append(base_counts(text, numbers))
                failed.append(len(numbers) < least_words
                              or counts[-1][-1] > most_repeated * len(numbers))
                chances.append(shared.value.probability(ngram_slots(text, hashes)))
            chances, failed = np.array(chances, float), np.array(failed, bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, np.array(counts, np.int64).reshape(-1, 5).T.copy()),
                 pa.array(failed), pa.array(chances),
                 pa.array(~failed & (chances >= least_probability)),
                 *[batch.column(1)][:keep_text]], names=schema.names)

    return rows.mapInArrow(judge, schema)


def _fitted(texts: _Examples, rounds: int = 150, rate: float = 2.0,
            decay: float = 1e-6) -> np.ndarray:
    """Logistic regression by gradient steps scaled to each slot (Adagrad)."""
    weights, squares, good = np.zeros(3 * SLOTS), np.full(3 * SLOTS, 1e-12), texts.good
    balance = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(texts.scores(weights), -50, 50)))
        error = ((chance - good) * balance)[texts.row]
        error *= texts.shares
        gradient = np.bincount(texts.slots, error, 3 * SLOTS) + decay * weights
        squares += gradient ** 2
        weights -= rate * gradient / np.sqrt(squares)
    return weights


def _calibrated(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt's method)."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    scale = max(scores.std(), 1e-9)
    x = np.stack([scores / scale, np.ones(len(scores))], 1)
    fit = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -50, 50)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(bend, x.T @ (chance - target) + 1e-3 * fit)
    return float(fit[0] / scale), float(fit[1])
