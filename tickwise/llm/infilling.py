"""Texts cut in three and reordered, so that a model learns to fill in the middle.

A text's units are its words with the white space before them.  Each text is laid out in
blocks of fixed size, whose units and code points are summed in a Fenwick tree.  A cut after a
number of units descends the tree to its block and is then located inside that block alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickwise.llm.tables import row_batches, utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
BLOCK_BYTES = 4096
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def fill_in_middle(documents: DataFrame, id_column: str, text_column: str, percent: int = 50,
                   suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """Columns id, n_units, form, prefix_chars, middle_chars and output for every row.

    ``percent`` of the texts are rewritten; of these, ``suffix_first_percent`` take the form
    ``spm`` (suffix, prefix, middle) and the others ``psm``.  All draws depend on ``seed`` and
    the id alone, so rows that share an id are drawn alike, and a null id draws like an empty
    one.  Empty texts and texts that hold a marker stay ``plain``, with null lengths; a null text
    counts as empty.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *draws)
    kind = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(kind)), ("n_units", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results():
            for batch in batches:
                keys, *drawn = (batch.column(i).to_pylist() for i in (0, 2, 3, 4, 5))
                for key, text, first, second, third, fourth in zip(keys, utf8(batch.column(1)), *drawn):
                    text = text or b""
                    blocks = TextBlocks(text)
                    n = blocks.n_units
                    if not text or third % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                        yield key, n, "plain", None, None, text
                        continue
                    low, high = sorted((first % (n + 1), second % (n + 1)))
                    (a, a_chars), (b, b_chars) = blocks.after(low), blocks.after(high)
                    before, behind = PREFIX + text[:a], SUFFIX + text[b:]
                    suffix_first = fourth % 100 < suffix_first_percent
                    output = (behind + before if suffix_first else before + behind) + MIDDLE + text[a:b]
                    yield key, n, "spm" if suffix_first else "psm", a_chars, b_chars - a_chars, output

        return row_batches(results(), schema, size=lambda row: len(row[5]))

    return rows.mapInArrow(cut, f"id {kind.simpleString()}, n_units long, form string, "
                                "prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text of a row of :func:`fill_in_middle`."""
    prefix, suffix, middle = (F.lit(marker.decode()) for marker in (PREFIX, SUFFIX, MIDDLE))
    part = lambda text, marker, n: F.split_part(text, marker, F.lit(n))
    head = part(output, middle, 1)
    before = F.when(form == "psm", part(part(head, suffix, 1), prefix, 2)).otherwise(part(head, prefix, 2))
    behind = F.when(form == "psm", part(head, suffix, 2)).otherwise(part(part(head, prefix, 1), suffix, 2))
    return F.when(form == "plain", output).otherwise(F.concat(before, part(output, middle, 2), behind))


class TextBlocks:
    """Units and code points of a UTF-8 text, summed over its blocks in a Fenwick tree."""

    def __init__(self, text: bytes) -> None:
        self.data = np.frombuffer(text, np.uint8)
        self.units, self.chars = [0], [0]
        for at in range(0, len(text), BLOCK_BYTES):
            self.units.append(int(np.count_nonzero(self._ends(at))))
            self.chars.append(self._code_points(at, at + BLOCK_BYTES))
        n_ends, self.n_chars = sum(self.units), sum(self.chars)
        # White space at the end of the text is a unit of its own.
        self.n_units = n_ends + int(len(text) > 0 and SPACE[text[-1]])
        for tree in (self.units, self.chars):
            for i in range(1, len(tree)):
                if (above := i + (i & -i)) < len(tree):
                    tree[above] += tree[i]

    def after(self, count: int) -> tuple[int, int]:
        """Bytes and code points before the end of unit number ``count``."""
        if count in (0, self.n_units):
            return (len(self.data), self.n_chars) if count else (0, 0)
        block = chars = 0
        for step in (1 << bit for bit in reversed(range(len(self.units).bit_length()))):
            if block + step < len(self.units) and self.units[block + step] < count:
                block += step
                count -= self.units[block]
                chars += self.chars[block]
        start = block * BLOCK_BYTES
        end = start + int(np.flatnonzero(self._ends(start))[count - 1]) + 1
        return end, chars + self._code_points(start, end)

    def _ends(self, start: int) -> np.ndarray:
        """Whether each byte of a block is the last one of a word."""
        space = SPACE[self.data[start:start + BLOCK_BYTES + 1]]
        if start + BLOCK_BYTES >= len(self.data):
            space = np.append(space, True)
        return ~space[:-1] & space[1:]

    def _code_points(self, start: int, stop: int) -> int:
        return int(np.count_nonzero(self.data[start:stop] & 0xC0 != 0x80))
