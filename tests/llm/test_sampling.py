"""Importance sampling and fill-in-the-middle cuts against plain loops over small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tickwise.llm import importance, infilling, queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _draws(doc, n):
    digest = hashlib.sha256(f"42:{doc}".encode()).hexdigest()
    return [int(digest[8 * i:8 * i + 8], 16) for i in range(n)]


def _odd_texts():
    draw = random.Random(5)
    letters = ["a", "é", "語", "\U0001f600", " ", "\n", "\t", "\x1c", " ", "<", "P", ">", "word"]
    texts = [None, "", " ", "\n\t", "one", " one", "one ", "one  two\n", "a <P> b", "<M>", "x<S", "é " * 3]
    texts += ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(150)]
    return texts + ["語 " * 5000, "w" * 20000, "tail of spaces" + " " * 9000, "é" * 4095 + " x"]


@pytest.mark.parametrize("block_bytes", [4096, 7])
def test_cuts_match_a_plain_loop(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", block_bytes)
    texts = dict(enumerate(_odd_texts()))
    # Small blocks are tried on the class itself, in this process.
    for text in map(lambda t: t or "", texts.values()):
        if block_bytes < 4096 and len(text) < 1000:
            units, blocks = UNIT.findall(text), infilling.TextBlocks(text.encode())
            assert blocks.n_units == len(units)
            for count in range(len(units) + 1):
                head = "".join(units[:count])
                assert blocks.after(count) == (len(head.encode()), len(head))
    frame = spark.createDataFrame([(doc, text, "clash") for doc, text in texts.items()],
                                  "doc_id long, text string, output string")
    frame.write.parquet(f"file://{tmp_path}/documents.parquet")
    rows = queries.infilled_documents(spark, f"file://{tmp_path}").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    forms = Counter()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        units = UNIT.findall(text)
        h = _draws(row["doc_id"], 4)
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            wanted = ("plain", None, None, sha(text))
        elif h[3] % 100 < 80:
            wanted = ("spm", len(p), len(m), sha(f"<S>{s}<P>{p}<M>{m}"))
        else:
            wanted = ("psm", len(p), len(m), sha(f"<P>{p}<S>{s}<M>{m}"))
        assert (row["form"], row["prefix_chars"], row["middle_chars"], row["output_sha256"]) == wanted
        assert (row["n"], row["restored_sha256"]) == (len(units), sha(text))
        forms[row["form"]] += 1
    assert len(rows) == len(texts) and min(forms.values()) > 5 and len(forms) == 3


def test_cuts_of_nothing_and_of_null_ids(spark):
    frame = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc string, text string")
    first, second = infilling.fill_in_middle(frame, "doc", "text").collect()
    assert first == second and first["n_units"] == 3
    assert infilling.fill_in_middle(frame.limit(0), "doc", "text").count() == 0


def _runs(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("piece_bytes", [1 << 20, 9])
def test_runs_of_words_continue_over_pieces(monkeypatch, piece_bytes):
    monkeypatch.setattr(importance, "PIECE_BYTES", piece_bytes)
    for text in _odd_texts()[:100] + ["One two  THREE-four 5 six é7é "] * 2 + ["a b c d e f g h i j k"]:
        found = [int(code) for part in importance._features((text or "").encode(), 3) for code in part]
        assert Counter(found) == Counter(crc32(run.encode()) for run in _runs(text)[1])


@pytest.fixture(scope="module")
def sample_rows():
    draw = random.Random(11)
    words = [f"{a}{b}" for a in "abcdé" for b in "xyz"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(300)]
    return list(enumerate([*texts, None, "", "12 34", texts[0], texts[0]])), ["ax by Cz ax by", None, "dx " * 30]


def test_the_sample_matches_a_plain_ranking(spark, sample_rows, tmp_path):
    rows, targets = sample_rows
    spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, score int").write.parquet(
        f"file://{tmp_path}/documents.parquet")
    spark.createDataFrame([(text,) for text in targets], "text string").write.parquet(
        f"file://{tmp_path}/benchmark.parquet")
    bucket = lambda run: crc32(run.encode()) % 10_000
    s = Counter(bucket(run) for _, text in rows for run in _runs(text)[1])
    t = Counter(bucket(run) for text in targets for run in _runs(text)[1])
    total, aim = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total / ((s[b] + 1) * aim)))
    wanted, long_enough = {}, []
    for doc, text in rows:
        words, runs = _runs(text)
        weight = sum(gain(bucket(run)) for run in runs)
        noise = math.floor(-1000 * math.log(-math.log((_draws(doc, 1)[0] + 0.5) / 4294967296)))
        wanted[doc] = [len(runs), weight, weight + noise, None]
        if len(words) >= 20:
            long_enough.append((-weight - noise, doc))
    for rank, (_, doc) in enumerate(sorted(long_enough)[:5 * len(long_enough) // 100], 1):
        wanted[doc][3] = rank
    found = queries.benchmark_like_sample(spark, f"file://{tmp_path}").collect()
    assert {row["doc_id"]: list(row)[1:] for row in found} == wanted and len(found) == len(rows)


def test_repeated_rows_and_null_ids_fill_the_sample(spark, sample_rows):
    rows, _ = sample_rows
    frame = spark.createDataFrame(rows[:40] * 3 + [(None, rows[0][1])] * 30, "doc long, text string")
    empty = frame.limit(0)
    found = importance.importance_sample(frame, empty, "doc", "text", "text", percent=50, min_words=5)
    ranks = sorted(row["rank"] for row in found.collect() if row["rank"])
    n = frame.filter(F.size(F.split(F.trim("text"), " ")) >= 5).count()
    assert ranks == list(range(1, n // 2 + 1)) and found.count() == frame.count()
    assert importance.importance_sample(empty, frame, "doc", "text", "text").count() == 0
