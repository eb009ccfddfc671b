"""Packing by exact round trips; language and quality models by held-out accuracy."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from unicodedata import is_normalized

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tickwise.llm import language_id, packing, quality_model
from tickwise.llm.queries import tokenizer_file


def _documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


@pytest.mark.parametrize("capacity", [16, 100, 2048])
def test_packed_ids_are_those_of_the_tokenizer(spark, data_root, capacity):
    odd = ["", None, "a", "Don't!? ...x.'s I'LL 12½. £5, Σας. İx e\u0301. \x1cq\x1d. \u00a0z\u3000k <|endoftext|>. <|ENDOFTEXT|>",
           "no-space" * 3000, "word " * 9000, "tail?!.", "\ud7ff.,; x"]
    rows = [(row["doc_id"], row["text"]) for row in _documents(spark, data_root).limit(120).collect()]
    rows += [(10_000_000 + i, text) for i, text in enumerate(odd)]
    frame = spark.createDataFrame([(*row, 1) for row in rows], "doc long, text string, start int").repartition(3)
    pieces = packing.packed(frame, "doc", "text", tokenizer_file(), capacity).collect()
    tokenizer = Tokenizer.from_str(tokenizer_file())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece["id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    assert len(by_doc) == len(rows)
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        for piece in sorted(by_doc[doc], key=lambda p: p["start"]):
            part = np.array(ids[start:start + piece["length"]], "<u4").tobytes()
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids)) and piece["length"] > 0
            assert piece["ids_crc32"] == zlib.crc32(part)
            start += piece["length"]
        assert start == len(ids), text
    padding = total = 0
    for sequence in by_sequence.values():
        length = 0
        for piece in sorted(sequence, key=lambda p: p["offset"]):
            assert piece["offset"] == length
            length += piece["length"]
        assert length <= capacity
        total += length
        padding += 0 if length.bit_count() == 1 else capacity - length
    assert padding < (0.1 if capacity < 100 else 0.02) * total
    assert packing.packed(frame.limit(0), "doc", "text", tokenizer_file()).count() == 0


def test_words_of_letters_need_only_the_merges():
    """Every letter, alone and in a word, gives the ids of the whole tokenizer without running it."""
    words = packing._WordTokens(tokenizer_file())
    whole, words.tokenizer = words.tokenizer, None
    letters = [chr(i) for i in range(0x500) if chr(i).isalpha() and chr(i).islower()]
    for word in [*letters, *(f"b{letter}st{letter}" for letter in letters), "straße###", "niño.\"", "ende).,", "it&&&"]:
        if is_normalized("NFC", word) and word == word.lower():
            wanted = whole.encode(word, add_special_tokens=False).ids
            stem = word.rstrip(packing.CLOSING)
            if stem != word:
                words[word[len(stem):].encode()] = np.array(whole.encode(word[len(stem):], add_special_tokens=False).ids, "<u4").tobytes()
            assert words.ids(word.encode()) == np.array(wanted, "<u4").tobytes(), word


def test_code_lengths_are_those_of_a_distribution():
    seen = np.zeros(language_id.CONTEXTS * language_id.SYMBOLS)
    draw = np.random.default_rng(1)
    seen[draw.integers(0, len(seen), 5000)] = draw.integers(1, 9, 5000)
    chances = np.exp2(-language_id._code_lengths(seen)).reshape(-1, language_id.SYMBOLS)
    assert np.allclose(chances.sum(1), 1)


def test_languages_of_documents_left_out_of_training(spark, data_root):
    documents = _documents(spark, data_root)
    left_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_languages(documents.filter(~left_out), "text", "lang")
    assert model.languages == sorted(model.languages) and len(model.languages) > 1
    found = language_id.identify_languages(documents.filter(left_out), model, "doc_id", "text")
    right = found.join(documents, found["id"] == documents["doc_id"]).filter("lang is not null and language != 'und'")
    assert right.filter("language = lang").count() >= 0.97 * right.count() > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 .,!"), (4, "ж"), (5, "the " * 700_000)], "n int, text string")
    rows = {r["id"]: r for r in language_id.identify_languages(odd, model, "n", "text").collect()}
    assert [rows[i]["language"] for i in (1, 2, 3)] == ["und"] * 3 and rows[5]["language"] == "en"
    assert rows[4]["language"] in model.languages and all(0 <= r["score"] <= 1 for r in rows.values())
    nothing = language_id.train_languages(documents.limit(0), "text", "lang")
    assert language_id.identify_languages(odd, nothing, "n", "text").filter("language = 'und'").count() == 5


def test_rare_scripts_are_told_apart(spark):
    """Two made-up languages in letters that hardly occur in the whole input."""
    draw = random.Random(3)
    words = lambda letters, n: " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))
    scripts = {"aa": "abcdefghijklmnopqrstuvwxyz,.-\"0123", "bb": "абвгдежзик", "cc": "лмнопабвгд"}
    rows = [(words(scripts[lang], n), lang) for lang, n in [("aa", 400)] * 40 + [("bb", 60), ("cc", 60)] * 3]
    model = language_id.train_languages(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    for lang, letters in scripts.items():
        assert {model.predict(words(letters, 12).encode())[0] for _ in range(20)} == {lang}


def test_quality_counts_match_plain_ones():
    draw = random.Random(2)
    texts = ["", " \n", "a b c a b c", "x\nx\n \n \nx y\x0bz", "é# $é\u00a0b <|>\u0085"]
    texts += [draw.choice([" ", "\n"]).join(draw.choices("abé&", k=draw.randint(1, 60))) for _ in range(40)]
    reader = quality_model.TextReader()
    for text in texts:
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        wanted = (len(words), sum(len(w.decode()) for w in words), sum(map("#*$%&|<>".count, text)),
                  len(lines) - len(set(lines)), len(repeated))
        assert quality_model.base_counts(text.encode(), reader.words(text.encode())[0]) == wanted


def test_quality_of_documents_left_out_of_training(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    known = labels.filter("doc_id % 2 = 0")
    model = quality_model.train_quality(documents, known, "doc_id", "text", "quality", most_rows=1500)
    judged = quality_model.judge_quality(documents, model, "doc_id", "text")
    rows = judged.filter("n_words >= 50").join(labels.filter("doc_id % 2 = 1"), F.col("id") == F.col("doc_id")).groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    share = {row["quality"]: row["kept"] for row in rows}
    assert share[1] > 0.98 and share[0] < 0.03
    without = quality_model.train_quality(documents, labels.limit(0), "doc_id", "text", "quality")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " ".join(map(str, range(60)))), (3, "a " * 99)], "n int, text string")
    kept = quality_model.judge_quality(odd, without, "n", "text").collect()
    assert [(r["base_failed"], r["kept"]) for r in kept] == [(True, False), (True, False), (False, True), (True, False)]


def test_pipeline_on_odd_documents(spark, data_root):
    """Nulls, equal rows and further columns pass every stage."""
    folder = f"{data_root}/sf0.01"
    documents = _documents(spark, data_root).limit(150).withColumns({"row": F.lit(1), "id": F.lit("x")})
    odd = documents.limit(20).withColumns({"text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    docs = documents.unionByName(odd).unionByName(documents.limit(30)).unionByName(
        documents.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("word " * 3000)}))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        assert 0 < kept.count() <= docs.count(), name
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == docs.agg(F.countDistinct("doc_id")).first()[0]
