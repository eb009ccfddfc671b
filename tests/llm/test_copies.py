"""Line runs, near copies, repeated lines and benchmark passages against brute force."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
import xxhash
from pyspark.sql import functions as F

from tickwise.llm import decontamination, line_runs, near_copies, queries, repeated_units
from tickwise.llm.components import components

LONG_LINE = "one line of many words " * 12
HALF_LINE = "half as many words here " * 6
DOC = "doc long, text string, rank string"


def _texts(seed: int, n: int, lines: int, letters: str) -> list[tuple]:
    draw = random.Random(seed)
    rows = [(i, "\n".join(draw.choice([*letters, " ", LONG_LINE]) for _ in range(draw.randint(0, lines))), "x")
            for i in range(n)]
    return [*rows, (n, None, None), (n + 1, "", "x"), (n + 2, rows[3][1], "x"), (n + 2, rows[3][1], "x")]


@pytest.mark.parametrize("min_lines", [1, 3, 5, 64])
def test_line_runs_match_a_plain_search(spark, min_lines):
    rows = _texts(min_lines, 60, 14, [*("abcdefg" if min_lines < 3 else "abc"), HALF_LINE])
    texts = {doc: [line.strip() for line in (text or "").split("\n") if line.strip()] for doc, text, _ in rows}
    gone, seen = set(), {}
    for doc in sorted(texts):
        lines = texts[doc]
        for at in range(len(lines)):
            for size in range(1, min_lines + 1):
                run = tuple(lines[at:at + size])
                counts = size == min_lines or len(" ".join(run).split()) >= 50
                if counts and len(run) == size and seen.setdefault((size, run), (doc, at)) != (doc, at):
                    gone |= {(doc, at + i) for i in range(size)}
    frame = spark.createDataFrame(rows, DOC)
    runs = line_runs.repeated_line_runs(frame, "doc", "text", min_lines=min_lines).collect()
    found = [(r["doc"], line) for r in runs for line in range(r["first_line"], r["last_line"] + 1)]
    assert sorted(found) == sorted(gone)
    cut = line_runs.without_runs(frame, spark.createDataFrame(
        runs, "doc long, version long, first_line int, last_line int, copy_of long"), "doc", "text")
    assert cut.columns == frame.columns and cut.count() == len(rows)
    for row in cut.collect():
        kept = [line.strip() for line in (row["text"] or "").split("\n") if line.strip()]
        assert kept == [line for i, line in enumerate(texts[row["doc"]]) if (row["doc"], i) not in gone]
    assert cut.filter("text is null").count() == 1


def test_longest_copies_match_a_plain_search(spark):
    draw = random.Random(5)
    texts = [[draw.choice("ab") for _ in range(draw.randint(0, 12))] for _ in range(25)]
    texts += [["a"] * 37, texts[4] * 3, texts[4] * 3 + ["c"], [f"{i} {i}" for i in range(21)] * 2]
    suffixes = [(doc, at) for doc, lines in enumerate(texts) for at in range(len(lines))]
    wanted = {}
    for i, (doc, at) in enumerate(suffixes):
        lengths = []
        for other, start in suffixes[:i]:
            pairs = zip(texts[doc][at:], texts[other][start:])
            lengths.append(next((n for n, (a, b) in enumerate(pairs) if a != b),
                                min(len(texts[doc]) - at, len(texts[other]) - start)))
        if longest := max(lengths, default=0):
            words = len(" ".join(texts[doc][at:at + longest]).split())
            wanted[doc, at] = (longest, words, *suffixes[lengths.index(longest)])
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc long, text string")
    found = line_runs.longest_copies(frame, "doc", "text").collect()
    assert {(r["at"]["doc"], r["at"]["place"]): (r["n_lines"], r["n_words"], r["first"]["doc"], r["first"]["place"])
            for r in found} == wanted and len(found) == len(wanted)


def test_two_lines_that_together_are_long_are_a_run(spark):
    first, second = "first " * 30, "second " * 25
    texts = [f"{first}\n{second}\nOne end.", f"{first}\n\n{second}", f"New.\n{first}\n{second}\nOther end.",
             f"{second}\n{first}"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc long, text string")
    runs = line_runs.repeated_line_runs(frame, "doc", "text").drop("version").collect()
    assert sorted(map(tuple, runs)) == [(1, 0, 1, 0), (2, 1, 2, 0)]


def test_line_runs_of_nothing(spark):
    frame = spark.createDataFrame([], DOC)
    runs = line_runs.repeated_line_runs(frame, "doc", "text")
    assert runs.count() == 0 and line_runs.without_runs(frame, runs, "doc", "text").count() == 0


def _plain_components(nodes, linked):
    root = {node: node for node in nodes}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                low, high = sorted([top(a), top(b)])
                root[high] = low
    return {node: top(node) for node in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (201, 200), (200, 202)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200, 202: 200}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits", [0, 1, 4])
def test_fingerprints_within_the_limit_are_linked(spark, max_bits, monkeypatch):
    draw = random.Random(max_bits)
    codes = {0, (1 << 63) - 1, -1, -(1 << 63)}
    for _ in range(40):
        centre = draw.getrandbits(64)
        for _ in range(draw.randint(1, 15)):
            code = centre
            for _ in range(draw.randint(0, 5)):
                code ^= 1 << draw.randrange(64)
            codes.add(code - (1 << 64) if code >> 63 else code)
            centre = code if draw.random() < 0.3 else centre
    codes = sorted(codes)
    wanted = _plain_components(codes, lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits)
    frame = spark.createDataFrame([(code,) for code in codes], "fingerprint long")
    links = near_copies.linked_codes(frame, max_bits)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert {code: roots.get(code, code) for code in codes} == wanted
    # The same when the search has to be cut into small parts.
    top = near_copies.np.zeros(len(codes), near_copies.np.int64)
    monkeypatch.setattr(near_copies, "PAIRS_AT_ONCE", 50)
    a, b = near_copies._links(top, near_copies.np.array(codes).view(near_copies.np.uint64), max_bits)
    links = spark.createDataFrame([(int(x), int(y)) for x, y in zip(
        a.view(near_copies.np.int64), b.view(near_copies.np.int64))], "a long, b long")
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    assert {code: roots.get(code, code) for code in codes} == wanted


def test_near_copies_match_a_plain_search(spark):
    draw = random.Random(3)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", " \n\t ", "one", "One", "two words", " ".join(words)]
    for _ in range(12):
        text = draw.choices(words, k=200)
        texts.append(" ".join(text))
        for _ in range(3):
            text[draw.randrange(200)] = "changed"
            texts.append("\n".join(text))

    def plain(text):
        found = (text or "").encode().lower().split()
        shingles = [b" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc long, text string, fingerprint string")
    codes = [plain(text) for text in texts]
    wanted = _plain_components(range(len(texts)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 4)
    found = near_copies.near_copy_groups(frame, "doc", "text").collect()
    assert {r["id"]: r["fingerprint"] % (1 << 64) for r in found} == dict(enumerate(codes))
    assert {r["id"]: r["component"] for r in found} == wanted
    doubled = frame.unionByName(frame.filter("doc = 3")).unionByName(
        spark.createDataFrame([(3, "another text under the same id", "clash"), (None, "no id", "clash")], frame.schema))
    kept = near_copies.one_of_each(doubled, "doc", "text")
    assert kept.columns == frame.columns
    assert sorted((r["doc"] is None, r["doc"] or 0) for r in kept.collect()) == sorted(
        [(False, doc) for doc in [*set(wanted.values()), 3]] + [(True, 0)])
    assert near_copies.one_of_each(frame.limit(0), "doc", "text").count() == 0


def test_repeated_lines_match_a_plain_search(spark):
    rows = [(doc, text and text.replace("a", "A  b c "), rank) for doc, text, rank in _texts(8, 50, 9, "abcd")]
    seen, wanted = {}, set()
    for doc, text, _ in sorted(rows, key=lambda row: row[0]):
        at = 0
        for line in (text or "").split("\n"):
            unit = " ".join(line.lower().split())
            if len(unit.split()) >= 3 and seen.setdefault(unit, (doc, at)) != (doc, at):
                wanted.add((doc, at, at + len(line), seen[unit][0]))
            at += len(line) + 1
    frame = spark.createDataFrame(rows, DOC)
    found = repeated_units.repeated_units(frame, "doc", "text", min_words=3).collect()
    assert {(r["doc"], r["start"], r["stop"], r["first_doc"]) for r in found} == wanted
    assert repeated_units.repeated_units(frame.limit(0), "doc", "text").count() == 0


def test_repeated_passages_are_removed_and_chance_repeats_stay(spark, tmp_path):
    # The texts are made up: a passage that starts inside a line, and one without spaces.
    passage = "The harbour was quiet in the morning. Nobody had seen the boat leave, or so they said later on. It rained. " \
              "By noon the whole village had come down to the water to look for it."
    unspaced = "今日は天気が良いので、朝から海まで散歩に行きました。港には船が一つもなく、とても静かでした。昼には村の人がみな浜に集まりました。"
    texts = [f"First of all. {passage} The end.\nles.", f"Something new. {passage} Another end.\nles.\nNew again.",
             unspaced, f"New.\n{unspaced}\nDone.", None, "", "The end."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        f"file://{tmp_path}/documents.parquet")
    found = queries.removed_sentences(spark, f"file://{tmp_path}").collect()
    removed = {1: "", 3: ""}
    for row in sorted(found, key=lambda row: (row["doc_id"], row["start"])):
        removed[row["doc_id"]] += texts[row["doc_id"]][row["start"]:row["stop"]] + " "
        assert row["first_doc_id"] == row["doc_id"] - 1
    assert removed == {1: f"{passage} ", 3: unspaced.replace("。", "。 ")}


def test_repeated_paragraphs_keep_their_places(spark):
    text = "First one.\nStill the first.\n\n \nSecond one."
    frame = spark.createDataFrame([(2, "Second  ONE.\n\nNew."), (1, text)], "doc int, text string")
    found = repeated_units.repeated_units(frame, "doc", "text", "paragraph", min_words=1).collect()
    assert [tuple(r) for r in found] == [(2, 0, 12, 2, 1)]
    assert repeated_units.without_units("Second  ONE.\n\nNew.", [(0, 12)]) == "New."


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_benchmark_matches_equal_a_plain_search(spark, block_words, monkeypatch):
    draw = random.Random(9)
    prose = lambda n, letters="abcdé": " ".join(draw.choice(letters) for _ in range(n))
    items = [(f"{i}", prose(draw.choice([1, 2, 3, 5, 9, 30]), "abcdéxy")) for i in range(25)]
    items = [item for item in items if len(item[1].split()) != 1 or item[1] == "x"]
    items += [("10", items[0][1]), (None, "a b"), ("77", None), ("78", "!?")]
    rows = [(i, prose(draw.randint(0, 200))) for i in range(40)]
    rows += [(50, items[-5][1].replace("b", "B") + "! " + prose(30)), (51, None), (52, "..."), (53, "a " * 5000)]
    split = lambda text: "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()

    def plain(text):
        found, hit, owners = split(text), set(), set()
        for item, own in items:
            own = split(own)
            size = min(4, len(own))
            if item is None or not own:
                continue
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}
            for at in range(len(found) - size + 1):
                if tuple(found[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    owners.add(item)
        spans = [[place for _, place in group] for _, group in groupby(
            enumerate(sorted(hit)), lambda pair: pair[1] - pair[0])]
        return len(found), [(span[0], len(span)) for span in spans], sorted(owners)

    monkeypatch.setattr(decontamination, "SHARD_WORDS", 500)
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc long, text string, spans int")
    benchmark = spark.createDataFrame(items, "item string, text string")
    found = decontamination.benchmark_matches(
        documents, benchmark, "doc", "text", "item", "text", window=4, block_words=block_words).collect()
    assert len(found) == len(rows)
    for row in found:
        got = row["n_words"], [tuple(span) for span in row["spans"]], row["items"]
        assert got == plain(dict(rows)[row["id"]])
    nothing = decontamination.benchmark_matches(documents, benchmark.limit(0), "doc", "text", "item", "text")
    assert nothing.filter(F.size("spans") == 0).count() == len(rows)
