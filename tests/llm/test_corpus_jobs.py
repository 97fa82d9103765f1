"""Jobs that compare documents, vectors or pages with each other, against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm.embedding_dedup import linked_vectors
from deedflow.llm.graph import components
from deedflow.llm.near_dup import near_duplicates, one_per_group
from deedflow.llm.packing import pack, packed_documents, packing_plan
from deedflow.llm.substring_dedup import remove_repeated, without_repeated_text
from deedflow.llm.toxicity import SeverityModel, graded, train, word_features
from deedflow.llm.url_filter import judge_urls
from deedflow.llm.warc import archived_pages, captures, read_warc, warc_records, write_warc


def groups(count: int, links) -> list[int]:
    """The smallest index that each index can reach."""
    parent = list(range(count))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(a) for a in range(count)]


def test_components_of_chains_rings_and_stars(spark):
    draw = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links += [(300 + draw.randrange(60), 300 + draw.randrange(60)) for _ in range(45)]
    draw.shuffle(links)
    found = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = groups(400, links)
    assert found == {x: expected[x] for a, b in links if a != b for x in (a, b)}
    assert components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def near_copies() -> list[tuple[int | None, str | None, str]]:
    draw = random.Random(5)

    def word() -> str:
        return f"w{draw.randrange(4000)}"

    rows: list[tuple[int | None, str | None, str]] = [(1, None, "x"), (2, "", "x"), (3, " \n ", "x"), (4, "one two", "x"), (5, "ONE two", "x"), (6, "one two three", "x")]
    for group in range(12):
        base = [word() for _ in range(draw.choice([9, 40, 150, 600]))]
        for _ in range(draw.choice([1, 2, 3, 60])):
            copy = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows) + 10, " ".join(copy), "x"))
    rows += [rows[-1], (None, rows[-1][1], "x"), (900, "The " * 3000, "x"), (901, "the " * 2500, "x")]
    return rows


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = near_copies()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, component string"), words=size).collect()
    sets = {i: shingles(t, size) for i, t, _ in rows if i is not None}
    ids = sorted(sets)
    links = [
        (a, b) for a in range(len(ids)) for b in range(a)
        if sets[ids[a]] and 100 * len(sets[ids[a]] & sets[ids[b]]) >= 80 * len(sets[ids[a]] | sets[ids[b]])
    ]
    root = dict(zip(ids, (ids[k] for k in groups(len(ids), links))))
    expected = Counter((i, len(shingles(t, size)), root.get(i), i is None or root[i] == i) for i, t, _ in rows)
    assert Counter(map(tuple, found)) == expected


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(near_copies(), "doc_id bigint, text string, component string")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and 1 < kept.count() < docs.count()
    assert one_per_group(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    draw = random.Random(3)
    first, second, third, fourth = (" ".join(f"w{draw.randrange(4000)}" for _ in range(120)) for _ in range(4))
    rows = [(None, first), (5, first), (None, first + " end"), (9, second), (9, second), (9, second + " end")]
    # One id with two texts, of which one is a copy of another document.
    rows += [(2, third), (7, third), (7, fourth), (None, None), (None, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = one_per_group(docs)
    found = Counter((i, t.removesuffix(" end") if t else t) for i, t in kept.collect())
    assert found == Counter([(5, first), (9, second), (2, third), (7, fourth), (None, None), (None, ""), (None, None)])
    left = Counter(map(tuple, without_repeated_text(kept).collect()))
    assert left == Counter(map(tuple, kept.collect()))


def passages() -> list[str | None]:
    draw = random.Random(9)

    def text(size: int) -> str:
        return "".join(draw.choice("abcdefghij é\n") for _ in range(size))

    shared, other = text(900), text(420)
    return [
        None, "", "short", text(3000) + shared + text(500), shared[100:700] + text(700), text(50) + shared, other, other + "x",
        "y" + other[:399], "ab" * 800, text(2000), text(300) + other[5:] + shared[:450], "é" * 250, "é" * 199 + "e", shared, shared,
    ]


def cut_by_brute_force(rows: list[str | None], length: int = 400) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in rows]
    seen = Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    results = []
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        results.append((len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return results


@pytest.mark.parametrize("length", [400, 250])
def test_repeated_strings_equal_brute_force(spark, length):
    rows = passages()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(rows)], "doc_id bigint, text string, marks int")
    found = {r["doc_id"]: r["cut"] for r in remove_repeated(docs, length=length).collect()}
    for i, expected in enumerate(cut_by_brute_force(rows, length)):
        own = found[i]
        assert (own["n_bytes"], own["n_removed"], own["n_spans"], bytes(own["kept"])) == expected, i
    assert remove_repeated(docs.limit(0)).count() == 0


def test_repeated_rows_remove_each_other(spark):
    row = (7, "z" * 10 + passages()[-1], 3)
    docs = spark.createDataFrame([row, row, (None, "tail", 1)], "doc_id bigint, text string, n_chars int")
    left = without_repeated_text(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(7, "", 0), (7, "", 0), (None, "tail", 4)]


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = []
    for label in (1, 2, None):
        for _ in range(6):
            base = draw.standard_normal(32)
            for _ in range(int(draw.choice([1, 2, 30]))):
                near = base + draw.standard_normal(32) * draw.choice([0.02, 0.2, 0.3])
                rows.append((len(rows), [float(np.float32(x)) for x in near * draw.choice([1, 1e-3, 50])], label))
    same = rows[3][1]
    rows += [(len(rows) + i, same, 1) for i in range(400)]
    count = len(rows)
    rows += [(count, None, 1), (count + 1, [0.0] * 32, 1), (count + 2, [*same[:31], None], 1), (count + 3, [*same[:31], float("nan")], 1), (count + 4, same[:8], 1), (count + 5, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r["id"]: r for r in linked_vectors(frame).collect()}
    links = []
    for label in (1, 2):
        own = [i for i, v, x in rows[:count] if x == label]
        unit = np.array([rows[i][1] for i in own])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        links += [(own[a], own[b]) for a, b in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.93, 1)))]
    true, got = Counter(x for link in links for x in link), sum(r["n_links"] for r in found.values()) / 2
    assert all(found[i]["n_links"] <= true[i] for i in found)
    assert got >= 0.97 * len(links) > 0
    root = groups(len(rows), links)
    assert np.mean([found[i]["component"] == root[i] for i in found]) >= 0.97


def test_plan_fills_sequences_without_gaps():
    draw = random.Random(2)
    for counts in ({5: 3}, {2048: 4}, {2000: 7, 48: 3, 1: 2}, Counter(min(2048, int(draw.lognormvariate(5.5, 1.2)) + 1) for _ in range(20000))):
        plan = packing_plan(dict(counts))
        filled, placed = defaultdict(list), Counter()
        for length, first, times, sequence, offset in plan.tolist():
            placed[length] += times
            for k in range(times):
                filled[sequence + k].append((offset, length))
        assert placed == Counter(counts)
        for own in filled.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            assert at <= 2048
        total = sum(length * n for length, n in counts.items())
        assert len(filled) <= -(-total // 2048) * 1.02 + 1


def test_documents_are_packed_whole(spark):
    texts = [None, "", "word " * 5000, *(f"text {i} " * (i % 90) for i in range(300)), "same", "same"]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    sequences = defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r["start"] == 0 for r in found) == len(texts)
    assert pack(spark.createDataFrame([], "doc_id bigint, length bigint"), ["doc_id"]).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    draw = random.Random(6)
    odd = ["", None, "\r\n\r\n", "a\r\n\r\n\r\n\r\nb\r\n", "\r", "WARC/1.1\r\nContent-Length: 9\r\n\r\n", "é\u2028日本"]
    odd += ["".join(draw.choice(["\r", "\n", "x", "\r\n"]) for _ in range(draw.randrange(60))) for _ in range(80)]
    pages = [(i, draw.choice(["http://a.example/é b", None, "x\r\ny"]), h) for i, h in enumerate([*odd, *odd[:20]])]
    path = f"{tmp_path}/archive"
    write_warc(warc_records(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)), path)
    found = captures(read_warc(spark, path)).collect()
    assert len(found) == len(pages)
    last = {(h or ""): i for i, _, h in pages}
    for row in found:
        page = int(re.search(r"(?m)^page-id: (\d+)", row["metadata"]["body"])[1])
        html = pages[page][2] or ""
        assert row["request"]["concurrent_to"] == row["response"]["record_id"] == row["metadata"]["concurrent_to"]
        assert row["response"]["http_length"] == len(html.encode())
        assert row["response"]["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert row["response"]["record_type"] == ("response" if last[html] == page else "revisit")
        if last[html] == page:
            assert row["response"]["body"] == html


def test_every_row_is_archived_whatever_its_page_id(spark, tmp_path):
    pages = [(None, "http://a/", "x"), (None, "http://b/", "x"), (None, "http://b/", "x"), (7, "http://c/", "y"), (7, "http://d/", "y")]
    pages += [(None, "http://e/", None), (None, "http://f/", ""), (3, "http://g/", "x"), (None, "http://h/", "z")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    for part in ("first", "second"):
        write_warc(warc_records(frame), f"{tmp_path}/{part}")
    found = captures(read_warc(spark, f"{tmp_path}/*")).collect()
    assert Counter(r["response"]["target_uri"] for r in found) == Counter([url for _, url, _ in pages] * 2)
    assert all(r["request"]["target_uri"] == r["response"]["target_uri"] == r["metadata"]["target_uri"] for r in found)
    full = {r["response"]["record_id"]: r["response"] for r in found if r["response"]["record_type"] == "response"}
    assert Counter(r["body"] for r in full.values()) == {"x": 2, "y": 2, "": 2, "z": 2}
    assert {r["target_uri"] for r in full.values() if r["body"] == "x"} == {"http://g/"}
    for row in found:
        if row["response"]["record_type"] == "revisit":
            assert full[row["response"]["refers_to"]]["payload_digest"] == row["response"]["payload_digest"]


def test_negative_page_ids_come_back(spark, tmp_path):
    pages = spark.createDataFrame([(-5, "http://a.example/", "same"), (-7, "http://b.example/", "same")], "page_id bigint, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted((r["page_id"], r["record_type"], r["refers_to"]) for r in archived_pages(spark, str(tmp_path)).collect())
    assert found == [(-7, "revisit", -5), (-5, "response", None)]


def test_urls_are_judged_by_rule_and_list(spark):
    urls = [
        None, "", "no scheme", "http://", "https://Sub.Example.NET/en/x?y#z", "http://a.net", "http://a.net/", "http://example.com/de/",
        "http://notexample.com/de/", "http://x.org/fr/a", "http://www.bad.example/page/?id=1", "https://BAD.example/page", "http://bad.example/other", "a://b://c/d",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)) * 2, "page_id bigint, url string")
    listed = spark.createDataFrame([("bad.example/page",), ("bad.example/page",), (None,), ("elsewhere.example",)], "url string")
    found = {r["page_id"]: tuple(r)[1:] for r in judge_urls(pages, listed).collect()}
    assert judge_urls(pages, listed).count() == len(urls) * 2
    assert found[0] == found[2] == ("", "", None, "allow")
    assert found[4] == ("sub.example.net", "/en/x", "example.net/en/", "allow")
    assert found[5] == ("a.net", "", None, "allow") and found[6] == ("a.net", "/", "net/", "block")
    assert found[7][2:] == ("example.com/de/", "block") and found[8][2:] == (None, "allow") and found[9][2:] == ("org/fr/", "allow")
    assert [found[i][3] for i in (10, 11, 12)] == ["block", "block", "allow"]
    assert found[13][:2] == ("b:", "//c/d")
    assert judge_urls(pages, listed.limit(0)).where("verdict = 'block' and rule is null").count() == 0


def test_severity_separates_held_out_documents():
    draw = random.Random(8)
    plain, harsh = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)], ["awfulx", "horridy", "nastyz"]
    texts, toxic = [None, ""], [0, 0]
    for i in range(1500):
        bad = i % 6 == 0
        words = [draw.choice(plain) for _ in range(draw.randint(20, 300))] + [draw.choice(harsh) for _ in range(bad * draw.randint(1, 8))]
        draw.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(bad))
    features, toxic = word_features(pa.array(texts)), np.array(toxic) > 0
    half = len(texts) // 2
    rows = np.repeat(np.arange(half), [len(f) for f in features[:half]])
    words = np.concatenate(features[:half]).astype(np.int64)
    grades = graded(rows, words, toxic[:half])
    assert set(grades[toxic[:half]]) <= {1, 2, 3} and set(grades[~toxic[:half]]) == {0}
    model = SeverityModel.fit(rows, words, grades)
    assert (np.diff(model.thresholds) >= 0).all()
    assert ((model.expected(features[half:]) >= 0.5) == toxic[half:]).mean() > 0.98
    assert SeverityModel.fit(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)).expected(features[:2]).shape == (2,)


def test_repeated_documents_train_once(spark):
    docs = [(i, f"common word{'abcde'[i % 5]} " + "horridy " * (i % 3 == 0)) for i in range(90)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id bigint, toxic int")
    once, often = (train(spark.createDataFrame(rows, "doc_id bigint, text string"), labels) for rows in (docs, docs + docs[:1] * 500))
    assert once.weights.any()
    assert np.allclose(once.weights, often.weights, atol=1e-5) and np.allclose(once.thresholds, often.thresholds, atol=1e-5)
