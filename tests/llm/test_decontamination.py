"""Benchmark text in a corpus, against a plain search.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

from deedflow.llm.decontamination import benchmark_leaks, contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def plain_search(texts: list[str | None], items: list[tuple[int | None, str | None]]) -> list[tuple[int, int, list[str]]]:
    results = []
    for own in map(words, texts):
        hit, found = set(), set()
        for item, text in items:
            parts = words(text)
            size = min(10, len(parts))
            windows = {tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)} if size else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.update([str(item)] if item is not None else [])
        results.append((len(own), len(hit), sorted(found)))
    return results


def example() -> tuple[list[str | None], list[tuple[int | None, str | None]]]:
    draw = random.Random(11)
    some = ["the", "of", "and", "Été", "42", "straße", "a", "model", "learns", "from", "text"]

    def prose(count: int) -> list[str]:
        return [draw.choice(some) if draw.random() < 0.7 else f"w{draw.randrange(500)}" for _ in range(count)]

    items = [(k, " ".join(prose(draw.randrange(8, 40)))) for k in range(30)]
    items += [(100, "Only three words"), (101, "one"), (102, "the of"), (103, None), (104, " .,; "), (7, items[3][1]), (None, "lost and found item"), (2, items[2][1])]
    texts: list[str | None] = [None, "", "...", "ONE", "only, THREE-words!", "lost and found item", items[0][1], items[1][1].upper()]
    for _ in range(60):
        own = prose(draw.randrange(5, 200))
        for _ in range(draw.randrange(3)):
            parts = draw.choice(items)[1] or ""
            cut = draw.randrange(0, 6)
            own[draw.randrange(len(own)) : 0] = parts.split()[cut:]
        texts.append(draw.choice([" ", ", ", "\n", "_"]).join(own))
    texts += [texts[-1], " ".join([items[5][1]] * 400)]
    return texts, items


def test_hits_equal_a_plain_search(spark, tmp_path):
    texts, items = example()
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id bigint, text string, row int, items int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    expected = plain_search(texts, items)
    found = {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, bench).collect()}
    assert found == dict(enumerate(expected))

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: r for r in benchmark_leaks(spark, str(tmp_path)).collect()}
    for k, (count, hit, ids) in enumerate(expected):
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert tuple(rows[k]) == (k, count, hit, len(ids), digest, hit > 0)


def test_empty_tables_and_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b"), (None, "a b c")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(5, "b C")], "item_id bigint, text string")
    found = sorted(((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, bench).collect()), key=str)
    assert found == [(1, 2, 0, []), (1, 3, 2, ["5"]), (None, 3, 2, ["5"])]
    assert contamination(docs.limit(0), bench).count() == 0
    assert {r["n_hit"] for r in contamination(docs, bench.limit(0)).collect()} == {0}
