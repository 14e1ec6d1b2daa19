"""The run finder against a search over all periods."""

import random

from zonecast.llm.periodic_runs import add_runs, find_runs, run_summary


def all_runs(words, least):
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start:start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(least, 2 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping(r):
    words = [r.randrange(r.choice((1, 2, 4))) for _ in range(r.randint(0, 60))]
    if words and r.random() < 0.6:
        at, period = r.randrange(len(words)), r.randint(1, 9)
        words = [w if k < at else words[min(len(words) - 1, at + (k - at) % period)] for k, w in enumerate(words)]
    return words


def test_runs_match_a_search_over_all_periods():
    r = random.Random(5)
    for _ in range(1500):
        words, least = looping(r), r.choice((2, 5, 12))
        assert sorted(find_runs(words, least), key=lambda run: (run[0], run[2])) == all_runs(words, least)


def test_texts_with_odd_rows(spark):
    r = random.Random(6)
    texts = [" ".join("ab"[w % 2] * (w + 1) for w in looping(r)) for _ in range(200)]
    texts += [None, "", " \n\t ", "one two", "A a " * 20, "é 中 " * 9, "x" * 100_000 + " y" * 40_000, texts[0]]
    docs = spark.createDataFrame([(k, t, "kept", 1) for k, t in enumerate(texts)],
                                 "doc_id long, text string, found string, runs int")
    rows = {row["doc_id"]: row for row in add_runs(docs).collect()}
    assert len(rows) == len(texts) and all(row["found"] == "kept" for row in rows.values())
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        if len(words) > 1000:
            assert [tuple(run) for run in rows[k]["runs"]] == [(1, 40_000, 1)]
            continue
        runs = all_runs(words, 12)
        assert [tuple(run) for run in rows[k]["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[k]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)


def test_summary_of_ties_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "- " + "b " * 12), (2, None)], "doc_id long, text string")
    first, second = run_summary(docs).orderBy("doc_id").collect()
    assert tuple(first)[1:6] == (2, 0, 12, 1, 12_000)
    assert tuple(second)[1:6] == (0, None, None, None, None) and second["collapsed_sha256"]
    assert run_summary(docs.where("false")).collect() == []
