"""Stop words are removed alike however many there are."""

from collections import Counter

import brute
from adlens.operators.keywords import keyword_token_counts
from adlens.operators.tagging import tag_keywords


def test_many_stop_words(spark):
    stops = {f"word{i}" for i in range(0, 20_000, 2)}
    rows = [f"word{i}|word{i + 1}|word{i}|ab|{'x' * (i % 12)}" for i in range(200)] + [None, ""]
    log = spark.createDataFrame([(r,) for r in rows], "keywords string")
    words = spark.createDataFrame([(w,) for w in stops], "word string")
    got = Counter(tuple(r["tags"]) for r in tag_keywords(log, words).collect())
    assert got == Counter(tuple(brute.keyword_tags(r, stops)) for r in rows)
    pieces = [[w for w in r.split("|") if w not in stops] for r in rows if r is not None]
    occurrences, events = Counter(w for p in pieces for w in p), Counter(w for p in pieces for w in set(p))
    assert {tuple(r) for r in keyword_token_counts(log, words).collect()} == {(w, n, events[w]) for w, n in occurrences.items()}


def test_no_stop_words(spark):
    log = spark.createDataFrame([("abc|abc|abcd",)], "keywords string")
    none = spark.createDataFrame([], "word string")
    for words in (None, none):
        assert tag_keywords(log, words).first()["tags"] == ["Kabc", "Kabcd"]
        assert sorted(map(tuple, keyword_token_counts(log, words).collect())) == [("abc", 2, 1), ("abcd", 1, 1)]
