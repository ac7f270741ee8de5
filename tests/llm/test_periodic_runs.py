"""Periodic runs against a search of every period."""

import random
from fractions import Fraction

import numpy as np

from scanfleet.llm import periodic_runs


def plain_runs(words):
    """All runs by definition: every period is tried on every stretch."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            j = i
            while j < len(words) - period and words[j] == words[j + period]:
                j += 1
            run = words[i : j + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if j > i and len(run) >= max(6, 4 * period) and not smaller:
                found.append((i, len(run), period))
            i = max(j, i + 1)
    return sorted(found)


def made_up_words(pick):
    """Random words from small and large vocabularies, with repeated stretches."""
    kinds, words = pick.choice([1, 2, 3, 50]), []
    for _ in range(pick.randint(0, 9)):
        stretch = [f"w{pick.randrange(kinds)}" for _ in range(pick.randint(1, 17))]
        words += (stretch * 9)[: pick.randint(1, 8 * len(stretch))]
    return words


def test_runs_equal_a_search_of_every_period():
    pick = random.Random(2)
    for _ in range(300):
        texts, numbers, flat, want = [made_up_words(pick) for _ in range(3)], {}, [], []
        for i, words in enumerate(texts):
            want += [(start + len(flat), length, period) for start, length, period in plain_runs(words)]
            flat += [*(numbers.setdefault(w, len(numbers)) for w in words), -1 - i]
        found = periodic_runs.runs_of(np.array(flat), np.array(list(map(len, texts))))
        assert list(map(tuple, found.tolist())) == want


def test_texts_without_repeats_and_their_summary(spark):
    pick = random.Random(3)
    texts = [" ".join(made_up_words(pick)) for _ in range(40)] + [None, "", " \n", "a " * 20_000, "a b a b a b a b é é é é é é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "`doc.id` int, text string")
    found = periodic_runs.find_periodic_runs(rows, doc_id="doc.id")
    for row in found.collect():
        words = (texts[row["doc.id"]] or "").split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    lists = {row["doc.id"]: row.runs for row in found.collect()}
    for row in periodic_runs.summarize_runs(found, "doc.id").collect():
        runs = lists[row["doc.id"]]
        best = min(runs, key=lambda r: (-Fraction(r.length, r.period), r.start, r.period)) if runs else (None,) * 3
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
    assert periodic_runs.find_periodic_runs(rows.where("false"), doc_id="doc.id").count() == 0
