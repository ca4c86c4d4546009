"""Periodic runs against trying every period at every word, over small made-up texts."""

import random

from aloft.llm import periodic_runs


def plain_runs(words, min_words, min_repeats):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            run = words[start:at + period]
            smallest = not any(run[shorter:] == run[:-shorter] for shorter in range(1, period))
            if at > start and len(run) >= max(min_words, min_repeats * period) and smallest:
                found.append((start, len(run), period))
            at += at == start
    return sorted(found)


def test_runs_equal_trying_every_period():
    random.seed(6)
    for _ in range(3000):
        words = [random.choice([b"a", b"b", b"c", b"d"][:random.choice([1, 2, 4])]) for _ in range(random.randint(0, 50))]
        start, period = random.randint(0, len(words)), random.randint(1, 12)
        words = [word if at < start else words[start + (at - start) % period] for at, word in enumerate(words)]
        for rule in ((6, 4), (2, 2), (9, 3)):
            assert periodic_runs.runs_of(words, *rule) == plain_runs(words, *rule)


def test_every_row_gives_its_runs_and_the_text_without_repeats(spark):
    texts = [None, "", " \n ", "go " * 5, "x\tgo " + "go " * 6 + "on", "a b c " * 4 + "a é", "tick tock " * 40_000, "a b c " * 4 + "a é"]
    docs = spark.createDataFrame([(None if at == 7 else at, text, at, "x") for at, text in enumerate(texts)],
                                 "doc_id int, text string, runs int, collapsed string")
    found = sorted(((row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in periodic_runs.periodic_runs(docs).collect()), key=repr)
    assert found == sorted([
        (0, [], ""), (1, [], ""), (2, [], ""), (3, [], "go go go go go"), (4, [(1, 7, 1)], "x go on"), (5, [(0, 13, 3)], "a b c é"),
        (6, [(0, 80_000, 2)], "tick tock"), (None, [(0, 13, 3)], "a b c é")], key=repr)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
