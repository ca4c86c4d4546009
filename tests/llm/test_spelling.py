"""Near words and their forms against comparing all words, over small made-up vocabularies."""

import random
from collections import Counter

import pytest

from aloft.llm import spelling


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:at] + a[at + 1:] == b for at in range(len(a)))


def plain_variants(words, min_chars, min_count, ratio):
    counts = {word: n for word, n in Counter(words).items() if word and len(word) >= min_chars and n >= min_count}
    near = {word: [other for other in counts if one_apart(word, other)] for word in counts}
    form = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in form.items() if counts[other] >= ratio * counts[word]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return rows


@pytest.mark.parametrize("words_per_index", [20, 50_000])
def test_variants_equal_comparing_all_words(spark, words_per_index):
    random.seed(5)
    made = ["".join(random.choice("abeü") for _ in range(random.randint(2, 7))) for _ in range(300)]
    words = [word for word in made for _ in range(random.choice([1, 2, 2, 5, 30, 200]))] + [None, "", "ab" * 600, "ab" * 600, "ba" + "ab" * 599] * 2
    docs = spark.createDataFrame([(word, 1) for word in words], "word string, n int")
    found = spelling.spelling_variants(docs, min_chars=3, ratio=4, words_per_index=words_per_index)
    assert {tuple(row) for row in found.collect()} == plain_variants(words, 3, 2, 4)


def test_forms_are_followed_to_the_last(spark):
    words = ["variant"] * 2 + ["variano"] * 20 + ["varieno"] * 200 + ["verieno"] * 2000
    found = {row.word: (row.form, row.root) for row in spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert found == {"variant": ("variano", "verieno"), "variano": ("varieno", "verieno"), "varieno": ("verieno", "verieno"), "verieno": (None, "verieno")}


def test_letter_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ÀB-c3d É\nstraße"), (2, None), (3, ""), (None, "X")], "doc_id int, text string")
    assert sorted(map(tuple, spelling.letter_runs(docs).collect()), key=repr) == [
        (1, "c"), (1, "d"), (1, "straße"), (1, "Àb"), (1, "É"), (None, "x")]
    assert spelling.spelling_variants(spelling.letter_runs(docs.limit(0))).count() == 0
    assert spelling.spelling_variants(spelling.letter_runs(docs)).count() == 0
