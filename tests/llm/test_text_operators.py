"""Each text operator against a plain-Python statement of its rule, over small rows made up for the test."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
import tiktoken
import xxhash

from aloft.llm import (bpe, credentials, decontaminate, host_rules, language, line_dedup, quality, sentence_spans,
                       simhash, sparse_suffixes)
from aloft.llm.components import connected_components
from aloft.llm.cuckoo import CuckooFilter
from aloft.llm.queries import vocabulary

ODD = [None, "", " \n\t ", "One", "a b c d e f", "ÀÉ ß straße 日本語 \x00   x\u0085y", "word " * 30_000, "\n" * 50]
SCHEMA = "doc_id bigint, text string, lang string, source string, start int, text_ string, keys string, edit int"


def prose(seed, words=80):
    """Words that differ from seed to seed, in sentences of eight."""
    made = [hashlib.md5(f"{seed}.{n}".encode()).hexdigest()[:5].translate(str.maketrans("0123456789", "ghijklmnop")) for n in range(words)]
    return " ".join(word + "." * (n % 8 == 7) for n, word in enumerate(made))


def documents(spark, texts, ids=None, lang="en"):
    """Documents with nulls and with columns named like those the operators work with."""
    return spark.createDataFrame([(doc_id, text, lang, f"s{at % 3}", 1, "x", None, None)
                                  for at, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))], SCHEMA)


def test_connected_components_of_a_chain_a_star_and_repeated_links(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 140)] + [(7, 7), (2, 1), (2, 1), (200, None)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert {node: root for node, root in found.items() if node != root} == \
        {n: 1 for n in range(2, 41)} | {n: 100 for n in range(101, 140)}


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(code >> bit & 1 for code in hashes) > len(hashes))


def test_near_duplicates_equal_comparing_all_pairs(spark):
    texts = [*ODD, *ODD] + [" ".join(["same"] * 200 + [f"w{n}"] * (n % 7)) for n in range(40)] + [prose(n) for n in range(10)]
    prints, root = [plain_fingerprint(text) for text in texts], list(range(len(texts)))
    for _ in texts:
        root = [min(root[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 4) for a in range(len(texts))]
    found = simhash.near_duplicates(documents(spark, texts)).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == \
        {at: (f"{prints[at]:016x}", root[at]) for at in range(len(texts))}


def test_lookups_find_every_distance_up_to_the_limit(spark):
    flips = [0, 1, 0b11, 1 << 63, (1 << 21) | (1 << 22) | (1 << 43) | 1, 0b1111, 0b11111, (1 << 50) | (1 << 10)]
    codes = sorted({0x1234_5678_9ABC_DEF0 ^ flip for flip in flips})
    codes = [code - (1 << 64) if code >> 63 else code for code in codes]
    found = simhash.fingerprint_links(spark.createDataFrame([(code,) for code in codes], "bits bigint")).collect()
    assert {(row.a, row.b) for row in found} == {
        (a, b) for a in codes for b in codes if a > b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}


def plain_lines(texts, ids):
    low, space = str.maketrans({chr(n): chr(n + 32) for n in range(65, 91)}), " \t\n\v\f\r"
    held = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        for key in {line.strip(space).translate(low) for line in (text or "").split("\n")}:
            held[key].append(doc_id)
    gone = {key: max(docs) for key, docs in held.items() if len(key) >= 20 and len(docs) >= 3}
    return {doc_id: "\n".join(line for line in (text or "").split("\n")
                              if gone.get(line.strip(space).translate(low), doc_id) == doc_id) for doc_id, text in zip(ids, texts)}


def test_repeated_lines_go_and_come_back(spark):
    shared = ["A line that MANY documents share", "  a line that many documents share\t", "ü" * 19, "ü" * 20, "short"]
    texts = ODD + ["\n".join([*shared[:n % 5 + 1], f"line of its own, number {n}"]) for n in range(12)]
    ids = [(1 << 60) + n for n in range(len(texts))]
    docs = documents(spark, texts, ids)
    index = line_dedup.LineIndex.of(docs)
    assert {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs, index).collect()} == plain_lines(texts, ids)
    first, last = docs.where(f"doc_id < {ids[14]}"), docs.where(f"doc_id >= {ids[14]}")
    fewer = index.remove(last.select("doc_id"))
    assert {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(first, fewer).collect()} == plain_lines(texts[:14], ids[:14])
    again = line_dedup.drop_repeated_lines(docs, fewer.add(last)).collect()
    assert {row.doc_id: row.text for row in again} == plain_lines(texts, ids)
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns


def test_cuckoo_filter_finds_what_it_holds_and_forgets():
    from aloft.llm.text import mix
    import numpy as np
    keys = mix(np.arange(20_000, dtype=np.uint64))
    cuckoo = CuckooFilter.sized_for(10_000)
    assert cuckoo.add(keys[:10_000]) and cuckoo.contains(keys[:10_000]).all()
    assert cuckoo.contains(keys[10_000:]).mean() < 0.01
    cuckoo.remove(keys[:5_000])
    assert cuckoo.contains(keys[5_000:10_000]).all() and cuckoo.contains(keys[:5_000]).mean() < 0.01
    assert not CuckooFilter.sized_for(10).add(keys)


def test_benchmark_items_are_found_whole_reordered_and_not_in_part(spark):
    item = [prose("item", 40), "too short", None, prose("other", 30)]
    half = item[0].split()
    texts = [*ODD, item[0], prose(1) + " " + item[0].upper() + " " + prose(2), " ".join(half[16:] + ["x"] + half[:16]),
             " ".join(half[:12]) + prose(3), " ".join([item[3]] * 3)]
    benchmark = spark.createDataFrame(list(enumerate(item)), "item_id int, text string")
    for block_chars in (1, 10_000):
        found = decontaminate.contaminated(documents(spark, texts), benchmark, block_chars=block_chars).collect()
        assert {(row.doc_id, row.item_id): (row.coverage, row.tiles) for row in found} == {
            (8, 0): (1.0, 1), (9, 0): (1.0, 1), (10, 0): (1.0, 2), (12, 3): (1.0, 1)}
    assert decontaminate.contaminated(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_repeated_sentences_stay_in_the_first_document(spark):
    passage = prose("shared", 64)
    found = {row.doc_id: row for row in sentence_spans.drop_repeated_sentences(
        documents(spark, [*ODD, passage, prose(1) + "\n" + passage + "\n" + prose(2), prose(3)])).collect()}
    assert 8 not in found and 10 not in found and found[9].first_ids == [8]
    assert found[9].text.split() == (prose(1) + " " + prose(2)).split()


def test_repeated_sentences_go_up_to_the_last_short_one(spark):
    words, sizes = iter(prose("uneven", 64).replace(".", "").split()), [31, 15, 4, 10, 4]
    passage = " ".join(" ".join(next(words) for _ in range(size)) + "." for size in sizes)
    found = sentence_spans.drop_repeated_sentences(documents(spark, [passage, passage, passage + " " + prose(1)])).collect()
    assert {row.doc_id: (row.n_removed, row.text) for row in found} == {1: (5, ""), 2: (5, prose(1))}


def passages_by_windows(texts):
    """The words of each text that lie in a run of fifty words which occurred before."""
    seen, want = set(), defaultdict(set)
    for doc_id, text in enumerate(texts):
        words = (text or "").split()
        for at in range(len(words) - 49):
            window = tuple(words[at:at + 50])
            want[doc_id].update(range(at, at + 50) if window in seen else ())
            seen.add(window)
    return {doc_id: words for doc_id, words in want.items() if words}


def found_passages(spark, texts):
    got = defaultdict(set)
    for row in sparse_suffixes.repeated_passages(documents(spark, texts)).collect():
        assert row.copy_of < row.doc_id
        got[row.doc_id].update(range(row.start, row.end))
    return got


def test_repeated_passages_equal_comparing_all_windows(spark):
    passage = prose("shared", 70)
    texts = [*ODD[:6]] + [prose(n, 30 + n) + " " + " ".join(passage.split()[n % 9:70 - n % 7]) + " " + prose(-n, 40) for n in range(30)]
    assert found_passages(spark, texts) == passages_by_windows(texts)


def test_the_first_of_two_copies_is_not_listed(spark):
    texts = [prose("shared", 70), prose(1) + " " + prose("shared", 70), prose("start", 40) + " " + prose(2), prose("start", 40) + " " + prose(3)]
    found = sparse_suffixes.repeated_passages(documents(spark, texts)).collect()
    assert [(row.doc_id, row.start, row.end, row.copy_of) for row in found] == [(1, 80, 150, 0)]


def test_repeated_passages_are_found_behind_many_that_begin_alike(spark):
    notice = prose("notice", 45)
    texts = [" ".join([prose(n, 30), notice, prose(f"end {n % 60}", 10), prose(-n - 1, 30)]) for n in range(100)]
    want = passages_by_windows(texts)
    assert len(want) == 40 and found_passages(spark, texts) == want


def test_secrets_lie_where_python_finds_them_and_weak_parts_need_each_other(spark):
    # All credentials are made up for the test.
    key = "Ab1" * 12
    texts = [*ODD, 'é password = "hunter22" x', "secret=token:abcdef token=short1", "AKIA" + "B2" * 9 + " AKIAX " + "0a" * 13,
             f"user=maria {key}", key, "user=maria and no more", f"user=maria {'long way ' * 200} {key}", f"ssh://db.example.org {key}"]
    assign = re.compile(credentials.STRONG["assign"][0])
    found = {row.doc_id: row for row in credentials.find_secrets(documents(spark, texts)).collect()}
    for doc_id, text in enumerate(texts):
        text = text or ""
        want = [(m.start(), "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [(span.start, span.kind, span.end) for span in found[doc_id].base] == sorted(want)
    linked = {doc_id: [span.kind for span in row.linked] for doc_id, row in found.items() if row.linked}
    assert linked == {11: ["identifier", "key"], 15: ["endpoint", "key"]}


def test_access_identifiers_support_the_secret_key_beside_them(spark):
    # All credentials are made up for the test.
    access, key = "AKIA" + "B2" * 8, "Ab1+" * 10
    texts = [f"aws_access_key_id = {access}\naws_secret_access_key = {key}", f"{access}\n{key}", f"aws_access_key_id = {access}", access + "C3" * 10,
             f"aws_access_key_id = some.name\naws_secret_access_key = {key}"]
    found = {row.doc_id: [span.kind for span in row.linked] for row in credentials.find_secrets(documents(spark, texts)).collect()}
    assert found == {0: ["identifier", "key"], 1: ["key"], 2: [], 3: [], 4: ["identifier", "key"]}


def test_long_texts_full_of_matches_take_time_in_proportion(spark):
    # Made-up tokens and paths of a million characters; either took minutes if matches were looked up over and over.
    text = "token=abcdef " * 80_000
    found = {row.doc_id: row for row in credentials.find_secrets(documents(spark, [text, "ab/" * 350_000, "ab/" * 20 + "1 user=maria"])).collect()}
    assert [(span.start, span.end) for span in found[0].base] == [(at, at + 12) for at in range(0, len(text), 13)]
    assert not found[0].linked and not found[1].base and not found[1].linked
    assert [(span.kind, span.start, span.end) for span in found[2].linked] == [("key", 0, 61), ("identifier", 62, 72)]


def plain_measures(text):
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places = defaultdict(list)
    for at in range(len(words) - 7):
        places[tuple(words[at:at + 8])].append(at)
    repeated = {word for starts in places.values() if len(starts) > 1 for at in starts for word in range(at, at + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts_and_bad_hosts_fail(spark):
    texts = ODD + [prose(1) + "\n" + prose(1), "| a |\n| a |\n\n\n", " ".join(list("abcdefgh") * 2 + ["x"])] + [prose(n) for n in range(10)]
    found = host_rules.apply_rules(documents(spark, texts)).collect()
    for row in found:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_measures(texts[row.doc_id])
    rows = [(n, prose(n) if n % 50 or n >= 200 else "junk", "good" if n < 200 else "bad") for n in range(210)] + \
        [(1000 + n, "junk", "bad") for n in range(190)] + [(5000, prose(5000), None)]
    kept = {row.doc_id: row.kept for row in host_rules.apply_rules(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert kept[1] and kept[5000] and not kept[0] and not kept[205] and len(kept) == len(rows)


def test_quality_and_language_models_hold_on_unseen_rows(spark):
    good = [(n, prose(n, 60 + n % 50), 1) for n in range(150)]
    bad = [(1000 + n, " ".join(word + "###" for word in prose(n).split()), 0) for n in range(50)]
    docs = spark.createDataFrame(good + bad, "doc_id int, text string, quality int")
    model = quality.train(docs, docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    rated = quality.rate(docs, model).join(docs, "doc_id").where("doc_id % 2 = 1").collect()
    assert sum(row.predicted == row.quality for row in rated) > 0.95 * len(rated)
    odd = quality.rate(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= row.score <= 1 for row in odd)
    assert quality.train(docs, docs.where("quality = 1")) is None

    spoken = [("en", "the thing with that"), ("de", "und die schönen über"), ("fr", "être après où ça")]
    texts = [(n, " ".join(words.split()[(n + k * k) % 4] for k in range(9)), lang) for n in range(100) for lang, words in spoken]
    docs = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    learnt = language.train(docs.where("doc_id % 3 > 0"))
    named = language.identify(docs, learnt).join(docs.distinct(), "doc_id").where("doc_id % 3 = 0 AND lang = lang_pred").distinct()
    assert named.count() >= 95
    assert [row.lang_pred for row in language.identify(documents(spark, [None, "", "12 !"]), learnt).collect()] == ["und"] * 3
    assert language.train(docs.limit(0)) is None


@pytest.mark.parametrize("n_good, n_bad", [(7, 300), (300, 7), (40, 40)])
def test_every_labelled_document_is_in_a_preference(spark, n_good, n_bad):
    rows = spark.range(n_good + n_bad).selectExpr("id AS doc_id", f"id < {n_good} AS good", "array(double(id)) AS features")
    met = [(row.better[0], row.worse[0]) for row in quality.preferences(rows, n_good, n_bad, pairs=100).collect()]
    assert len(set(met)) == len(met) >= 100 or len(met) == max(n_good, n_bad)
    assert {good for good, _ in met} == set(range(n_good)) and {bad for _, bad in met} == set(range(n_good, n_good + n_bad))


def test_a_text_in_an_unknown_language_is_rejected_and_a_mixed_one_is_not(spark):
    spoken = {"en": "the thing with that", "fr": "être après où ça", "de": "und die schönen über"}
    texts = {lang: [" ".join(words.split()[(n + k * k) % 4] for k in range(9)) for n in range(100)] for lang, words in spoken.items()}
    for known in (["en"], ["en", "fr"]):
        learnt = language.train(spark.createDataFrame([(n * 10 + at, text, lang) for at, lang in enumerate(known)
                                                       for n, text in enumerate(texts[lang])], "doc_id int, text string, lang string"))
        found = language.identify(documents(spark, [texts["de"][0], texts["en"][0], " ".join(texts[lang][1] for lang in known)]), learnt)
        assert {row.doc_id: row.rejected for row in found.collect()} == {0: True, 1: False, 2: False}


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    tokens = vocabulary()
    reference = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                  mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
    texts = ODD + ["It's  a\n\n test , 123abc ", " lead", "trail ", "<|endoftext|> ▁", "a \n b", "x  y", prose(1)]
    for row in bpe.decode(bpe.encode(documents(spark, texts), tokens), tokens).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text) and bytes(row.content) == text.encode()


@pytest.mark.parametrize("texts", [[], [None], ["same text " * 20] * 4])
def test_empty_tables_nulls_and_equal_rows_pass_every_operator(spark, texts):
    docs, n = documents(spark, texts, [5] * len(texts)), len(texts)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert simhash.near_duplicates(docs).count() == line_dedup.drop_repeated_lines(docs).count() == n
    assert host_rules.apply_rules(docs).count() == credentials.find_secrets(docs).count() == n
    assert quality.rate(docs, quality.train(docs, labels)).count() == bpe.encode(docs, vocabulary()).count() == n
    assert language.identify(docs, language.train(docs)).count() == n
    assert sentence_spans.drop_repeated_sentences(docs).count() <= 1 and sparse_suffixes.repeated_passages(docs).count() <= n


def test_pipeline_keeps_clean_documents(spark, sf001):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf001)
        assert out.columns == docs.columns and out.count() > 0.8 * docs.count(), name
    tokens = corpus_pipeline.run(spark, sf001)
    assert 0.8 * docs.count() < tokens.count() < docs.count() and tokens.where("n_tokens <> size(ids)").count() == 0
