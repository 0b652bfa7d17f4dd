"""Each corpus operator against a plain version of itself, on small made-up rows."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from roadsight.llm import bpe, decontaminate, language, license_scan, lines, near_duplicates, pseudonyms, quality
from roadsight.llm import url_filter, winnowing
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts):
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def near_texts():
    """Unrelated texts, groups of edited copies, exact copies, short, wordless and null texts (all made up)."""
    draw, texts = random.Random(4), [prose(i, 120) for i in range(25)]
    for i in range(6):
        for _ in range(8):
            w = texts[i].split()
            for _ in range(draw.randint(1, 3)):
                w[draw.randrange(len(w))] = "edited" + str(draw.random())[2:6]
            texts.append(" ".join(w))
    return [*texts, texts[0], texts[0].upper() + "!", "two words", "Two words", "one", "", "", "???", "???", None, None]


def test_near_duplicates_equal_all_pairs(spark, near_texts):
    sets = []
    for t in near_texts:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        a, b, same = sets[i], sets[j], near_texts[i] is not None and near_texts[i] == near_texts[j]
        if same or a and len(a & b) >= 0.8 * len(a | b):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    docs = documents(spark, near_texts)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()} == dict(enumerate(root))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns


def test_many_copies_of_one_original_form_one_group(spark):
    """Each copy is near the original, but hardly any two copies are near each other (made-up texts)."""
    draw, original = random.Random(1), prose(3, 400).split()
    texts = []
    for i in range(600):
        copy = list(original)
        for at in draw.sample(range(5, 395), 7):
            copy[at] = f"edited{i}x{at}"
        texts.append(" ".join(copy))
    texts.insert(300, " ".join(original))
    classes = near_duplicates.near_duplicates(documents(spark, texts)).groupBy("class_id").count().collect()
    assert [tuple(r) for r in classes] == [(0, 601)]


def test_links_in_a_large_group_equal_all_pairs(spark, monkeypatch):
    """Some hundred different edits of one text, similar to most but not all of each other (made-up texts)."""
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 100)
    draw, original, texts = random.Random(8), prose(5, 300).split(), []
    for i in range(500):
        copy = list(original)
        for at in draw.sample(range(300), draw.randint(1, 5)):
            copy[at] = f"edited{i}x{at}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    expected = [0] * len(sets)
    for i, j in itertools.combinations(range(len(sets)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            expected[i] += 1
            expected[j] += 1
    got = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in got] == expected and {r.class_id for r in got} == {0}


def test_prefixes_are_shortened_until_the_recall_is_reached(spark, monkeypatch):
    """Copies with one word added share whole signatures; looser ones may need shorter prefixes (made-up texts)."""
    levels, plain = [], near_duplicates._new_branches
    monkeypatch.setattr(near_duplicates, "_new_branches", lambda forest, level, known: levels.append(level) or plain(forest, level, known))
    texts = [t for i in range(20) for t in (prose(i, 200), prose(i, 200) + " more")]
    assert {r.n_links for r in near_duplicates.near_duplicates(documents(spark, texts), recall=0.999995).collect()} == {1}
    assert len(levels) == 1
    levels.clear()
    loose = [t for i in range(20) for t in (prose(i, 200), " ".join(prose(i, 200).split()[:166]))]
    assert {r.n_links for r in near_duplicates.near_duplicates(documents(spark, loose), recall=0.999995).collect()} == {1}
    assert len(levels) > 1


def within_one(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    long, short = max(a, b, key=len), min(a, b, key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_line_dedup_equals_comparing_all_lines(spark):
    draw, base = random.Random(9), [prose(i, n) for i, n in enumerate([3, 8, 9, 15, 16, 17, 32, 40])]
    texts = []
    for _ in range(60):
        own = []
        for _ in range(draw.randint(1, 4)):
            w = draw.choice(base).split()
            at = draw.randrange(len(w))
            w[at:at + 1] = draw.choice([[w[at]], [w[at]], ["new"], [w[at], "more"], [], [f"x{draw.random()}"[:5]]])
            own.append(" ".join(w) + draw.choice(["", ".", " !"]))
        texts.append("\n".join([*own, draw.choice(["", "---", "last"])]))
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            w = WORDS.findall(line.lower())
            if w and any(w == s or max(len(w), len(s)) >= 8 and min(len(w), len(s)) >= 8 and within_one(w, s) for s in seen):
                seen.append(w)
                continue
            seen.append(w)
            kept.append(line)
        expected.append("\n".join(kept))
    got = lines.deduplicate_lines(documents(spark, [*texts, None])).orderBy("doc_id").collect()
    assert [r.text for r in got] == [*expected, None]
    assert all(r.n_chars == len(r.text) for r in got[:-1])


def test_near_lines_begin_at_a_length_and_may_be_very_long(spark):
    long = [f"w{i}" for i in range(100_000)]
    texts = ["a b c d", "a b x d", " ".join(long), " ".join([*long[:50_000], "added", *long[50_000:]])]
    got = {n: [r.n_removed for r in lines.deduplicate_lines(documents(spark, texts), n).orderBy("doc_id").collect()] for n in (4, 5)}
    assert got == {4: [0, 1, 0, 1], 5: [0, 0, 0, 1]}


def test_decontamination_finds_other_figures(spark):
    question = "A train leaves at 9 with 40 passengers and after 40 minutes the driver says to Anna that all 40 are tired"
    docs = documents(spark, [
        f"Some text before. {question}. And after.",
        question.replace("40", "75").replace("Anna", "Bert").replace("9", "7"),
        question.replace("40 passengers", "75 passengers"),  # still half of it word for word
        prose(1, 200), "", None, "A train leaves"])
    items = spark.createDataFrame([(1, question), (1, question), (2, None), (3, "")], "item_id long, text string")
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1)]
    assert decontaminate.drop_contaminated(docs, items).count() == 4


def test_decontamination_finds_changed_copies(spark):
    """Added words, other names at sentence starts, values that repeat by chance, short items (all made up)."""
    long = prose(11, 40).split()
    anna = "Anna has 5 apples and buys 7 more at the shop. Anna then gives 3 of them to her brother."
    pens = "they sell 3 pens at 3 dollars to every pupil who asks for them"
    sums = "add 5 and 5 and 5 and 5 and 5 and 5 and 5"
    capital = "What is the capital city of France"
    items = spark.createDataFrame(list(enumerate([" ".join(long), anna, pens, sums, capital, "42"])), "item_id long, text string")
    docs = documents(spark, [
        " ".join([*long[:20], "added", *long[20:]]), anna.replace("Anna", "Ben"), anna.replace("Anna", "Everybody"),
        pens.replace("3 pens", "4 pens").replace("3 dollars", "7 dollars"), "add 1 and 2 and 3 and 4 and 6 and 7 and 8",
        f"Some words before. {capital}? And some after.", "there were 17 of them", "everybody knows that everybody sleeps"])
    found = decontaminate.contaminated(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (3, 2), (5, 4)]


def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as file:
        vocabulary = bpe.Vocabulary(file.read())
    return vocabulary, tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_bpe_equals_tiktoken_and_decodes(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcdeéß12 \n\t!?*日本🙂'sABC", k=draw.randint(0, 80))) for _ in range(800)]
    texts += ["a" * 5000, " " * 300 + "x", "it's  we'll\r\n", prose(3, 30000) * 7, "", None]
    plain = encoding()[1]
    got = bpe.decode(bpe.encode(documents(spark, texts))).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [plain.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.decoded).decode() for r in got] == [t or "" for t in texts]
    digests = bpe.encoding_digests(documents(spark, ["ab c"])).first()
    ids = plain.encode_ordinary("ab c")
    assert digests.n_tokens == len(ids) and digests.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_bpe_appends_and_edits_equal_a_fresh_encoding():
    vocabulary, draw = encoding()[0], random.Random(5)
    data = bytes(draw.choices(b"abcdefgh ther", k=400))
    kept = bpe.PrefixEncoding(vocabulary, data)
    for _ in range(40):
        start = draw.randrange(len(kept.data))
        kept.replace(start, min(len(kept.data), start + draw.randrange(9)), bytes(draw.choices(b"the ab", k=draw.randrange(9))))
        kept.append(b"er")
        assert kept.tokens() == bpe.PrefixEncoding(vocabulary, kept.data).tokens()
    assert kept.replace(10, 11, b"q") < 100


def test_languages_are_learned_and_unknown_texts_rejected(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = language.document_languages(spark, data_dir("sf0.01")).join(docs, "doc_id").where("held_out and n_chars > 20")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = documents(spark, ["123 !!", "", None, "the house"])
    answers = language.identify(odd, language.learn(docs)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in answers[:3]] == ["und"] * 3 and answers[3].lang_pred != "und"
    assert [r.lang_pred for r in language.identify(odd, {}).collect()] == ["und"] * 4


def test_quality_is_learned_from_labels(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    scored = quality.document_quality(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out")
    right = {r.quality: r.share for r in scored.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[1] > 0.95 and right[0] > 0.75


def test_network_gradients_and_scores_of_long_texts():
    network, rng = quality.Network.random(), np.random.default_rng(0)
    rows, owners, labels = rng.integers(0, 256, (5, quality.CHUNK)).astype(np.int16), np.array([0, 0, 1, 2, 2]), np.array([0, 1, 1.0])

    def loss():
        means = np.stack([network.pooled(rows)[0][owners == i].mean(axis=0) for i in range(3)])
        p = 1 / (1 + np.exp(-(means @ network.output + network.offset)))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    _, filters, biases, output, _ = network._gradients(rows, owners, labels)
    for weights, gradient in ((network.filters, filters), (network.biases, biases), (network.output, output)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        old = weights[at]
        weights[at] = old + 1e-3
        up = loss()
        weights[at] = old - 1e-3
        assert (up - loss()) / 2e-3 == pytest.approx(gradient[at], rel=0.05)
        weights[at] = old
    text = prose(8, 60000).encode()
    one = quality.chunks(text)
    assert one[0].astype(np.uint8).tobytes() == text[:quality.CHUNK] and len(one) * (quality.CHUNK - quality.OVERLAP) >= len(text) - quality.OVERLAP
    assert network.scores([text, b"", text])[0] == pytest.approx(network.scores([text])[0])


def test_url_rules_equal_trying_all(spark):
    draw = random.Random(6)
    hosts = ["example.org", "a.example.org", "Example.COM", "notexample.org", "org", "x.com"]
    urls = [f"http{draw.choice(['', 's'])}://{draw.choice(hosts)}{draw.choice(['', '/', '/es/1', '/en/17#x', '/fr/?q', '/de/a/b'])}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "a://b://c/d"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {**url_filter.RULES, "example.org/": "block"}
    for row in url_filter.judge_urls(pages, rules).collect():
        host, path = url_filter.split_url(urls[row.page_id])
        fits = [r for r in rules if (host == r[:r.index("/")] or host.endswith("." + r[:r.index("/")])) and path.startswith(r[r.index("/"):])]
        best = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, best, rules.get(best, "allow"))
    assert {r.verdict for r in url_filter.judge_urls(pages, {}).collect()} == {"allow"}


def test_pseudonyms_keep_format_link_values_and_can_be_restored(spark):
    # All of this personal data is made up for the test.
    text = ('Card 4111 1111 1111 1111, not 4111 1111 1111 1112. Call +1 (212) 555-0147 or write to jo.72@mail.example.com. Born '
            '1984-02-29, not 2023-02-30; 31.12.1999 and 12/31/1999. IP 10.0.0.1, not 300.1.1.1. DE89 3704 0044 0532 0130 00. '
            'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"')
    docs = documents(spark, [text, "again 4111-1111-1111-1111", "Version 2.0 has 12 parts", "", None])
    rows = pseudonyms.pseudonymise(docs, b"key").orderBy("doc_id").collect()
    new = rows[0].text
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4})", new)[1]
    assert card.replace(" ", "-") in rows[1].text and pseudonyms.luhn_digit(card.replace(" ", "")[:-1]) == card[-1]
    assert rows[0].kinds == ["card", "date", "email", "iban", "ip", "phone", "token"] and rows[0].n_replaced == 9
    for kept in ("not 4111 1111 1111 1112", "not 2023-02-30", "not 300.1.1.1"):
        assert kept in new
    for gone in ("Card 4111", "555-0147", "jo.72", "1984-02-29", "10.0.0.1", "9233a8ec", "0532 0130"):
        assert gone not in new
    assert re.search(r'token = "[0-9a-f]{40}"', new)
    assert pseudonyms.pseudonymise_text(new, b"key", restore=True)[0] == text
    assert [r.text for r in rows[2:]] == ["Version 2.0 has 12 parts", "", None]
    assert sorted(pseudonyms.permute(i, 1000, b"k", "x") for i in range(1000)) == list(range(1000))


def plain_winnowing(grams):
    """Positions of the smallest hash of each window, the rightmost of equal ones."""
    width = winnowing.WINDOW
    windows = [range(i, min(i + width, len(grams))) for i in range(max(1, len(grams) - width + 1) if grams else 0)]
    return sorted({min(w, key=lambda i: (grams[i], -i)) for w in windows})


def test_fingerprints_equal_plain_winnowing(spark):
    texts = [prose(1, 300), "same words " * 40, prose(2, 12), prose(3, 11), "a b c d e", "a b", "", None, "?!"]
    docs = documents(spark, texts)
    got = docs.select("doc_id", winnowing.fingerprint(F.col("text")).alias("kept")).select(
        "doc_id", "kept", winnowing.positions(F.col("kept")).alias("at")).orderBy("doc_id").collect()
    split = [WORDS.findall((t or "").lower()) for t in texts]
    runs = [(i, at, *(w[at:at + 5] + [None] * 5)[:5]) for i, w in enumerate(split) for at in range(max(1, len(w) - 4) if w else 0)]
    hashed = spark.createDataFrame(runs, "doc int, at int, a string, b string, c string, d string, e string").select(
        "doc", "at", F.shiftrightunsigned(F.xxhash64("a", "b", "c", "d", "e"), winnowing.POSITION_BITS + 1).alias("h")).orderBy("doc", "at").collect()
    for row in got:
        grams = [h.h for h in hashed if h.doc == row.doc_id]
        assert row["at"] == plain_winnowing(grams)
        assert [k >> winnowing.POSITION_BITS for k in row.kept] == [grams[i] for i in row["at"]]


def test_likeness_is_the_share_of_common_hashes(spark):
    pairs = [(prose(1, 200), prose(1, 200)), ("", None), (prose(1, 100), ""), (prose(1, 200), prose(1, 100) + " " + prose(4, 100))]
    one, two = (winnowing.fingerprint(F.col(c)) for c in "ab")
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        winnowing.likeness(one, two).alias("likeness"), winnowing.hashes(one).alias("x"), winnowing.hashes(two).alias("y")).collect()
    for r in rows:
        x, y = set(r.x), set(r.y)
        assert r.likeness == (len(x & y) / len(x | y) if x | y else 1)
    assert [r.likeness for r in rows[:3]] == [1, 1, 0] and 0.1 < rows[3].likeness < 0.9


def test_licence_phrases_and_templates(spark):
    texts = ["CC-BY and cc\nby, all rights reserved", "Licensed under the Apache License, Version 2.0!", "the general license public",
             "Released under MIT license", "GENERAL public License general public license", "", None]
    got = license_scan.scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(got, texts, strict=True):
        w = WORDS.findall((text or "").lower())
        at = [i for p in license_scan.PHRASES for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(w), len(at), min(at, default=None), max(at, default=None))
    assert [(r.base_labels, r.labels) for r in got] == [
        ("cc-by,reserved", "cc-by,reserved"), ("", "apache-2.0"), ("", ""), ("", "mit"), ("gpl", "gpl"), ("", ""), ("", "")]
    assert got[3].score == 0.8 and got[0].score == 1 and got[5].score == 0


def test_wrapped_licence_headers(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:")
    mpl = (" * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not "
           "distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    narrow = prose(2, 50) + "\nRedistribution and use in\nsource and binary forms\nwith or without modification\nare permitted"
    apart = "It was released\nlong after all of the others\nand nobody had a license"
    got = license_scan.scan_licenses(documents(spark, [bsd, mpl, narrow, apart])).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["bsd", "mpl-2.0", "bsd", ""]
