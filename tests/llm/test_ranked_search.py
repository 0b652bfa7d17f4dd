"""Ranked search against scoring every document, on small made-up rows."""

import collections
import math
import random
import re

from roadsight.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items):
    bags = [(i, collections.Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs if i is not None]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    total, length = len(bags), sum(n for _, _, n in bags)
    df = collections.Counter(term for _, bag, _ in bags for term in bag)
    found = []
    for item_id, text in items:
        scores = []
        for i, bag, n in bags:
            m = 25 + 75 * n * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                                for t in TERM.findall((text or "").translate(UPPER)) if t in bag), i))
        found += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0])[:10], 1)]
    return sorted(found)


def search(spark, docs, items):
    return sorted(map(tuple, ranked_search.search(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame(items, "item_id long, text string")).collect()))


def test_search_equals_scoring_all_documents(spark):
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(400)]
    docs = [(i * 7 - 50, " ".join(vocabulary[int(draw.random()**3 * 400)] for _ in range(draw.choice([3, 40, 40, 300])))) for i in range(900)]
    docs += [(10_000 + i, docs[5][1]) for i in range(60)] + [(20_000, "Only HERE, here"), (20_000, "only here"), (20_001, ""), (20_002, None), (None, "here"),
                                                           (20_003, "?!"), (20_004, f"{vocabulary[3]} " * 30_000)]
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 25)))) for i in range(20)]
    items += [(100, docs[5][1]), (101, "here"), (102, "unheardof"), (103, ""), (104, None), (105, vocabulary[3].upper() + " x " + vocabulary[3])]
    assert search(spark, docs, items) == plain_search(docs, items)


def test_groups_of_queries_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "GROUP_QUERIES", 2)
    docs, items = [(i, f"word{i % 4} text{i % 3} more") for i in range(30)], [(i, f"word{i} text1") for i in range(7)]
    assert search(spark, docs, items) == plain_search(docs, items)
    assert search(spark, [], items) == search(spark, docs, []) == []
