"""Removal of repeated passages against comparing all windows, on small made-up rows."""

import random
import re

from roadsight.llm.repeated_passages import remove_repeats


def plain_removal(rows):
    first = {}
    split = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t in rows]
    for i, w in split:
        for at in range(len(w) - 12) if i is not None else ():
            key = tuple(w[at:at + 13])
            first[key] = min(i, first.get(key, i))
    found = []
    for (i, w), (_, text) in zip(split, rows, strict=True):
        gone = {k for at in range(len(w) - 12) if i is not None and first[tuple(w[at:at + 13])] < i for k in range(at, at + 13)}
        found.append((i, None if text is None else " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(found, key=str)


def removed(spark, rows):
    return sorted(map(tuple, remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)


def test_removal_equals_comparing_all_windows(spark):
    draw = random.Random(4)
    words = lambda n: ["".join(draw.choices("abcdeFé,", k=draw.randint(1, 6))) for _ in range(n)]
    passages, rows = [words(draw.randint(11, 60)) for _ in range(25)], []
    for i in draw.sample(range(-100, 400), 250):
        text = []
        for _ in range(draw.randint(0, 4)):
            own = list(draw.choice(passages))
            if draw.random() < 0.3:
                own[draw.randrange(len(own))] = "edited"
            a, b = sorted(draw.choices(range(len(own) + 1), k=2)) if draw.random() < 0.4 else (0, len(own))
            text += own[a:b] + words(draw.choice([0, 0, 5, 20]))
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(text)))
    rows += [(500 + i, " ".join(passages[0])) for i in range(40)]
    rows += [(700, "la " * 20_000), (701, "la " * 30), (702, "la " * 12), (703, None), (703, ""), (None, " ".join(passages[1])), (704, "\n \t"),
             (rows[0][0], " ".join(passages[2])), (rows[0][0], " ".join(passages[2])), (705, " ".join(passages[3]).upper()),
             (706, " ".join(passages[4]).replace(" ", " "))]
    assert removed(spark, rows) == plain_removal(rows)


def test_unrelated_texts_and_empty_tables_stay(spark):
    rows = [(1, " ".join(map(str, range(100)))), (2, " ".join(map(str, range(200, 300))))]
    assert removed(spark, rows) == plain_removal(rows)
    assert removed(spark, []) == []
