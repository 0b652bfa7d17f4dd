"""The manifest against a plain tree over small made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roadsight.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes):
    """The root, and for each node all its siblings on the way, left to right and level by level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = at - at % 16
            proofs[i] += nodes[run:at] + nodes[at + 1:run + 16]
            places[i] = at // 16
        nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in sorted(by_source[s], key=lambda r: (r[0], plain_leaf(r)))]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    found = []
    for source, top in zip(order, tops, strict=True):
        own = sorted(by_source[source], key=lambda r: (r[0], plain_leaf(r)))
        found += [(r[0], plain_leaf(r), trees[source][0], root, digest(*proof, *top)) for r, proof in zip(own, trees[source][1], strict=True)]
    return sorted(found)


def rows_of(sizes, draw):
    ids = draw.sample(range(-50, 10 * sum(sizes.values())), sum(sizes.values()))
    return [(ids.pop(), draw.choice(["Some text", "été 🙂", "", None]), draw.choice(["en", None]), source, draw.choice([3, None]), "x")
            for source, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17, None: 1, "": 16, "é": 256, "Z": 257}, {f"s{i}": 2 for i in range(40)}, {"hot": 4500, "b": 300}],
                         ids=["one row", "several sources", "many sources", "large source"])
def test_manifest_equals_a_plain_tree(spark, sizes):
    levels = 1 if "hot" in sizes else merkle.CELL_LEVELS  # small cells: three rounds, with ragged subtrees
    rows = rows_of(sizes, random.Random(1))
    got = merkle.manifest(spark.createDataFrame(rows, SCHEMA), cell_levels=levels).collect()
    assert sorted(tuple(r)[:5] for r in got) == plain_manifest(rows)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_altered_rows_are_found(spark):
    rows = [*rows_of({"a": 40, "b": 3}, random.Random(2)), (1000, "Twice", None, "a", 1, "x"), (1000, "Twice", None, "a", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.manifest(docs, F.when(F.col("doc_id") % 2 == 0, merkle.leaf_hash(text=F.lower("text")))).collect()
    assert len(got) == len(rows)
    changed = {r[0] for r in rows if r[0] % 2 == 0 and r[1] and r[1].lower() != r[1]}
    assert {r.doc_id for r in got if not r.verified} == changed and changed
    assert merkle.manifest(docs.limit(0)).count() == 0
