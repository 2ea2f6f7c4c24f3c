"""The Merkle manifest against a tree built in one piece."""

import hashlib

from pyspark.sql import functions as F

from ticketsift.llm import merkle_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, root int, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(nodes, paths):
    """Join runs of 16 until one node is left; note each member's runs."""
    while len(nodes) > 1:
        upper = []
        for i in range(0, len(nodes), 16):
            run = nodes[i:i + 16]
            for slot, (_, members) in enumerate(run):
                for m in members:
                    paths[m].append((slot, [d for d, _ in run]))
            upper.append((h(*[d for d, _ in run]), [m for _, members in run for m in members]))
        nodes = upper
    return nodes[0]


def expected(rows):
    groups, paths = {}, [[] for _ in rows]
    for i, r in enumerate(rows):
        groups.setdefault(r.source, []).append(i)
    roots = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        order = sorted(groups[source], key=lambda i: (rows[i].doc_id is not None, rows[i].doc_id or 0, leaf(rows[i], rows[i].text)))
        roots.append(fold([(leaf(rows[i], rows[i].text), [i]) for i in order], paths))
    subroot = {i: d for d, members in roots for i in members}
    root, out = fold(roots, paths)[0], []
    for i, r in enumerate(rows):
        version = [leaf(r, r.received)]
        for slot, run in paths[i]:
            version.append(h(*run[:slot], version[-1], *run[slot + 1:]))
        proof = h(*[d for slot, run in paths[i] for k, d in enumerate(run) if k != slot])
        out.append((r.doc_id, leaf(r, r.text), subroot[i], root, proof, version[-1], version[-1] == root, version if r.received != r.text else None))
    return out


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in merkle_manifest.check_rows(docs, {"text": "received"}).collect()]
    assert sorted(got, key=str) == sorted(expected(docs.collect()), key=str)
    return got


def test_manifest_of_odd_rows(spark):
    # Made-up rows: nulls in every column, a repeated row, one group of its own, texts changed, emptied or lost on the way.
    rows = [(i, f"s{i % 3}", "en", i, f"Text {i} é", f"Text {i} é", 1, "x") for i in range(40)]
    rows += [(None, None, None, None, None, None, None, None), (7, None, None, None, "", None, 0, None), (8, "", "de", 1, None, "", 0, None),
             (50, "s0", "en", 5, "A" * 50_000, "a" * 50_000, 1, "x"), (60, "alone", "en", 1, "one", "two", 1, "x"), rows[3], rows[3]]
    assert sum(not r[6] for r in check(spark, rows)) == 4


def test_a_group_larger_than_a_block(spark):
    rows = [(i * 3, "big" if i % 50 else f"small {i}", None, i, str(i), str(i) if i % 7 else "changed", 0, None) for i in range(4500)]
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(1, "s", "en", 1, "a", "a", 0, None)])
    empty = merkle_manifest.check_rows(spark.createDataFrame([], SCHEMA), {"text": "received"})
    assert empty.where(F.col("root").isNotNull()).collect() == empty.collect() == []
