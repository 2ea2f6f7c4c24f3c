"""Exact copies, near copies and repeated passages, each against a brute-force version."""

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from ticketsift.llm import exact_dedup, gap_code, simhash_dedup, substring_dedup
from ticketsift.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string, fingerprint int, part string"
# Made-up texts: nulls, empty ones, white space, copies, near copies and a long one.
BASE = " ".join(f"w{i % 97}x{i % 13}" for i in range(400))
TEXTS = [None, "", " ", "\n\t", "a", "a b", "A  B", "a b", BASE, BASE.replace(" ", "\n"), BASE + " tail", "intro " + BASE, "x " * 5000,
         "un été à la plage", "un été  à la plage", "no break", "no break", BASE[:300], BASE[100:900]]


def rows():
    return [(i if i != 5 else None, t, "r", i % 3, None) for i, t in enumerate(TEXTS)] + [(8, BASE, "r", 2, None)] * 2


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_gap_code_round_trip():
    rng = np.random.default_rng(3)
    for values in ([], [0], [5], np.unique(rng.integers(0, 1 << 48, 999)), np.arange(70)):
        values = np.array(values, np.int64)
        assert gap_code.decode_gaps(len(values), *gap_code.encode_gaps(values)).tolist() == values.tolist()
        counts = values % 1000
        assert gap_code.decode_counts(gap_code.encode_counts(counts)).tolist() == counts.tolist()


def test_exact_report(docs):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, *_ in rows()]
    groups = {}
    for i, t in plain:
        groups.setdefault(t, []).append(i)
    want = []
    for i, t in plain:
        keep = min((x for x in groups[t] if x is not None), default=None)
        want.append((i, keep, len(groups[t]), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    got = [tuple(r) for r in exact_dedup.duplicate_report(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_exact_drop_keeps_one_row_and_all_columns(docs):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in kept.collect()]
    assert sorted(texts) == sorted({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS})


def fingerprint(text, size=3):
    found = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    got = simhash_dedup.near_duplicates(docs).collect()
    prints = [(i, fingerprint(t)) for i, t, *_ in rows()]
    assert sorted((str(r.doc_id), int(r.fingerprint, 16)) for r in got) == sorted((str(i), p) for i, p in prints)
    group = {p: {p} for _, p in prints}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[a]:
                    group[p] = group[a]
    for r in got:
        reach = [i for i, p in prints if p in group[int(r.fingerprint, 16)] and i is not None]
        assert r.component_id == min(reach, default=None)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})


def test_tree_finds_every_close_pair(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    flip = np.uint64(1) << rng.integers(0, 64, (2, 800)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, np.tile(base[:200], 4) ^ flip[0], base[0] ^ flip[0] ^ flip[1]]))
    want = {tuple(sorted((int(a), int(b)))) for i, a in enumerate(prints) for b in prints[i + 1:][np.bitwise_count(prints[i + 1:] ^ a) <= 2]}
    seen = set()
    for _, leaf in simhash_dedup.visit_leaves(simhash_dedup.grow_tree(prints, 32, 2), prints, 2):
        for i, a in enumerate(leaf):
            seen |= {tuple(sorted((int(a), int(b)))) for b in leaf[i + 1:][np.bitwise_count(leaf[i + 1:] ^ a) <= 2]}
    assert seen == want
    links = spark.createDataFrame([(int(np.int64(p)),) for p in prints.view(np.int64)], "fingerprint long")
    small = simhash_dedup.close_links(links, 2, shard_size=64, sample_size=256)
    joined = {r.node: r.component for r in connected_components(small).collect()}
    for a, b in want:
        a, b = (int(np.uint64(x).view(np.int64)) for x in (a, b))
        assert joined.get(a, a) == joined.get(b, b)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def test_repeats_against_all_windows(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_ROWS", 4)
    random.seed(2)
    shared = [" ".join(random.choice("abcdefgh") + str(random.randint(0, 9)) for _ in range(n)) for n in (12, 13, 14, 40, 200)]
    data = [(i, "  ".join(random.sample(shared, 2) + [f"own{i} {i}"] + random.sample(shared, 1))) for i in range(25)]
    data += [(30, None), (31, ""), (3, data[3][1]), (None, shared[4]), (None, shared[4] + " x"), (-5, shared[3])]
    got = sorted(tuple(map(str, r[:4])) for r in substring_dedup.remove_repeats(spark.createDataFrame(data, "doc_id long, text string")).collect())
    first = {}
    for i, t in data:
        w = words(t)
        for s in range(len(w) - 12):
            key = tuple(w[s:s + 13])
            first[key] = min(first.get(key, 1 << 62), 1 << 62 if i is None else i)
    want = []
    for i, t in data:
        w, gone = words(t), set()
        for s in range(len(w) - 12):
            if first[tuple(w[s:s + 13])] < (1 << 62 if i is None else i):
                gone |= set(range(s, s + 13))
        want.append((str(i), str(len(w)), str(len(gone)), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert got == sorted(want)


def test_empty_tables(spark, docs):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (exact_dedup.duplicate_report(empty), exact_dedup.drop_duplicates(empty), simhash_dedup.near_duplicates(empty),
                   simhash_dedup.drop_near_duplicates(empty), substring_dedup.remove_repeats(empty)):
        assert result.collect() == []
