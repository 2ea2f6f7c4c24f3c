import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ticketsift.functions.text import normalize_expr, terms_expr, tokens_expr, ustrip
from ticketsift.operators import features

# Made-up texts for the test, with accents, a ligature, sharp s, literal backslash-n,
# a no-break space, an empty text and a null.
DOCS = [(1, "Grüße aus Köln \\n\\nich"), (2, "ﬁle I'm a VIP"), (3, "straße Straße ok ok ok"),
        (4, ""), (5, None), (6, "team,\\n\\nich ok")]


def fold(s):
    s = unicodedata.normalize("NFKD", s.lower())
    return "".join(ch for ch in s if not unicodedata.combining(ch))


def tokens(s):
    return re.findall(r"[^\W]{2,}", fold(s)) if s is not None else []


def terms(s):
    t = tokens(s)
    return t + [a + " " + b for a, b in zip(t, t[1:])]


def test_strip_matches_python(spark):
    s = " \t x y 　\n"
    assert spark.range(1).select(ustrip(F.lit(s))).first()[0] == s.strip()


def test_normalize_and_tokens(spark):
    df = spark.createDataFrame(DOCS, "id long, text string")
    got = {r["id"]: r for r in df.select("id", normalize_expr("text").alias("n"),
                                         tokens_expr(normalize_expr("text")).alias("t"),
                                         terms_expr(tokens_expr(normalize_expr("text"))).alias("g")).collect()}
    for i, text in DOCS:
        if text is None:
            continue
        assert got[i]["n"] == fold(text)
        assert got[i]["t"] == tokens(text)
        assert got[i]["g"] == terms(text)
    assert got[2]["t"] == ["file", "vip"]
    assert got[6]["t"][:2] == ["team", "nich"]


def test_tfidf_matches_brute_force(spark):
    df = spark.createDataFrame(DOCS, "id long, text string")
    bags = features.term_bags(df, "id", "text")
    vocab = features.fit_text_vocabulary(bags, 6)
    got_vocab = [(r["term"], r["idx"], r["cf"], r["df"]) for r in vocab.orderBy("idx").collect()]
    counts = {i: Counter(terms(t)) for i, t in DOCS}
    cf, dfreq = Counter(), Counter()
    for c in counts.values():
        cf.update(c)
        dfreq.update(set(c))
    top = sorted(cf, key=lambda t: (-cf[t], t))[:6]
    want_vocab = [(t, i, cf[t], dfreq[t]) for i, t in enumerate(sorted(top))]
    assert got_vocab == want_vocab
    n = len(DOCS)
    idf = {t: math.log((1 + n) / (1 + dfreq[t])) + 1 for t in top}
    rows = features.tfidf_long(features.tfidf_vectors(bags, "id", vocab, 6), "id").collect()
    got = {(r["id"], r["idx"]): r["weight"] for r in rows}
    want = {}
    for i, c in counts.items():
        raw = {t: (1 + math.log(c[t])) * idf[t] for t in c if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(i, sorted(top).index(t))] = v / norm
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_become_vectors_without_regrouping(spark):
    df = spark.createDataFrame([(i, text, "low" if i % 2 else None) for i, text in DOCS], "id long, text string, priority string")
    bags = features.term_bags(df, "id", "text", ["priority"])
    vocab = features.fit_text_vocabulary(bags, 6)
    vectors = features.tfidf_vectors(bags, "id", vocab, 6, ["priority"])
    full = features.assemble_vectors(vectors, "id", features.fit_categories(df, ["priority"]).localCheckpoint(), ["priority"], 1, 6)
    for table in (bags, vectors, full):
        assert "Aggregate" not in plan_of(table) and plan_of(table).count("Exchange hashpartitioning") == 1
    rows = {r.id: r for r in full.collect()}
    assert len(rows) == len(DOCS) and all((6 in r.indices) == (i % 2 == 1) for i, r in rows.items())


def test_totals_by_group_match_brute_force(spark):
    df = spark.createDataFrame([(i, text, "even" if i % 2 == 0 else None) for i, text in DOCS], "id long, text string, part string")
    got = {(r.part, r.term): (r.cf, r.df) for r in features.term_totals(features.term_bags(df, "id", "text", ["part"]), ["part"]).collect()}
    want = {}
    for i, text in DOCS:
        for term, n in Counter(terms(text)).items():
            cf, held = want.get(("even" if i % 2 == 0 else None, term), (0, 0))
            want["even" if i % 2 == 0 else None, term] = (cf + n, held + 1)
    assert got == want


def test_texts_are_read_once_for_vocabulary_and_idf(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    texts = ["jam in printer", "printer", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", seen("text").alias("text"))
    found = {r.term: r for r in features.fit_text_vocabulary(features.term_bags(df, "id", "text"), 2).collect()}
    assert set(found) == {"printer", "in"} and found["printer"].idf == pytest.approx(math.log(5 / 3) + 1)
    assert read.value == len(texts)


def test_terms_stay_in_the_task_that_counts_them(spark):
    bags = features.term_bags(spark.createDataFrame(DOCS, "id long, text string"), "id", "text")
    vocab = features.fit_text_vocabulary(bags, 6)
    counted = features.ngram_counts(bags, "id")
    for table in (counted, features.term_totals(bags), features.tfidf_vectors(bags, "id", vocab, 6)):
        assert plan_of(table).count("MapInArrow") == 1
    want = {(i, term): n for i, text in DOCS for term, n in Counter(terms(text)).items()}
    assert {(r.id, r.term): r.tf for r in counted.collect()} == want
    assert bags.schema["bag"].dataType.simpleString() == "string"
