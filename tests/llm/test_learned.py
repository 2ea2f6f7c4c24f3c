"""Operators that learn: language model, toxicity, secrets, vector search and the pipeline."""

import collections
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketsift.llm import language_model, secret_scan, toxicity, vector_search


def good_turing(counts):
    """Factors for counts 1 to 6, with the largest cut-off up to 5 that leaves all factors between 0 and 1."""
    of = collections.Counter(counts.values())
    for cut in (5, 4, 3, 2):
        if all(of[r] for r in range(1, cut + 1)):
            above = (cut + 1) * of[cut + 1] / of[1]
            factors = [((r + 1) * of[r + 1] / of[r] / r - above) / (1 - above) for r in range(1, cut + 1)] if above < 1 else [0]
            if all(0 < f < 1 for f in factors):
                return [0, *factors] + [1] * (6 - cut)
    raise AssertionError("no cut-off fits these texts")


@pytest.mark.parametrize("batch_rows", [10_000, 5])
def test_language_model_against_direct_sums(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(language_model, "BLOCK_ROWS", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)  # 5 cuts blocks apart
    rng = np.random.default_rng(1)
    texts = [" ".join(f"W{min(int(x), 5000)}" for x in rng.zipf(1.5, rng.integers(0, 60))) for _ in range(120)] + [None, "", "never seen before"]
    train = {i: i % 5 != 1 for i in range(len(texts))} | {len(texts) - 1: False}
    docs = spark.createDataFrame([(i, t, train[i], "x") for i, t in enumerate(texts)], "doc_id long, text string, learn boolean, row string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("learn")).collect()}
    tokens = {i: re.findall(r"\S+", (t or "").lower()) + ["</s>"] for i, t in enumerate(texts)}
    single, pairs, before = collections.Counter(), collections.Counter(), collections.Counter()
    for i, found in tokens.items():
        if train[i]:
            single.update(found)
            for h, w in zip(["<s>", *found], found, strict=False):
                pairs[h, w] += 1
                before[h] += 1
    total = sum(single.values())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    share = [good_turing(c) for c in (single, pairs)]
    alone = {w: share[0][min(c, 6)] * c / total for w, c in single.items()}
    unseen = 1 - sum(alone.values())

    def chance(h, w):
        if not before[h]:
            return alone.get(w, unseen)
        followers = [(x, c) for (k, x), c in pairs.items() if k == h]
        left, size = 1 - sum(share[1][min(c, 6)] * c for _, c in followers) / before[h], before[h]
        if left < 1e-9:
            size, left = size + 1, 1 / (size + 1)
        if pairs[h, w]:
            return share[1][min(pairs[h, w], 6)] * pairs[h, w] / size
        return left / (1 - sum(alone[x] for x, _ in followers)) * alone.get(w, unseen)

    for h in ["<s>", "w1", "w2", "unknown"]:
        assert math.isclose(sum(chance(h, w) for w in single) + chance(h, "unknown"), 1, rel_tol=1e-9)
    for i, found in tokens.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].train_tokens) == (not train[i], len(found), total)
        assert got[i].n_known == sum(single[w] > 0 for w in found)
        assert math.isclose(got[i].score, sum(math.log10(chance(h, w)) for h, w in zip(["<s>", *found], found, strict=False)), rel_tol=1e-6)
        base = sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in found)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-6)


def test_toxicity_on_held_out_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    scored = toxicity.scored_documents(spark, root)
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).select("doc_id", "toxic")
    found = {(r.toxic, r.predicted): r["count"] for r in scored.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()}
    assert found.get((0, 1), 0) <= 0.01 * found[0, 0]
    assert found[1, 1] >= 2 * found.get((1, 0), 0)


def test_toxicity_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (1, "!" * 9000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    assert [r.score for r in toxicity.fit_toxicity(docs, labels).score(docs).collect()] == [1.0] * 3
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def keys():
    """Made-up credentials and harmless values."""
    rng = np.random.default_rng(3)
    return ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(80)]


def test_secrets_are_masked_and_the_rest_is_kept(spark, keys):
    texts = [f'réglage token = "{k}" fin' if i % 2 else f"see commit {k} and /var/log/{k[:20]}.log" for i, k in enumerate(keys)]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)] + [(None, None, None), (3, "", "x"), (3, "plain " * 4000, "x")],
                                 "doc_id long, text string, row string")
    masked = secret_scan.mask_secrets(docs)
    assert masked.columns == docs.columns
    got = collections.Counter((r.doc_id, r.text) for r in masked.collect())
    assert got == collections.Counter((r.doc_id, re.sub('(?<=token = ")[0-9a-f]{40}', "[SECRET]", r.text) if r.text else r.text) for r in docs.collect())
    for r in secret_scan.scan(docs, secret_scan.filter_from_corpus(docs)).where("size(secrets) > 0").collect():
        assert [r.row.text[s.start:s.start + s.length] for s in r.secrets] == re.findall("[0-9a-f]{40}", r.row.text)
    assert secret_scan.mask_secrets(docs.limit(0)).collect() == []


def test_kinds_of_credentials(spark, keys):
    # Made-up credentials of each kind, among the findings that the filter learns from.
    secrets = {'db = "postgres://app:{}@db.internal/x"': "s3cr3tPa55", 'password = "{}"': "Tr0ub4dor&3xyz!", "https://{}@github.com/a/b": "ghp_" + keys[0][:36],
               "GET /v1?access_token={}&page=2": keys[1], "Authorization: Bearer {}": f"eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIx{keys[2][:20]}.{keys[3]}_-x"}
    harmless = ["see https://example.org/articles/2024/some-long-title-of-a-page-1", "commit {}", "order 1234567890123456789"]
    texts = [t.format(s) for t, s in secrets.items()] + [t.format(keys[i]) for i in range(4, 60) for t in (harmless[1], 'api_key: "{}"')] + harmless[::2] * 5
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = [r.text for r in secret_scan.mask_secrets(docs).collect()]
    for template in secrets:
        assert template.format("[SECRET]") in masked
    assert sum("[SECRET]" in t for t in masked) == len(secrets) + 56


def test_repeated_rows_keep_their_own_findings(spark, keys, tmp_path):
    spark.createDataFrame([(keys[:60],)], "keys array<string>").write.parquet(str(tmp_path / "rows"))
    docs = spark.read.parquet(str(tmp_path / "rows")).select(F.explode("keys").alias("key")).select(F.format_string('token = "%s"', "key").alias("text"))
    assert [r.text for r in secret_scan.mask_secrets(docs).collect()] == ['token = "[SECRET]"'] * 60


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.normal(size=(900, 16)), np.repeat(rng.normal(size=(1, 16)), 300, axis=0)])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)]
    odd = [(2000, None, 1), (2100, [0.0] * 16, 1), (2200, [float("nan")] * 16, 1), (2300, [None] * 16, 1), (None, [1.0] * 16, 1), (2400, [1.0], 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank int")
    got = collections.defaultdict(list)
    for r in vector_search.search(vectors, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 1200, 100))
    hits = 0
    for q, found in got.items():
        distance = np.sqrt(((data - data[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(data)), distance)) if i != q][:10]
        assert len(found) == 10
        assert all(math.isclose(s, distance[i], abs_tol=1e-12) for i, s in found)
        hits += len({i for i, _ in found} & set(order))
    assert hits >= 0.9 * 10 * len(got)
    assert vector_search.search(vectors.limit(0), F.lit(True)).collect() == []


def test_few_and_outlying_vectors_find_all_neighbours(spark):
    rng = np.random.default_rng(6)
    for data in (rng.normal(size=(8, 64)), np.concatenate([rng.normal(size=(1500, 64)), 5 * rng.normal(size=(20, 64))])):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
        asks = F.col("vec_id") >= (0 if len(data) == 8 else 1500)
        got = collections.defaultdict(list)
        for r in vector_search.search(vectors, asks).collect():
            got[r.query_id].append((r.rank, r.vec_id))
        assert len(got) == (8 if len(data) == 8 else 20)
        for q, found in got.items():
            order = np.argsort(((data - data[q]) ** 2).sum(axis=1))
            assert [i for _, i in sorted(found)] == [i for i in order if i != q][:10]


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    root = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), root).collect() == []
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() <= docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
