"""Toxicity scores from boosted trees over a few dense features, calibrated to probabilities.

Insults differ between languages and are inflected, so the lexicon is learned: word beginnings that
occur in many different surroundings of toxic texts and hardly ever elsewhere. Copies of
one text repeat their surroundings and therefore count once. A text's features are densities
of such words, how often the reader is addressed near them, and rates of capitals,
punctuation and disguised spelling. Lexicon, trees and calibration each learn from rows of
their own, so none of them trusts what an earlier step has memorised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.arrow_text import hash_strings, slice_texts, split_words
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

LABEL_ROWS = 24_000  # labelled rows that the classifier learns from, chosen by a hash of their id
LEXICON_SIZE = 5_000
STEM_LENGTHS = (4, 5, 6, 8)
NEAR_WORDS = 5
# Forms of "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "deinen", "deiner", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros"]
# Digits and signs that stand in for letters of similar shape.
DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "@": "a", "$": "s"}
FEATURES = ["lexicon_share", "lexicon_words", "distinct_lexicon_words", "addressed_share", "second_person_share", "capital_share",
            "shouted_share", "mark_share", "exclamation_share", "disguised_share", "disguised_lexicon_share", "words"]


def plain_words(words: pa.Array) -> pa.Array:
    """Words in lower case with disguises undone and everything but letters removed."""
    words = pc.utf8_lower(words)
    for sign, letter in DISGUISE.items():
        words = pc.replace_substring(words, sign, letter)
    return pc.replace_substring_regex(words, r"[^\p{L}]+", "")


def word_stems(plain: pa.Array) -> list[pa.Array]:
    """Each word's beginnings of several lengths and the word itself; null where a word is shorter."""
    length = pc.utf8_length(plain)
    stems = [pc.if_else(pc.greater_equal(length, n), pc.utf8_slice_codeunits(plain, 0, n), None) for n in STEM_LENGTHS]
    return [*stems, pc.if_else(pc.greater_equal(length, min(STEM_LENGTHS)), plain, None)]


def learn_lexicon(texts: DataFrame, least_surroundings: int = 4, least_odds: float = 150.0) -> list[str]:
    """Stems that mark toxic texts, from the columns ``text`` and ``toxic`` (0 or 1)."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slice_texts(batch["text"]):
                codes, offsets, dictionary = split_words(part)
                toxic = np.repeat(batch["toxic"].to_numpy()[done:done + len(part)], np.diff(offsets)) > 0
                done += len(part)
                hashes = np.append(hash_strings(dictionary), np.uint64(0))
                around = np.concatenate([[-1], codes, [-1]])
                context = (hashes[around[:-2]] * np.uint64(31) + hashes[around[2:]]).view(np.int64)
                for stems in word_stems(plain_words(dictionary)):
                    coded = stems.dictionary_encode()
                    stem = pc.fill_null(coded.indices, -1).to_numpy()[codes]
                    frame = pd.DataFrame({"stem": stem, "context": np.where(toxic, context, 0), "toxic": toxic})[stem >= 0]
                    frame = frame.groupby(["stem", "context", "toxic"], as_index=False).size()
                    yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(frame["stem"])), pa.array(frame["context"]),
                                                      pa.array(frame["toxic"]), pa.array(frame["size"])], ["stem", "context", "toxic", "uses"])

    seen = texts.mapInArrow(emit, "stem string, context long, toxic boolean, uses long")
    stems = seen.groupBy("stem").agg(F.count_distinct(F.when(F.col("toxic"), F.col("context"))).alias("bad"),
                                     F.coalesce(F.sum(F.when(~F.col("toxic"), F.col("uses"))), F.lit(0)).alias("good"))
    share = texts.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    odds = (F.col("bad") + 0.5) / (F.col("good") + 0.5) * ((1 - share) / max(share, 1e-9))
    best = stems.where((F.col("bad") >= least_surroundings) & (odds >= least_odds)).orderBy(F.desc("bad"), "stem").limit(LEXICON_SIZE)
    return [r["stem"] for r in best.select("stem").collect()]


def features(texts: pa.Array, lexicon: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a text without words has zeros only."""
    codes, offsets, words = split_words(texts)
    count, docs = np.diff(offsets), len(texts)
    lower = pc.utf8_lower(words)
    known = pa.array(lexicon, pa.string())
    bad = np.zeros(len(words), bool)
    for stems in word_stems(plain_words(words)):
        bad |= pc.is_in(stems, value_set=known).to_numpy(zero_copy_only=False)

    def flags(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

    def counts(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(words, pattern).to_numpy(zero_copy_only=False)

    second = pc.is_in(pc.replace_substring_regex(lower, r"[^\p{L}]+", ""), value_set=pa.array(SECOND_PERSON)).to_numpy(zero_copy_only=False)
    disguised = flags(r"\p{L}[^\p{L}\s.,;:!?'’-]+\p{L}|\p{L}[0-9@$#*%&]+$")
    shouted = flags(r"^\P{L}*\p{Lu}{2,}\P{L}*$")
    doc = np.repeat(np.arange(docs), count)
    hit = bad[codes]
    near = np.zeros(len(codes) + 1, np.int64)  # words that have an address within reach
    at = np.flatnonzero(second[codes])
    np.add.at(near, np.maximum(at - NEAR_WORDS, offsets[:-1][doc[at]]), 1)
    np.add.at(near, np.minimum(at + NEAR_WORDS + 1, offsets[1:][doc[at]]), -1)
    addressed = np.cumsum(near[:-1]) > 0
    letters = pc.utf8_length(words).to_numpy(zero_copy_only=False)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc, values, docs)

    found = np.unique(np.stack([doc[hit], codes[hit]]), axis=1)[0] if hit.any() else np.empty(0, np.int64)
    each, size = np.maximum(count, 1), np.maximum(total(letters[codes]), 1)
    return np.stack([total(hit) / each, np.minimum(total(hit), 50), np.minimum(np.bincount(found, minlength=docs), 50),
                     total(hit & addressed) / each, total(second[codes]) / each, total(counts(r"\p{Lu}")[codes]) / size,
                     total(shouted[codes]) / each, total(counts(r"[[:punct:]]")[codes]) / size, total(counts("!")[codes]) / size,
                     total(disguised[codes]) / each, total((bad & disguised)[codes]) / each, np.log1p(count)], axis=1)


class ToxicityModel:
    """A fitted lexicon, trees and calibration; without usable labels a constant."""

    def __init__(self, lexicon: list[str], trees, curve, constant: float = 0.0):
        self.lexicon, self.trees, self.curve, self.constant = lexicon, trees, curve, constant

    def _margin(self, docs: DataFrame, text: Column) -> DataFrame:
        lexicon = self.lexicon

        @F.arrow_udf("array<double>")
        def describe(texts: pa.Array) -> pa.Array:
            rows = np.concatenate([np.empty((0, len(FEATURES))), *(features(part, lexicon) for part in slice_texts(texts))])
            return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))

        return docs.withColumn("features", array_to_vector(describe(F.coalesce(text, F.lit("")))))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``row`` (all columns of ``docs`` as a struct) and ``score``, from 0 to 1. Null texts count as empty."""
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.constant))
        margins = self.trees.transform(self._margin(rows, F.col("row")[text_col]))
        margins = margins.select("row", vector_to_array("probability")[1].alias("chance"))
        return self.curve.transform(margins).select("row", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None, label_rows: int = LABEL_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) covers.

    ``train`` is a condition on ``labels``. At most ``label_rows`` labelled rows are used. An id
    with several labels is toxic if one says so; rows without an id or a label are left out. If the
    labels hold a single class, every text gets that class's share as its score.
    """
    shared_dir(docs.sparkSession)
    usable = labels.where(F.lit(True) if train is None else train).where("doc_id is not null and toxic is not null")
    picked = (usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(label_rows))  # this bound makes the broadcast safe
    known = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id")
             .select("text", "toxic", (F.pmod(F.xxhash64(F.col("doc_id"), F.lit("fold")), F.lit(20))).alias("fold")).checkpoint())
    bad, rows = known.agg(F.sum("toxic"), F.count("*")).first()
    if not bad or bad == rows:
        return ToxicityModel([], None, None, float(bool(bad)))
    model = ToxicityModel(learn_lexicon(known.where("fold < 10").select("text", "toxic")), None, None)
    described = model._margin(known.where("fold >= 10"), F.col("text")).select("features", F.col("toxic").cast("double").alias("label"), "fold").checkpoint()
    if described.where("fold < 17").select("label").distinct().count() < 2:
        return ToxicityModel([], None, None, bad / rows)
    model.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=2, seed=5).fit(described.where("fold < 17"))
    held = described.where("fold >= 17") if described.where("fold >= 17").select("label").distinct().count() == 2 else described
    chances = model.trees.transform(held).select(vector_to_array("probability")[1].alias("chance"), "label")
    model.curve = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(chances)
    return model


def not_held_out(doc_id: Column) -> Column:
    """Four fifths of the ids, chosen by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5, F.lit(1)) != 0


def toxicity_model(spark: SparkSession, root: str) -> ToxicityModel:
    """The model that the labels outside the held-out fifth give."""
    return fit_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), not_held_out(F.col("doc_id")))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by labels outside the held-out fifth."""
    scored = toxicity_model(spark, root).score(read_table(spark, root, "documents").select("doc_id", "text"))
    return scored.select("row.doc_id", (~not_held_out(F.col("row.doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
