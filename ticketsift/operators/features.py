"""Text and categorical features: n-gram counts, vocabulary, IDF, TF-IDF, one-hot, assembly.

Layout. A fitted vocabulary is a table (term, idx, cf, df, idf) whose size is bounded
by ``max_features``, so every task gets a copy of it. Categories are a table
(column_name, category, idx) of any size; Spark chooses the join from it.

A document is counted and weighed where it lies, in Arrow batches: its terms never travel, only its
tokens as one text. Only the totals of each term are grouped across tasks. The result is a compact sparse row per
document (key, indices, values) that every model and scorer reads.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketsift.functions.text import normalize_expr, tokens_expr

SLICE_ROWS = 2048  # documents whose terms are counted at once
BROADCAST_CATEGORIES = 100_000


def normalize_text(df: DataFrame, key: str, text: str, out: str = "normalized") -> DataFrame:
    """Lower-case, compatibility-decompose and drop combining marks."""
    return df.select(key, normalize_expr(text).alias(out))


def tokenize(df: DataFrame, key: str, normalized: str = "normalized", out: str = "tokens") -> DataFrame:
    """Word tokens (runs of 2+ letters, digits or underscores) in text order."""
    return df.select(key, tokens_expr(normalized).alias(out))


def term_bags(df: DataFrame, key: str, text: str | Column, extra: Sequence[str] = ()) -> DataFrame:
    """(key, *extra, bag) where bag holds the tokens of a text, joined by spaces; null without tokens.

    The texts are dealt to tasks by key, since a table may come in few files. Tokens have no spaces, so
    what reads a bag can part them again and count unigrams and bigrams in its own task. That moves
    one short text between processes instead of every term of it.
    """
    t = F.col(text) if isinstance(text, str) else text
    dealt = df.select(key, *extra, t.alias("_text")).repartition(key)
    return dealt.select(key, *extra, F.nullif(F.array_join(tokens_expr(normalize_expr("_text")), " "), F.lit("")).alias("bag"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """Slices of the batches with their cells: row, term and count of each distinct unigram and bigram of a row.

    Cells are sorted by row. Terms are numbers into the slice's own list of terms, which comes last.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, SLICE_ROWS):
            batch = whole.slice(start, SLICE_ROWS)
            tokens = pc.split_pattern(batch.column("bag"), " ")
            lengths = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
            words = tokens.flatten().dictionary_encode()
            codes, known = words.indices.to_numpy(zero_copy_only=False).astype(np.int64), max(len(words.dictionary), 1)
            rows = np.repeat(np.arange(len(tokens)), lengths)
            paired = rows[1:] == rows[:-1]
            pairs, pair = np.unique((codes[:-1] * known + codes[1:])[paired], return_inverse=True)
            bigrams = pc.binary_join_element_wise(words.dictionary.take(pa.array(pairs // known)), words.dictionary.take(pa.array(pairs % known)), " ")
            terms = pa.concat_arrays([words.dictionary, bigrams])
            size = max(len(terms), 1)
            cells, counts = np.unique(np.concatenate([rows * size + codes, rows[1:][paired] * size + len(words.dictionary) + pair]), return_counts=True)
            yield batch, cells // size, cells % size, counts, terms


def term_totals(bags: DataFrame, by: Sequence[str] = (), documents: bool = False) -> DataFrame:
    """(*by, term, cf, df): total count of each term and the number of documents that hold it.

    Every slice is summed before its totals are grouped across tasks. With ``documents`` and no ``by``,
    a row without a term has the number of all documents as df, so that they needn't be read again for it.
    """
    names = [*by, "term"]
    source = bags.select(*by, "bag")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, terms, counts, known in _counted(batches):
            groups = pa.table([batch.column(c) for c in by] or [pa.nulls(len(batch))], names=[*by] or ["all"]).append_column("row", pa.array(np.arange(len(batch))))
            groups = groups.group_by(groups.column_names[:-1], use_threads=False).aggregate([("row", "list")])
            members, size = groups["row_list"].combine_chunks(), max(len(known), 1)
            group = np.empty(len(batch), np.int64)
            group[members.flatten().to_numpy()] = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy())
            cells = group[rows] * size + terms
            df, cf = np.bincount(cells), np.bincount(cells, counts).astype(np.int64)
            found = np.flatnonzero(df)
            if documents:
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.string()), pa.array([0]), pa.array([len(batch)])], names=[*names, "cf", "df"])
            yield pa.RecordBatch.from_arrays([*(groups[c].combine_chunks().take(pa.array(found // size)) for c in by),
                                              known.take(pa.array(found % size)), pa.array(cf[found]), pa.array(df[found])], names=[*names, "cf", "df"])

    fields = [*source.schema.fields[:-1], T.StructField("term", T.StringType()), T.StructField("cf", T.LongType()), T.StructField("df", T.LongType())]
    return source.mapInArrow(total, T.StructType(fields)).groupBy(*names).agg(F.sum("cf").alias("cf"), F.sum("df").alias("df"))


def ngram_counts(bags: DataFrame, key: str) -> DataFrame:
    """One row per document and distinct term with its count; documents without tokens give none."""
    source = bags.select(key, "bag")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, terms, counts, known in _counted(batches):
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows)), known.take(pa.array(terms)), pa.array(counts, pa.int64())], names=[key, "term", "tf"])

    return source.mapInArrow(spread, T.StructType([source.schema[key], T.StructField("term", T.StringType()), T.StructField("tf", T.LongType())]))


def fit_vocabulary(bags: DataFrame, max_features: int) -> DataFrame:
    """The ``max_features`` terms with the highest total count (ties by term), numbered by term.

    ``orderBy().limit()`` plans as a top-k, so each task sends at most ``max_features`` rows to
    the final merge.
    """
    return _commonest(term_totals(bags), max_features)


def _commonest(stats: DataFrame, max_features: int) -> DataFrame:
    return _numbered(stats.orderBy(F.desc("cf"), F.asc("term")).limit(max_features))


def _numbered(top: DataFrame, *extra: str) -> DataFrame:
    return top.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"), "cf", "df", *extra)


def fit_idf(vocab: DataFrame, n_docs: int | Column) -> DataFrame:
    """Smoothed idf = ln((1 + n) / (1 + df)) + 1, with n counting documents without tokens."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return vocab.withColumn("idf", F.log((n + 1.0) / (F.col("df") + 1.0)) + 1.0)


def fit_text_vocabulary(bags: DataFrame, max_features: int) -> DataFrame:
    """Vocabulary with idf fitted on the given documents: (term, idx, cf, df, idf)."""
    top = term_totals(bags, documents=True).orderBy(F.col("term").isNotNull(), F.desc("cf"), F.asc("term")).limit(max_features + 1)
    counted = top.withColumn("n", F.max(F.when(F.col("term").isNull(), F.col("df"))).over(Window.partitionBy()))
    return fit_idf(_numbered(counted.where(F.col("term").isNotNull()), "n"), F.col("n")).drop("n")


def fit_fold_vocabularies(bags: DataFrame, fold: str, folds: int, max_features: int) -> list[DataFrame]:
    """For each fold, the vocabulary with idf fitted on the documents of all other folds.

    Terms are counted once: one grouped pass holds every fold's counts without its own documents.
    """
    def elsewhere(value: Column | str, k: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col(fold) != k, value)), F.lit(0)).cast("long")

    each = range(folds)
    stats = term_totals(bags, [fold]).groupBy("term").agg(
        *[elsewhere(F.col("cf"), k).alias(f"cf_{k}") for k in each], *[elsewhere(F.col("df"), k).alias(f"df_{k}") for k in each]).persist()
    n_docs = bags.agg(*[elsewhere(F.lit(1), k) for k in each]).first()
    found = []
    for k in each:
        own = stats.where(F.col(f"cf_{k}") > 0).select("term", F.col(f"cf_{k}").alias("cf"), F.col(f"df_{k}").alias("df"))
        vocab = fit_idf(_commonest(own, max_features), n_docs[k]).persist()
        vocab.count()
        found.append(vocab)
    stats.unpersist()
    return found


def tfidf_vectors(bags: DataFrame, key: str, vocab: DataFrame, vocab_rows: int,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Sparse unit-length sublinear TF-IDF row per document: (key, *extra, indices, values).

    Every document appears, including those with no known term (empty arrays). The
    vocabulary, of ``vocab_rows`` terms at most, is read once and sent to all tasks.
    """
    return weigh_bags(bags, [key, *extra], vocab.select("term", "idx", "idf").toArrow())


def weigh_bags(bags: DataFrame, keep: Sequence[str], vocab: pa.Table, by: str | None = None) -> DataFrame:
    """(*keep, indices, values) of every bag under the terms of ``vocab`` (term, idx, idf).

    With ``by``, a column of both tables, a bag knows only the terms that share its value there.
    """
    def name(terms: pa.Array, of: pa.Array | None) -> pa.Array:
        return terms if of is None else pc.binary_join_element_wise(of, terms, "\n")

    vocab = vocab.combine_chunks()
    column = {c: vocab[c].combine_chunks().cast(t) for c, t in (("term", pa.string()), ("idx", pa.int32()), ("idf", pa.float64()))}
    known = name(column["term"], vocab[by].combine_chunks() if by else None)
    shared = bags.sparkSession.sparkContext.broadcast((known, column["idx"].to_numpy(), column["idf"].to_numpy()))
    source = bags.select(*keep, "bag")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, idx, idf = shared.value
        for batch, rows, terms, counts, names in _counted(batches):
            if by:
                group = batch.column(by).dictionary_encode(null_encoding="encode")
                pairs, terms = np.unique(group.indices.to_numpy()[rows] * len(names) + terms, return_inverse=True)
                names = name(names.take(pa.array(pairs % max(len(names), 1))), group.dictionary.take(pa.array(pairs // max(len(names), 1))))
            place = pc.fill_null(pc.index_in(names, value_set=known), -1).to_numpy(zero_copy_only=False)[terms]
            hit = place >= 0
            place, rows, counts = place[hit], rows[hit], counts[hit]
            order = np.lexsort((idx[place], rows))
            place = place[order]
            raw = (np.log(counts[order]) + 1.0) * idf[place]
            length = np.sqrt(np.bincount(rows, raw * raw, batch.num_rows))
            ends = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(idx[place])),
                                              pa.ListArray.from_arrays(ends, pa.array(raw / length[rows]))], names=[*keep, "indices", "values"])

    return source.mapInArrow(weigh, T.StructType([*source.schema.fields[:-1], T.StructField("indices", T.ArrayType(T.IntegerType())),
                                                  T.StructField("values", T.ArrayType(T.DoubleType()))]))


def tfidf_long(vectors: DataFrame, key: str) -> DataFrame:
    """(key, idx, weight): one row per document and known term."""
    return vectors.select(key, F.inline(F.arrays_zip(F.col("indices").alias("idx"), F.col("values").alias("weight"))))


def fit_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, category, idx): sorted distinct values per column, columns in the given order."""
    order = {c: i for i, c in enumerate(columns)}
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([], list(columns), "column_name", "category")
            .where(F.col("category").isNotNull()).distinct())
    pos = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    return long.select("column_name", "category",
                       (F.row_number().over(Window.orderBy(pos[F.col("column_name")], "category")) - 1)
                       .cast("int").alias("idx"))


def one_hot(df: DataFrame, key: str, categories: DataFrame, columns: Sequence[str], cat_rows: int,
            offset: int = 0) -> DataFrame:
    """(key, column_name, category, idx, value=1.0) for values seen at fitting; unseen give no row."""
    cats = categories
    long = (df.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
            .unpivot([key], list(columns), "column_name", "category"))
    return (long.join(cats, ["column_name", "category"])
            .select(key, "column_name", "category", (F.col("idx") + offset).cast("int").alias("idx"),
                    F.lit(1.0).alias("value")))


def assemble_vectors(text_vectors: DataFrame, key: str, categories: DataFrame, columns: Sequence[str], cat_rows: int,
                     vocab_size: int) -> DataFrame:
    """Append the one-hot block (idx shifted by the vocabulary size) to each text vector.

    ``text_vectors`` holds the (filled) category columns too, which the result replaces by their
    places. Each is looked up by its value, so no row is regrouped by its key, and none is moved
    unless the table of ``cat_rows`` categories is too large to send to every task.
    """
    rows = text_vectors
    for c in columns:
        own = categories.where(F.col("column_name") == c).select(
            F.col("category").alias(f"_value_{c}"), (F.col("idx") + vocab_size).cast("int").alias(f"_place_{c}"))
        rows = rows.join(F.broadcast(own) if cat_rows <= BROADCAST_CATEGORIES else own, F.col(c).cast("string") == F.col(f"_value_{c}"), "left")
    places = F.array_sort(F.array_compact(F.array(*[F.col(f"_place_{c}") for c in columns])))
    return rows.select(
        key, *[c for c in text_vectors.columns if c not in (key, "indices", "values", *columns)],
        F.concat("indices", places).alias("indices"),
        F.concat("values", F.transform(places, lambda _: F.lit(1.0))).alias("values"))


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, n_c, weight = n / (K * n_c)) over rows with a non-null label."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).cast("long").alias("n_c"))
    w = Window.partitionBy()
    return counts.select("label", "n_c",
                         (F.sum("n_c").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_c"))).alias("weight"))
