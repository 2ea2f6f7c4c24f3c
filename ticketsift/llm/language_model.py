"""Katz back-off: word-pair probabilities with Good-Turing discounts.

A token seen after its predecessor gets its discounted share of the predecessor's
followers. Otherwise the model backs off: the share that discounting left over is spread over the
other tokens in proportion to their own discounted frequency, and the share left over there
belongs to tokens never seen. Every back-off weight is normalised exactly, so the
probabilities after any token sum to one.

Documents are dealt to blocks. A block sends each distinct token and pair once, with its
count, to the range of hashes it falls in. The totals come back as a stored table, partitioned by
block, that holds only what the block can't know by itself. Sums for the back-off weights
travel the same way, and each block then scores its documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketsift.llm.arrow_text import hash_strings, split_words
from ticketsift.llm.gap_code import decode_counts, decode_gaps, encode_counts, encode_gaps
from ticketsift.llm.places import add_place
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

BLOCK_ROWS = 2048
KEY_BITS = 56
PAIR_BITS = 48  # far more pairs than tokens travel; one in a million may share a key with another
DISCOUNTED = 5  # counts up to this are discounted
END, BEGIN = 0x6E64, 0x626567696E  # stand for the end and the start of a text among word hashes
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SUMMARY = ["once", "twice", "thrice", "four", "five", "six", "distinct", "total"]


class TextBlock:
    """The tokens of some documents: distinct tokens and pairs, with their counts in training texts."""

    def __init__(self, texts: pa.Array, train: np.ndarray):
        codes, offsets, dictionary = split_words(pc.ascii_lower(texts))
        docs = len(offsets) - 1
        hashes = np.concatenate([hash_strings(dictionary), np.array([END, BEGIN], np.uint64)])
        self.offsets = offsets + np.arange(docs + 1)
        tokens = np.full(len(codes) + docs, len(dictionary), np.int64)
        self.doc_of = np.repeat(np.arange(docs), np.diff(self.offsets))
        tokens[np.arange(len(codes)) + np.repeat(np.arange(docs), np.diff(offsets))] = codes
        before = np.concatenate([[0], tokens[:-1]])[:len(tokens)]
        before[self.offsets[:-1]] = len(dictionary) + 1
        learned = train[self.doc_of]
        self.token_keys, spot = np.unique((hashes >> np.uint64(64 - KEY_BITS)).astype(np.int64), return_inverse=True)
        self.token, self.context = spot[tokens], spot[before]
        self.token_counts = np.bincount(self.token[learned], minlength=len(self.token_keys))
        self.token_counts[spot[-1]] = train.sum()  # the start of a text precedes as many tokens
        self.start = spot[-1]
        pairs = ((hashes[before] * MULTIPLIER + hashes[tokens]) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)
        self.pair_keys, first, self.pair = np.unique(pairs, return_index=True, return_inverse=True)
        self.pair_counts = np.bincount(self.pair[learned], minlength=len(self.pair_keys))
        self.pair_token, self.pair_context = self.token[first], self.context[first]


def _send(ranges: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for number in np.unique(blocks):
                rows = batch.filter(pa.array(blocks == number))
                block = TextBlock(rows["text"], rows["train"].to_numpy(zero_copy_only=False))
                out = []
                for order, bits, keys, counts in ((0, KEY_BITS, block.token_keys, block.token_counts),
                                                  (1, PAIR_BITS, block.pair_keys, block.pair_counts)):
                    place = keys // -(-(1 << bits) // ranges)
                    starts = np.flatnonzero(np.diff(place, prepend=-1))
                    for a, b in zip(starts, [*starts[1:], len(keys)], strict=True):
                        out.append((order * ranges + int(place[a]), int(number), int(b - a), *encode_gaps(keys[a:b]), encode_counts(counts[a:b])))
                yield pa.RecordBatch.from_pandas(pd.DataFrame(out, columns=["range", "block", "count", "width", "unary", "low", "counts"]),
                                                 schema=SENT, preserve_index=False)
    return send


SENT = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("count", pa.int64()), ("width", pa.int64()),
                  ("unary", pa.binary()), ("low", pa.binary()), ("counts", pa.binary())])
SENT_DDL = "range long, block long, count long, width long, unary binary, low binary, counts binary"
START_KEY = BEGIN >> (64 - KEY_BITS)


def _whole_blocks(sent: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each block with its keys, in order, and their counts."""
    for number, parts in sent.groupby("block"):
        keys = [decode_gaps(*r) for r in parts[["count", "width", "unary", "low"]].itertuples(index=False)]
        counts = [decode_counts(c) for c in parts["counts"]]
        if len(keys) > 1:
            together, where = np.unique(np.concatenate(keys), return_inverse=True)
            keys, counts = [together], [np.bincount(where, np.concatenate(counts), len(together)).astype(np.int64)]
        yield number, keys[0], counts[0]


def _total(ranges: int):
    """Totals of one range of keys, with the parts of a block that came in several batches put together. A block hears of a pair only if the total differs from its own count,
    and of a token only if other blocks have it too.

    ``mine`` marks, of the blocks that hear of a key, the one that answers for it later; if
    a block's own count is the total, that block does, and no other is marked.
    """
    def total(sent: pd.DataFrame) -> pd.DataFrame:
        numbers, lists, own = zip(*_whole_blocks(sent), strict=True)
        sizes = np.cumsum([0, *map(len, lists)])
        keys, where = np.unique(np.concatenate(lists), return_inverse=True)
        own = np.concatenate(own)
        totals = np.bincount(where, own, len(keys)).astype(np.int64)
        holder = np.full(len(keys), len(where))
        np.minimum.at(holder, where, np.where(own == totals[where], -1 - np.arange(len(where)), np.arange(len(where))))
        mine = holder[where] == np.arange(len(where))
        spread = np.bincount(where, minlength=len(keys)) > 1
        told_of = (spread & (totals > 0))[where] if sent["range"].iloc[0] < ranges else totals[where] != own
        rows, real = [], totals[keys != START_KEY] if sent["range"].iloc[0] < ranges else totals
        counted = [int((real == r).sum()) for r in range(1, DISCOUNTED + 2)] + [int((real > 0).sum()), int(real.sum())]
        for k, (block, a, b) in enumerate(zip(numbers, sizes[:-1], sizes[1:], strict=True)):
            told = np.flatnonzero(told_of[a:b])
            found = where[a:b][told]
            rows.append((sent["range"].iloc[0] // ranges, block, len(told), *encode_gaps(keys[found]), encode_counts(totals[found]),
                         np.packbits(mine[a:b][told]).tobytes(), *(counted if k == 0 else [0] * len(counted))))
        return pd.DataFrame(rows, columns=["order", "block", "count", "width", "unary", "low", "counts", "mine", *SUMMARY])
    return total


TOTALS_DDL = ("order long, block long, count long, width long, unary binary, low binary, counts binary, mine binary, "
              + ", ".join(f"{name} long" for name in SUMMARY))


def discounts(of_count: list[int]) -> np.ndarray:
    """The factor for each count from 0 to ``DISCOUNTED`` + 1.

    ``of_count[r - 1]`` tells how many distinct items occur r times. Counts up to a cut-off get Good-Turing estimates,
    larger ones are trusted: their factor is 1. The cut-off is the largest, up to ``DISCOUNTED``, whose factors all lie
    in (0, 1). Only if there is none, as in a corpus without rare items, does each count lose the same constant.
    """
    n = [0, *of_count]
    for cut in range(DISCOUNTED, 1, -1):
        rest = (cut + 1) * n[cut + 1] / max(n[1], 1)
        if all(n[1:cut + 1]) and rest < 1:
            factors = [((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) for r in range(1, cut + 1)]
            if 0 < min(factors) and max(factors) < 1:
                return np.array([0.0, *factors, *[1.0] * (DISCOUNTED + 1 - cut)])
    constant = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    return np.concatenate([[0.0], 1 - constant / np.arange(1, DISCOUNTED + 1), [1.0]])


class Model:
    """What every task needs besides its block's tables: totals and discounts."""

    def __init__(self, tokens: dict, pairs: dict):
        self.total, self.distinct = tokens["total"], tokens["distinct"]
        self.token_factor = discounts([tokens[k] for k in SUMMARY[:6]])
        self.pair_factor = discounts([pairs[k] for k in SUMMARY[:6]])
        lost = sum((1 - self.token_factor[r]) * r * tokens[SUMMARY[r - 1]] for r in range(1, DISCOUNTED + 1))
        # Without rare tokens nothing is left over; one more occurrence then stands for all unseen tokens.
        self.size = self.total + (0 if lost > 0 else 1)
        self.unseen = (lost if lost > 0 else 1) / self.size if self.total else 1.0

    def token_probability(self, counts: np.ndarray) -> np.ndarray:
        known = self.token_factor[np.minimum(counts, DISCOUNTED + 1)] * counts / max(self.size, 1)
        return np.where(counts > 0, known, self.unseen)

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return self.pair_factor[np.minimum(counts, DISCOUNTED + 1)] * counts


def _learn(block: TextBlock, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Put the totals of all blocks in place of the block's own counts.

    Tells which pairs this block answers for, and which tokens other blocks have too.
    """
    mine, shared, marked = block.pair_counts > 0, np.zeros(len(block.token_keys), bool), [np.empty(0, np.int64)]
    for r in answers:
        keys, totals = decode_gaps(r["count"], r["width"], r["unary"], r["low"]), decode_counts(r["counts"])
        if r["order"]:
            at = np.searchsorted(block.pair_keys, keys)
            block.pair_counts[at], mine[at] = totals, False
            marked.append(at[np.unpackbits(np.frombuffer(r["mine"], np.uint8))[:len(keys)].astype(bool)])
        else:
            at = np.searchsorted(block.token_keys, keys)
            block.token_counts[at], shared[at] = totals, True
    mine[np.concatenate(marked)] = True
    return mine & (block.pair_counts > 0), shared


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block as one compressed value, since texts are most of what is exchanged."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        numbers, packed = np.unique(blocks), []
        for number in numbers:
            rows, out = batch.filter(pa.array(blocks == number)).select(["id", "text", "train"]), pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(rows)
            packed.append(out.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(packed, pa.binary())], ["block", "docs"])


def _open(rows: pa.Table) -> tuple[pa.Table, TextBlock, np.ndarray, np.ndarray]:
    """A block's documents and what ``_learn`` makes of them, from its rows of both kinds."""
    docs = pa.concat_tables([pa.ipc.open_stream(part.as_buffer()).read_all() for part in rows["docs"].drop_null()]).combine_chunks()
    block = TextBlock(pa.concat_arrays(docs["text"].chunks), docs["train"].to_numpy())
    return docs, block, *_learn(block, rows["totals"].drop_null().to_pylist())


def _follower_sums(block: TextBlock, model: Model, mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token as context, the shares of the followers that this block answers for."""
    context, size = block.pair_context[mine], len(block.token_keys)
    alone = model.token_probability(block.token_counts[block.pair_token[mine]])
    return (np.bincount(context, model.discounted(block.pair_counts[mine]), size).astype(float),
            np.bincount(context, alone, size).astype(float))


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model learned from the rows where ``train`` holds.

    Words are lower-cased in A-Z, and each text ends with an end token. Returns the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (single tokens with half a count added to each, unseen ones as one kind)
    and ``score``. A null text counts as empty and has the end token only; a null condition
    counts as held out. Rows that repeat are scored and counted like any other.
    """
    folder = f"{shared_dir(docs.sparkSession)}/language-model-{uuid.uuid4().hex}"
    placed = add_place(docs.withColumn("learn from it", F.coalesce(train, F.lit(False))))
    row = F.col("row")
    texts = placed.select(
        row[id_col].alias("id"), F.coalesce(row[text_col], F.lit("")).alias("text"), row["learn from it"].alias("train"),
        F.xxhash64("file", F.floor(F.col("at") / BLOCK_ROWS)).alias("block"))
    ranges = max(1, -(-docs.count() // BLOCK_ROWS))
    sent = texts.select("text", "train", "block").mapInArrow(_send(ranges), SENT_DDL)
    sent.groupBy("range").applyInPandas(_total(ranges), TOTALS_DDL).write.partitionBy("order").parquet(folder)
    totals = docs.sparkSession.read.schema(TOTALS_DDL).parquet(folder)
    summary = {r["order"]: r.asDict() for r in totals.groupBy("order").agg(*[F.sum(c).alias(c) for c in SUMMARY]).collect()}
    nothing = dict.fromkeys(SUMMARY, 0)
    model = Model(summary.get(0, nothing), summary.get(1, nothing))
    answers = totals.where("count > 0").select("block", F.struct("order", "count", "width", "unary", "low", "counts", "mine").alias("totals"))
    packed = texts.mapInArrow(_pack, "block long, docs binary")
    blocks = packed.unionByName(answers, allowMissingColumns=True).groupBy("block")

    def sum_followers(rows: pa.Table) -> pa.Table:
        """Sums for contexts that other blocks have too, and which of them this block wants to hear of.

        Only a pair never seen in training needs its context's sums; and so do contexts whose
        pairs here are all frequent, since discounting may have left them nothing.
        """
        _, block, mine, shared = _open(rows)
        given, lower = _follower_sums(block, model, mine)
        size, totals = len(block.token_keys), block.pair_counts
        present, answers, unseen, rare = (np.bincount(block.pair_context[flag], minlength=size) > 0 for flag in (
            totals >= 0, mine, totals == 0, (totals > 0) & (model.discounted(totals) < totals)))
        wanted = present & (unseen | ~rare)
        sent = np.flatnonzero(shared & (wanted | answers))
        return pa.table({"block": np.full(len(sent), rows["block"][0].as_py()), "context": block.token_keys[sent],
                         "given": given[sent], "lower": lower[sent], "wanted": wanted[sent]})

    parts = blocks.applyInArrow(sum_followers, "block long, context long, given double, lower double, wanted boolean")
    everywhere = Window.partitionBy("context")
    sums = (parts.select("block", "context", F.sum("given").over(everywhere).alias("given"),
                         F.sum("lower").over(everywhere).alias("lower"), "wanted").where("wanted").drop("wanted"))

    def score(rows: pa.Table, sums: pa.Table) -> pa.Table:
        docs, block, mine, _ = _open(rows)
        given, lower = _follower_sums(block, model, mine)
        at = np.searchsorted(block.token_keys, sums["context"].to_numpy())
        given[at], lower[at] = sums["given"].to_numpy(), sums["lower"].to_numpy()
        return _scores(docs, block, model, given, lower)

    return blocks.cogroup(sums.groupBy("block")).applyInArrow(score, (
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
        ).withColumnRenamed("id", id_col)


def pair_probability(model: Model, pairs: np.ndarray, before: np.ndarray, alone: np.ndarray, given: np.ndarray,
                     lower: np.ndarray) -> np.ndarray:
    """Probability of tokens after their contexts.

    ``pairs`` and ``before`` are counts of the pair and of its context, ``alone`` is the
    token's own probability; ``given`` and ``lower`` are what all followers seen after the context have of
    its count (discounted) and of the tokens' own probabilities. If discounting leaves a
    context nothing, one more occurrence stands for all followers never seen.
    """
    left = before - given
    size = np.where(left > 1e-9 * before, before, before + 1.0)
    left = np.where(left > 1e-9 * before, left, 1.0)
    back = left / np.maximum(size, 1.0) / np.maximum(1.0 - lower, 1e-300)
    return np.where(before == 0, alone, np.where(pairs > 0, model.discounted(pairs) / np.maximum(size, 1.0), back * alone))


def _scores(docs: pa.Table, block: TextBlock, model: Model, given: np.ndarray, lower: np.ndarray) -> pa.Table:
    counts = block.token_counts
    alone = model.token_probability(counts)[block.pair_token]
    context = block.pair_context
    chance = np.log10(pair_probability(model, block.pair_counts, counts[context], alone, given[context], lower[context]))
    base = np.log10((counts + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
    lengths = np.diff(block.offsets)
    per_doc = [np.add.reduceat(v, block.offsets[:-1]) for v in (chance[block.pair], base[block.token], (counts > 0)[block.token].astype(np.int64))]
    return pa.table({"id": docs["id"], "held_out": pc.invert(docs["train"]), "n_tokens": lengths, "n_known": per_doc[2],
                     "train_tokens": np.full(len(lengths), model.total), "base_score": per_doc[1], "score": per_doc[0]})


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by the checksum of the id, is held out of training."""
    docs = read_table(spark, root, "documents")
    return score_texts(docs, F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 5, F.lit(0)) != 1)
