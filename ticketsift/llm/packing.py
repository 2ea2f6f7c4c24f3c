"""Packing tokenised documents into as few sequences of fixed length as possible.

Pieces are dealt to groups at random, and each group is packed in one task: a best-fit start,
then local search. It fills the fullest unfilled sequences from the emptiest by moving pieces or
swapping them one for one or two for one. Every step raises the sum of squared fills, so
the search ends, and sequences that lose all their pieces are saved.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.bpe import encode_text, load_tokenizer
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table

GROUP_PIECES = 16_384


class Packer:
    """Bins of pieces, with an index of the pieces in unfilled bins by their size."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.sizes, self.capacity = [int(s) for s in sizes], capacity
        self.bin_of = [-1] * len(self.sizes)
        self.members: list[set[int]] = []
        self.gaps: list[int] = []
        self.holders: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.present = 0  # bit s: an unfilled bin has a piece of size s

    def best_fit(self) -> None:
        """Put pieces, largest first, where they leave the least room."""
        free, by_gap = 0, [[] for _ in range(self.capacity + 1)]
        for piece in sorted(range(len(self.sizes)), key=lambda p: -self.sizes[p]):
            size = self.sizes[piece]
            fitting = free >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                place = by_gap[gap].pop()
                if not by_gap[gap]:
                    free ^= 1 << gap
            else:
                gap, place = self.capacity, len(self.members)
                self.members.append(set())
                self.gaps.append(gap)
            self.members[place].add(piece)
            self.bin_of[piece] = place
            self.gaps[place] = gap - size
            if not by_gap[gap - size]:
                free |= 1 << (gap - size)
            by_gap[gap - size].append(place)

    def _list(self, place: int, on: bool) -> None:
        for piece in self.members[place]:
            size = self.sizes[piece]
            if on:
                self.holders[size].add(piece)
                self.present |= 1 << size
            else:
                self.holders[size].discard(piece)
                if not self.holders[size]:
                    self.present &= ~(1 << size)

    def _offer(self, place: int, above: int, upto: int) -> int | None:
        """The largest piece with ``above < size <= upto`` in an emptier bin, from the emptiest that has one."""
        sizes = self.present & ((1 << (min(upto, self.capacity) + 1)) - 1)
        while sizes and (size := sizes.bit_length() - 1) > above:
            piece = max(self.holders[size], key=lambda p: self.gaps[self.bin_of[p]])
            if self.gaps[self.bin_of[piece]] >= self.gaps[place]:
                return piece
            sizes ^= 1 << size
        return None

    def _improve(self, place: int) -> bool:
        """Fill one bin by its best step: take a piece in, and give none, one or two for it."""
        gap, own = self.gaps[place], sorted(self.members[place], key=lambda p: self.sizes[p])
        gives = [(), *((p,) for p in own), *((p, q) for i, p in enumerate(own) for q in own[:i])]
        best = None
        for give in gives:
            given = sum(self.sizes[p] for p in give)
            piece = self._offer(place, given + (best[0] if best else 0), given + gap)
            if piece is not None:
                best = (self.sizes[piece] - given, piece, give)
                if best[0] == gap:
                    break
        if best is None:
            return False
        gain, piece, give = best
        donor = self.bin_of[piece]
        self._list(donor, False)
        self.members[donor] = self.members[donor] - {piece} | set(give)
        self.members[place] = self.members[place] - set(give) | {piece}
        for p in give:
            self.bin_of[p] = donor
        self.bin_of[piece] = place
        self.gaps[donor] += gain
        self.gaps[place] -= gain
        self._list(donor, True)
        return True

    def search(self) -> None:
        """Local search over the unfilled bins, fullest first, until no step is left or the bins can't be fewer."""
        least = -(-sum(self.sizes) // self.capacity)
        unfilled = sorted((b for b, g in enumerate(self.gaps) if g), key=lambda b: self.gaps[b])
        for place in unfilled:
            self._list(place, True)
        used = len(self.members)
        for place in unfilled:
            if used <= least:
                break
            self._list(place, False)  # from here on a receiver, not a donor
            while self.gaps[place] and self.members[place] and self._improve(place):
                pass
            used = sum(map(bool, self.members)) if self.gaps[place] == 0 else used


def pack_sizes(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin number for each piece; no bin holds more than ``capacity``."""
    packer = Packer(sizes, capacity)
    packer.best_fit()
    packer.search()
    return np.array(packer.bin_of, np.int64)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Offsets in a sequence follow each other without gaps from 0. All other columns pass
    through. Sequence numbers are unique but not consecutive.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    names = pieces.columns

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        place = pack_sizes(group["length"].to_numpy(), capacity)
        group = group.assign(sequence_id=group["group"] * (1 << 32) + place)
        return group.assign(offset=group["length"].groupby(place).cumsum() - group["length"])[[*names, "sequence_id", "offset"]]

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long", "offset long"])
    return (pieces.withColumn("group", F.floor(F.rand(17) * groups).cast("long"))
            .groupBy("group").applyInPandas(pack_group, schema))


def cut_documents(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token ids of each text and ``end_id``, as pieces of at most ``capacity`` ids.

    Returns the id column, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (binary, little-endian 32-bit integers). Only longer documents
    are cut, into full pieces; their first piece takes what is left over. Null texts count as empty.
    """
    ids = encode_text(docs[text_col], definition, end_id)
    counted = docs.select(docs[id_col], ids.alias("all_ids")).withColumn("total", (F.octet_length("all_ids") / 4).cast("long"))
    first = F.col("total") - (F.ceil(F.col("total") / capacity) - 1) * capacity
    starts = F.concat(F.array(F.lit(0).cast("long")),
                      F.when(F.col("total") > capacity, F.sequence(first, F.col("total") - capacity, F.lit(capacity).cast("long")))
                      .otherwise(F.array().cast("array<long>")))
    pieces = counted.select(id_col, "all_ids", "total", F.posexplode(starts).alias("piece", "start"), first.alias("first"))
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(capacity)
    return pieces.select(id_col, "piece", "start", length.cast("long").alias("length"),
                         F.substring("all_ids", (4 * F.col("start") + 1).cast("int"), (4 * length).cast("int")).alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_texts(read_table(spark, root, "documents"))


def pack_texts(docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for the byte-level tokenizer."""
    definition = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = cut_documents(docs, definition, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)
