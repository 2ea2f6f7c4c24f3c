"""Byte-pair encoding and decoding by forced boundaries.

Encoding merges neighbouring pieces into longer vocabulary entries. A pair of bytes that
occurs inside no entry can never be merged across, so the text may be cut there and the
fragments encoded on their own. Real text has few distinct fragments: a task encodes each once,
and the ids are put together again with array operations.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm.arrow_text import ragged_take, slice_texts
from ticketsift.sources.tables import read_table

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
MARKS = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
KNOWN_BYTES = 8 << 20  # of fragments and ids remembered between slices; others are encoded again


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the other bytes follow from code
    point 256 on.
    """
    plain = {b for b in range(256) if chr(b).isprintable() and b != 32}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentCodec:
    """Encodes and decodes Arrow arrays of texts with one tokenizer definition (its JSON text)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        suffix = parts["model"].get("end_of_word_suffix") or ""
        added = {t["id"]: t["content"] for t in parts["added_tokens"]}
        names = {i: t for t, i in parts["model"]["vocab"].items()} | added
        alphabet = byte_alphabet()
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.joins_bytes = bool(parts["decoder"])
        raw = [t.encode() if i in added else bytes(alphabet[c] for c in (t.removesuffix(suffix) if suffix else t))
               for i, t in sorted(names.items())]
        self.ends = np.cumsum([0, *map(len, raw)])
        self.raw = np.frombuffer(b"".join(raw), np.uint8)
        inside = np.zeros((256, 256), bool)
        within = np.ones(len(self.raw), bool)
        within[self.ends[:-1][np.diff(self.ends) > 0]] = False
        at = np.flatnonzero(within)
        inside[self.raw[at - 1], self.raw[at]] = True
        # Cuts where the tokenizer's own word pattern can't look across: before white space, between a
        # letter and a punctuation mark, and between letters if neither word ends nor normalisation
        # depend on what follows.
        free = (~SPACES[:, None] & SPACES[None]) | (LETTERS[:, None] & MARKS[None])
        if not suffix and not parts["normalizer"]:
            free |= LETTERS[:, None] & LETTERS[None]
        self.cut = free & ~inside
        self.known, self.known_ids, self.known_ends = pa.array([], pa.string()), np.empty(0, np.uint32), np.zeros(1, np.int64)

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut at forced boundaries, and where each text's fragments begin."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        begin, end = int(bounds[0]), int(bounds[-1])
        opens = np.zeros(end - begin, bool)
        opens[1:] = self.cut[raw[begin:max(begin, end - 1)], raw[begin + 1:end]]
        opens[bounds[:-1][bounds[1:] > bounds[:-1]] - begin] = True
        starts = (np.flatnonzero(opens) + begin).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, np.int32(end))), data)
        return pieces, np.searchsorted(starts, bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the offsets of each text in it."""
        pieces, bounds = self.fragments(texts)
        coded = pieces.dictionary_encode()
        place = pc.index_in(coded.dictionary, value_set=self.known)
        fresh = coded.dictionary.filter(pc.is_null(place))
        ids, lengths = [self.known_ids], [np.diff(self.known_ends)]
        for at in range(0, len(fresh), 16384):
            part = fresh.slice(at, 16384).to_numpy(zero_copy_only=False).tolist()
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        all_ids, ends = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(fresh))
        if self.known.nbytes + fresh.nbytes + all_ids.nbytes + ends.nbytes <= KNOWN_BYTES:
            self.known, self.known_ids, self.known_ends = pa.concat_arrays([self.known, fresh]), all_ids, ends
        values, ends = ragged_take(all_ids, ends, place[coded.indices.to_numpy(zero_copy_only=False)])
        return values, ends[bounds]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The texts that runs of ids stand for."""
        if not self.joins_bytes:
            names = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.names.take(pa.array(ids)))
            return pc.binary_join(names, " ")
        raw, ends = ragged_take(self.raw, self.ends, ids)
        whole, ends = raw.tobytes(), ends[offsets]
        return pa.array([whole[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def encoded_slices(texts: pa.Array, definition: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and offsets of the texts (see ``FragmentCodec.encode``), some at a time."""
    return (codec(definition).encode(part) for part in slice_texts(texts))


@functools.lru_cache(maxsize=2)
def codec(definition: str) -> FragmentCodec:
    return FragmentCodec(definition)


def load_tokenizer(path: str) -> str:
    """The definition of a tokenizer file. Tasks get its text, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ids as binary values of little-endian 32-bit integers."""
    data = pa.py_buffer(ids.astype("<u4").tobytes())
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((4 * offsets).astype(np.int32)), data])


def encode_text(text: Column, definition: str, end_id: int | None = None) -> Column:
    """Token ids of a text as binary (little-endian 32-bit integers), then ``end_id`` if given.

    A null text counts as empty. Equals the tokenizer's own ids without added special tokens.
    """
    tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        done = [as_binary(*part) for part in encoded_slices(texts, definition)]
        ids = pa.concat_arrays([pa.array([], pa.binary()), *done])
        return pc.binary_join_element_wise(ids, pa.scalar(tail, pa.binary()), pa.scalar(b"", pa.binary())) if tail else ids

    return encode(F.coalesce(text, F.lit("")))


def decode_ids(ids: Column, definition: str) -> Column:
    """The text that binary token ids (see ``encode_text``) stand for, special tokens included."""

    @F.arrow_udf("string")
    def decode(runs: pa.Array) -> pa.Array:
        _, offsets, data = runs.buffers()
        bounds = np.frombuffer(offsets, np.int32)[runs.offset:runs.offset + len(runs) + 1].astype(np.int64)
        values = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]].view("<u4") if data is not None else np.empty(0, np.uint32)
        return codec(definition).decode(values, (bounds - bounds[0]) // 4)

    return decode(F.coalesce(ids, F.lit(b"")))


def round_trip(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id with its token ``ids`` (binary) and the ``decoded`` text. Null texts count as empty."""
    encoded = docs.select(docs[id_col], encode_text(docs[text_col], definition).alias("ids"))
    return encoded.withColumn("decoded", decode_ids(F.col("ids"), definition))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    definition = load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return round_trip(read_table(spark, root, "documents"), definition).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
