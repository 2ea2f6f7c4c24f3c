"""Encoding, stored token files and packing, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ticketsift.llm import bpe, packing, token_files

# Made-up fragments that are hard to cut: white space of all kinds, marks, special tokens, accents in two forms.
BITS = ["<|endoftext|>", " ", "  ", "\n", "\n\n", "\t", "\x0b", "\x1c", "\x85", " ", "　", "é", "é", "'s", "'S", "'ll", "don't",
        "qx", "jqz", "ABC", "1", "42", "½", "漢字", "😀", "ß", "İ", "!!", "...", "a", "the", "\r\n", "\x00", "QX", "ﬁ",
        "'", "'re", ",", "=\u0338", "\u0301", "_", "|", "<", "t|", "n't", "^", "`"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def definition(name):
    return bpe.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def odd_texts(count):
    random.seed(4)
    return ["".join(random.choices(BITS, k=random.randint(0, 20))) for _ in range(count)] + ["", "x" * 3000, "word " * 3000]


@pytest.mark.parametrize("name", FILES)
def test_encoding_equals_the_library(name):
    texts, library = odd_texts(1500), Tokenizer.from_str(definition(name))
    codec = bpe.FragmentCodec(definition(name))
    for _ in range(2):  # the second time, fragments are remembered
        ids, offsets = codec.encode(pa.array(texts))
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == want
    assert codec.decode(ids, offsets).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in want]


def test_token_files_round_trip(spark, tmp_path):
    texts = [None, *odd_texts(300)]
    docs = spark.createDataFrame([(len(texts) - i, t, 7) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, start int")
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, folder, definition(FILES[0]), end_id=1, frame_ids=512)
    library = Tokenizer.from_str(definition(FILES[0]))
    want, start = [], 0
    for i, t in [(None, "no id"), *sorted((len(texts) - i, t) for i, t in enumerate(texts))]:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    got = [(r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_tokens(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    few = [(r.doc_id, r.start, bytes(r.ids)) for r in token_files.read_tokens(spark, folder, [5, 17, 10_000]).collect()]
    assert sorted(few) == [r for r in want if r[0] in (5, 17)]


def test_reader_unpacks_only_what_it_needs_and_sees_damage(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * 100) for i in range(40)], "doc_id long, text string").coalesce(1)
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, folder, definition(FILES[1]), frame_ids=256)
    name = next(f for f in sorted(os.listdir(folder)) if f.endswith(".zst"))
    with pa.OSFile(f"{folder}/{name}") as stream:
        file = token_files.TokenFile(stream)
        assert len(file.document(0)) == 4 * file.index["count"][0]
        assert file.frames_read <= 3 < len(file.seek)
        data = stream.read_at(stream.size(), 0)
    whole = b"".join(zstandard.ZstdDecompressor().decompress(data[a:b]) for a, b in zip(file.places[:-1], file.places[1:], strict=True))
    assert len(whole) == 4 * file.index["count"].sum()
    checksums = file.seek.copy()
    checksums["checksum"][0] ^= 1
    broken = data.replace(file.seek.tobytes(), checksums.tobytes())
    with pytest.raises(ValueError, match="damaged"):
        token_files.TokenFile(pa.BufferReader(broken)).document(0)


def test_packing_fills_sequences(spark):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate([None, *odd_texts(200)])], "doc_id long, text string, piece int")
    rows = packing.pack_texts(docs, 256).collect()
    library, lengths = Tokenizer.from_str(definition(FILES[1])), {}
    for i, t in enumerate([None, *odd_texts(200)]):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        first = (len(ids) - 1) % 256 + 1
        assert [r.length for r in own] == [first] + [256] * ((len(ids) - first) // 256)
        assert [r.ids_crc32 for r in own] == [zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes()) for r in own]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert max(lengths.values()) <= 256
    assert len(lengths) <= -(-sum(lengths.values()) // 256) + 1


def test_local_search_saves_bins():
    sizes = np.random.default_rng(0).integers(400, 1100, 3000)
    packer = packing.Packer(sizes, 2048)
    packer.best_fit()
    before = len(packer.members)
    packer.search()
    assert sum(map(bool, packer.members)) < before
    assert np.bincount(packer.bin_of, sizes).max() <= 2048


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_texts(empty).collect() == []
    assert bpe.round_trip(empty, definition(FILES[0])).collect() == []
    token_files.write_tokens(empty, str(tmp_path / "none"), definition(FILES[0]))
    assert token_files.read_tokens(spark, str(tmp_path / "none")).collect() == []
