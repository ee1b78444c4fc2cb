"""Packing and token files against the tokenizer's own ids; texts are made up."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sectorlake.llm import packing, simple8b
from sectorlake.llm.tokens import WordTokenizer, tokenizer_file

TEXTS = ["The cat sat. The cat sat, again!", "", None, "x", "a  b\t  c \n\n d", "  lead and trail  ",
         "é ü ß 12345 don't I'LL", "a\x1cb !\x1c! x\xa0 y", "a\xa0  b", "İΣ ΑΣ e \u0301a", "long words " * 3000, "x", "<|endoftext|> is text",
         "a<|endoftext|>b <|ENDOFTEXT|>. c <|endoftext|>, d"]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def plain_ids(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def docs(spark, texts=TEXTS):
    rows = [(10 * i, text, f"other {i}", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank string, length int").repartition(3)


@pytest.mark.parametrize("name", FILES)
def test_word_tokenizer_equals_plain(name):
    encoder = WordTokenizer(tokenizer_file(name))
    for _ in range(2):  # the second time from memory
        ids, offsets = encoder.encode(pa.array(TEXTS))
        for i, text in enumerate(TEXTS):
            assert ids[offsets[i]:offsets[i + 1]].tolist() == plain_ids(name, text)


def test_tokenizer_gets_few_texts_at_once():
    encoder, sizes = WordTokenizer(tokenizer_file(FILES[1])), []
    plain = encoder.plain

    class Noted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    encoder.plain = Noted()
    text = " ".join(f"w{i}" for i in range(10_000))
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == plain_ids(FILES[1], text)
    assert sum(sizes) >= 10_000 and max(sizes) <= 4096


def test_packing_places_every_id_once(spark):
    rows = packing.pack_documents(spark, docs(spark), tokenizer_file(FILES[0]), capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, row.length, row.ids_crc32, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(TEXTS):
        ids, at = [*plain_ids(FILES[0], text), 1], 0
        for start, length, checksum, total in sorted(pieces[10 * i]):
            assert (start, total, checksum) == (at, len(ids), crc(ids[start:start + length]))
            at += length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256


def test_packed_ids(spark):
    path = tokenizer_file(FILES[0])
    placed = packing.pack_documents(spark, docs(spark), path, capacity=64).cache()
    out = {r.sequence_id: r.ids for r in packing.sequences(docs(spark), placed, path, 64).collect()}
    assert {len(ids) for ids in out.values()} == {64}
    for row in placed.collect():
        assert crc(out[row.sequence_id][row.offset:row.offset + row.length]) == row.ids_crc32


def test_packs_are_well_filled():
    rng = np.random.default_rng(5)
    lengths, counts = np.unique(rng.integers(1, 700, 20_000), return_counts=True)
    places = packing.shortest_pack_first(dict(zip(lengths.tolist(), counts.tolist(), strict=True)), 1024)
    filled, used = defaultdict(int), 0
    for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
        sequence, offset = places.find(np.full(count, length), np.arange(count))
        for key in zip(sequence.tolist(), offset.tolist(), strict=True):
            filled[key[0]] += length
            used += length
    assert max(filled.values()) <= 1024
    assert used / (1024 * len(filled)) > 0.98


def test_no_documents(spark):
    path = tokenizer_file(FILES[0])
    assert packing.pack_documents(spark, docs(spark).limit(0), path).count() == 0
    assert simple8b.encode_documents(spark, docs(spark).limit(0), path).count() == 0


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 1025, 9000])
@pytest.mark.parametrize("high", [1, 50_000, 2**63 - 1])
def test_simple8b_round_trip(size, high):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, high, size, endpoint=True).astype(np.uint64)
    ids[::3] %= np.uint64(7)
    words, blocks = simple8b.encode(ids)
    assert (simple8b.decode(words) == ids).all()
    for i, (first, last) in enumerate(zip(blocks, np.append(blocks[1:], len(words)), strict=False)):
        assert (simple8b.decode(words[first:last]) == ids[1024 * i:1024 * (i + 1)]).all()


def test_token_files_round_trip(spark, tmp_path):
    target = f"file://{tmp_path}/tokens"
    rows = simple8b.encode_documents(spark, docs(spark), tokenizer_file(FILES[1]), target=target).collect()
    assert any(name.endswith(".s8b") for name in os.listdir(tmp_path / "tokens"))
    at, found = 0, {r.doc_id: r for r in rows}
    for i, text in enumerate(TEXTS):
        ids = [*plain_ids(FILES[1], text), 2]
        row = found[10 * i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), crc(ids))
        at += len(ids)
    assert len(rows) == len(TEXTS)
