"""Packing and token files against plain encoding of each text."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tests.oracle import data_dir

from ledgerline.llm import packing, token_files, tokens
from ledgerline.llm.elias_fano import EliasFano
from ledgerline.llm.tokens import encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", "\n\n a  b\n", "a\t b", "a\t  b   c　\n d", "don't  WE'LL\x1c x\x85\n\ny", "é ́x İ", "<|endoftext|> x"]


def plain(file):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", FILES)
@settings(max_examples=40, deadline=None)
@given(st.text(st.sampled_from(" \n\t\r  \x1c'sabéΣI1.-́日"), max_size=30))
def test_words_give_the_ids_of_the_whole_text(file, text):
    ids = plain(file)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder(file).encode(pa.array([text, *ODD]))] == [ids(x) for x in [text, *ODD]]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5_000), max_size=1500))
def test_elias_fano(steps):
    values = np.cumsum(np.array(steps, np.int64)) if steps else np.zeros(0, np.int64)
    code = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert code.values().tolist() == values.tolist()
    assert [code.select(i) for i in range(0, len(values), 97)] == values[::97].tolist()
    assert code.values(len(values) // 3, len(values) // 2).tolist() == values[len(values) // 3:len(values) // 2].tolist()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def check_packing(rows, documents, ids):
    """Every id of every document is in one piece, and sequences have no gaps and little padding."""
    sequences, covered = defaultdict(list), defaultdict(list)
    encoded = defaultdict(list)
    for doc_id, text in documents:
        encoded[doc_id].append([*ids(text), 1])
    for doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset in rows:
        assert any(len(x) == doc_tokens and crc(x[start:start + length]) == ids_crc32 for x in encoded[doc_id])
        sequences[sequence_id].append((offset, length))
        covered[doc_id, doc_tokens].append((start, length))
    for doc_id, texts in encoded.items():
        assert sum(n for x in {len(t) for t in texts} for _, n in covered[doc_id, x]) == sum(map(len, texts))
    used = 0
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
        used += end
    return used / (2048 * len(sequences)) if sequences else 1


def test_packing_covers_whole_tables(spark):
    ids = plain("word_bpe_49k.json")
    for name in ("odd", "sf0.001"):
        documents = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]
        assert check_packing([tuple(r) for r in packing.packed_documents(spark, data_dir(name)).collect()], documents, ids) > 0.97


def test_packing_odd_rows(spark):
    ids = plain("word_bpe_49k.json")
    rows = [(1, None), (1, None), (None, ""), (2, "word " * 2047), (3, "word " * 10_000), (3, "word " * 10_000), (4, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = packing.pack(documents, "word_bpe_49k.json", 1)
    rows_out = [(r["doc_id"], r["start"], r["length"], zlib.crc32(r["ids"]), r["doc_tokens"], r["sequence_id"], r["offset"]) for r in got.collect()]
    check_packing(rows_out, rows, ids)
    assert packing.pack(documents.limit(0), "word_bpe_49k.json", 1).count() == 0
    with pytest.raises(ValueError, match="length"):
        packing.pack(documents.withColumn("length", documents.doc_id), "word_bpe_49k.json", 1)


def test_packing_plan_fills_windows():
    lengths = np.random.default_rng(1).integers(1, 3000, 5000).tolist()
    pieces = packing.pack_lengths(lengths, 2048, packing.combinations(packing.BINS))
    windows = 1 + max(p[3] for p in pieces)
    assert sum(lengths) / (2048 * windows) > 0.985
    assert sum(p[2] for p in pieces) == sum(lengths)
    assert len(pieces) < 1.2 * sum(-(-n // 2048) for n in lengths)


def expected_files(documents, ids):
    """Each document's length and checksum, and the ids before the first document of each id."""
    before, starts, found = 0, {}, defaultdict(list)
    for doc_id, text in sorted(documents, key=lambda r: (r[0] is not None, r[0])):
        encoded = [*ids(text), 2]
        starts.setdefault(doc_id, before)
        found[doc_id].append((len(encoded), crc(encoded)))
        before += len(encoded)
    return starts, {k: sorted(v) for k, v in found.items()}


def check_files(rows, documents, ids):
    starts, expected = expected_files(documents, ids)
    got, firsts, place = defaultdict(list), {}, 0
    for doc_id, start, n_tokens, ids_crc32 in sorted(rows, key=lambda r: r[1]):
        assert start == place
        place += n_tokens
        firsts.setdefault(doc_id, start)
        got[doc_id].append((n_tokens, ids_crc32))
    assert firsts == starts
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_token_files_of_whole_tables(spark):
    ids = plain("byte_bpe_50k.json")
    for name in ("odd", "sf0.001"):
        documents = [tuple(r) for r in spark.read.parquet(f"{data_dir(name)}/documents.parquet").select("doc_id", "text").collect()]
        check_files([tuple(r) for r in token_files.token_file_round_trip(spark, data_dir(name)).collect()], documents, ids)


def test_token_files_odd_rows(spark, scratch):
    ids = plain("byte_bpe_50k.json")
    rows = [(5, "five"), (-3, None), (None, "no id"), (None, ""), (5, "five"), (5, "other"), (2**62, "word " * 30_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    files = token_files.write_token_files(documents, f"{scratch}/a", "byte_bpe_50k.json", 2)
    check_files([(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in token_files.read_token_files(files).collect()], rows, ids)
    empty = token_files.write_token_files(documents.limit(0), f"{scratch}/b", "byte_bpe_50k.json", 2)
    assert token_files.read_token_files(empty).count() == 0


@pytest.mark.parametrize("file", FILES)
@pytest.mark.parametrize("memory", [0, 2_000, 20_000])
def test_forgetting_words_changes_no_ids(monkeypatch, file, memory):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", memory)
    encode, ids = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file)).encode, plain(file)
    for n in range(200):
        text = f"the same words come again {n % 7} and new{n} ones{n * 31} too"
        assert [np.frombuffer(x, "<u4").tolist() for x in encode(pa.array([text]))] == [ids(text)]
