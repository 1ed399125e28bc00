"""Token files and packed sequences, by exact round trips through the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, strategies as st
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyrow.llm.pack import pack_sequences, packing_report
from skyrow.llm.token_files import read_frames, read_tokens, token_file_report, write_tokens
from skyrow.llm import segments, tokenize
from skyrow.llm.tokenize import TextEncoder, encoder, tokenizer_path

ODD = ["", " ", "  ", " a", "a ", "a  ", "a b", "a  b", "a   b", " \n \n b", "q \n  \n b   c", "it's 's  's\t\tx", "a  b   c",
       "über 12 3.4!! ...", "日本語 text", "\r\n\r\n x", "a <|endoftext|> b", "x" * 3000, "é " * 2000]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoder(tokenizer_path())  # loaded here, so that no example's time includes it
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_matches_the_library(plain):
    encoder = TextEncoder(tokenizer_path())
    texts = [*ODD, None, *(a + b for a in ODD[:15] for b in ODD[:15])]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [plain(t) for t in texts]


@given(st.lists(st.text(st.sampled_from("ab éA1'.\n\t\r　\xa0<|s"), max_size=12), max_size=4))
def test_encoder_matches_the_library_on_any_text(plain, texts):
    assert [ids.tolist() for ids in encoder(tokenizer_path()).encode(pa.array(texts, pa.string()))] == [plain(t) for t in texts]


def test_encoder_splits_few_texts_at_a_time(monkeypatch, plain):
    seen = []
    monkeypatch.setattr(tokenize, "split_segments", lambda texts, cut: seen.append(texts.nbytes) or segments.split_segments(texts, cut))
    texts = [f"{i} made up for the test " * 4000 for i in range(30)]
    assert [ids.tolist() for ids in TextEncoder(tokenizer_path()).encode(pa.array(texts))] == [plain(t) for t in texts]
    assert len(seen) > 1 and max(seen) < 1_000_000


def test_segments_with_one_hash_stay_apart(monkeypatch, plain):
    monkeypatch.setattr(segments, "byte_sums", lambda raw, alphabet, start, stop: (stop - start) % 2)
    assert [ids.tolist() for ids in TextEncoder(tokenizer_path()).encode(pa.array(ODD))] == [plain(t) for t in ODD]


def test_known_segments_are_not_worked_on_again(monkeypatch, plain):
    encoder, listed, some = TextEncoder(tokenizer_path()), [], segments.Segments.some
    texts = pa.array(["some words of a text made up for the test", "a text of other words"])
    encoder.encode(texts)
    monkeypatch.setattr(segments.Segments, "some", lambda self, at: listed.extend(at) or some(self, at))
    assert [ids.tolist() for ids in encoder.encode(texts)] == [plain(t) for t in texts.to_pylist()]
    assert not listed


def test_segments_that_share_a_place_are_encoded_right(plain):
    encoder = TextEncoder(tokenizer_path())
    encoder._ids = tokenize.RememberedIds(encoder._encode, 1 << 16, memory=2)
    texts = [*ODD, "\0", "\0\0", "a\0", "a"]
    for _ in range(3):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [plain(t) for t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 31, t, 5) for i, t in enumerate(ODD)] + [(3, "twice", 1), (3, "twice", 1), (None, None, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)


def test_files_hold_every_document_in_order(spark, docs, plain, workdir):
    index = write_tokens(docs, f"{workdir}/t", tokenizer_path(), end_id=0)
    rows = sorted(read_tokens(index, f"{workdir}/t").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda d: (d is not None, d))
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in rows)
    assert got == sorted((str(r.doc_id), plain(r.text) + [0]) for r in docs.collect())
    assert [r.start for r in rows] == list(np.cumsum([0] + [len(r.ids) // 4 for r in rows])[:-1])
    some = read_tokens(index.where("doc_id in (3, 7)"), f"{workdir}/t").collect()
    assert sorted(r.ids for r in some) == sorted(r.ids for r in rows if r.doc_id in (3, 7))


def test_files_are_plain_zstandard_and_damage_is_noticed(docs, workdir):
    index = write_tokens(docs.coalesce(1), f"{workdir}/t", tokenizer_path())
    name = f"{workdir}/t/{index.orderBy('start').first().file}"
    whole = open(name, "rb").read()
    sizes = [r.n_tokens for r in index.where(F.col("file") == name.rpartition("/")[2]).collect()]
    assert len(zstandard.ZstdDecompressor().stream_reader(whole, read_across_frames=True).read()) == 4 * sum(sizes)
    for at, error in ((len(whole) - 2, ValueError), (9, (ValueError, zstandard.ZstdError))):
        damaged = bytearray(whole)
        damaged[at] ^= 0x55
        open(f"{workdir}/bad", "wb").write(damaged)
        with fs.LocalFileSystem().open_input_file(f"{workdir}/bad") as file, pytest.raises(error):
            list(read_frames(file, range(len(sizes))))


@pytest.mark.parametrize("length", [1, 16, 2048])
def test_pieces_join_to_documents_and_fill_sequences(docs, plain, length):
    rows = pack_sequences(docs, tokenizer_path(), length=length, end_id=1).collect()
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    place, texts, current = 0, [], []
    for r in rows:
        assert r.sequence_id * length + r.offset == place and r.start == len(current)
        place += len(r.ids) // 4
        assert r.offset + len(r.ids) // 4 <= length
        current += np.frombuffer(r.ids, "<u4").tolist()
        assert r.continues == (len(current) < r.doc_tokens)
        if not r.continues:
            texts.append((str(r.doc_id), current))
            current = []
    assert not current and sorted(texts) == sorted((str(r.doc_id), plain(r.text) + [1]) for r in docs.collect())


def test_empty_tables(docs, workdir):
    assert pack_sequences(docs.limit(0), tokenizer_path()).count() == 0
    assert read_tokens(write_tokens(docs.limit(0), f"{workdir}/t", tokenizer_path()), f"{workdir}/t").count() == 0


def test_reports_on_the_tables(spark, data_root, plain):
    texts = {r.doc_id: plain(r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    digest = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    want, start = set(), 0
    for d in sorted(texts):
        want.add((d, start, len(texts[d]) + 1, digest(texts[d] + [0])))
        start += len(texts[d]) + 1
    assert {tuple(r) for r in token_file_report(spark, f"{data_root}/sf0.001").collect()} == want
    pieces = packing_report(spark, f"{data_root}/sf0.001").collect()
    assert all(r.ids_crc32 == digest((texts[r.doc_id] + [1])[r.start:r.start + r.length]) for r in pieces)
    assert sum(r.length for r in pieces) == start
