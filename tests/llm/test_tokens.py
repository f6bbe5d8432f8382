import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemap.llm.curve_packing import hilbert_keys, pack_along_curve
from tastemap.llm.length_histogram import length_histogram, length_quantile, truncated_total
from tastemap.llm.simple8b import pack, unpack
from tastemap.llm.token_files import read_token_files, write_token_files
from tastemap.llm.tokens import TextEncoder, default_tokenizer_path, text_encoder


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=20), st.sampled_from(["<|endoftext|>", "<|StartOfText|>", "<|startoftext|>,"])),
                max_size=5).map("".join))
def test_words_encode_like_whole_texts(whole_text_ids, text):
    encoder = text_encoder(open(default_tokenizer_path(), encoding="utf-8").read())
    assert [*np.frombuffer(encoder.encode(text.encode()), "<u4").tolist(), 1] == whole_text_ids(text)


def test_latin_words_and_their_marks_are_looked_up_directly(whole_text_ids, monkeypatch):
    encoder = TextEncoder(open(default_tokenizer_path(), encoding="utf-8").read())
    encoder.encode(b"&&& ,###")
    slow, run_whole = [], encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda text: slow.append(text) or run_whole(text))
    text = "\u00c9t\u00e9 \u00e9t\u00e9&&& Stra\u00dfe,### oxen ox's"
    assert [*np.frombuffer(encoder.encode(text.encode()), "<u4").tolist(), 1] == whole_text_ids(text)
    assert slow == ["ox's"]


def test_names_of_special_tokens_give_their_ids(documents, whole_text_ids):
    rows = documents([(1, "a <|endoftext|> b"), (2, "a<|startoftext|>b")])
    found = {piece["doc_id"]: np.frombuffer(piece["ids"], "<u4").tolist() for piece in pack_along_curve(rows).collect()}
    assert found == {1: whole_text_ids("a <|endoftext|> b"), 2: whole_text_ids("a<|startoftext|>b")}
    assert 49407 in found[1] and len(found[1]) == 4


@given(st.lists(st.one_of(st.integers(0, 70_000), st.integers(0, 2**64 - 1), st.just(0))))
def test_simple8b_round_trip(values):
    words, escapes = pack(np.array(values, np.uint64))
    assert unpack(words, escapes, len(values)).tolist() == values
    assert len(escapes) == sum(value >= 2**60 for value in values)


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_once_in_single_steps(dimensions, bits):
    cells = np.array(np.meshgrid(*[range(1 << bits)] * dimensions)).reshape(dimensions, -1).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_token_files_return_the_documents_in_order(spark, odd_documents, whole_text_ids, tmp_out):
    write_token_files(odd_documents, f"{tmp_out}/tokens")
    found = read_token_files(spark, f"{tmp_out}/tokens").collect()
    found.sort(key=lambda row: row["start"])
    texts = sorted(odd_documents.collect(), key=lambda row: (row["doc_id"] is not None, row["doc_id"]))
    start = 0
    for row, document in zip(found, texts, strict=True):
        ids = whole_text_ids(document["text"])
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (document["doc_id"], start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packing_fills_every_sequence_but_the_last(odd_documents, whole_text_ids):
    pieces = pack_along_curve(odd_documents, sequence_length=64).toPandas()
    totals = pieces.groupby("sequence_id")["length"].sum()
    assert totals.index.tolist() == list(range(len(totals))) and (totals.iloc[:-1] == 64).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id")["length"].cumsum() - ordered["length"] == ordered["offset"]).all()
    expected = {row["doc_id"]: whole_text_ids(row["text"]) for row in odd_documents.collect()}
    for piece in pieces.itertuples():
        if piece.doc_id == piece.doc_id:  # the row without an id reads as NaN
            ids = np.array(expected[piece.doc_id][piece.start:piece.start + piece.length], "<u4")
            assert zlib.crc32(piece.ids) == zlib.crc32(ids.tobytes())
    assert pieces["length"].sum() == sum(len(whole_text_ids(row["text"])) for row in odd_documents.collect())


def test_histogram_answers_every_limit(odd_documents, whole_text_ids):
    lengths = sorted(len(whole_text_ids(row["text"])) for row in odd_documents.collect())
    histogram = length_histogram(odd_documents)
    for row in histogram.collect():
        assert row["documents"] == lengths.count(row["n_tokens"])
        assert row["truncated_tokens"] == sum(min(n, row["n_tokens"]) for n in lengths)
    assert truncated_total(histogram, 5) == sum(min(n, 5) for n in lengths)
    assert length_quantile(histogram, 0.5) == lengths[(len(lengths) - 1) // 2]


def test_empty_table(spark, documents, tmp_out):
    empty = documents([])
    assert pack_along_curve(empty).count() == length_histogram(empty).count() == 0
    write_token_files(empty, f"{tmp_out}/none")
    assert read_token_files(spark, f"{tmp_out}/none").count() == 0
