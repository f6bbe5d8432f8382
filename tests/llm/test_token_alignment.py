import hashlib
import itertools
import os
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemap.llm import token_alignment as alignment
from tastemap.llm.queries import token_alignment
from tastemap.llm.token_alignment import (BYTE_TOKENIZER, PIECE_TOKENIZER, _weigh, align, align_tokenizers, byte_alphabet,
                                          segment_aligner, weigh_links)

# Made-up stretches of text, many of them where the tokenizers treat spaces and signs in special ways.
PARTS = ["a", "the", "ing", " ", "  ", "\n", "\t", ".", "'s", "é", "12", "\xa0", "\x1c", "\u3000", "<s>", "▁", "😀", "\r\n",
         "Th", "-", "<|endoftext|>", "\x00", "\u2028", "Ω", "²", "e\u0301", ",", "!?_", "$$$", "'"]


@pytest.fixture(scope="module")
def whole_text_tokens():
    """Ids and bytes of both tokenizers' tokens, each text encoded as a whole."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    byte_bpe.encode_special_tokens = True
    piece_bpe = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))
    alphabet = byte_alphabet()

    def piece_bytes(number):
        return bytes([int(piece_bpe.id_to_piece(number)[3:5], 16)]) if piece_bpe.is_byte(number) \
            else piece_bpe.id_to_piece(number).replace("▁", " ").encode()

    def tokens(text):
        if not text:
            return [], []
        a = [(x, bytes(alphabet[c] for c in byte_bpe.id_to_token(x)))
             for x in byte_bpe.encode(" " + text, add_special_tokens=False).ids]
        b = [(x, piece_bytes(x)) for x in piece_bpe.encode(text)]
        same = all(b"".join(content for _, content in side) == f" {text}".encode() for side in (a, b))
        return (a, b) if same else ([], [])

    return tokens


def groups_by_definition(a, b):
    """Groups and links, found by comparing every end of one side with all of the other."""
    ends_a, ends_b = ([*itertools.accumulate(len(content) for _, content in side)] for side in (a, b))
    groups, links, i, j = [], [], 0, 0
    for at_a, end in enumerate(ends_a):
        if end in ends_b:
            at_b = ends_b.index(end)
            groups.append(",".join(str(x) for x, _ in a[i:at_a + 1]) + "|" + ",".join(str(x) for x, _ in b[j:at_b + 1]))
            links.append((a[at_a][0], b[at_b][0]))
            i, j = at_a + 1, at_b + 1
    return ";".join(groups), links


@given(st.sets(st.integers(0, 300)), st.sets(st.integers(0, 300)))
def test_galloping_finds_every_common_end(first, second):
    first, second = sorted(first), sorted(second)
    assert align(first, second) == [(i, second.index(x)) for i, x in enumerate(first) if x in second]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_segments_align_like_whole_texts(whole_text_tokens, text):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        aligner = segment_aligner(a.read(), b.read())
    n_a, n_b, n_links, _, groups = aligner.align_texts([text])
    a, b = whole_text_tokens(text)
    expected, links = groups_by_definition(a, b)
    assert (n_a[0], n_b[0], n_links[0], groups[0]) == (len(a), len(b), len(links), expected)


def test_frequent_segments_stay_when_rare_ones_go(whole_text_tokens, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_SEGMENTS", 20)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        aligner = alignment.SegmentAligner(a.read(), b.read())
    for first in range(0, 200, 25):
        text = "the cat, the cat, " + " ".join(f"x{number}." for number in range(first, first + 25))
        (n_a,), (n_b,), (n_links,), _, (groups,) = aligner.align_texts([text])
        a, b = whole_text_tokens(text)
        expected, links = groups_by_definition(a, b)
        assert (n_a, n_b, n_links, groups) == (len(a), len(b), len(links), expected)
    aligner.align_texts(["a dog"])
    assert {"the", "cat,"} <= aligner.numbers.keys() and len(aligner.numbers) < 10
    aligner.align_texts([" ".join(f"y{number} y{number}" for number in range(25))])
    aligner.align_texts(["a dog"])
    assert aligner.numbers.keys() == {"a", "dog"}


def expected_rows(rows, whole_text_tokens):
    found = [(row["doc_id"], *whole_text_tokens(row["text"])) for row in rows]
    linked = [(doc_id, a, b, *groups_by_definition(a, b)) for doc_id, a, b in found]
    counts = Counter(pair for *_, links in linked for pair in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return sorted(((doc_id or 0), len(a), len(b), len(links), sum(counts[x] == highest[x[1]] for x in links),
                   sum(counts[x] for x in links), groups) for doc_id, a, b, groups, links in linked)


def test_odd_documents_and_corpus_counts(odd_documents, whole_text_tokens):
    columns = ("n_a", "n_b", "n_links", "n_best", "count_sum", "groups")
    rows = weigh_links(align_tokenizers(odd_documents)).collect()
    texts = [row for row in odd_documents.collect() if len(row["text"] or "") < 1000]  # all but the very long one
    assert len(rows) == odd_documents.count()
    short = odd_documents.where("text is null or length(text) < 1000")
    found = sorted(((row["doc_id"] or 0), *(row[c] for c in columns)) for row in weigh_links(align_tokenizers(short)).collect())
    assert found == expected_rows(texts, whole_text_tokens)
    assert weigh_links(align_tokenizers(odd_documents.limit(0))).count() == 0


def test_query_digests_the_groups(spark, documents, whole_text_tokens, tmp_out):
    rows = documents([(1, "the cat sat."), (2, "the hat, the cat"), (3, None), (4, "a▁b")])
    rows.write.parquet(f"{tmp_out}/documents.parquet")
    found = token_alignment(spark, tmp_out).orderBy("doc_id").collect()
    expected = expected_rows(rows.collect(), whole_text_tokens)
    assert [(row["doc_id"], row["n_groups"], row["n_best"], row["count_sum"]) for row in found] == [
        (row[0], *row[3:6]) for row in expected]
    assert [row["groups_sha256"] for row in found] == [
        hashlib.sha256(row[6].encode()).hexdigest() if row[6] else "" for row in expected]


def test_weighing_lets_go_of_the_segments():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        segment_aligner(a.read(), b.read()).align_texts(["some words"])
    assert segment_aligner.cache_info().currsize
    assert not list(_weigh(iter([]), SimpleNamespace(value=((), (), ()))))
    assert not segment_aligner.cache_info().currsize
