"""Alignment of two tokenizers over the same texts by galloping through their token ends.

Where tokens of both end at the same byte, the text falls into groups of tokens
that cover the same bytes.  How often two tokens end together over the whole
corpus shows which ids of the two vocabularies stand for each other.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
PIECE_SPACE = "▁"
CHARS_AT_ONCE = 1 << 20
MAX_SEGMENTS = 250_000

# Neither tokenizer has a token that begins before such a space and ends behind it.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")
# Neither tokenizer has a token that begins in letters and ends in such marks.
_END_MARKS = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


def common_ends(short: list[int], long: list[int]) -> Iterator[tuple[int, int]]:
    """Places of the values that two ascending lists share, as indices into both.

    Each value of the shorter list is looked up from where the last search ended:
    in steps that double until they pass it, then by halving the last step.
    """
    at = 0
    for i, end in enumerate(short):
        step = 1
        while at + step < len(long) and long[at + step] < end:
            at += step
            step *= 2
        at = bisect_left(long, end, at, min(at + step + 1, len(long)))
        if at == len(long):
            return
        if long[at] == end:
            yield i, at


def align(first: list[int], second: list[int]) -> list[tuple[int, int]]:
    """Indices into two lists of token ends where tokens of both end together."""
    if first == second:
        return [(i, i) for i in range(len(first))]
    if len(first) <= len(second):
        return list(common_ends(first, second))
    return [(i, j) for j, i in common_ends(second, first)]


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in turn for
    the characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return {chr(byte if byte in printable else next(others)): byte for byte in range(256)}


def segments(text: str | None) -> list[str]:
    """Stretches of a text that both tokenizers treat alone, each less the one space before it."""
    if not text:
        return []
    return _CUT.split(text) if text[0] == " " or _OTHER_SPACE.search(text) else text.split(" ")


class SegmentAligner:
    """Tokens, groups and links of text segments, each distinct segment worked out once.

    ``numbers`` maps a segment to its place in the other lists: ``groups`` as text,
    ``links`` as packed keys, and the counts of tokens and links.  Place 0 stands
    for every segment that a tokenizer doesn't give back unchanged.  ``marks`` maps
    the marks behind a word to places too: such a segment joins what is known of both.
    """

    def __init__(self, byte_specification: str, piece_model: bytes):
        byte_bpe = Tokenizer.from_str(byte_specification)
        self.split, self.model = byte_bpe.pre_tokenizer.pre_tokenize_str, byte_bpe.model
        self.piece_bpe = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        self.characters = {byte: character for character, byte in alphabet.items()}
        self.byte_tokens = {number: bytes(map(alphabet.__getitem__, token))
                            for token, number in byte_bpe.get_vocab(with_added_tokens=False).items()
                            if alphabet.keys() >= set(token)}
        self.piece_tokens = [
            bytes([int(piece[3:5], 16)]) if self.piece_bpe.is_byte(number) else piece.replace(PIECE_SPACE, " ").encode()
            for number in range(self.piece_bpe.vocab_size()) for piece in [self.piece_bpe.id_to_piece(number)]]
        self.letter = self.piece_bpe.encode("a")
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.marks: dict[str, int] = {}
        self.uses = np.zeros(1, np.int64)
        self.groups, self.links = [""], [b""]
        self.n_a, self.n_b, self.n_links = array("q", [0]), array("q", [0]), array("q", [0])

    def byte_ids(self, segment: str) -> list[int]:
        """Ids of the byte-level tokenizer; strings of special tokens are plain text."""
        if segment.isalpha():  # the tokenizer never splits a word and the space before it
            words = [f" {segment}".encode().decode("latin-1").translate(self.characters)]
        else:
            words = [word for word, _ in self.split(f" {segment}")]
        return [token.id for word in words for token in self.model.tokenize(word)]

    def forget_rare(self) -> None:
        """Forget the segments found only once since the last call, or all if too many would stay."""
        kept = np.flatnonzero(self.uses > 1)
        kept = kept[kept > 0].tolist()
        if len(kept) > MAX_SEGMENTS // 2:
            return self.clear()
        places = dict(zip(kept, range(1, len(kept) + 1)))
        self.numbers = {segment: places[place] for segment, place in self.numbers.items() if place in places}
        self.marks = {}
        kept = [0, *kept]
        self.groups, self.links = ([values[place] for place in kept] for values in (self.groups, self.links))
        self.n_a, self.n_b, self.n_links = (array("q", [values[place] for place in kept])
                                            for values in (self.n_a, self.n_b, self.n_links))
        self.uses = np.zeros(len(kept), np.int64)

    def learn(self, found: set[str]) -> None:
        new, marked = set(), []
        for segment in found.difference(self.numbers):
            word = segment.rstrip(_END_MARKS)
            if len(word) < len(segment) and word.isalpha():
                marked.append((segment, word, segment[len(word):]))
                if word not in self.numbers:
                    new.add(word)
            else:
                new.add(segment)
        new = list(new)
        for segment, b in zip(new, self.piece_bpe.encode(new, num_threads=1)):
            self.numbers[segment] = self._add(f" {segment}".encode(), self.byte_ids(segment), b)
        for segment, word, marks in marked:
            if marks not in self.marks:
                a = [token.id for part, _ in self.split(marks) for token in self.model.tokenize(part)]
                self.marks[marks] = self._add(marks.encode(), a, self.piece_bpe.encode(f"a{marks}")[len(self.letter):])
            self.numbers[segment] = self._join(self.numbers[word], self.marks[marks])

    def _join(self, first: int, second: int) -> int:
        if not first or not second:
            return 0
        self.groups.append(f"{self.groups[first]};{self.groups[second]}")
        self.links.append(self.links[first] + self.links[second])
        for counts in (self.n_a, self.n_b, self.n_links):
            counts.append(counts[first] + counts[second])
        return len(self.groups) - 1

    def _add(self, content: bytes, a: list[int], b: list[int]) -> int:
        a_bytes, b_bytes = [self.byte_tokens[x] for x in a], [self.piece_tokens[x] for x in b]
        if b"".join(a_bytes) != content or b"".join(b_bytes) != content:
            return 0
        met = align(list(itertools.accumulate(map(len, a_bytes))), list(itertools.accumulate(map(len, b_bytes))))
        parts, i, j = [], 0, 0
        for last_a, last_b in met:
            if i == last_a and j == last_b:
                parts.append(f"{a[i]}|{b[j]}")
            else:
                parts.append(f"{','.join(map(str, a[i:last_a + 1]))}|{','.join(map(str, b[j:last_b + 1]))}")
            i, j = last_a + 1, last_b + 1
        self.groups.append(";".join(parts))
        self.links.append(array("q", [a[i] << 32 | b[j] for i, j in met]).tobytes())
        self.n_a.append(len(a))
        self.n_b.append(len(b))
        self.n_links.append(len(met))
        return len(self.groups) - 1

    def align_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Counts of both tokenizers' tokens and of links per text, all links, and each text's groups."""
        cut = list(map(segments, texts))
        if len(self.numbers) > MAX_SEGMENTS:
            self.forget_rare()
        self.learn(set(itertools.chain.from_iterable(cut)))
        places = []
        for parts in cut:
            found = list(map(self.numbers.__getitem__, parts))
            places.append(found if found and 0 not in found else [0])
        everything = list(itertools.chain.from_iterable(places))
        uses = np.bincount(everything, minlength=len(self.groups))
        uses[:len(self.uses)] += self.uses
        self.uses = uses
        starts = np.cumsum([0, *map(len, places)])[:-1]
        n_a, n_b, n_links = (np.add.reduceat(np.array(counts)[everything], starts)
                             for counts in (self.n_a, self.n_b, self.n_links))
        links = np.frombuffer(b"".join(map(self.links.__getitem__, everything)), np.int64)
        return n_a, n_b, n_links, links, [";".join(map(self.groups.__getitem__, found)) for found in places]


@functools.lru_cache(maxsize=2)
def segment_aligner(byte_specification: str, piece_model: bytes) -> SegmentAligner:
    """One aligner per Python worker, so its segments serve all its tasks."""
    return SegmentAligner(byte_specification, piece_model)


def portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """First and last places of texts that together have about a million characters."""
    start = chars = 0
    for at, text in enumerate(texts):
        if at > start and chars + len(text or "") > CHARS_AT_ONCE:
            yield start, at
            start, chars = at, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def align_tokenizers(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                     byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Align a byte-level tokenizer (A) with a piece tokenizer (B) over every whole text.

    Returns per row ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``groups``, the
    tokens between places where tokens of both end, as ``a1,a2|b1;a3|b2,b3``; and
    ``links``, one number per pair of tokens that end together: the A id times 2**32
    plus the B id.

    A text that is null or empty, or that a tokenizer doesn't give back unchanged,
    has no tokens, an empty ``groups`` and no links.  Rows that repeat an id are
    each returned.  The tokenizer files default to those in TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
        specification = file.read()
    with open(piece_tokenizer or os.path.join(folder, PIECE_TOKENIZER), "rb") as file:
        models = docs.sparkSession.sparkContext.broadcast((specification, file.read()))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def align_batches(batches):
        aligner = segment_aligner(*models.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in portions(texts):
                n_a, n_b, n_links, links, groups = aligner.align_texts(texts[start:end])
                offsets = pa.array(np.concatenate([[0], np.cumsum(n_links)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(n_a), pa.array(n_b), pa.array(groups),
                     pa.ListArray.from_arrays(offsets, pa.array(links))], ["doc_id", "n_a", "n_b", "groups", "links"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        align_batches, f"doc_id {id_type}, n_a long, n_b long, groups string, links array<long>")


def _weigh(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    segment_aligner.cache_clear()  # a worker that aligned texts before still holds their segments
    keys, counts, best = table.value
    for batch in batches:
        links = batch.column(0)
        found = np.searchsorted(keys, links.flatten().to_numpy())
        ends = np.cumsum(links.value_lengths().to_numpy())

        def per_text(values):
            totals = np.concatenate([[0], np.cumsum(values[found])])
            return pa.array(np.diff(totals[np.concatenate([[0], ends])]), pa.int64())

        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], pa.array(np.diff(ends, prepend=0), pa.int64()),
             per_text(best.astype(np.int64)), per_text(counts)],
            [*batch.schema.names[1:], "n_links", "n_best", "count_sum"])


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Say how well each text's links agree with the corpus.

    ``aligned`` has ``links`` as :func:`align_tokenizers` returns them, and should be
    a written table, since it is read twice.  In their place come ``n_links``;
    ``n_best``, the links whose pair is linked at least as often over all rows as any
    other pair with the same B id; and ``count_sum``, how often each link's pair is
    linked, summed over the links.

    The table of pair counts goes to all tasks.  Its size has a bound that doesn't
    depend on the corpus: of two tokens that end together, one ends with the other's
    bytes, so there are no more pairs than bytes in both vocabularies.
    """
    pairs = (aligned.select(F.explode("links").alias("pair")).groupBy("pair").count().orderBy("pair").toArrow())
    keys, counts = pairs["pair"].to_numpy(), pairs["count"].to_numpy()
    highest = np.zeros(int((keys & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, keys & 0xFFFFFFFF, counts)
    table = aligned.sparkSession.sparkContext.broadcast((keys, counts, counts == highest[keys & 0xFFFFFFFF]))
    others = [field for field in aligned.schema if field.name != "links"]

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in others)
    return (aligned.select("links", *(f"`{field.name}`" for field in others))
            .mapInArrow(lambda batches: _weigh(batches, table), f"{schema}, n_links long, n_best long, count_sum long"))
