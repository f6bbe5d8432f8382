"""Order MinHash fingerprints: similar for texts that few edits turn into each other.

Plain MinHash compares which pieces two texts have; this also compares in which
order.  Everything is a DataFrame expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.quality_rules import SPACE, bind

RUN_WORDS = 2
SLOT_BITS = 6
TUPLE = 2
# An entry is one number: a hash in its upper bits, so that entries sort by it, and a place in the text.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
DIGITS = 4


def hash_of(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(~PLACE))


def place_of(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(PLACE))


def run_starts(values: Column, key) -> Column:
    """Indices into a sorted array where ``key`` of the value changes, 0 included."""
    return F.filter(F.sequence(F.lit(0), F.size(values) - 1),
                    lambda i: (i == 0) | (key(F.get(values, i)) != key(F.get(values, i - 1))))


def numbered_runs(words: Column, run_words: int) -> Column:
    """Entries, sorted by hash, for the run of words that ends at each word.

    The first runs are shorter.  A repeated run is hashed with the number of times
    that the text had it before, so every entry is distinct.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    entries = bind(hashes, lambda h: F.transform(h, lambda last, i: hash_of(F.xxhash64(
        last, *(F.get(h, i - back) for back in range(1, run_words)))) + i))

    def numbered(ordered: Column) -> Column:
        # Equal runs stand next to each other, in text order.
        times = bind(run_starts(ordered, hash_of), lambda starts: F.flatten(F.transform(
            starts, lambda start, i: F.sequence(
                F.lit(0), F.coalesce(F.get(starts, i + 1), F.size(ordered)) - start - 1))))
        return F.zip_with(ordered, times, lambda entry, time: F.when(time == 0, entry).otherwise(
            hash_of(F.xxhash64(hash_of(entry), time.cast("long"))) + place_of(entry)))

    return F.sort_array(bind(F.sort_array(entries), numbered))


def signature(words: Column, run_words: int = RUN_WORDS, slot_bits: int = SLOT_BITS, tuple_size: int = TUPLE) -> Column:
    """One number per slot for a text that has words.

    All slots share one ring of hashes, but each counts from its own point of it: its
    minima are the ``tuple_size`` runs next on the ring.  These are put back into text
    order and hashed together.
    """

    def slot_of(entry: Column) -> Column:
        return (F.shiftright(entry, 64 - slot_bits) + (1 << slot_bits - 1)).cast("int")

    def slots(entries: Column) -> Column:
        def minima(start: Column) -> Column:
            chosen = F.transform(F.sequence(F.lit(0), F.lit(tuple_size - 1)),
                                 lambda i: F.get(entries, (start + i) % F.size(entries)))
            in_order = F.sort_array(F.transform(chosen, lambda entry: F.struct(place_of(entry), hash_of(entry))))
            return F.xxhash64(F.transform(in_order, lambda entry: entry["col2"]))

        def filled(starts: Column) -> Column:
            def slot(i: Column) -> Column:
                return slot_of(F.get(entries, F.get(starts, i)))

            # A start serves its own slot and the empty ones before it; the first also those behind the last.
            rest = (1 << slot_bits) - 1 - slot(F.size(starts) - 1)
            return F.concat(
                F.flatten(F.transform(starts, lambda start, i: F.array_repeat(
                    minima(start), slot(i) - F.coalesce(slot(i - 1), F.lit(-1))))),
                F.array_repeat(minima(F.lit(0)), rest))

        return bind(run_starts(entries, slot_of), filled)

    return bind(numbered_runs(words, run_words), slots)


def fingerprint(text: Column, run_words: int = RUN_WORDS, slot_bits: int = SLOT_BITS, tuple_size: int = TUPLE) -> Column:
    """Fingerprint of a whole text: four hexadecimal digits for each of ``2**slot_bits`` slots.

    Its pieces are runs of ``run_words`` words between ASCII white space.  A text that
    is null or has no words has only zeros.
    """
    def digits(value: Column) -> Column:
        return F.lpad(F.hex(value.bitwiseAND(F.lit((1 << 4 * DIGITS) - 1))), DIGITS, "0")

    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return bind(trimmed, lambda t: F.when(t == "", F.lit("0" * (DIGITS << slot_bits))).otherwise(
        F.lower(F.array_join(F.transform(signature(F.split(t, SPACE + "+"), run_words, slot_bits, tuple_size), digits), ""))))


def likeness(left: Column, right: Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1; null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(DIGITS))
    return F.size(F.filter(starts, lambda at: F.substr(left, at, F.lit(DIGITS)) == F.substr(right, at, F.lit(DIGITS)))) \
        / F.size(starts)


def fingerprint_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS,
                          slot_bits: int = SLOT_BITS, tuple_size: int = TUPLE) -> DataFrame:
    """Fingerprint every row's whole text: ``doc_id``, ``n_chars`` (code points) and ``fingerprint``.

    Equal texts have equal fingerprints.  Null texts count as empty.  Rows that repeat
    an id are each returned.  An empty table gives no rows.
    """
    return docs.select(F.col(doc_id).alias("doc_id"),
                       F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"),
                       fingerprint(F.col(text), run_words, slot_bits, tuple_size).alias("fingerprint"))
