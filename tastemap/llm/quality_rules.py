"""Quality rules for documents, with verdicts on the hosts they come from.

Everything is a DataFrame expression, so the rules run inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.storage import stored
from tastemap.operators.joins import broadcast_if_small

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_PRIOR_DOCUMENTS = 10.0


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words which the text holds more than once."""

    def covered(hashes: Column) -> Column:
        # Sorted by hash, a repeated window stands next to its equal.
        places = F.transform(hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("at")))
        ordered = F.array_sort(places)
        equal = F.flatten(bind(ordered, lambda rows: F.zip_with(
            rows, F.slice(rows, 2, F.size(rows)),
            lambda x, y: F.when(x["hash"] == y["hash"], F.array(x["at"], y["at"])).otherwise(F.array().cast("array<int>")))))
        starts = F.array_sort(F.array_distinct(equal))
        # Each start covers eight words, less those that the start before it covers.
        return F.aggregate(
            starts, F.struct(F.lit(0).cast("long").alias("words"), F.lit(-WINDOW).alias("last")),
            lambda total, at: F.struct((total["words"] + F.least(F.lit(WINDOW), at - total["last"])).alias("words"),
                                       at.alias("last")))["words"]

    windows = bind(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, F.lit(WINDOW)))))
    repeats = bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                   .otherwise(covered(h)))
    return F.when(F.size(words) > WINDOW, repeats).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind(F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
                lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def base_measures(text: Column) -> Column:
    """Counts of one text as a struct, with ``base_failed``: too few words, or too many repeated ones."""
    spaces = F.lit(" \t\n\x0b\f\r")

    def measure(trimmed: Column) -> Column:
        words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))
        return bind(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(trimmed, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            repeated_words(w).alias("n_repeat_words")))

    return bind(F.btrim(F.coalesce(text, F.lit("")), spaces), measure)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def host_verdicts(measured: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Failure rates of hosts, shrunk towards the corpus, and which hosts are rejected.

    ``measured`` has ``host`` and ``base_failed`` per document.  The hosts' rates
    are taken as draws from a beta distribution whose mean and strength follow
    from all hosts by the method of moments; a host's rate is its posterior mean.
    The prior weighs at least ten documents, so a handful can't condemn a host.  One row per host:
    ``host``, ``documents``, ``failures``, ``failure_rate``, ``host_rejected``.
    """
    hosts = (measured.where("host is not null").groupBy("host")
             .agg(F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")))
    n, failures = F.col("documents").cast("double"), F.col("failures").cast("double")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum(failures).alias("failures"),
                     F.sum(n * n).alias("squares"), F.sum(failures * failures / n).alias("spread")).first()
    mean, strength = 0.0, MIN_PRIOR_DOCUMENTS
    if sums["hosts"]:
        mean = sums["failures"] / sums["n"]
        # Variation between hosts beyond what equal rates would show, as a correlation within hosts.
        chance = mean * (1 - mean)
        excess = sums["spread"] - sums["n"] * mean * mean - chance * (sums["hosts"] - 1)
        room = chance * (sums["n"] - sums["squares"] / sums["n"] - (sums["hosts"] - 1))
        within = max(excess / room if room > 0 else 0.0, 1e-4)
        strength = max((1 - within) / within, MIN_PRIOR_DOCUMENTS)
    rate = (failures + mean * strength) / (n + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("host_rejected", rate > max_host_rate)


def assess_quality(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                   max_host_rate: float = 0.5) -> DataFrame:
    """Measure every text, judge its host, and say which documents to keep.

    Returns per row ``doc_id``, ``host``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``failure_rate`` and ``host_rejected`` of its host, and ``kept``.  A null text
    has no words and fails.  Documents without a host are judged by their text alone.
    """
    measured = stored(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), base_measures(F.col(text)).alias("text"),
                    F.coalesce(repeated_lines(F.col(text)), F.lit(0).cast("long")).alias("n_dup_lines"))
        .select("doc_id", "host", "text.*", "n_dup_lines")
        .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))), "quality-measures")
    verdicts = host_verdicts(measured, max_host_rate).select("host", "failure_rate", "host_rejected")
    return (measured.join(verdicts, "host", "left")
            .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected")))


def keep_quality_documents(docs: DataFrame, *, text: str = "text", host: str = "source",
                           max_host_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose text passes and whose host isn't rejected.

    Null and empty texts have no words and go.  Repeated rows are judged alike, and
    each counts for its host.  Rows without a host are judged by their text alone.
    """
    failed = bind(base_measures(F.col(text)), lambda m: base_failed(m["n_words"], m["n_repeat_words"]))
    # Each row is kept with its verdict, so texts are measured once.
    judged = stored(docs.select(F.col(host).alias("host"), failed.alias("base_failed"), F.struct("*").alias("row")),
                    "judged-documents")
    rejected = stored(host_verdicts(judged, max_host_rate).where("host_rejected").select("host"), "rejected-hosts")
    return judged.where("not base_failed").join(broadcast_if_small(rejected), "host", "left_anti").select("row.*")
