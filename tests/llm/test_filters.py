import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastemap.llm.language import identify_languages, keep_identified_documents, language_dictionaries
from tastemap.llm.mixing import apply_mix, mix_sources, source_targets
from tastemap.llm.quality_classifier import learn_quality, score_quality
from tastemap.llm.quality_rules import assess_quality, host_verdicts, keep_quality_documents
from tastemap.llm.toxicity import learn_toxicity, score_toxicity

ENGLISH = "the quick brown fox and the lazy dog went over there with their friends in the morning"
GERMAN = "der schnelle braune fuchs und der faule hund gingen am morgen mit ihren freunden dorthin"


def measures_by_definition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {at for i, window in enumerate(windows) if times[window] > 1 for at in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_measures_match_their_definition(documents, odd_documents):
    texts = ["a b c d e f g h " * 3 + "x", "one two\none two\n\n \n" * 9, "# " * 30, "a " * 9, "é ü " * 25,
             " ".join(map(str, range(40))) + "\n" + " ".join(map(str, range(20)))]
    rows = odd_documents.unionByName(documents([(100 + i, text) for i, text in enumerate(texts)]))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = sorted(((row["doc_id"] or 0), *(row[c] for c in columns)) for row in assess_quality(rows).collect())
    assert found == sorted(((row["doc_id"] or 0), *measures_by_definition(row["text"])) for row in rows.collect())


def test_a_bad_host_is_rejected_but_not_on_little_evidence(spark):
    measured = spark.createDataFrame(
        [(f"good{i}", False) for i in range(20) for _ in range(50)] + [("bad", i < 190) for i in range(200)]
        + [("small", True)], "host string, base_failed boolean")
    verdicts = {row["host"]: row["host_rejected"] for row in host_verdicts(measured).collect()}
    assert [host for host, rejected in verdicts.items() if rejected] == ["bad"]


def test_quality_stage_keeps_clean_rows_whole(documents):
    rows = documents([(i, f"{i} {ENGLISH} {GERMAN}", "en", "good" if i else None) for i in range(5)] + [(9, "short")])
    kept = keep_quality_documents(rows)
    assert kept.columns == rows.columns and sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 2, 3, 4]
    assert keep_quality_documents(rows.limit(0)).count() == 0


def test_languages(documents, odd_documents):
    labelled = documents([(i, ENGLISH, "en", "w") for i in range(3)] + [(9, GERMAN, "de", "w"), (10, None, "fr", "w")])
    dictionaries = language_dictionaries(labelled)
    assert sorted(dictionaries) == ["de", "en"]
    copied = labelled.unionByName(documents([(100 + i, GERMAN, "de") for i in range(50)]))
    assert language_dictionaries(copied)["de"].count(b"fuchs") == 1
    long = f"erstes {GERMAN * 200} letztes"
    assert language_dictionaries(documents([(1, long, "de")])) == {"de": long.lower().encode()}
    texts = documents([(1, "The lazy DOG and the quick fox"), (2, "der faule Hund und der Fuchs"), (3, "12 34!"), (4, None)])
    found = identify_languages(texts, dictionaries).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in found] == ["en", "de", "und", "und"]
    assert [row["accepted"] for row in found] == [True, True, False, False]
    assert sorted(row["doc_id"] for row in keep_identified_documents(texts, dictionaries).collect()) == [1, 2]
    assert identify_languages(odd_documents, {}).where("lang_pred != 'und'").count() == 0
    assert identify_languages(odd_documents, dictionaries).count() == odd_documents.count()


def reshared_targets(sizes, weights):
    """Hand the excess of full sources on, again and again."""
    targets, open_, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            targets[s] += left * weights[s] / total
        left = sum(max(0.0, targets[s] - 3 * sizes[s]) for s in open_)
        for s in list(open_):
            if targets[s] >= 3 * sizes[s]:
                targets[s] = 3.0 * sizes[s]
                open_.remove(s)
    return targets


@pytest.mark.parametrize("sizes", [[100, 5, 900, 1, 40], [10, 10], [0, 7, 1000], [3, 5000, 2, 2, 2, 1, 1]])
def test_targets_match_resharing_step_by_step(spark, sizes):
    named = {f"s{i}": size for i, size in enumerate(sizes)}
    weights = {name: (5.0, 2.0, 1.0)[i % 3] for i, name in enumerate(named)}
    found = source_targets(spark.createDataFrame(list(named.items()), "source string, source_size long"), (5.0, 2.0, 1.0))
    assert {row["source"]: row["target"] for row in found.collect()} == pytest.approx(reshared_targets(named, weights))


def test_mix_meets_targets_with_whole_copies(documents, odd_documents):
    rows = documents([(i, "w " * (i % 37 + 1), "en", "abc"[i * i % 3]) for i in range(900)])
    mix = mix_sources(rows)
    for source in mix.groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert abs(source["sum(taken)"] - source["max(target)"]) <= 37
    assert mix.where("copies > 3 or copies < 0 or taken != size * copies").count() == 0
    assert sorted(mix.collect()) == sorted(mix_sources(rows.repartition(7)).collect())
    repeated = apply_mix(rows, mix)
    assert repeated.columns == rows.columns and repeated.count() == mix.agg({"copies": "sum"}).first()[0]
    named = rows.withColumnsRenamed({"lang": "copies", "kept": "row"}).withColumn("_copy", F.lit("mine"))
    assert apply_mix(named, mix).where("_copy = 'mine' and row = 'x' and copies = 'en'").count() == repeated.count()
    assert mix_sources(odd_documents).count() == odd_documents.count() and mix_sources(rows.limit(0)).count() == 0


def test_toxicity_learns_from_positives_and_unlabelled_text(spark, odd_documents):
    # Made up for the test: "vilex" stands for a toxic word.
    rows = [(i, f"{ENGLISH} w{i % 7}" + (" vilex" if i % 5 == 0 else ""), 1 if i % 10 == 0 else None if i % 5 == 0 else 0)
            for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(labelled)
    assert model.score("something vilex here") > model.score("something else here") + 0.3
    assert score_toxicity(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert 0 <= learn_toxicity(labelled.limit(0)).score(None) <= 1


def test_quality_classifier_separates_held_out_texts(spark, odd_documents):
    rows = [(i, ENGLISH.replace("the", f"the w{i}") if i % 3 else f"CLICK!! HERE{i}!! NOW!! ###", int(i % 3 > 0))
            for i in range(300)]
    model = learn_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    assert model.score("their friends went with the dog") > 0.7 and model.score("BUY!! NOW!! ###") < 0.3
    assert score_quality(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert learn_quality(spark.createDataFrame([], "doc_id long, text string, quality int")).score("") == 0.5
