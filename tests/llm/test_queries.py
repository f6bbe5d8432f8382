"""The corpus jobs over whole tables: folds, checksums and accuracy on held-out documents."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import curve_packing, queries
from tastemap.llm.sampling import bounded_sample


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, corpus_dir):
    return {r["doc_id"]: r for r in spark.read.parquet(corpus_dir + "/documents.parquet").collect()}


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def results(job, spark, folder, column):
    return {r["doc_id"]: (r["held_out"], r[column]) for r in job(spark, folder).collect()}


def test_held_out_languages(spark, corpus_dir, texts, tmp_path):
    found = results(queries.document_languages, spark, corpus_dir, "lang_pred")
    assert {d: h for d, (h, _) in found.items()} == {d: fold(d, 4) == 2 for d in texts}
    known = [d for d in texts if fold(d, 4) == 2 and texts[d]["lang"] and any(map(str.isalpha, texts[d]["text"] or ""))]
    assert np.mean([found[d][1] == texts[d]["lang"] for d in known]) > 0.95

    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    (spark.read.parquet(corpus_dir + "/documents.parquet").withColumn("lang", F.when(~held_out, F.col("lang")).otherwise("xx"))
     .write.parquet(str(tmp_path / "documents.parquet")))
    assert results(queries.document_languages, spark, str(tmp_path), "lang_pred") == found


@pytest.mark.parametrize("job, label, parts, out, threshold", [
    (queries.document_toxicity, "toxic", 3, 1, 0.7), (queries.document_quality_scores, "quality", 5, 0, 0.3)])
def test_held_out_labels(spark, corpus_dir, texts, tmp_path, job, label, parts, out, threshold):
    rows = {r["doc_id"]: r for r in job(spark, corpus_dir).collect()}
    assert {d: r["held_out"] for d, r in rows.items()} == {d: fold(d, parts) == out for d in texts}
    assert all(r["predicted"] == (r["score"] >= threshold) and 0 <= r["score"] <= 1 for r in rows.values())
    labels = spark.read.parquet(corpus_dir + "/labels.parquet")
    known = [(r[label], rows[r["doc_id"]]["predicted"]) for r in labels.collect()
             if r[label] is not None and fold(r["doc_id"], parts) == out]
    assert np.mean([truth == predicted for truth, predicted in known]) > 0.9

    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == out
    os.symlink(corpus_dir + "/documents.parquet", tmp_path / "documents.parquet")
    (labels.withColumn(label, F.when(held_out, 1 - F.col(label)).otherwise(F.col(label)))
     .write.parquet(str(tmp_path / "labels.parquet")))
    flipped = {r["doc_id"]: r["score"] for r in job(spark, str(tmp_path)).collect()}
    assert all(abs(flipped[d] - r["score"]) < 1e-9 for d, r in rows.items())


def test_checksums_of_files_and_of_sequences_from_many_ranges(spark, corpus_dir, texts, whole_text_ids, monkeypatch):
    monkeypatch.setattr(curve_packing, "TOKENS_PER_TASK", 20_000)
    ids = {d: np.array(whole_text_ids(r["text"]), "<u4") for d, r in texts.items()}
    start = 0
    for row in sorted(queries.token_file_digests(spark, corpus_dir).collect(), key=lambda r: r["doc_id"]):
        expected = ids[row["doc_id"]]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)

    pieces = queries.packed_sequences(spark, corpus_dir).toPandas().sort_values(["sequence_id", "offset"])
    assert start > 3 * 20_000 and pieces["length"].sum() == start
    assert pieces["sequence_id"].max() == (start - 1) // 2048
    assert (pieces["sequence_id"] * 2048 + pieces["offset"] == pieces["length"].cumsum() - pieces["length"]).all()
    for doc_id, parts in pieces.sort_values("start").groupby("doc_id"):
        assert (parts["start"] == parts["length"].cumsum() - parts["length"]).all()
        assert parts["length"].sum() == len(ids[doc_id])
    for p in pieces.itertuples():
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())


def test_sample_is_bounded_when_ids_repeat(spark):
    rows = spark.createDataFrame([(min(i, 40), None if i % 3 else f"t{i}", i) for i in range(900)], "doc_id long, text string, row long")
    sample = bounded_sample(rows, 30).collect()
    assert len({r["doc_id"] for r in sample}) == len(sample) == 30
    assert bounded_sample(rows, 100).count() == 41 and bounded_sample(rows.limit(0), 5).count() == 0
    assert {r["doc_id"] for r in bounded_sample(rows.where("row < 41"), 30).collect()} == {r["doc_id"] for r in sample}
