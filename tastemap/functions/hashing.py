"""Seeded content hashing for reproducible splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(seed: int, *cols: Column) -> Column:
    """Bucket 0..99 from the MD5 of '<seed>:<col1>:<col2>:...'.

    The first eight hex digits of the digest are read as an unsigned
    integer and reduced modulo 100.  The value depends only on the row's
    content, never on partitioning or row order, so identical rows always
    share a bucket and reruns give the same split.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % 100).cast("int")


def split_label(bucket: Column, weights: Sequence[int] = (40, 40, 20),
                names: Sequence[str] = ("train", "validation", "test")) -> Column:
    """Map a 0..99 bucket to a split name by whole-percent weights.

    The bucket is looked up in a 100-entry label array built from the
    weights, so the hash expression appears once in the plan (a chain of
    comparisons would repeat it wherever a filter on the split is pushed
    below the projection).
    """
    if sum(weights) != 100 or len(weights) != len(names):
        raise ValueError("weights must be whole percents summing to 100, one per name")
    labels = [name for weight, name in zip(weights, names) for _ in range(weight)]
    return F.element_at(F.array(*[F.lit(x) for x in labels]), bucket + 1)
