"""Draws documents that resemble a target text collection.

A text's features are its runs of consecutive words, hashed to buckets.  A
bucket's gain is how much more often the target's features fall into it than
the documents' own.  A document's weight is the sum of its features' gains.
Seeded Gumbel noise is added, so that taking the highest scores draws without
replacement, in proportion to the exponentials of the weights.

Words are runs of letters, digits and characters outside ASCII; only A-Z are
folded to lower case.  Null and empty texts have no features and weight 0.
Equal scores go to the smaller id, null ids last.  Repeated rows are separate
documents.  Every count covers all rows; only the table of gains, whose size
is the number of buckets, is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabline.llm.frames import in_order, materialize
from cabline.llm.span_checksums import span_crc32
from cabline.llm.words import slices

WORD_BYTES = np.ones(256, bool)
WORD_BYTES[:0x80] = False
WORD_BYTES[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def feature_buckets(texts: pa.Array, lengths: Sequence[int], buckets: int
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, the words of each row, and the row and
    bucket of every feature.  ``lengths`` are the features' sizes in words."""
    for first, data, offsets in slices(texts):
        data = LOWER[data]
        inside = np.concatenate([[False], WORD_BYTES[data], [False]])
        edge = np.flatnonzero(inside[1:] != inside[:-1])
        # A word also ends with its row.
        cuts = offsets[1:-1]
        cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        starts = np.sort(np.concatenate([edge[::2], cuts]))
        ends = np.sort(np.concatenate([edge[1::2], cuts]))
        n_words = np.diff(np.searchsorted(starts, offsets))
        row = np.repeat(np.arange(len(n_words)), n_words)
        rows, hashes = [], []
        if any(n > 1 for n in lengths):
            # All words in line, each followed by one space.
            sizes = ends - starts + 1
            begin = np.cumsum(sizes) - sizes
            line = np.full(int(sizes.sum()), 0x20, np.uint8)
            place = np.arange(len(line)) - np.repeat(begin, sizes)
            letters = place < np.repeat(sizes - 1, sizes)
            line[letters] = data[(np.repeat(starts, sizes) + place)[letters]]
            data, starts, ends = line, begin, begin + sizes - 1
        for n in lengths:
            whole = np.flatnonzero(row[:len(row) - n + 1] == row[n - 1:]) if len(row) >= n else row[:0]
            rows.append(row[whole])
            hashes.append(span_crc32(data, starts[whole], ends[whole + n - 1]))
        yield first, n_words, np.concatenate(rows), np.concatenate(hashes).astype(np.int64) % buckets


def bucket_counts(texts: DataFrame, lengths: Sequence[int], buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, found in feature_buckets(batch.column(0), lengths, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed bucket shares, rounded down."""
    more = (target + 1.0) * (documents.sum() + float(len(documents)))
    less = (documents + 1.0) * (target.sum() + float(len(target)))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def gumbel_noise(name: Column, seed: int) -> Column:
    """Seeded noise of a document in thousandths, rounded down; a null name counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(name.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int, lengths: Sequence[int] = (1,),
             buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
             keep: Sequence[str] | None = None) -> DataFrame:
    """Ranks the documents (doc_id, text) to draw for the target's texts.

    Draws ``percent`` of the documents with ``least_words`` or more.  Returns
    (document, n_words, n_features, weight, score, rank) for every row:
    ``document`` holds its ``keep`` columns, by default all, and ``rank`` is
    null where it isn't drawn.
    """
    gains = bucket_gains(bucket_counts(docs.select("text"), lengths, buckets),
                         bucket_counts(target.select("text"), lengths, buckets))

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, features, weights = (np.zeros(len(texts), np.int64) for _ in range(3))
            for first, n_words, row, found in feature_buckets(texts, lengths, buckets):
                part = slice(first, first + len(n_words))
                words[part] = n_words
                features[part] = np.bincount(row, minlength=len(n_words))
                weights[part] = np.bincount(row, gains[found], len(n_words))
            yield pa.StructArray.from_arrays([pa.array(x) for x in (words, features, weights)],
                                             ["n_words", "n_features", "weight"])

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    scores = F.arrow_udf(weigh, "n_words long, n_features long, weight long")
    document = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    weighed = materialize(docs.select(
        document.alias("document"), F.col("doc_id").alias("name"), scores("text").alias("found")).select(
        "document", "name", "found.*",
        (F.col("found.weight") + gumbel_noise(F.col("name"), seed)).alias("score")), "weights")
    able = F.col("n_words") >= least_words
    drawn = weighed.where(able).count() * percent // 100
    ranked = in_order(weighed.where(able), F.col("score").desc(), F.col("name").asc_nulls_last())
    return (ranked.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
            .unionByName(weighed.where(~able).withColumn("rank", F.lit(None).cast("long"))).drop("name"))
