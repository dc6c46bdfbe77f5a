"""Removes passages that repeat earlier text, byte for byte.

A byte goes if any string of ``length`` bytes that covers it also starts
earlier: in a document of smaller id, or earlier in the same one.

1. Every string of ``length`` bytes is named by the smallest hash among its
   short substrings, so equal strings have equal names.  Neighbours mostly share
   a name; together they form a stretch.  Names bring repeated text together.
2. A stretch that occurs earlier as a whole is a repeat.  Of each different
   stretch, one occurrence is left.  A stretch whose name occurs nowhere else
   can only repeat itself, and is left if a substring with that hash recurs in it.
3. Different stretches of one name may still share strings.  Their texts are
   indexed: a run-length Burrows-Wheeler transform with the suffix positions at
   the ends of its runs.  Streaming over the text, the match of each position
   with its neighbour in suffix order follows from the last sampled one, and
   long matches lead to the first occurrence of each string.
   A name with too many stretches for one index, as a passage quoted in very
   many places has, is resolved by grouping hashes of all its strings.

Null texts count as empty; null ids come first.  Documents of equal id start at
the same place, so neither repeats the other.  Rows equal in id and text get the
same result, that of one such row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabline.llm.frames import materialize
from cabline.llm.words import mix, odd_numbers, slices
from cabline.session import bounded_broadcast

# Length of the substrings whose hashes name a string; a power of two.
PIECE = 32
# Longest stretch, in strings.
STRETCH = 128
# Bytes indexed at once, and stretches of one name beyond which hashes are used.
INDEX_BYTES = 500_000
INDEX_STRETCHES = 10_000

STRETCHES = "name long, content long, doc long, row_key long, start int, n int, recurs boolean"
SPANS = "row_key long, start int, stop int"


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all substrings of PIECE bytes."""
    h = odd_numbers(256, 41)[data]
    factors, size = odd_numbers(16, 43), 1
    while size < PIECE:
        h = h[:-size] * factors[size.bit_length()] + h[size:]
        size *= 2
    return mix(h)


def least_in_window(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:len(h) - (width - size)], h[width - size:])


def recurring(h: np.ndarray, names: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Whether a piece that names strings occurs twice among pieces starts to stops.

    Equal strings of one stretch hold its naming piece at two places, and no piece
    between them names a string unless it is equal too: neighbours are compared.
    """
    width = len(h) - len(names) + 1
    edge = np.zeros(width - 1, np.uint64)
    naming = np.flatnonzero(~least_in_window(~np.concatenate([edge, names, edge]), width) == h)
    equal = np.concatenate([[0], np.cumsum(h[naming[1:]] == h[naming[:-1]])])
    first, last = np.searchsorted(naming, starts), np.searchsorted(naming, stops) - 1
    return equal[np.maximum(first, last)] > equal[first]


def span_hash(h: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, from the hashes of the pieces that cover them."""
    total = (stops - starts).astype(np.uint64)
    most = int((stops - starts).max()) if len(starts) else 0
    for i, factor in enumerate(odd_numbers(most // PIECE + 1, 47)):
        total = total * factor + h[np.minimum(starts + i * PIECE, stops - PIECE)]
    return mix(total)


def stretches(docs: DataFrame, length: int) -> DataFrame:
    """All stretches of (doc, row_key, text) rows."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            for first, data, offsets in slices(batch.column(2)):
                if len(data) < length:
                    continue
                h = piece_hashes(data)
                names = least_in_window(h, length - PIECE + 1)
                # Strings must lie within one document.
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(names)]
                at = np.flatnonzero(offsets[row + 1] - np.arange(len(names)) >= length)
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(at) != 1) | (np.diff(row[at]) != 0) | (names[at[1:]] != names[at[:-1]])
                runs = np.flatnonzero(new)
                inside = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
                begin = np.flatnonzero(inside % STRETCH == 0)
                n = np.diff(np.append(begin, len(at)))
                start = at[begin]
                owner = row[start]
                columns = [names[start].view(np.int64),
                           span_hash(h, start, start + n + length - 1).view(np.int64),
                           ids[0][first + owner], ids[1][first + owner],
                           (start - offsets[owner]).astype(np.int32), n.astype(np.int32),
                           recurring(h, names, start, start + n + length - PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 [c.split()[0] for c in STRETCHES.split(", ")])

    return docs.mapInArrow(cut, STRETCHES)


def sort_out(found: DataFrame) -> DataFrame:
    """Marks each stretch of a repeated name as a whole repeat or as to be indexed.
    Stretches that may repeat themselves are kept under any name.

    Rows come sorted by name, content and place, so each task passes over its
    rows once and holds one batch.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = held = None
        for batch in chain((b for b in batches if b.num_rows), [None]):
            rows = pa.concat_batches([r for r in (held, batch) if r is not None]) if held or batch else None
            if rows is None:
                return
            # The last row is held back until the name after it is known.
            n = rows.num_rows - (batch is not None)
            held = rows.slice(n)
            name, content, doc, key, start = (rows.column(i).to_numpy() for i in range(5))
            earlier = [np.append(0 if before is None else before[i], values[:-1])
                       for i, values in enumerate((name, content, doc, key, start))]
            same_name = earlier[0] == name
            same_name[0] &= before is not None
            same = same_name & (earlier[1] == content)
            first = np.maximum.accumulate(np.where(same, -1, np.arange(len(name))))
            first_doc = np.where(first < 0, 0 if before is None else before[5], doc[first])
            within = same & (earlier[2] == doc) & (earlier[3] == key)
            # Rows of the table that are equal share their stretches: one of each is enough.
            copied = within & (earlier[4] == start)
            whole = (same & (doc > first_doc)) | within
            alone = ~same_name & np.append(name[1:] != name[:-1], True) & ~rows.column(6).to_numpy(zero_copy_only=False)
            kept = np.flatnonzero(~(copied | alone)[:n])
            yield rows.take(pa.array(kept)).append_column("whole", pa.array(whole[kept]))
            if n:
                before = [values[n - 1] for values in (name, content, doc, key, start, first_doc)]

    return (found.repartition("name").sortWithinPartitions("name", "content", "doc", "row_key", "start")
            .mapInArrow(mark, f"{STRETCHES}, whole boolean"))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """All suffixes in lexicographic order, by doubling the compared length."""
    n = len(symbols)
    bits = int(symbols.max() + 1).bit_length()
    # As many symbols as fit into one number are compared from the start.
    size = max(62 // bits, 1)
    key = np.zeros(n, np.int64)
    for i in range(size):
        key <<= bits
        key[:max(n - i, 0)] += symbols[i:] + 1
    rank = np.empty(n, np.int64)
    while True:
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if size >= n or rank[order[-1]] == n - 1:
            return order
        after = np.zeros(n, np.int64)
        after[:n - size] = rank[size:] + 1
        key = rank * (int(after.max()) + 1) + after
        size *= 2


def repeated_starts(texts: list[bytes], length: int, ids: np.ndarray | None = None,
                    keys: np.ndarray | None = None) -> np.ndarray:
    """Which positions of the joined texts start a string of ``length`` bytes
    that also starts earlier.  Each text is followed by one end mark.

    Texts come in order of their documents' ``ids``, then ``keys``.  Documents of
    equal id and different keys do not repeat each other.
    """
    data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + len(texts)
    data[np.cumsum([len(t) + 1 for t in texts]) - 1] = np.arange(len(texts))
    order = suffix_order(data)
    # Runs of the transform, with the suffix positions at their ends.
    before = data[order - 1]
    heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
    sample, neighbour = order[heads], order[heads - 1]
    match = np.zeros(len(heads), np.int64)
    going = np.flatnonzero(heads > 0)
    while len(going):
        a, b = sample[going] + match[going], neighbour[going] + match[going]
        going = going[(np.maximum(a, b) < len(data)) & (data[a % len(data)] == data[b % len(data)])]
        match[going] += 1
    # Along the text, a match shrinks by one per position until the next sample.
    by_place = np.argsort(sample)
    sample, match = sample[by_place], match[by_place]
    place = np.arange(len(data))
    last = np.searchsorted(sample, place, "right") - 1
    long = (match[last] - (place - sample[last]) >= length) & (last >= 0)
    # Neighbours with long matches share their string; its first start stays.
    groups = np.flatnonzero(~long[order])
    first = np.minimum.reduceat(order, groups)
    sizes = np.diff(np.append(groups, len(order)))
    repeated = np.empty(len(data), bool)
    repeated[order] = order != np.repeat(first, sizes)
    if ids is not None and ((np.diff(ids) == 0) & (np.diff(keys) != 0)).any():
        owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
        group, origin = np.empty(len(data), np.int64), np.empty(len(data), np.int64)
        group[order], origin[order] = np.repeat(np.arange(len(groups)), sizes), np.repeat(first, sizes)
        by_group = np.lexsort([place, group])
        last = np.append(by_group[0], by_group[:-1])
        own = np.empty(len(data), bool)
        own[by_group] = (group[last] == group[by_group]) & (keys[owner[last]] == keys[owner[by_group]])
        repeated &= own | (ids[owner[origin]] < ids[owner])
    return repeated


def indexed_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings among (name, doc, start, row_key, bytes) rows."""
    def spans_of(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc", "ascending"), ("row_key", "ascending"), ("start", "ascending")])
        ids, keys, places = (rows[c].to_numpy() for c in ("doc", "row_key", "start"))
        # Equal rows of the table bring the same passage more than once.
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(places) != 0))
        if not new.all():
            rows, ids, keys = rows.filter(pa.array(new)), ids[new], keys[new]
        texts = rows["bytes"].to_pylist()
        repeated = np.flatnonzero(repeated_starts(texts, length, ids, keys)) if texts else np.empty(0, np.int64)
        begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
        owner = np.searchsorted(begins, repeated, "right") - 1
        start = rows["start"].to_numpy()[owner] + repeated - begins[owner]
        return joined_spans(rows["row_key"].to_numpy()[owner], start, length)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            name = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(name)) + 1).tolist(), len(name)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    if size >= INDEX_BYTES and held[-1].column(0)[0].as_py() != name[a]:
                        yield spans_of(pa.Table.from_batches(held))
                        held, size = [], 0
                    part = batch.slice(a, b - a)
                    held.append(part)
                    size += sum(map(len, part.column(4).to_pylist()))
        if held:
            yield spans_of(pa.Table.from_batches(held))

    return (texts.repartition("name").sortWithinPartitions("name").mapInArrow(index, SPANS))


def joined_spans(keys: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans covered by strings at the given starts, neighbours joined."""
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (keys[1:] != keys[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    last = last[:len(first)]
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[first], pa.int64()), pa.array(starts[first].astype(np.int32)),
         pa.array((starts[last] + length).astype(np.int32))], ["row_key", "start", "stop"])


def hashed_repeats(texts: DataFrame, length: int) -> DataFrame:
    """The same spans, by grouping the hashes of all strings."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["bytes"], np.uint8)
                at = np.arange(len(data) - length + 1)
                value = span_hash(piece_hashes(data), at, at + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row[c])) for c in ("name", "doc", "row_key")]
                    + [pa.array((at + row["start"]).astype(np.int32)), pa.array(value.view(np.int64))],
                    ["name", "doc", "row_key", "start", "value"])

    strings = texts.mapInArrow(hashes, "name long, doc long, row_key long, start int, value long")
    stop = (F.col("start") + length).alias("stop")
    place = F.struct("doc", "start")
    if texts.groupBy("doc").agg((F.min("row_key") < F.max("row_key")).alias("tied")).where("tied").isEmpty():
        first = strings.groupBy("name", "value").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        return strings.join(first.where("last > first").drop("last"), ["name", "value"]).where(
            place > F.col("first")).select("row_key", "start", stop)
    # Documents that share an id repeat earlier ones and themselves, not each other.
    own = strings.groupBy("name", "value", "doc", "row_key").agg(F.min("start").alias("own"))
    first = own.groupBy("name", "value").agg(F.min("doc").alias("first"))
    return strings.join(own, ["name", "value", "doc", "row_key"]).join(first, ["name", "value"]).where(
        "doc > first or start > own").select("row_key", "start", stop)


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Repeated byte spans of (doc, row_key, text) rows: row_key, spans.

    Spans are (start, stop) structs, in order and without overlap.
    """
    marked = materialize(sort_out(stretches(docs, length)), "stretches")
    whole = marked.where("whole").select("row_key", "start", (F.col("start") + F.col("n") + length - 1).alias("stop"))
    open_ = marked.where("not whole")
    crowded = bounded_broadcast(materialize(open_.groupBy("name").agg(F.count("*").alias("n")).where(
        F.col("n") > INDEX_STRETCHES).select("name", F.lit(True).alias("crowded")), "crowded"))
    wanted = materialize(open_.join(crowded, "name", "left").groupBy("row_key").agg(F.collect_list(F.struct(
        "name", "start", "n", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("parts")), "wanted")
    parts = docs.join(bounded_broadcast(wanted), "row_key").select(
        "row_key", "doc", F.encode("text", "utf-8").alias("all"), F.explode("parts").alias("p"))
    texts = materialize(parts.select("p.name", "doc", "p.start", "row_key", F.substring(
        "all", F.col("p.start") + 1, F.col("p.n") + length - 1).alias("bytes"), "p.crowded"), "passages")
    columns = ["name", "doc", "start", "row_key", "bytes"]
    found = [whole, indexed_repeats(texts.where("not crowded").select(columns), length),
             hashed_repeats(texts.where("crowded").select(columns), length)]
    return reduce(DataFrame.union, found).groupBy("row_key").agg(
        join_overlaps(F.array_sort(F.collect_set(F.struct("start", "stop")))).alias("spans"))


def join_overlaps(spans):
    """Joins sorted spans that overlap or touch."""
    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last["start"].alias("start"), F.greatest(last["stop"], s["stop"]).alias("stop"))))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= s["start"]),
                      joined).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(spans, F.array().cast("array<struct<start:int,stop:int>>"), add)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Adds to (doc_id, text) rows: spans (removed bytes) and kept (the rest, binary).

    Texts that equal an earlier one are dealt with at once: all of their bytes go.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
                       text.alias("text"), F.xxhash64("doc_id", text).alias("row_key"),
                       F.xxhash64(F.lit(5), text).alias("text_key"))
    firsts = rows.where(F.octet_length("text") >= length).groupBy("text_key").agg(
        F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    placed = rows.join(bounded_broadcast(materialize(firsts, "copies")), "text_key", "left").withColumn(
        "copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))
    spans = materialize(repeated_spans(placed.where("not copy").select("doc", "row_key", "text"), length), "spans")
    everything = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("stop")))
    found = placed.join(bounded_broadcast(spans), "row_key", "left").withColumn("spans", F.when(
        F.col("copy"), everything).otherwise(F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>"))))
    data = F.encode("text", "utf-8")
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["stop"]))
    stops = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length("text")))
    kept = F.aggregate(F.arrays_zip(starts.alias("a"), stops.alias("b")), F.lit(b""), lambda out, s: F.concat(
        out, F.substring(data, s["a"] + 1, s["b"] - s["a"])))
    return found.select("doc_id", "text", "spans", F.when(F.size("spans") == 0, data).otherwise(kept).alias("kept"))
