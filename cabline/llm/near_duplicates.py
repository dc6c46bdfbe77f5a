"""Near-duplicate documents by a chosen-path join of their word shingle sets.

Documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; linked documents form groups.

1. Each text gets its set of shingle hashes, and a sketch of minwise tokens.
   Texts with equal sets are one class from then on.
2. Trees branch the classes: at the root of each tree, by one minwise token;
   below, every node that is still large branches by further tokens, selected
   by the node's own path.  Similar sets share most tokens, so they tend to
   stay together, while others part after one or two steps.
3. Small nodes are compared exhaustively, first on sketches.  What looks
   similar is then compared on full sets, which alone decides about links.
   Independent trees repeat this, so that a pair at a threshold of 0.85 shares
   no root with a probability below one in a million.
4. Branching can part similar sets of a large root, as pages of one template
   have.  It is only the quick way to join near copies there.  All sets of large
   roots are then joined on their rarest shingles: sets that are similar enough
   share at least one of them.  What is in one group already is not compared.

Null or empty texts, and texts without words, have an empty set and are linked
with nothing.  Repeated rows are in one group.  A group is named by its
smallest id; null ids count only where a group has no other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabline.llm.components import connected_components
from cabline.llm.frames import materialize
from cabline.llm.words import mix, odd_numbers, shingle_sets
from cabline.session import bounded_broadcast

TREES = 8
TOKENS = 48
# Nodes of at most this many classes are compared exhaustively.
SMALL_NODE = 2500
# Larger nodes branch twice per level down to this depth, then once.
DOUBLE_LEVELS = 2
LAST_LEVEL = 12
# Most shingles that are told apart by how frequent they are.
FREQUENT_SHINGLES = 1_000_000
# Sketches that agree in fewer tokens are at most half as likely to be similar
# as one in a million at a similarity of 0.85.
LEAST_AGREEING = 25

SKETCH_SCHEMA = "row_key long, doc_id long, set_key long, n_shingles long, sketch array<int>"


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """One row per document (doc_id, text): its set's key, size and sketch."""
    factors = odd_numbers(TOKENS, 23)[:, None]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, rows = [], [], []
            for s in shingle_sets(batch.column(2), words):
                sizes.append(len(s))
                if len(s):
                    keys.append(int(mix(s[:1] + mix(s.sum(keepdims=True)) + np.uint64(len(s)))[0]
                                    .astype(np.int64)))
                    rows.append(minwise_tokens(s, factors))
                else:
                    keys.append(None)
                    rows.append(np.zeros(TOKENS, np.int32))
            flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1) * TOKENS, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.int64()),
                 pa.array(sizes, pa.int64()), lists],
                ["row_key", "doc_id", "set_key", "n_shingles", "sketch"])

    return docs.select(row_key(), F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, SKETCH_SCHEMA)


def row_key():
    """Identifies a row by id and text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def minwise_tokens(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The high bits of the smallest value under each multiplier."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[None, i:i + 4096] * factors
        np.minimum(least, part.min(axis=1), out=least)
    # Small values share their leading zeros: keep bits from all over the value.
    return (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def branch(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The small nodes of all trees, as rows (node, set_key), and the set_key of
    all classes that were in a large root, if any."""
    roots = F.array(*[F.xxhash64(F.lit(t), F.get("sketch", F.lit(t))) for t in range(TREES)])
    level = classes.select("set_key", F.explode(roots).alias("node"))
    small, crowded = [], None
    for depth in range(1, LAST_LEVEL + 1):
        sizes = level.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        level = materialize(level.join(sizes, "node"), "nodes")
        small.append(level.where(F.col("n") <= SMALL_NODE).select("node", "set_key"))
        large = level.where(F.col("n") > SMALL_NODE)
        if large.isEmpty():
            break
        if depth == 1:
            crowded = large.select("set_key").distinct()
        if depth == LAST_LEVEL:
            small.append(blocks(large))
            break
        picks = [F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int")
                 for i in range(2 if depth < DOUBLE_LEVELS else 1)]
        children = F.array_distinct(F.array(*[
            F.xxhash64("node", p, F.get("sketch", p)) for p in picks]))
        level = large.join(classes, "set_key").select("set_key", F.explode(children).alias("node"))
    found = small[0]
    for more in small[1:]:
        found = found.union(more)
    return found, crowded


def blocks(large: DataFrame) -> DataFrame:
    """Cuts nodes into blocks of bounded size that share the node's first member."""
    parts = F.ceil(F.col("n") / SMALL_NODE)
    own = large.select(F.xxhash64("node", F.pmod(F.xxhash64("set_key"), parts)).alias("node"), "set_key")
    first = large.groupBy("node").agg(F.min("set_key").alias("set_key"), F.max("n").alias("n"))
    shared = first.select("set_key", "node", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return own.union(shared.select(F.xxhash64("node", "part"), "set_key")).distinct()


def frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many of the sets hold, in order, and how often a sample has them.

    The sample has about ten sets of any shingle that fills a node.
    """
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(s.as_buffer(), np.int64))], ["shingle"])

    sample = sets.where(F.pmod(F.xxhash64("set_key"), F.lit(max(1, SMALL_NODE // 10))) == 0)
    counts = (sample.select("shingles").mapInArrow(unfold, "shingle long").groupBy("shingle")
              .agg(F.count("*").alias("n")).where("n > 2").orderBy(F.desc("n"), "shingle")
              .limit(FREQUENT_SHINGLES).toArrow())
    shingles, n = counts["shingle"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], n[order]


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, as rows (set_key, shingle).

    They are so many that two sets of the least similarity share one of them.
    That holds for any common order of shingles; rarest first makes few sets meet.
    """
    frequent, seen = frequent_shingles(sets)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                s = np.frombuffer(value.as_buffer(), np.uint64)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    s = s[np.argsort(np.where(frequent[at] == s, seen[at], 0), kind="stable")]
                s = s[:len(s) - (percent * len(s) + 99) // 100 + 1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(s), key)), pa.array(s.view(np.int64))],
                                                 ["set_key", "shingle"])

    return sets.select("set_key", "shingles").mapInArrow(rarest, "set_key long, shingle long")


def rare_nodes(sets: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Nodes of sets that share a rare shingle and are not all in one component.

    Sets outside a shingle's largest component meet all others.  Where they are
    too many for one node, every pair of their parts has a node of its own.
    """
    held = materialize(rarest_shingles(sets, percent).join(
        bounded_broadcast(components), F.col("set_key") == F.col("node"), "left").select(
        "set_key", "shingle", F.coalesce("component", "set_key").alias("component")), "rarest")
    shared = held.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("most"),
        F.sum("n").alias("n"), F.count("*").alias("several")).where("several > 1").drop("several")
    met = held.join(bounded_broadcast(materialize(shared, "shared")), "shingle")
    half = SMALL_NODE // 2
    whole = F.col("n") <= SMALL_NODE
    inner = F.when(whole, 1).otherwise(F.ceil(F.col("most") / half)).cast("int")
    outer = F.when(whole, 1).otherwise(F.ceil((F.col("n") - F.col("most")) / half)).cast("int")
    key = F.xxhash64("set_key", F.lit(3))

    def node(kind: str, a, b):
        return F.xxhash64("shingle", F.lit(kind), a, b)

    mine = F.pmod(key, inner).cast("int")
    own = F.pmod(key, outer).cast("int")
    with_main = F.transform(F.sequence(F.lit(0), inner - 1), lambda j: node("main", own, j))
    with_outer = F.transform(F.sequence(F.lit(0), outer - 1), lambda j: node(
        "outer", F.least(own, j), F.greatest(own, j)))
    nodes = (F.when(whole, F.array(node("whole", F.lit(0), F.lit(0))))
             .when(F.col("component") == F.col("main"), F.transform(
                 F.sequence(F.lit(0), outer - 1), lambda i: node("main", i, mine)))
             .otherwise(F.concat(with_main, with_outer)))
    return met.select("set_key", F.explode(nodes).alias("node")).select("node", "set_key")


def by_group(compare: Callable[[np.ndarray, pa.Array], Iterator[tuple]], names: list[str]):
    """Applies ``compare`` to the runs of equal first column of sorted batches.

    Rows are (group, member, value); a group may span batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def compared(batch: pa.RecordBatch) -> pa.RecordBatch:
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
            members = batch.column(1).to_numpy(zero_copy_only=False)
            out = [r for a, b in zip(cuts, cuts[1:]) if b - a > 1
                   for r in compare(members[a:b], batch.column(2).slice(a, b - a))]
            columns = list(zip(*out)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch.column(0).to_numpy(zero_copy_only=False)
            last = int(np.searchsorted(groups, groups[-1]))
            if last:
                held.append(batch.slice(0, last))
                yield compared(pa.concat_batches(held))
                held = []
            elif held and held[-1].column(0)[0].as_py() != groups[0]:
                yield compared(pa.concat_batches(held))
                held = []
            held.append(batch.slice(last))
        if held:
            yield compared(pa.concat_batches(held))
    return run


def components_of(linked: np.ndarray) -> np.ndarray:
    """Labels of the components of a small symmetric link matrix."""
    labels = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, labels[None, :], len(linked)).min(axis=1)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def alike_sketches(members: np.ndarray, sketch: pa.Array) -> Iterator[tuple[int, int]]:
    """Groups of members whose sketches agree: rows (group, set_key)."""
    tokens = sketch.flatten().to_numpy().reshape(len(members), TOKENS)
    agreeing = np.zeros((len(members), len(members)), np.uint8)
    for t in tokens.T:
        agreeing += t[:, None] == t[None, :]
    labels = components_of(agreeing >= LEAST_AGREEING)
    for label in np.flatnonzero(np.bincount(labels) > 1):
        group = np.sort(members[labels == label])
        name = int(mix((group.view(np.uint64) * odd_numbers(len(group), 31)).sum(keepdims=True))[0]
                   .astype(np.int64))
        yield from ((name, int(m)) for m in group)


def similar_sets(percent: int) -> Callable[[np.ndarray, pa.Array], Iterator[tuple[int, int]]]:
    """Links members whose full sets are similar enough: rows (a, b).

    Each component of a group is returned as links to its first member.  It
    grows from there: every member is compared with all that are still outside,
    so a group of near copies is joined after few comparisons.
    """
    def compare(members: np.ndarray, sets: pa.Array) -> Iterator[tuple[int, int]]:
        members, once = np.unique(members, return_index=True)
        shingles = [np.frombuffer(sets[i].as_buffer(), np.uint64) for i in once.tolist()]
        sizes = np.array([len(s) for s in shingles])
        owner = np.repeat(np.arange(len(members)), sizes)
        values, place = np.unique(np.concatenate(shingles), return_inverse=True)
        places = np.split(place, np.cumsum(sizes)[:-1])
        own, outside = np.zeros(len(values)), np.ones(len(members), bool)
        while outside.any():
            first = int(np.argmax(outside))
            outside[first] = False
            waiting = [first]
            while waiting and outside.any():
                m = waiting.pop()
                own[places[m]] = 1
                common = np.bincount(owner, own[place], len(members))
                own[places[m]] = 0
                linked = outside & (100 * common >= percent * (sizes + sizes[m] - common))
                if linked.any():
                    found = np.flatnonzero(linked).tolist()
                    yield from ((int(members[first]), int(members[i])) for i in found)
                    waiting += found
                    outside &= ~linked
                    rest = outside[owner]
                    owner, place = owner[rest], place[rest]
    return compare


def full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of the wanted (row_key, set_key) rows."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())],
                                             ["set_key", "shingles"])

    rows = docs.select(row_key(), "text").join(bounded_broadcast(wanted), "row_key")
    return rows.select("set_key", "text").mapInArrow(sets, "set_key long, shingles binary")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among ``docs`` (doc_id, text).

    Returns one row per document: row_key, doc_id, n_shingles, component_id
    (the smallest id in its group) and kept (whether it is that document).
    ``percent`` is the least Jaccard similarity of linked sets in percent.
    """
    rows = materialize(sketches(docs, words), "sketches")
    classes = materialize(rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.first("sketch").alias("sketch"), F.min("row_key").alias("row_key")), "classes")
    nodes, crowded = branch(classes.select("set_key", "sketch"))
    links = similar_pairs(docs, classes, nodes, words, percent)
    if crowded is not None:
        links = materialize(links, "links")
        keys = materialize(classes.select("row_key", "set_key").join(crowded, "set_key"), "crowded")
        sets = materialize(full_sets(docs, keys, words), "crowded-sets").dropDuplicates(["set_key"])
        found = materialize(connected_components(links), "found")
        nodes = rare_nodes(sets, found, percent)
        links = links.union(similar_pairs(docs, classes, nodes, words, percent))
    return name_groups(rows.drop("sketch"), connected_components(links))


def similar_pairs(docs: DataFrame, classes: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar sets within each node."""
    alike = (nodes.join(classes.select("set_key", "sketch"), "set_key")
             .select("node", "set_key", "sketch")
             .repartition("node").sortWithinPartitions("node")
             .mapInArrow(by_group(alike_sketches, ["a", "b"]), "a long, b long"))
    groups = materialize(alike.distinct().toDF("group", "set_key"), "alike")
    wanted = materialize(classes.select("row_key", "set_key").join(
        groups.select("set_key").distinct(), "set_key"), "wanted")
    sets = materialize(full_sets(docs, wanted, words), "sets").dropDuplicates(["set_key"])
    return (groups.join(sets, "set_key").select("group", "set_key", "shingles")
            .repartition("group").sortWithinPartitions("group")
            .mapInArrow(by_group(similar_sets(percent), ["a", "b"]), "a long, b long"))


def name_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Names each row's group by the smallest id in it."""
    named = rows.join(bounded_broadcast(materialize(components, "components")),
                      F.col("set_key") == F.col("node"), "left").select(
        *rows.columns, F.coalesce("component", "set_key").alias("group"))
    several = named.where("group is not null").groupBy("group").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    out = named.join(bounded_broadcast(materialize(several, "groups")), "group", "left")
    component = F.coalesce("first_id", "doc_id")
    return out.select("row_key", "doc_id", "n_shingles", component.alias("component_id"),
                      F.equal_null("doc_id", component).alias("kept"))
