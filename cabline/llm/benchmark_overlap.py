"""Finds benchmark passages in documents by multi-pattern search over words.

Both sides are lower-cased (A-Z) and cut into words of ASCII letters, digits
and all non-ASCII characters.  Every run of ``window`` consecutive words of a
benchmark item is a pattern; a shorter item is one pattern as a whole.

The search works as Wu and Manber's does, with words for characters.  A table
says, for each pair of neighbouring words, how far the search may jump because
no pattern has that pair nearer to its end.  Where the jump is zero, the
patterns that end in this pair are compared word by word.  Most documents are
passed in jumps of ``window - 1`` words.

Null texts have no words.  An item without words matches nothing.  Items with
equal texts are all reported; rows of equal ids stay separate rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cabline.llm.frames import materialize
from cabline.llm.storage import file_system
from cabline.session import new_run_dir

# Tasks read the benchmark from shared storage in blocks of about this many
# items, and search all texts of a batch for one block after the other.
ITEMS_PER_BLOCK = 20_000

_LOWER_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256))

RESULTS = "n_words long, n_hit long, item_ids array<string>"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_WORDS).split()


class PatternSearch:
    """Finds all occurrences of patterns of one length in word lists."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.furthest = length - self.block + 1
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.ends: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        """Adds a pattern that belongs to ``item``."""
        for end in range(self.block, self.length + 1):
            pair = pattern[end - self.block:end]
            self.jumps[pair] = min(self.jumps.get(pair, self.furthest), self.length - end)
        self.ends[pattern[-self.block:]].setdefault(pattern, set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence, from left to right."""
        end, last, block, furthest = self.length, len(words), self.block, self.furthest
        jumps = self.jumps.get
        while end <= last:
            pair = tuple(words[end - block:end])
            jump = jumps(pair, furthest)
            if jump:
                end += jump
                continue
            start = end - self.length
            items = self.ends[pair].get(tuple(words[start:end]))
            if items:
                yield start, items
            end += 1


def build_searches(items: Iterable[tuple[str, str | None]], window: int) -> list[PatternSearch]:
    """One search per pattern length over the windows of all items."""
    searches: dict[int, PatternSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        if length:
            search = searches.setdefault(length, PatternSearch(length))
            for i in range(len(words) - length + 1):
                search.add(tuple(words[i:i + length]), item)
    return list(searches.values())


def stored_items(items: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Writes the distinct items to shared storage and returns the block files."""
    distinct = materialize(items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                                        F.coalesce(text_col, F.lit("")).alias("text")).distinct(), "items")
    blocks = -(-distinct.count() // ITEMS_PER_BLOCK)
    if not blocks:
        return []
    folder = new_run_dir(items.sparkSession, "item-blocks")
    distinct.repartition(blocks).write.parquet(folder)
    store, path = file_system(folder)
    return [f"{folder}/{f.base_name}" for f in store.get_file_info(FileSelector(path)) if f.base_name.endswith(".parquet")]


def read_items(file: str) -> Iterator[tuple[str, str]]:
    """The (id, text) items of a block file."""
    store, path = file_system(file)
    with store.open_input_file(path) as source:
        for batch in pq.ParquetFile(source).iter_batches(columns=["id", "text"]):
            yield from zip(batch["id"].to_pylist(), batch["text"].to_pylist())


def overlap(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text",
            item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """What each document shares with the benchmark.

    Returns document (a struct of all its columns, whatever their names), n_words,
    n_hit (words inside any matching window) and item_ids (items with a matching
    window, sorted as strings).  An item with a null id is reported as "".
    """
    files = stored_items(items, item_id_col, item_text_col)
    schema = StructType([StructField("document", docs.schema), *StructType.fromDDL(RESULTS)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(maxsize=1)(lambda file: build_searches(read_items(file), window) if file else [])
        for batch in batches:
            n_words = [0] * len(batch)
            hits: list[list[tuple[int, int]]] = [[] for _ in n_words]
            found: list[set[str]] = [set() for _ in n_words]
            for file in files or [None]:
                searches = load(file)
                # Only one text's words are in memory at a time.
                for i, text in enumerate(batch.column(text_col)):
                    words = words_of(text.as_py())
                    n_words[i] = len(words)
                    for s in searches:
                        for start, ids in s.find(words):
                            hits[i].append((start, start + s.length))
                            found[i] |= ids
            yield pa.RecordBatch.from_arrays([
                pa.StructArray.from_arrays(batch.columns, fields=list(batch.schema)), pa.array(n_words, pa.int64()),
                pa.array([covered(h) for h in hits], pa.int64()),
                pa.array([sorted(f) for f in found], pa.list_(pa.string()))], schema.names)

    return docs.mapInArrow(search, schema)


def covered(spans: list[tuple[int, int]]) -> int:
    """Number of positions inside any of the spans."""
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total
