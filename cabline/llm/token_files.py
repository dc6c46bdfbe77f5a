"""Tokenized documents as flat binary files with 64-bit offsets.

``write_token_files`` range-partitions documents by id, encodes each partition
in one task and writes three flat little-endian files per partition:

* ``*.tokens``: token ids, unsigned 16-bit (32-bit for vocabularies over 65,536),
* ``*.offsets``: 64-bit end offsets of its documents within the partition,
* ``*.ids``: 64-bit document ids (the smallest value stands for a null id).

The table in ``index`` lists the files of every partition with its base, the
number of tokens in all partitions before it (a prefix sum over partitions).
A document's tokens start at base + previous end offset.  Files are named per
attempt and listed only when their task succeeded, so retried tasks are safe.

Null texts count as empty; every document ends with the end id.  Rows of equal
ids are kept and lie next to each other, ordered by text.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabline.llm.storage import file_system, map_array

NULL_ID = np.iinfo(np.int64).min
# Encoded words that one worker remembers, about 200 bytes each; when that many
# are known, it begins anew.
REMEMBERED_WORDS = 900_000
# Texts encoded at once.
BATCH_BYTES = 4_000_000

# A single space always begins a new piece of a byte-level vocabulary, unless
# it belongs to a run of white space that the splitting pattern keeps together.
_SPACE_RUN = re.compile(r"  \s")

INDEX_SCHEMA = "part int, file string, documents long, tokens long"


# How byte-level vocabularies of this family cut text, and the printable
# characters that stand for its bytes.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_REPLACED = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}
_BYTE_CHARACTERS = "".join(chr(_REPLACED.get(b, b)) for b in range(256))


class Encoder(dict):
    """Encodes texts with a byte-level vocabulary, each distinct word once.

    The vocabulary never joins text across a single space, so a text's ids are
    those of its space-led words in order; this dictionary remembers them by
    word.  Texts with longer runs of white space are cut by the pattern alone.
    Texts that contain one of the vocabulary's added tokens are encoded whole by
    the tokenizer, which gives such a token its own id.
    """

    def __init__(self, tokenizer_file: str, dtype: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenize = self.tokenizer.model.tokenize
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = {"<u2": "H", "<u4": "I"}[dtype]

    def ids(self, text: str) -> bytes:
        """The ids of a text of any form."""
        return array(self.code, [
            t.id for piece in _PIECE.findall(text)
            for t in self.tokenize(piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS))
        ]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed little-endian numbers."""
        for token in self.added:
            if token in text:
                return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if _SPACE_RUN.search(text):
            return self.ids(text)
        head, *words = text.split(" ")
        return self.ids(head) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def task_encoder(tokenizer_file: str, dtype: str) -> Encoder:
    """The encoder that all tasks of one Python worker share, with its memory."""
    return Encoder(tokenizer_file, dtype)


def _text_groups(rows: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """Cuts a batch into lists of ids and texts of bounded total length."""
    ids, texts = rows.column(0).to_pylist(), rows.column(1)
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        size += n or 0
        if size >= BATCH_BYTES:
            yield ids[start:i + 1], [t or "" for t in texts[start:i + 1].to_pylist()]
            start, size = i + 1, 0
    if start < len(ids):
        yield ids[start:], [t or "" for t in texts[start:].to_pylist()]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes ``docs`` into ``folder`` and returns the index of its partitions.

    ``tokenizer_file`` must be readable by every executor.  The index has one
    row per partition: part, file, documents, tokens and base.
    """
    spark = docs.sparkSession
    vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    dtype = "<u2" if max(vocabulary - 1, end_id) < 2**16 else "<u4"
    end = np.array([end_id], dtype).tobytes()
    width = len(end)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encoder, part = task_encoder(tokenizer_file, dtype), TaskContext.get().partitionId()
        store, root = file_system(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        documents = position = 0
        with store.open_output_stream(f"{root}/{name}.tokens") as tokens, \
                store.open_output_stream(f"{root}/{name}.offsets") as offsets, \
                store.open_output_stream(f"{root}/{name}.ids") as keys:
            for batch in batches:
                for ids, texts in _text_groups(batch):
                    encoded = list(map(encoder.encode, texts))
                    ends = position + np.cumsum([len(e) // width + 1 for e in encoded])
                    tokens.write(end.join([*encoded, b""]))
                    offsets.write(ends.astype("<i8").tobytes())
                    keys.write(np.array([NULL_ID if i is None else i for i in ids],
                                        "<i8").tobytes())
                    documents, position = documents + len(ids), int(ends[-1])
        if documents:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([name]), pa.array([documents]),
                 pa.array([position])], ["part", "file", "documents", "tokens"])

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    # One row per partition reaches the driver.
    parts = sorted(ordered.mapInArrow(encode, INDEX_SCHEMA).collect())
    bases = [0, *accumulate(p.tokens for p in parts)]
    index = spark.createDataFrame([(*p, base, dtype) for p, base in zip(parts, bases)],
                                  f"{INDEX_SCHEMA}, base long, dtype string").coalesce(1)
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, summarize, schema: str) -> DataFrame:
    """Maps every partition's files and applies ``summarize`` to them.

    ``summarize(ids, starts, ends, tokens, base)`` gets the document ids, their
    bounds within the partition, its mapped token array and its base.  It
    returns Arrow record batches of ``schema``.
    """
    index = spark.read.parquet(f"{folder}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{folder}/{row['file']}"
                ends = map_array(f"{path}.offsets", "<i8")
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield from summarize(map_array(f"{path}.ids", "<i8"), starts, ends,
                                     map_array(f"{path}.tokens", row["dtype"]), row["base"])

    parts = max(1, index.count())
    return index.repartitionByRange(parts, "part").mapInArrow(read, schema)


DIGEST_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: start among all tokens, number of ids and their CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit numbers.
    """
    def digest(ids, starts, ends, tokens, base):
        from zlib import crc32
        sums = [crc32(tokens[a:b].astype("<u4").tobytes())
                for a, b in zip(starts.tolist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=ids == NULL_ID), pa.array(starts + base),
             pa.array(ends - starts), pa.array(sums, pa.int64())],
            ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_token_files(spark, folder, digest, DIGEST_SCHEMA)
