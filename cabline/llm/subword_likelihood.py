"""Scores texts by a language model that sums over all ways to spell their words.

Pieces of an existing subword vocabulary spell a word in many ways.  A way's
probability is the product of its pieces' weights, and the word's is the sum
over all ways, taken by a forward recursion in log space.  The vocabulary
scores its pieces by merge rank; by Zipf's law, a piece weighs one over its
rank.  Characters without a piece are spelled in bytes.

Words that the training documents hold are pieces too, weighted by their
counts, and spelling gets the share that new words had among them.  So known
words score by how common they are, and new ones by how they are built.  The
sum over all segmentations of a text is the product over its words, since no
piece crosses white space.

Words are split at ASCII white space and A-Z are folded to lower case.  Each
text ends with one more token, the end.  Null and empty texts only have that.
A null id counts as empty text.  Repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cabline.llm.frames import materialize

SPACE = "▁"  # how the vocabulary writes the space before a word
END = ""  # stands for the end of a text among its words
END_SHARE = 0.001  # of tokens are ends, before any was seen
ZIPF_SHIFT = 2.7
# Words that make up at least one in so many tokens are joined by broadcast.
# There are at most as many of them, and the end.
FREQUENT = 50_000
FOLDS = 10


@lru_cache(maxsize=1)
def piece_weights(vocabulary: str) -> tuple[dict[str, float], float, int]:
    """Log weights of the pieces, that of a single byte, and the longest piece's length."""
    model = SentencePieceProcessor(model_file=vocabulary)
    size = model.get_piece_size()
    ids = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                          or model.is_unused(i)) and -model.get_score(i) <= size]
    weights = {model.id_to_piece(i): 1 / (ZIPF_SHIFT - model.get_score(i)) for i in ids}
    byte = 1 / size
    total = sum(weights.values()) + 256 * byte
    return {p: log(w / total) for p, w in weights.items()}, log(byte / total), max(map(len, weights))


def spelling(word: str, pieces: dict[str, float], byte: float, longest: int) -> float:
    """Log probability of a word, summed over all its segmentations."""
    text = SPACE + word
    ways = [0.0]
    for end in range(1, len(text) + 1):
        last = text[end - 1]
        found = [] if last in pieces else [ways[-1] + byte * len(last.encode("utf-8", "surrogatepass"))]
        for start in range(max(0, end - longest), end):
            weight = pieces.get(text[start:end])
            if weight is not None:
                found.append(ways[start] + weight)
        top = max(found)
        ways.append(top + log(sum(exp(x - top) for x in found)) if len(found) > 1 else top)
    return ways[-1]


def count_words(docs: DataFrame) -> DataFrame:
    """Each document's distinct words with their counts, and its end, as
    (row, doc_id, word, n); ``row`` tells documents apart."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, texts = batch.columns
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
            owner, words = pc.list_parent_indices(words).to_numpy(), words.flatten()
            filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
            names = words.dictionary_encode()
            codes = names.indices.to_numpy()[filled].astype(np.int64)
            kinds = max(len(names.dictionary), 1)
            found, n = np.unique(owner[filled] * kinds + codes, return_counts=True)
            owner = np.append(found // kinds, np.arange(len(texts)))
            words = pa.concat_arrays([names.dictionary.take(pa.array(found % kinds)),
                                      pa.array([END] * len(texts), names.dictionary.type)])
            yield pa.RecordBatch.from_arrays(
                [rows.take(pa.array(owner)), ids.take(pa.array(owner)), words,
                 pa.array(np.append(n, np.ones(len(texts), np.int64)))], ["row", "doc_id", "word", "n"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        count, f"row long, doc_id {id_type}, word string, n long")


def score_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Log10 probabilities of all documents (doc_id, text).

    ``vocabulary`` is a subword model file that every executor can open.  One
    document in ten, by its id, is held out; the others' words are counted.
    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score, spelling_score): ``base_score`` is that of the smoothed word counts
    alone, ``spelling_score`` that of the vocabulary alone.
    """
    def spell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = piece_weights(vocabulary)
        for words in batches:
            yield pa.array([log(END_SHARE) if w == END else spelling(w, *known) for w in words.to_pylist()],
                           pa.float64())

    spell.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % FOLDS == 0
    bags = materialize(count_words(docs), "words")
    counted = bags.groupBy("word").agg(F.sum("n").alias("all"), F.sum(F.when(held_out, 0).otherwise(F.col("n"))).alias("c"))
    words = materialize(counted.withColumn("spelled", F.arrow_udf(spell, "double")("word")), "vocabulary")
    tokens, train_tokens, distinct = (x or 0 for x in words.agg(
        F.sum("all"), F.sum("c"), F.count_if(F.col("c") > 0)).first())

    c, spelled, new = F.col("c"), F.col("spelled"), max(distinct, 1)
    seen = F.when(c > 0, F.log(c + new * F.exp(spelled))).otherwise(spelled + log(new))
    words = words.select(
        "word", "all", (c > 0).cast("long").alias("known"),
        F.log10((c + 0.1) / (train_tokens + 0.1 * (distinct + 1))).alias("base"),
        ((seen - log(train_tokens + new)) / log(10)).alias("model"), (spelled / log(10)).alias("spelled"))
    frequent = (F.col("word") == END) | (F.col("all") * FREQUENT >= tokens)
    common = F.broadcast(words.where(frequent).drop("all"))
    # Every document's id travels with one of its words only, the frequent end.
    rare = bags.drop("doc_id").join(common.select("word"), "word", "left_anti").join(
        words.where(~frequent).drop("all"), "word")
    scored = bags.withColumn("doc_id", F.when(F.col("word") == END, F.col("doc_id"))).join(common, "word").unionByName(
        rare, allowMissingColumns=True)
    n = F.col("n")
    return scored.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n").alias("n_tokens"), F.sum(n * F.col("known")).alias("n_known"),
        F.sum(n * F.col("base")).alias("base_score"), F.sum(n * F.col("model")).alias("score"),
        F.sum(n * F.col("spelled")).alias("spelling_score")).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score", "spelling_score")
