"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut at two random boundaries of its units into prefix, middle and
suffix.  A unit is a run of the letters A-Z or one other character.  Marks
then name the parts, and the middle comes last: in ``psm`` form after prefix
and suffix, in ``spm`` form after suffix and prefix.  Some texts stay plain,
as do empty texts and those that hold a mark themselves.

Cuts and forms follow from the seed and the document's id alone.  A null text
counts as empty, a null id as an id without digits.  Texts are never shortened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabline.llm.boundary_set import BoundarySet
from cabline.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"

LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True


def unit_cuts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Per text: its units, and the characters before each of two cuts.

    ``first`` and ``second`` are large random numbers; modulo the number of
    possible cuts, they tell after how many units to cut.
    """
    found = np.zeros((3, len(texts)), np.int64)
    for row, data, offsets in slices(texts):
        heads = (data & 0xC0) != 0x80  # a character's first byte
        edges = np.concatenate([[0], np.cumsum(heads)])[offsets]
        letters = LETTERS[data[heads]]
        opens = np.ones(len(letters), bool)
        opens[1:] = ~(letters[1:] & letters[:-1])
        opens[edges[edges < len(letters)]] = True
        # A text's cuts lie before its units and at its end, which is where the next text begins.
        starts = np.flatnonzero(opens)
        cuts = BoundarySet(np.append(starts, len(letters)))
        before = np.searchsorted(starts, edges)
        n = np.diff(before)
        part = slice(row, row + len(n))
        ranks = np.sort([first[part] % (n + 1), second[part] % (n + 1)], axis=0)
        found[0, part] = n
        for i in (0, 1):
            found[i + 1, part] = cuts.select(before[:-1] + ranks[i]) - edges[:-1]
    return found


def _cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, first, second in batches:
        found = unit_cuts(texts, first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False))
        yield pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Adds to (doc_id, text, ...) a struct ``fim``, replacing a column of that name.

    Its fields: n (units), form (plain, psm or spm), prefix_chars, middle_chars
    (null if plain) and output, the rearranged text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    cut = F.arrow_udf(_cut, "n long, first long, second long")(text, number(0), number(1))
    plain = (text == "") | text.rlike(ANY_MARK) | (number(2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(number(3) % 100 < spm_percent, "spm").otherwise("psm")
    a, b = F.col("_cut.first").cast("int"), F.col("_cut.second").cast("int")
    prefix, middle = F.substring(text, F.lit(1), a), F.substring(text, a + 1, b - a)
    suffix = F.substring(text, b + 1, F.length(text))
    output = (F.when(F.col("_form") == "plain", text)
              .when(F.col("_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix,
                                                      F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    cuts_apply = F.col("_form") != "plain"
    return docs.withColumns({"_cut": cut, "_form": form}).withColumn("fim", F.struct(
        F.col("_cut.n").alias("n"), F.col("_form").alias("form"),
        F.when(cuts_apply, a.cast("long")).alias("prefix_chars"),
        F.when(cuts_apply, (b - a).cast("long")).alias("middle_chars"), output.alias("output"))).drop("_cut", "_form")


def restore(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, ANY_MARK, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
