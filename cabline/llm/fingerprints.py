"""Order-sensitive document fingerprints, by minimal k-mers kept in text order.

The text's words give overlapping k-mers.  Equal k-mers are numbered by
occurrence, so repetition counts.  Hashes deal the numbered k-mers to bins;
in each bin the smallest ones are selected, put back in the order in which the
text has them, and hashed as a tuple.  Two texts agree in a bin if they share
its smallest k-mers in the same order, which becomes less likely with every
edit or move of text.

A null text counts as empty; an empty text has an empty fingerprint.  Equal
texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS = 5
WORDS_PER_KMER = 2
KMERS_PER_BIN = 2
# K-mers are handled as single numbers: a hash above, the place in the text in
# this many bits below.  Places beyond count on from zero.
PLACE_BITS = 24
PLACES = 2**PLACE_BITS - 1
WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def with_place(h: Column, place: Column) -> Column:
    """A hash with the place in its lowest bits."""
    return h.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.bitwiseAND(F.lit(PLACES)))


def bin_of(kmer: Column) -> Column:
    """A k-mer's bin: the highest bits of its hash."""
    return F.shiftright(kmer, 64 - BIN_BITS)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: an array of (bin, hash) structs by bin."""
    def kmers(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda w, i: with_place(F.xxhash64(
            w, *[F.get(words, i + j) for j in range(1, WORDS_PER_KMER)]), i.cast("long"))))

    def numbered(found: Column) -> Column:
        """Hashes k-mers with their occurrence; equal ones are adjacent in ``found``.

        The number of equal ones before is found by halving steps.
        """
        def same(i: Column, h: Column) -> Column:
            return F.shiftright(F.get(found, i), PLACE_BITS) == h

        def occurrence(i: Column, h: Column) -> Column:
            steps = F.array(*[F.lit(2**p) for p in range(PLACE_BITS, -1, -1)])
            return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
                same(i - n - step, h), n + step).otherwise(n))

        def number(k: Column, i: Column) -> Column:
            h = F.shiftright(k, PLACE_BITS)
            return with_place(F.when(same(i - 1, h), F.xxhash64(h, occurrence(i, h))).otherwise(
                F.xxhash64(h)), k)
        return F.sort_array(F.transform(found, number))

    def smallest(dealt: Column) -> Column:
        """The first k-mers of each bin, by bin and place."""
        first = F.filter(dealt, lambda k, i: ~F.equal_null(
            bin_of(F.get(dealt, i - KMERS_PER_BIN)), bin_of(k)))
        return F.sort_array(F.transform(first, lambda k: F.struct(
            bin_of(k).alias("bin"), k.bitwiseAND(F.lit(PLACES)).alias("place"),
            F.shiftright(k, PLACE_BITS).alias("h"))))

    def tuples(chosen: Column) -> Column:
        def in_bin(k: Column, i: Column) -> Column:
            other = F.get(chosen, i)
            return F.when(other["bin"] == k["bin"], other["h"])
        starts = F.transform(chosen, lambda k, i: F.when(in_bin(k, i - 1).isNull(), F.struct(
            k["bin"].alias("bin"), F.shiftrightunsigned(F.xxhash64(k["h"], *[
                in_bin(k, i + j) for j in range(1, KMERS_PER_BIN)]), 33).alias("h"))))
        return F.filter(starts, lambda s: s.isNotNull())

    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return let(let(let(let(words, kmers), numbered), smallest), tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins in which two fingerprints agree, of those filled in either.

    Two empty fingerprints are alike.
    """
    shared = F.size(F.array_intersect(a, b))
    either = F.size(F.array_union(F.transform(a, lambda x: x["bin"]), F.transform(b, lambda x: x["bin"])))
    return F.when(either == 0, 1.0).otherwise(shared / either)


def as_text(value: Column) -> Column:
    """A fingerprint as text: bin and hash in hexadecimal, joined by dots."""
    return F.array_join(F.transform(value, lambda x: F.concat(F.hex(x["bin"]), F.lit("-"), F.hex(x["h"]))), ".")
