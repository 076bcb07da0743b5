"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once and falls into one of the bins by its upper bits;
a bin keeps its least hash. An empty bin takes over the value of another one,
chosen by hashing its own number again and again until a filled bin comes up
(optimal densification), so two texts fill it alike as often as they are alike.
Each value is hashed once more together with its bin's number, so that bins which
share a value differ, and the four lowest bits are kept: one hex digit per bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.quality import let, words_of

_BITS = 62  # of a hash; the lowest is always set, which tells hashes from the marks between bins
_PROBES = 12


def fingerprint(text: Column, words: int = 5, log_bins: int = 8) -> Column:
    """Hex digits, one per bin, of a text's ``words``-word shingles.

    A shorter text is one shingle. A null text, or one without words, has the
    empty fingerprint. Equal texts have equal fingerprints.
    """
    bins, shift = 1 << log_bins, _BITS - log_bins
    marks = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: F.shiftleft(b.cast("long"), shift))
    filled = lambda value: value.bitwiseAND(F.lit(1)) == 1

    def hashes(w: Column) -> Column:
        def one(i: Column) -> Column:
            # Positions past the end are null and leave the hash as it is.
            return F.xxhash64(*[F.get(w, i + k) for k in range(words)]).bitwiseAND(F.lit((1 << _BITS) - 1)).bitwiseOR(F.lit(1))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))), one)

    def digits(least: Column) -> Column:
        """``least`` holds, for each bin, its least hash, or the next mark if it is empty."""

        def value(own: Column, b: Column) -> Column:
            def probe(turn: int) -> Column:
                other = F.get(least, F.pmod(F.xxhash64(b, F.lit(turn)), F.lit(bins)).cast("int"))
                return F.when(filled(other), other)

            # After that many misses few bins are filled; the least hash among those is the same draw at once.
            draws = F.transform(F.filter(least, filled), lambda v: F.struct(F.xxhash64(b, F.shiftright(v, shift)).alias("draw"), v.alias("value")))
            return F.when(filled(own), own).otherwise(F.coalesce(*map(probe, range(_PROBES)), F.array_min(draws)["value"]))

        digit = lambda v, b: F.hex(F.xxhash64(v, b).bitwiseAND(F.lit(15)))
        return F.lower(F.array_join(F.transform(least, lambda own, b: digit(value(own, b), b)), ""))

    def binned(w: Column) -> Column:
        end = F.array(F.lit(1 << _BITS))
        ordered = F.sort_array(F.concat(hashes(w), marks, end))
        after_marks = lambda o: F.filter(o, lambda v, i: (i > 0) & ~filled(F.get(o, i - 1)))
        return let(let(ordered, after_marks), digits)

    return F.coalesce(let(words_of(text), lambda w: F.when(F.size(w) > 0, binned(w)).otherwise("")), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints.

    A sixteenth of the unlike bins agree by chance, which is deducted. Two empty
    fingerprints are alike; an empty one is unlike any other.
    """
    same = F.aggregate(
        F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))
    )
    share = same / F.length(a)
    corrected = F.greatest((share - 1 / 16) / (1 - 1 / 16), F.lit(0.0))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(corrected)


def fingerprints(docs: DataFrame, words: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, fingerprint`` for every row."""
    return docs.select(F.col(id), fingerprint(F.col(text).cast("string"), words).alias("fingerprint"))
