"""Fingerprints of texts that estimate how much of one text another holds.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range. Its length follows the text, so a short text can be looked for in a
very long one, and fingerprints of parts merge into that of the whole. The
``LEAST`` smallest hashes are kept as well, so that short texts are compared
by all or most of their shingles.

All functions are column expressions: they run inside any Spark plan and
move no text.

    documents.select("doc_id", fingerprint("text").alias("fingerprint"))
    left.join(right, "key").where(contained("left_fingerprint", "right_fingerprint") > 0.8)
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words of a shingle.
SHINGLE_WORDS = 5

# Hashes are numbers below this one.
HASHES = 1 << 40

# Every hash below this one is kept: one in sixteen.
KEPT_BELOW = HASHES // 16

# Number of smallest hashes that are kept whatever their size.
LEAST = 64


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once a row however often it is used."""
    return F.transform(F.array(value), use)[0]


def _kept(hashes: Column) -> Column:
    return F.filter(F.sort_array(F.array_distinct(hashes)), lambda h, place: (h < KEPT_BELOW) | (place < LEAST))


def fingerprint(text: Column | str, size: int = SHINGLE_WORDS) -> Column:
    """The kept shingle hashes of a text in ascending order.

    Words are what stands between blanks (space, U+0009 to U+000D), in small
    letters. A text of fewer than ``size`` words is one shingle. A null, empty
    or blank text has an empty fingerprint. Equal texts have equal ones.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def hashes(held: Column) -> Column:
        # Beyond the last word there is NULL, which a hash passes over.
        shingle = lambda i: F.shiftrightunsigned(F.xxhash64(*(F.get(held, i + k) for k in range(size))), 24)
        starts = F.sequence(F.lit(0), F.greatest(F.size(held) - size, F.lit(0)))
        return F.when(F.size(held) > 0, _kept(F.transform(starts, shingle))).otherwise(F.array().cast("array<bigint>"))

    return _with(words, hashes)


def merged(*fingerprints: Column | str) -> Column:
    """The fingerprint of all shingles of several texts together."""
    return _kept(reduce(F.array_union, fingerprints))


def _complete_below(held: Column) -> Column:
    """The number below which a fingerprint holds every hash of its text."""
    last = F.get(held, F.lit(LEAST - 1))
    return F.when(last.isNull(), F.lit(HASHES)).otherwise(F.greatest(last + 1, F.lit(KEPT_BELOW)))


def contained(part: Column | str, whole: Column | str) -> Column:
    """Estimated share, 0 to 1, of the first text's shingles that the second text holds too.

    Only hashes that both fingerprints are sure to keep are compared; the share
    is 0 where there are none. Two empty fingerprints count as equal (1).
    """
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    below = F.least(_complete_below(part), _complete_below(whole))
    seen = lambda limit: F.filter(part, lambda h: h < limit[0])
    share = _with(F.array(below), lambda limit: _with(seen(limit), lambda held: F.coalesce(
        F.try_divide(F.size(F.array_intersect(held, whole)), F.size(held)), F.lit(0.0))))
    return F.when((F.size(part) == 0) & (F.size(whole) == 0), 1.0).otherwise(share)


def written(held: Column | str) -> Column:
    """A fingerprint as text: ten hexadecimal digits for each hash."""
    return F.array_join(F.transform(held, lambda h: F.lpad(F.lower(F.hex(h)), 10, "0")), "")
