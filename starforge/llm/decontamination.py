"""Finds benchmark items in training documents, also with other numbers, names and units.

Texts become templates: numbers, units after a number, and names get typed
placeholders. Windows of template words are looked up in a hash table of the
benchmark's windows. An item counts as leaked if a document holds most of its
windows and one copy in it replaces each value of the item by one value throughout,
or if it holds a long passage of the item. Items too short for a window have to
stand on their own, as a sentence or line.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm import arrow_text

# Words in a window, and the least share of an item's windows in a document, in percent.
WINDOW = 5
LEAST_SHARE = 80

# Words in a row that make a passage of an item a leak, whatever its share. Changed values are not counted.
PASSAGE = 20

# Characters of benchmark text whose windows are held at once; a larger benchmark is matched in blocks.
BLOCK_CHARS = 20_000_000

UNITS = ("mm cm m km in inch inches ft feet foot yd yard yards mile miles mg g kg lb lbs pound pounds oz ounce ounces "
         "ml l liter liters litre litres s sec second seconds min minute minutes h hour hours day days week weeks month "
         "months year years dollar dollars cent cents euro euros percent degree degrees mph kmh watt watts volt volts")

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?:\n\""]] = True
# Letters, digits, and every byte of a character beyond ASCII.
_WORD = _DIGIT | _UPPER
_WORD[ord("a"):ord("z") + 1] = True
_WORD[128:] = True

_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (1, 2, 3))


def _hashes_of(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return arrow_text.run_hashes(data, *arrow_text.word_bounds(_WORD[data]))


_UNIT_HASHES = np.sort(_hashes_of(UNITS.encode()))


@dataclass(frozen=True)
class Template:
    """Hashes of a text's words in small letters: as written, with placeholders for numbers and units, and for names too."""

    words: np.ndarray
    unnamed: np.ndarray
    full: np.ndarray
    opens: np.ndarray  # whether a sentence or line may start with the word


def template(text: str) -> Template:
    """The words of a text, with and without placeholders in place of values.

    Words are runs of letters and digits. A number holds a digit, a unit
    follows a number, and a name starts with a capital inside a sentence and
    goes on in small letters.
    """
    small = np.frombuffer(text.casefold().encode(), dtype=np.uint8)
    starts, ends = arrow_text.word_bounds(_WORD[small])
    words = arrow_text.run_hashes(small, starts, ends)
    if len(words) == 0:
        return Template(words, words, words, np.empty(0, dtype=bool))
    number = np.add.reduceat(_DIGIT[small].astype(np.int64), starts) > 0
    unit = np.zeros(len(words), dtype=bool)
    unit[1:] = number[:-1] & ~number[1:] & np.isin(words[1:], _UNIT_HASHES)
    written = np.frombuffer(text.encode(), dtype=np.uint8)
    if len(written) != len(small):  # small letters can take more or fewer bytes; the words are the same ones
        starts, ends = arrow_text.word_bounds(_WORD[written])
    name = np.zeros(len(words), dtype=bool)
    capitals = np.add.reduceat(_UPPER[written].astype(np.int64), starts)
    breaks = np.concatenate(([0], np.cumsum(_SENTENCE_END[written])))
    inside = breaks[starts[1:]] == breaks[ends[:-1]]
    name[1:] = inside & _UPPER[written[starts[1:]]] & (capitals[1:] == 1) & (ends[1:] - starts[1:] > 1)
    unnamed = np.select([number, unit], [_NUMBER, _UNIT], words)
    return Template(words, unnamed, np.where(name & ~number & ~unit, _NAME, unnamed), np.concatenate(([True], ~inside)))


@dataclass(frozen=True)
class BenchmarkIndex:
    """Template windows of a block of items, in order of their hash.

    A window with a name stands there twice, with a placeholder and with the
    name itself, by which copies in other capitals are found.
    """

    items: list[int]
    hashes: np.ndarray  # ascending; a hash repeats for each item that has it
    item: np.ndarray  # position in ``items``
    window: np.ndarray  # number of the window, the same for both ways to write it
    at: np.ndarray  # first word of the window in its item
    counts: np.ndarray  # distinct windows per item
    words: list[tuple[np.ndarray, np.ndarray]]  # per item, its words as written and with placeholders
    short: dict[int, dict[int, list[int]]]  # number of words, hash of all of them, items; for those shorter than a window


def index_items(items: list[tuple[int, str]]) -> BenchmarkIndex | None:
    """The hash tables of the items' windows and of the items shorter than a window; none without any word."""
    keys, counts, words, entries, total = [], [], [], [], 0
    short: dict[int, dict[int, list[int]]] = {}
    for key, text in items:
        held = template(text)
        n = len(held.words)
        if n < WINDOW:
            if n:
                short.setdefault(n, {}).setdefault(int(arrow_text.shingle_hashes(held.words, n)[0]), []).append(key)
            continue
        full, first, nth = np.unique(arrow_text.shingle_hashes(held.full, WINDOW), return_index=True, return_inverse=True)
        unnamed, at = np.unique(arrow_text.shingle_hashes(held.unnamed, WINDOW), return_index=True)
        named = unnamed != full[nth[at]]
        entries.append((np.concatenate((full, unnamed[named])), np.full(len(full) + int(named.sum()), len(keys)),
                        np.concatenate((np.arange(len(full)), nth[at[named]])) + total, np.concatenate((first, at[named]))))
        keys.append(key)
        counts.append(len(full))
        words.append((held.words, held.full))
        total += len(full)
    if not keys and not short:
        return None
    none = np.empty(0, dtype=np.int64)
    entries.append((none.astype(np.uint64), none, none, none))
    hashes, item, window, at = (np.concatenate(column) for column in zip(*entries, strict=True))
    order = np.argsort(hashes, kind="stable")
    return BenchmarkIndex(keys, hashes[order], item[order], window[order], at[order], np.array(counts), words, short)


def replaced_alike(values: np.ndarray, found: np.ndarray, least_share: int) -> bool:
    """Whether the commonest replacement of each value accounts for most of its places."""
    held = values != 0
    pairs = Counter(zip(values[held].tolist(), found[held].tolist(), strict=True))
    best: dict[int, int] = {}
    for (value, _), times in pairs.items():
        best[value] = max(best.get(value, 0), times)
    return sum(best.values()) * 100 >= pairs.total() * least_share


def copies(window: np.ndarray, offset: np.ndarray, least: int, reach: int) -> Iterator[np.ndarray]:
    """Positions of the hits that make up each copy of an item, the fullest copies first.

    Hits of one copy lie equally far from their places in the item, up to
    ``reach`` words that were added or left out. Of several hits of a window
    the nearest counts. Copies of fewer than ``least`` windows are left out.
    """
    order = np.argsort(offset, kind="stable")
    offsets, times = np.unique(offset, return_counts=True)
    start = np.searchsorted(offset[order], offsets - reach)
    end = np.searchsorted(offset[order], offsets + reach, "right")
    for n in np.argsort(-times, kind="stable"):
        if end[n] - start[n] >= least:
            near = order[start[n]:end[n]]
            near = near[np.argsort(np.abs(offset[near] - offsets[n]), kind="stable")]
            near = near[np.unique(window[near], return_index=True)[1]]
            if len(near) >= least:
                yield near


def holds_passage(text: Template, item: tuple[np.ndarray, np.ndarray], offset: np.ndarray) -> bool:
    """Whether a text has ``PASSAGE`` words of an item in a row, at one of the given distances from their places there."""
    words, full = item
    for shift in np.unique(offset).tolist():
        start, end = max(0, -shift), min(len(words), len(text.words) - shift)
        same = words[start:end] == text.words[start + shift:end + shift]
        starts, ends = arrow_text.word_bounds(same | (full[start:end] == text.full[start + shift:end + shift]))
        total = np.concatenate(([0], np.cumsum(same)))
        if (total[ends] - total[starts] >= PASSAGE).any():
            return True
    return False


def short_items(text: Template, index: BenchmarkIndex) -> list[int]:
    """Items shorter than a window that stand in a text word for word, from the start of a sentence or line to an end."""
    found: set[int] = set()
    closes = np.append(text.opens[1:], True)
    for n, items in index.short.items():
        if len(text.words) >= n:
            alone = text.opens[:len(text.words) - n + 1] & closes[n - 1:]
            for held in items.keys() & set(arrow_text.shingle_hashes(text.words, n)[alone].tolist()):
                found.update(items[held])
    return sorted(found)


def leaked_items(text: str, index: BenchmarkIndex, least_share: int = LEAST_SHARE) -> list[tuple[int, float, bool]]:
    """Items found in a text: key, share of windows, and whether all of them stand there with the item's own values."""
    text_words = template(text)
    leaks = [(key, 1.0, True) for key in short_items(text_words, index)]
    if len(text_words.words) < WINDOW or len(index.hashes) == 0:
        return leaks
    full, unnamed = (arrow_text.shingle_hashes(words, WINDOW) for words in (text_words.full, text_words.unnamed))
    named = np.flatnonzero(full != unnamed)
    held, at = np.concatenate((full, unnamed[named])), np.concatenate((np.arange(len(full)), named))
    first = np.searchsorted(index.hashes, held)
    hits = np.flatnonzero(index.hashes[np.minimum(first, len(index.hashes) - 1)] == held)
    if len(hits) == 0:
        return leaks
    # One entry for each place in the text and each item that has its window.
    n = np.searchsorted(index.hashes, held[hits], "right") - first[hits]
    entry = np.repeat(first[hits] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
    place = np.repeat(at[hits], n)
    _, windows = np.unique(index.window[entry], return_index=True)
    shares = np.bincount(index.item[entry[windows]], minlength=len(index.items)) * 100 / index.counts
    long = np.bincount(index.item[entry], minlength=len(index.items)) > PASSAGE - WINDOW
    for k in np.flatnonzero((shares >= least_share) | long):
        own = index.item[entry] == k
        window, start, there = index.window[entry[own]], index.at[entry[own]], place[own]
        words, full = index.words[k]
        span = start[:, None] + np.arange(WINDOW)
        value, found = np.where(words != full, words, np.uint64(0))[span], text_words.words[there[:, None] + np.arange(WINDOW)]
        unchanged = np.unique(window[((value == 0) | (value == found)).all(axis=1)])
        least = int(np.ceil(index.counts[k] * least_share / 100))
        reach = len(words) * (100 - least_share) // 100
        if (len(unchanged) >= least
                or shares[k] >= least_share and (
                    replaced_alike(value, found, least_share)
                    or any(replaced_alike(value[c], found[c], least_share) for c in copies(window, there - start, least, reach)))
                or long[k] and holds_passage(text_words, index.words[k], there - start)):
            leaks.append((index.items[k], float(shares[k]) / 100, len(unchanged) == len(np.unique(window))))
    return leaks


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: int = LEAST_SHARE) -> DataFrame:
    """One row for each document and benchmark item that it holds.

    Takes ``doc_id`` and ``text`` of the documents and ``item_id`` and
    ``text`` of the benchmark; other columns are ignored. Returns ``doc_id``,
    ``item_id``, ``share`` of the item's windows found, and ``verbatim``, false
    if values were changed. Null and empty texts hold nothing and are held by
    nothing; a repeated item is reported once. The benchmark is taken in
    blocks of bounded size, each matched against all documents in place, so no
    document is shuffled. Items of fewer than ``WINDOW`` words are reported where
    they are a sentence or line of their own, since ordinary sentences hold them too.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, share double, verbatim boolean"

    def matches(block: list[tuple[int, str]]) -> DataFrame:
        index = spark.sparkContext.broadcast(index_items(block))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(key.as_py(), *leak) for key, text in zip(batch.column(0), batch.column(1), strict=True)
                        if index.value for leak in leaked_items(text.as_py() or "", index.value, least_share)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in
                     enumerate((pa.int64(), pa.int64(), pa.float64(), pa.bool_()))], ["doc_id", "item_id", "share", "verbatim"])

        return texts.mapInArrow(run, schema)

    found, block, held = None, [], 0
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").distinct()
    for item in items.toLocalIterator():
        block.append((item.item_id, item.text))
        held += len(item.text)
        if held >= BLOCK_CHARS:
            found = matches(block) if found is None else found.union(matches(block))
            block, held = [], 0
    if block or found is None:
        found = matches(block) if found is None else found.union(matches(block))
    return found
