"""Spelling variants: rare words that are one letter away from a much more frequent one.

Two words that differ in one letter share either their first or their last half.
So the vocabulary is dealt out by halves, and where words with an equal half
have come together, they are searched in an index of suffix ranks: the shared
half is matched exactly from the word's end, then the search goes on across the
other half and allows one letter to be added, left out or replaced. For shared
first halves the same is done with all words reversed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.components import checkpointed
from lumenflow.llm.text import map_batches

# In UTF-8 text whose A-Z are lower-cased: letters a-z and those from U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]+|\xC3[\x80-\xBF])+")
DELIMITER = "\n"
QUERIES_AT_ONCE = 20_000


def document_words(docs: DataFrame) -> DataFrame:
    """`doc_id`, `word`, `n` for each different word of each document (columns `doc_id`, `text`).

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in which A-Z
    are lower-cased. Null and empty texts have none; repeated rows count anew.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [Counter(LETTERS.findall(text.as_buffer().to_pybytes().lower())) if text.is_valid else {} for text in batch["text"]]
        sizes = pa.array([len(words) for words in found])
        at = np.repeat(np.arange(len(found)), sizes.to_numpy())
        words = pa.array([w for words in found for w in words], pa.binary()).cast(pa.string())
        return pa.record_batch([batch["doc_id"].take(pa.array(at)), words, pa.array([n for words in found for n in words.values()], pa.int64())], ["doc_id", "word", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), count, f"doc_id {kind}, word string, n long")


def group_variants(words: DataFrame, *, min_length: int = 6, min_count: int = 5, times: int = 5, block_words: int = 20_000) -> DataFrame:
    """The more frequent form of each word of the vocabulary and the root it leads to.

    `words` has `word` and `n`; the counts of a word in several rows are added
    up. The vocabulary are words of at least `min_length` letters and
    `min_count` occurrences. Words are near if they differ by one added,
    missing or replaced letter. A word's `form` is its most frequent near word
    (of equal ones the first in code-point order) if that occurs at least
    `times` as often. `root` is where the forms lead, or the word itself.

    Returns `word`, `form`, `root`, `n`, `n_near` (near words) and `form_n`.
    Null words and counts are ignored, as are other columns. An empty table
    gives an empty result.
    """
    vocabulary = words.groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) & (F.length("word") >= min_length))
    vocabulary = checkpointed(vocabulary)
    near = near_words(vocabulary, block_words)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best_n = -F.col("best.less")
    clear = best_n >= times * F.col("n")
    formed = vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.near")).alias("form"), F.when(clear, best_n).alias("form_n")
    )
    formed = checkpointed(formed)
    return formed.join(roots(formed), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(forms: DataFrame) -> DataFrame:
    """`word`, `root` for each word with a `form`; each round doubles the steps taken, and forms cannot go round in circles."""
    found = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = checkpointed(found.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def near_words(vocabulary: DataFrame, block_words: int = 20_000) -> DataFrame:
    """`word`, `near`, `near_n` for each two different words (`word`, `n`, no word twice) that are one letter apart, both ways.

    A half that more than `block_words` words share is searched in blocks.
    """
    spellings = F.explode(F.array(F.struct(F.col("word").alias("letters"), F.lit(False).alias("reversed")), F.struct(F.reverse("word").alias("letters"), F.lit(True).alias("reversed"))))
    both = vocabulary.select("n", spellings.alias("s")).select("n", "s.*").withColumn("size", F.length("letters"))

    def half(size: Column) -> Column:
        """Length of the half at the end; of an odd word the second half is the longer one."""
        return F.when(F.col("reversed"), F.floor(size / 2)).otherwise(F.ceil(size / 2)).cast("int")

    def ending(length: Column) -> Column:
        return F.xxhash64("reversed", F.right("letters", length))

    # A near word is one letter shorter or longer at most, so its half may be, too.
    lengths = F.array_distinct(F.array(*[half(F.col("size") + k) for k in (-1, 0, 1)]))
    held = both.select("*", F.explode(lengths).alias("exact")).select("n", "letters", "reversed", ending(F.col("exact")).alias("key"), F.lit(0).alias("exact"))
    sought = both.select("n", "letters", "reversed", ending(half(F.col("size"))).alias("key"), half(F.col("size")).alias("exact"))
    crowded = held.groupBy("key").count().where(F.col("count") > block_words).select("key", F.ceil(F.col("count") / block_words).cast("int").alias("parts"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part of a crowded half and in all parts of the other side."""
        parts = F.coalesce("parts", F.lit(1))
        rows = rows.join(crowded, "key", "left").withColumn(own, F.pmod(F.xxhash64("letters"), parts).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), parts - 1)))

    rows = dealt(held, "index", "query").unionByName(dealt(sought, "query", "index"))
    blocks = -(-5 * vocabulary.count() // block_words) or 1
    together = rows.repartition(blocks, "key", "index", "query").select("letters", "n", "reversed", "exact")
    return together.mapInArrow(_search_block, "word string, near string, near_n long").distinct()


def _search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search the sought words of a block (`exact` > 0) among those it holds."""
    block = [b.to_pandas() for b in batches if b.num_rows]
    for turned in (False, True):
        rows = [b[b["reversed"] == turned] for b in block]
        counts = {w: n for b in rows for w, n in zip(b["letters"], b["n"], strict=True)}
        held = sorted({w for b in rows for w in b.loc[b["exact"] == 0, "letters"]})
        sought = sorted({(w, e) for b in rows for w, e in zip(b["letters"], b["exact"], strict=True) if e})
        if not held or not sought:
            continue
        index = SuffixRanks(held)
        for start in range(0, len(sought), QUERIES_AT_ONCE):
            words, exact = zip(*sought[start : start + QUERIES_AT_ONCE], strict=True)
            query, found = index.one_letter_apart(words, np.array(exact))
            near = [held[k] for k in found]
            way = -1 if turned else 1
            columns = [words[q][::way] for q in query], [w[::way] for w in near], [counts[w] for w in near]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class SuffixRanks:
    """An index of different words in which a search string grows at its front.

    The words stand in one text with a delimiter around each. Sorted suffixes
    that begin with the same string are neighbours, so a string's occurrences
    are an interval of ranks. `keys` holds, sorted by letter and rank, the
    letter before each suffix; the place of (letter, rank) in it is the rank of
    the suffix that the letter makes longer.
    """

    def __init__(self, words: list[str]):
        text = codes(DELIMITER + DELIMITER.join(words) + DELIMITER)
        self.alphabet, symbols = np.unique(text, return_inverse=True)  # the delimiter comes first
        self.size = len(symbols)
        self.order = _sorted_suffixes(symbols)
        self.before = symbols[self.order - 1]
        by_symbol = np.argsort(self.before, kind="stable")
        self.keys = self.before[by_symbol] * (self.size + 1) + by_symbol
        self.starts = np.flatnonzero(symbols == 0)

    def _grow(self, symbol: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        base = np.asarray(symbol) * (self.size + 1)
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def _branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each interval all letters that stand before it: number of the interval, letter, new interval."""
        spans, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        first, last = np.divmod(spans, self.size + 1)
        width = last - first
        at = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width - first, width)
        pairs = np.unique(np.repeat(np.arange(len(spans)), width) * len(self.alphabet) + self.before[at])
        span, symbol = np.divmod(pairs, len(self.alphabet))
        span, symbol = span[symbol > 0], symbol[symbol > 0]
        grown = self._grow(symbol, first[span], last[span])
        begin, count = np.searchsorted(span, which), np.bincount(span, minlength=len(spans))[which]
        take = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
        return np.repeat(np.arange(len(low)), count), symbol[take], grown[0][take], grown[1][take]

    def one_letter_apart(self, words: tuple[str, ...], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of query and found word for all held words that keep the last `exact` letters and differ by one letter before them."""
        length = np.array([len(w) for w in words])
        flat = codes("".join(words))
        known = np.minimum(np.searchsorted(self.alphabet, flat), len(self.alphabet) - 1)
        # A letter that no held word has stands for a symbol beyond all others.
        flat = np.where(self.alphabet[known] == flat, known, len(self.alphabet))
        first = np.cumsum(length) - length

        def matched(query: np.ndarray, left: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
            """Go on by the query's own letter; `left` letters were still to come."""
            low, high = self._grow(flat[first[query] + left - 1], low, high)
            return tuple(x[low < high] for x in (query, low, high))

        query = np.arange(len(words))
        low, high = self._grow(0, np.zeros(len(words), int), np.full(len(words), self.size))
        waiting = []  # queries whose exact part is matched
        for done in range(int(exact.max()) + 1):
            ready = exact[query] == done
            waiting.append((query[ready], low[ready], high[ready]))
            query, low, high = (x[~ready] for x in (query, low, high))
            query, low, high = matched(query, length[query] - done, low, high)
        ready = tuple(np.concatenate(x) for x in zip(*waiting, strict=True))
        rest = (length - exact)[ready[0]]

        same = changed = (np.zeros(0, int),) * 3  # without and with a difference so far
        for left in range(int(rest.max(initial=0)), -1, -1):
            query, low, high = same = _joined(same, tuple(x[rest == left] for x in ready))
            source, symbol, *grown = self._branches(low, high)
            added = (query[source], *grown)
            changed = _joined(changed, added)
            if left == 0:
                break
            other = symbol != flat[first[query[source]] + left - 1]
            replaced = tuple(x[other] for x in added)
            changed = np.unique(np.stack(_joined(matched(changed[0], left, *changed[1:]), same, replaced)), axis=1)
            changed = tuple(changed)
            same = matched(query, left, low, high)
        low, high = self._grow(0, *changed[1:])
        whole = low < high
        found = np.stack([changed[0][whole], np.searchsorted(self.starts, self.order[low[whole]])])
        return tuple(np.unique(found, axis=1))


def _joined(*states: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(x) for x in zip(*states, strict=True))


def _sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order; each round compares twice as many letters."""
    size, reach = len(symbols), 1
    rank = symbols
    while True:
        after = np.zeros(size, np.int64)
        after[: size - reach] = rank[reach:] + 1
        pair = rank * (size + 1) + after
        order = np.argsort(pair, kind="stable")
        new = np.r_[0, np.cumsum(np.diff(pair[order]) != 0)]
        rank = np.empty(size, np.int64)
        rank[order] = new
        if new[-1] == size - 1:
            return order
        reach *= 2
