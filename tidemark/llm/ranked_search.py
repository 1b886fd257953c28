"""Ranked lexical search: the documents that fit each of a set of items best.

Only terms that occur in items can score, so a document is reduced to its bag:
how often it holds each of them, and its length factor.  Copies, and texts that
differ in other words only, have equal bags and therefore equal scores.  Each
class of equal bags is scored once, and only the classes that win a place are
expanded into their documents.

All scores are integers, so results do not depend on the order of sums.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.words import in_slices
from tidemark.session import checkpointed

# Terms of items that are searched at once, and so the size of what is sent to
# the executors; more items take more passes over the documents.
ITEM_TERMS = 500_000

# ASCII letters and digits, and all characters beyond ASCII.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
_SPAN_BYTES = 1 << 20
_TERM_COUNT = np.dtype([("term", "<u4"), ("count", "<u4")])
_ADDENDS = 1 << 21


def count_terms(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; A-Z count as a-z."""
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _SPAN_BYTES)
        end = gap.start() if gap else len(text)
        counts.update(_TERM.findall(text[at:end].lower()))
        at = end
    return counts


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[Counter[bytes]]]]:
    for batch in in_slices(batches):
        yield batch, [count_terms(text.as_py() or b"") for text in batch["text"].cast(pa.binary())]


def _list_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in _term_counts(batches):
        found = [(item, term) for item, terms in zip(batch["item"].to_pylist(), texts) for term in terms]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found) if found else ([], []), (pa.int64(), pa.binary()))], ["item", "term"])


@dataclass
class ItemIndex:
    """Which items hold a term: ``holders[starts[t]: starts[t + 1]]``, positions
    in ``items``.  ``vocabulary`` is sorted; a term is its position in there."""

    items: np.ndarray
    vocabulary: list[bytes]
    starts: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, item_terms: pa.Table) -> ItemIndex:
        items, holders = np.unique(item_terms["item"].to_numpy(), return_inverse=True)
        terms = item_terms["term"].to_pylist()
        vocabulary = sorted(set(terms))
        number = {term: i for i, term in enumerate(vocabulary)}
        numbers = np.fromiter(map(number.__getitem__, terms), dtype=np.int64, count=len(terms))
        starts = np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=len(vocabulary)))])
        return cls(items, vocabulary, starts, holders[np.argsort(numbers, kind="stable")])


def _make_bags(shipped):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {term: i for i, term in enumerate(shipped.value.vocabulary)}
        for batch, texts in _term_counts(batches):
            bags = [np.array(sorted((number[t], texts[i][t]) for t in texts[i].keys() & number.keys()), _TERM_COUNT).tobytes()
                    for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([c.total() for c in texts], pa.int64()), pa.array(bags, pa.binary())],
                ["doc_id", "n_terms", "bag"])
    return run


def _count_documents(terms: int):
    """Documents per term, added up within a task before anything is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            for bag, members in zip(batch["bag"], batch["members"].to_pylist()):
                total[np.frombuffer(bag.as_buffer(), _TERM_COUNT)["term"]] += members
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])
    return run


def _leading(item: np.ndarray, score: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best entries of every item."""
    order = np.lexsort((first, -score, item))
    item = item[order]
    return order[np.arange(len(item)) - np.searchsorted(item, item) < count]


def _score_classes(shipped, weights: np.ndarray, count: int):
    """The best classes of a task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shipped.value
        holders = np.diff(index.starts)
        best = np.zeros((4, 0), dtype=np.int64)  # item, score, first document, class
        least = np.ones(len(index.items), dtype=np.int64)
        for batch in batches:
            bags = [np.frombuffer(bag.as_buffer(), _TERM_COUNT) for bag in batch["bag"]]
            work = np.cumsum([int(holders[bag["term"]].sum()) + len(least) for bag in bags]) // _ADDENDS
            first, number, factor = (batch[c].to_numpy() for c in ("first", "class", "length_factor"))
            for rows in np.split(np.arange(len(bags)), np.flatnonzero(np.diff(work)) + 1):
                if not len(rows):
                    continue
                sizes = [len(bags[r]) for r in rows]
                terms = np.concatenate([bags[r] for r in rows])
                term, times = terms["term"].astype(np.int64), terms["count"].astype(np.int64)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(factor[rows], sizes)))
                copies = holders[term]
                at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies - index.starts[term], copies)
                place = np.repeat(np.repeat(np.arange(len(rows)), sizes), copies) * len(least) + index.holders[at]
                gain, cells = np.repeat(gain, copies), len(rows) * len(least)
                # Doubles add up the halves exactly.
                score = ((np.bincount(place, gain >> 24, cells).astype(np.int64) << 24)
                         + np.bincount(place, gain & 0xFFFFFF, cells).astype(np.int64)).reshape(len(rows), -1)
                row, item = np.nonzero(score >= least)
                best = np.concatenate([best, [item, score[row, item], first[rows][row], number[rows][row]]], axis=1)
                best = best[:, _leading(best[0], best[1], best[2], count)]
                full = np.bincount(best[0], minlength=len(least)) == count
                lowest = np.full(len(least), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[1])
                least[full] = lowest[full]
        yield pa.RecordBatch.from_arrays(
            [pa.array(index.items[best[0]]), *map(pa.array, best[1:])], ["item", "score", "first", "class"])
    return run


def _search(documents: DataFrame, item_terms: pa.Table, count: int) -> DataFrame:
    """``(item, rank, doc_id, score)`` for the items of ``item_terms``."""
    context = documents.sparkSession.sparkContext
    index = ItemIndex.of(item_terms)
    shipped = context.broadcast(index)
    bags = checkpointed(documents.mapInArrow(_make_bags(shipped), "doc_id long, n_terms long, bag binary").where("n_terms > 0"))
    texts, total = bags.agg(F.count("*"), F.sum("n_terms")).first()
    bags = bags.select("doc_id", "bag", F.expr(
        f"100 - 90 + cast(90 as decimal(38, 0)) * n_terms * {texts} div {total or 1}").cast("long").alias("length_factor"))
    # Grouping compares whole bags, not only their hashes.
    classes = checkpointed(bags.groupBy("length_factor", "bag").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")).withColumn("class", F.monotonically_increasing_id()))
    weights = np.zeros(len(index.vocabulary), dtype=np.int64)
    for row in classes.select("bag", "members").mapInArrow(
            _count_documents(len(weights)), "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        weights[row[0]] = math.floor(1000 * math.log((2 * texts + 2) / (2 * row[1] + 1)))

    def leading(rows: DataFrame, by: str, *order) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        return rows.withColumn("rank", rank).where(F.col("rank") <= count)
    winners = checkpointed(leading(
        classes.where("first is not null and bag <> x''").select("first", "class", "length_factor", "bag").mapInArrow(
            _score_classes(shipped, weights, count), "item long, score long, first long, class long"),
        "item", F.desc("score"), "first").select("item", "score", "class"))
    chosen = classes.join(winners.select("class").distinct(), "class", "left_semi").select("class", "length_factor", "bag")
    members = leading(bags.where("doc_id is not null").join(chosen, ["length_factor", "bag"]).select("class", "doc_id"),
                      "class", "doc_id").select("class", "doc_id")
    return leading(winners.join(members, "class"), "item", F.desc("score"), "doc_id").select("item", "rank", "doc_id", "score")


def best_documents(documents: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``count`` documents that score
    highest for the text of each item, the best first.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    lower-cased.  With N documents that have terms, L terms in all, n terms in
    a document, ``df`` documents that hold a term and ``tf`` times in this one,
    each different term of the item adds ``w * (10**9 * tf // (1000 * tf + 8 *
    m))``, where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m =
    10 + 90 * n * N // L``.

    Equal scores go by ``doc_id``; documents that score 0 are left out.  NULL
    and empty texts have no terms.  Documents that repeat an id, and items
    that do, are rows of their own; documents without an id count in N, L and
    df but are not returned.  Other columns are ignored.
    """
    items = checkpointed(items.select(
        F.monotonically_increasing_id().alias("item"), "item_id", F.col("text").cast("string")))
    terms = checkpointed(items.select("item", "text").mapInArrow(_list_item_terms, "item long, term binary"))
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    passes = max(1, -(-terms.count() // ITEM_TERMS))
    found = [_search(documents, terms.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toArrow(), count)
             for i in range(passes)]
    return functools.reduce(DataFrame.unionByName, found).join(items.select("item", "item_id"), "item").select(
        "item_id", "rank", "doc_id", "score")
