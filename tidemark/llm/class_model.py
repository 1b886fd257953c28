"""Scoring texts with a class-based bigram model.

Every word belongs to a class.  A text's probability is the product of class
transitions and of each word's share in its class.  Exchange clustering sorts
all words of the training table into classes by the words beside them; the
number of classes grows with the vocabulary.

Words and word pairs stay tables of their own.  Only counts between classes
and the most frequent words, a bounded list that saves joins, are sent to the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import in_slices, mix, word_hashes
from tidemark.session import checkpointed, run_output_dir

FREQUENT_WORDS = 200_000
SWEEPS = 8
# A sweep that adds a smaller share of information is the last one.
_LEAST_GAIN = 0.01
_ENTRIES = 4096
_END = np.uint64(1)
_ADD = 0.1


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and the position of
    each text's end token."""
    hashes, bounds = word_hashes(texts)
    ends = bounds[1:] + np.arange(len(texts))
    tokens = np.full(len(hashes) + len(texts), _END)
    inside = np.ones(len(tokens), dtype=bool)
    inside[ends] = False
    tokens[inside] = hashes
    return tokens, ends


def _with_previous(values: np.ndarray, ends: np.ndarray, start: int | np.uint64) -> np.ndarray:
    """The value before each token; texts begin after an end token."""
    previous = np.concatenate([np.array([start], dtype=values.dtype), values[:-1]])
    previous[ends[:-1] + 1] = start
    return previous


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        tokens, ends = _tokens(batch["text"])
        before = _with_previous(tokens, ends, _END)
        _, at, counts = np.unique(mix(before) + tokens, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(before[at].view(np.int64)), pa.array(tokens[at].view(np.int64)), pa.array(counts)],
            ["before", "word", "n"])


def class_count(words: int) -> int:
    """Classes for a vocabulary: the table of class pairs stays far smaller
    than the vocabulary."""
    return 2 * int(np.ceil(np.cbrt(words)))


def _spread(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def _information(table: np.ndarray) -> float:
    """Mutual information of neighbouring classes, times the token count."""
    return float(_spread(table).sum() - _spread(table.sum(0)).sum() - _spread(table.sum(1)).sum() + _spread(table.sum()))


def _surroundings(pairs: DataFrame, labels: DataFrame, classes: int) -> DataFrame:
    """``(word, beside)``: how often each class follows a word (slots from 0)
    and precedes it (from ``classes``).  The last entry is the word's own
    class (from ``2 * classes``) and count."""
    after = pairs.join(labels.select("word", "class"), "word").select(
        F.col("before").alias("word"), F.col("class").alias("slot"), "n")
    before = pairs.join(labels.select(F.col("word").alias("before"), "class"), "before").select(
        "word", (F.col("class") + classes).alias("slot"), "n")
    own = labels.select("word", (F.col("class") + 2 * classes).alias("slot"), "n")
    return after.unionByName(before).groupBy("word", "slot").agg(F.sum("n").alias("n")).unionByName(own).groupBy(
        "word").agg(F.sort_array(F.collect_list(F.struct("slot", "n"))).alias("beside"))


def _entries(beside: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots and counts of all rows in one run, and where each row ends."""
    flat = beside.flatten()
    return flat.field("slot").to_numpy(), flat.field("n").to_numpy(), np.cumsum(beside.value_lengths().to_numpy())


def _class_pairs(near: DataFrame, classes: int) -> np.ndarray:
    """How often a class follows another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(classes * classes, dtype=np.int64)
        for batch in batches:
            slots, counts, ends = _entries(batch["beside"])
            own = np.repeat(slots[ends - 1] - 2 * classes, np.diff(ends, prepend=0))
            after = slots < classes
            np.add.at(sums, own[after] * classes + slots[after], counts[after])
        pair = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(sums[pair])], ["pair", "n"])

    seen = near.select("beside").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(classes * classes)
    table[seen["pair"].to_numpy()] = seen["n"].to_numpy()
    return table.reshape(classes, classes)


def _best_classes(slots: np.ndarray, counts: np.ndarray, ends: np.ndarray, cells: np.ndarray,
                  one_more: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The class that gains each word most information while its neighbours
    stay where they are.  ``cells[slot]`` has the counts that the slot adds
    to, one per class; ``one_more`` what a single count adds there."""
    own = ends - 1
    old, total = slots[own] - len(cells), counts[own]
    row = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    keep = np.ones(len(slots), dtype=bool)
    keep[own] = False
    row, slots, counts = row[keep], slots[keep], counts[keep]
    gains = one_more[slots]
    many = np.flatnonzero(counts > 1)
    there = cells[slots[many]]
    gains[many] = _spread(there + counts[many, None]) - _spread(there)
    # A word's own class is weighed as if the word had left it.
    here = cells[slots, old[row]]
    gains[np.arange(len(row)), old[row]] = _spread(here) - _spread(here - counts)
    gains = np.add.reduceat(gains, ends - np.diff(ends, prepend=0) - np.arange(len(ends)))
    distinct, at = np.unique(total, return_inverse=True)
    gains -= 2 * (_spread(sizes + distinct[:, None]) - _spread(sizes))[at]
    every = np.arange(len(ends))
    gains[every, old] = gains[every, old] + 2 * (
        _spread(sizes[old] + total) - 2 * _spread(sizes[old]) + _spread(sizes[old] - total))
    new = gains.argmax(1)
    return np.where(gains[every, new] > gains[every, old] + 1e-6, new, old)


def _moved(near: DataFrame, table: np.ndarray) -> DataFrame:
    """``(word, n, class)`` after every word went to its best class."""
    classes = len(table)
    shipped = near.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.vstack([shipped.value.T, shipped.value])
        one_more, sizes = _spread(cells + 1) - _spread(cells), shipped.value.sum(0)
        for batch in batches:
            slots, counts, ends = _entries(batch["beside"])
            found, first = [], 0
            while first < len(ends):
                begin = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + _ENTRIES, "right")))
                part = slice(begin, ends[last - 1])
                found.append(_best_classes(slots[part], counts[part], ends[first:last] - begin, cells, one_more, sizes))
                first = last
            yield pa.RecordBatch.from_arrays(
                [batch["word"], pa.array(counts[ends - 1]), pa.array(np.concatenate(found or [ends]), pa.int32())],
                ["word", "n", "class"])
    return near.mapInArrow(run, "word long, n long, class int")


def exchange_clusters(pairs: DataFrame, counts: DataFrame, classes: int) -> tuple[DataFrame, np.ndarray]:
    """``(word, n, class)`` for every word of ``counts(word, n)``, and the
    counts of class after class, from ``pairs(before, word, n)``.

    The most frequent words start in a class each, all others are dealt out.
    In each sweep every word moves to the class that gains the class pairs
    most mutual information.  Sweeps end when they add little."""
    seeds = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(classes).collect()]
    first = counts.sparkSession.createDataFrame(list(zip(seeds, range(classes))), "word long, seed int")
    labels = counts.join(F.broadcast(first), "word", "left").select(
        "word", "n", F.coalesce("seed", F.expr(f"cast(pmod(xxhash64(word), {classes}) as int)")).alias("class"))
    best, kept, table = -np.inf, labels, np.zeros((classes, classes))
    for sweep in range(SWEEPS + 1):
        near = checkpointed(_surroundings(pairs, labels, classes))
        found = _class_pairs(near, classes)
        information = _information(found)
        settled = information <= best + _LEAST_GAIN * abs(best)
        if information > best:
            best, kept, table = information, labels, found
        if settled or sweep == SWEEPS:
            break
        labels = checkpointed(_moved(near, found))
    return kept, table


@dataclass
class _Frequent:
    """The frequent words in hash order, with their counts and classes."""
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token among the frequent words, else their number."""
        if not len(self.words):
            return np.zeros(len(tokens), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, at, len(self.words))


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text of ``documents`` under models learnt
    from ``training(text)``.

    Returns the columns of ``documents`` without ``text`` and with
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words alone, add-0.1 smoothed) and ``score`` (the class
    model).  Words are runs without white space, A-Z as a-z; each text ends in
    one more token.  NULL counts as an empty text.  Words that training lacks
    share one class.  An empty training table makes every token unknown.
    """
    spark = documents.sparkSession
    sc = spark.sparkContext
    # As Parquet the largest table here takes a fraction of a checkpoint's space.
    folder = run_output_dir(spark, "word_pairs")
    training.select(F.col("text").cast("string")).mapInArrow(_count_pairs, "before long, word long, n long").groupBy(
        "before", "word").agg(F.sum("n").alias("n")).write.parquet(folder)
    pairs = spark.read.parquet(folder)
    counts = checkpointed(pairs.groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    unseen = class_count(distinct)
    words, table = exchange_clusters(pairs, counts, unseen) if distinct else (
        counts.withColumn("class", F.lit(0)), np.zeros((0, 0)))
    top = words.orderBy(F.col("word") != int(_END), F.desc("n"), "word").limit(FREQUENT_WORDS).orderBy("word").toArrow()
    hashes = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    shipped = sc.broadcast(_Frequent(hashes[order], top["n"].to_numpy()[order], top["class"].to_numpy()[order]))

    # After an unseen word, a class is as likely as anywhere.
    table = np.pad(table, (0, 1))
    table[-1] = table.sum(0)
    table += _ADD
    size = np.full(unseen + 1, _ADD)
    for row in words.groupBy("class").agg(F.sum(F.col("n") + F.lit(_ADD)).alias("size")).collect():
        size[row["class"]] = row["size"]
    model = sc.broadcast((np.log10(table / table.sum(axis=1, keepdims=True)), np.log10(size),
                          np.log10(total + _ADD * (distinct + 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (transition, size, all_words) = shipped.value, model.value
        class_of = np.append(known.classes, -1)
        share = np.log10(np.append(known.counts, 1) + _ADD)
        start = int(class_of[known.find(np.array([_END]))[0]]) if len(known.words) else unseen
        for batch in in_slices(batches):
            tokens, ends = _tokens(batch["text"])
            found = known.find(tokens)
            classes = class_of[found]
            rare = classes < 0
            before = _with_previous(classes, ends, start)
            after = np.append(classes[1:], -1)
            after[ends] = -1
            begins = np.concatenate([[0], ends[:-1] + 1])
            per_text = lambda values: np.add.reduceat(values, begins)
            alone = np.where(rare, 0, share[found])
            linked = np.where(rare | (before < 0), 0, transition[before, classes])
            at = np.flatnonzero(rare)
            # The word before is looked up only where it is rare as well.
            prior = np.where(before[at] < 0, tokens[at - 1], tokens[at])
            offsets = np.concatenate([[0], np.cumsum(per_text(rare.astype(np.int64)))])
            others = pa.StructArray.from_arrays(
                [pa.array(tokens[at].view(np.int64)), pa.array(prior.view(np.int64)),
                 pa.array(before[at], pa.int32()), pa.array(after[at], pa.int32())], ["word", "prior", "before", "after"])
            columns = {
                "n_tokens": pa.array(ends - begins + 1), "known": pa.array(per_text((~rare).astype(np.int64))),
                "base": pa.array(per_text(alone) - all_words * (ends - begins + 1)),
                "classes": pa.array(per_text(alone + linked - np.where(rare, 0, size[classes]))),
                "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), others)}
            yield pa.RecordBatch.from_arrays([batch["row"], *columns.values()], ["row", *columns])

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transition, size, _ = model.value
        for batch in batches:
            n, own, prior, before, after = (batch[c].to_numpy() for c in ("n", "class", "prior_class", "before", "after"))
            alone = np.log10(n + _ADD)
            linked = transition[np.where(before < 0, prior, before), own] + np.where(after < 0, 0, transition[own, after])
            yield pa.RecordBatch.from_arrays(
                [batch["_row"], pa.array(alone), pa.array(alone - size[own] + linked), pa.array((n > 0).astype(np.int64))],
                ["_row", "base", "classes", "known"])

    rows = checkpointed(documents.withColumn("_row", F.monotonically_increasing_id()).select(
        F.struct(*[c for c in documents.columns if c != "text"], "_row").alias("row"), F.col("text").cast("string"))
        .mapInArrow(score, _scored_schema(documents)))
    sums = (
        rows.select(F.col("row._row").alias("_row"), F.inline("rare"))
        .join(words, "word", "left")
        .join(words.select(F.col("word").alias("prior"), F.col("class").alias("prior_class")), "prior", "left")
        .select("_row", "before", "after", F.coalesce("n", F.lit(0)).alias("n"),
                *[F.coalesce(c, F.lit(unseen)).alias(c) for c in ("class", "prior_class")])
        .mapInArrow(score_rare, "_row long, base double, classes double, known long")
        .groupBy("_row").agg(*[F.sum(c).alias(f"more_{c}") for c in ("base", "classes", "known")]))
    both = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))
    return rows.withColumn("_row", F.col("row._row")).join(sums, "_row", "left").select(
        *[F.col("row")[c].alias(c) for c in documents.columns if c != "text"],
        "n_tokens", both("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        both("base").alias("base_score"), both("classes").alias("score"))


def _scored_schema(documents: DataFrame) -> str:
    kept = "".join(f"`{f.name}`: {f.dataType.simpleString()}, " for f in documents.schema if f.name != "text")
    return (f"row struct<{kept}_row: bigint>, n_tokens long, known long, base double, classes double, "
            "rare array<struct<word: bigint, prior: bigint, before: int, after: int>>")
