"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A text is a weighted set: its runs of five words, each weighted by one plus the
logarithm of its number of occurrences, so that a line repeated a hundred times doesn't outweigh the rest. ProbMinHash lets every
element arrive at random registers of the signature at the points of a Poisson process whose rate is its weight; a
register keeps the earliest arrival. Two texts agree in a register with the probability Jaccard similarity of their
weighted sets. An element is dropped as soon as its next arrival comes later than all registers' arrivals, so long
texts cost little more than one arrival for each element.

Texts that agree in all registers of some band are candidates. Equal texts are one text here, and groups of near
copies aren't expanded into all pairs: members of a large bucket are first held against its most central text, which joins
most of them into classes. Only pairs of different classes are then of interest, and few of them can be alike: each text's
weight is summed by hash classes of its runs, and two texts share at most the lesser sum of each class. The pairs that this
bound leaves are verified, so every pair of a bucket is decided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text import Tokens, mixed, ngram_hashes
from tidemark.session import checkpoint_dir, scratch_path

WORDS = 5
BANDS, ROWS = 24, 6
#: Buckets of at most so many texts are compared pair by pair.
SMALL_BUCKET = 8
#: Hash classes of runs by which the common weight of two texts is bounded.
RUN_CLASSES = 128
#: Large buckets are bounded in blocks of about so many texts by as many.
BLOCK = 1024

_ARRIVAL = np.uint64(0xD6E8FEB86659FD93)


def weighted_shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's runs of five words, ascending, and their weights. A shorter text is one run."""
    runs, counts = np.unique(ngram_hashes(Tokens(text).words(), WORDS), return_counts=True)
    return runs, 1.0 + np.log(counts)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """The element that arrives first at each register; zeros for an empty set."""
    first = np.full(registers, np.inf)
    winner = np.zeros(registers, np.uint64)
    weights = weights.astype(float)
    clock, seen = np.zeros(len(elements)), 0
    while len(elements):
        ahead = 1 + 6 * registers // len(elements)
        numbers = np.arange(seen + 1, seen + ahead + 1, dtype=np.uint64) * _ARRIVAL
        draws = mixed(elements[:, None] + numbers)
        waits = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weights[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        places = ((mixed(draws) >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        row, column = np.nonzero(times < first[places])
        order = np.argsort(-times[row, column], kind="stable")
        row, column = row[order], column[order]
        first[places[row, column]] = times[row, column]
        winner[places[row, column]] = elements[row]
        going = times[:, -1] < first.max()
        elements, weights, clock, seen = elements[going], weights[going], times[going, -1], seen + ahead
    return winner


def band_keys(elements: np.ndarray, weights: np.ndarray, bands: int = BANDS, size: int = ROWS) -> np.ndarray:
    """One key for each band of a signature with `bands` bands of `size` registers; none for an empty set."""
    if not len(elements):
        return np.zeros(0, np.int64)
    rows = signature(elements, weights, bands * size).reshape(bands, size)
    keys = np.arange(bands, dtype=np.uint64)
    for k in range(size):
        keys = mixed(keys * _ARRIVAL + rows[:, k])
    return keys.view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two weighted sets: common weight by total weight."""
    _, at, where = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    common = np.minimum(one[1][at], other[1][where]).sum()
    return float(common / max(one[1].sum() + other[1].sum() - common, 1e-9))


def _digest(text: str = "text") -> F.Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands, totals = [], []
        for text in batch.column("text"):  # one text's runs at a time, however long the batch's texts are
            elements, weights = weighted_shingles(text.as_py())
            bands.append(band_keys(elements, weights))
            totals.append(float(weights.sum()))
        columns = [pa.array(totals, pa.float64()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), *columns], ["doc_id", "digest", "weight", "bands"]
        )


def _comparable(one: F.Column, other: F.Column, threshold: float) -> F.Column:
    """Whether two texts can reach the threshold at all: similarity is at most the lesser total weight by the greater."""
    least = threshold * (1 - 1e-9)
    return (one["weight"] >= least * other["weight"]) & (other["weight"] >= least * one["weight"])


def _shared(entries: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The entries (band, digest, weight) of bands whose texts aren't all in one class by `labels` (without: all differ).

    Adds each text's class `label`, how many of the band's texts are of its `own` class, the number of the band's
    `members`, and how many of them there are `apart` from a member on average.
    """
    if labels is None:
        sizes = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
        found = entries.join(sizes, "band").select("*", F.col("digest").alias("label"), F.lit(1).cast("long").alias("own"))
        return found.withColumn("apart", F.col("members") - 1.0).checkpoint()
    known = entries.join(labels.withColumnRenamed("node", "digest"), "digest", "left")
    known = known.select("band", "digest", "weight", F.coalesce("label", "digest").alias("label")).checkpoint()
    own = known.groupBy("band", "label").agg(F.count("*").alias("own"))
    sizes = own.groupBy("band").agg(F.sum("own").alias("members"), F.sum(F.col("own") * F.col("own")).alias("same"))
    sizes = sizes.where("same < members * members")
    found = known.join(sizes, "band").join(own, ["band", "label"])
    return found.select(
        "band", "digest", "weight", "members", "label", "own", (F.col("members") - F.col("same") / F.col("members")).alias("apart")
    ).checkpoint()


def _small_pairs(shared: DataFrame, threshold: float) -> DataFrame:
    """All pairs of texts that meet in a small bucket."""
    return (
        shared.where(F.col("members") <= SMALL_BUCKET)
        .groupBy("band")
        .agg(F.sort_array(F.collect_list(F.struct("digest", "weight"))).alias("group"))
        .select("group")
        .distinct()
        .select("group", F.posexplode("group").alias("k", "one"))
        .select(
            F.col("one.digest").alias("a"),
            F.explode(
                F.filter(F.expr("slice(group, k + 2, size(group))"), lambda other: _comparable(F.col("one"), other, threshold))
            ).alias("other"),
        )
        .select("a", F.col("other.digest").alias("b"))
    )


def _leader_pairs(large: DataFrame, threshold: float) -> DataFrame:
    """Pairs of each bucket's leader with the texts of other classes.

    The leader is, of the bucket's smallest class, the text that meets the most others over all buckets: near copies of
    one original meet the original more often than each other.
    """
    met = large.groupBy("digest").agg(F.sum("members").alias("met"))
    leader = F.max(F.struct(-F.col("own"), "met", "digest", "weight", "label")).alias("other")
    leaders = large.join(met, "digest").groupBy("band").agg(leader)
    led = large.select("band", F.struct("digest", "weight", "label").alias("one")).join(leaders, "band")
    led = led.where((F.col("one.label") != F.col("other.label")) & _comparable(F.col("one"), F.col("other"), threshold))
    return led.select(F.least("one.digest", "other.digest").alias("a"), F.greatest("one.digest", "other.digest").alias("b"))


def class_sums(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A text's weight by hash class of its runs. Two texts have at most the sum of the lesser values in common."""
    return np.bincount((mixed(elements) % np.uint64(RUN_CLASSES)).astype(np.int64), weights, RUN_CLASSES).astype(np.float32)


def _sum_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [class_sums(*weighted_shingles(text.as_py())).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(sums, pa.binary())], ["digest", "sums"])


def _within_bound(threshold: float):
    least = threshold / (1 + threshold) * (1 - 1e-5)  # the sums have single precision

    def compare(block: pa.Table) -> pa.Table:
        sums = np.frombuffer(b"".join(block.column("sums").to_pylist()), np.float32).reshape(-1, RUN_CLASSES)
        totals = sums.sum(axis=1)
        labels = np.unique(np.array(block.column("label").to_pylist(), object), return_inverse=True)[1]
        apart = block.column("apart").to_numpy()
        ones, others = np.flatnonzero(apart), np.flatnonzero(~apart)
        against, weights, classes = sums[others], totals[others], labels[others]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for one in ones:
            common = np.minimum(sums[one], against).sum(axis=1)
            near = others[(common >= least * (totals[one] + weights)) & (classes != labels[one])]
            found.append((np.full(len(near), one), near))
        a, b = (pa.array(np.concatenate(side)) for side in zip(*found, strict=True))
        digests = block.column("digest").combine_chunks()
        return pa.table({"a": digests.take(a), "b": digests.take(b)})

    return compare


def _possible_pairs(large: DataFrame, involved: DataFrame, threshold: float) -> DataFrame:
    """All pairs of different classes in a bucket whose common weight can reach the threshold.

    One text of such a pair is outside the bucket's largest class. So those outside are held against all members, in
    blocks of bounded size that are dealt over all tasks.
    """
    main = large.groupBy("band").agg(F.max(F.struct("own", "label")).alias("main"))
    wanted = large.select("digest").distinct().hint("merge")
    sums = involved.join(wanted, "digest").mapInArrow(_sum_by_class, "digest binary, sums binary")
    placed = large.join(main, "band").join(sums, "digest").select(
        "band",
        "digest",
        "label",
        "sums",
        (F.col("label") != F.col("main.label")).alias("outside"),
        F.ceil(F.col("members") / BLOCK).alias("columns"),
        F.ceil((F.col("members") - F.col("main.own")) / BLOCK).alias("rows"),
        F.xxhash64("digest").alias("place"),
    )
    ones = placed.where("outside").select(
        "*", F.lit(True).alias("apart"), F.expr("pmod(place, rows)").alias("row"), F.explode(F.expr("sequence(0, columns - 1)")).alias("column")
    )
    others = placed.select(
        "*", F.lit(False).alias("apart"), F.explode(F.expr("sequence(0, rows - 1)")).alias("row"), F.expr("pmod(place, columns)").alias("column")
    )
    blocks = ones.unionByName(others).select("band", "row", "column", "digest", "label", "sums", "apart")
    pairs = blocks.groupBy("band", "row", "column").applyInArrow(_within_bound(threshold), "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
            if text not in known:
                if len(known) >= 64:
                    known.pop(next(iter(known)))
                known[text] = weighted_shingles(text)
            return known[text]

        for batch in batches:
            pairs = zip(batch.column("text_a"), batch.column("text_b"), strict=True)
            alike = [similarity(shingles(a.as_py()), shingles(b.as_py())) >= threshold for a, b in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return verify


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of every document, one row for each: `doc_id`, `digest` of its text, `label` of its class and `class_id`.

    Documents are in one class if a chain of links with at least `threshold` similarity joins them, equal texts
    included; `class_id` is the least doc_id of the class (null if none has an id). Null texts count as empty; texts
    without words link only to equal texts. The table may have any other columns.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _digest().alias("digest"))
    kind = dict(texts.dtypes)["doc_id"]
    signed = texts.mapInArrow(_sign, f"doc_id {kind}, digest binary, weight double, bands array<long>").checkpoint()
    entries = signed.groupBy("digest").agg(F.first("bands").alias("bands"), F.first("weight").alias("weight"))
    entries = entries.select(F.explode("bands").alias("band"), "digest", "weight")

    shared = _shared(entries)
    # a shuffle join at every size: the texts in question grow with the corpus
    wanted = shared.select("digest").distinct().hint("merge")
    path = scratch_path(documents.sparkSession, "near-duplicate-texts")
    texts.select("digest", "text").join(wanted, "digest").groupBy("digest").agg(F.first("text").alias("text")).write.parquet(path)
    involved = documents.sparkSession.read.parquet(path)

    def alike(pairs: DataFrame) -> DataFrame:
        one = involved.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
        other = involved.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))
        # checkpointed first, so that the joins know how many pairs there are
        found = pairs.distinct().checkpoint().join(one, "a").join(other, "b")
        return found.mapInArrow(_verify(threshold), "a binary, b binary").checkpoint()

    large = shared.where(F.col("members") > SMALL_BUCKET)
    entries = large.select("band", "digest", "weight")
    (before,) = large.agg(F.sum("apart")).first()
    links = alike(_small_pairs(shared, threshold).union(_leader_pairs(large, threshold)))
    labels = connected_components(links)
    while before:
        large = _shared(entries, labels)
        (apart,) = large.agg(F.sum("apart")).first()
        if not apart:
            break
        # leaders go on as long as they settle most of what is open
        led = apart < before / 2
        found = alike(_leader_pairs(large, threshold) if led else _possible_pairs(large, involved, threshold))
        if not found.isEmpty():
            links = links.union(found)
            labels = connected_components(links)
        if not led:
            break
        before, entries = apart, large.select("band", "digest", "weight")

    labels = labels.withColumnRenamed("node", "digest")
    labelled = signed.select("doc_id", "digest").join(labels, "digest", "left")
    labelled = labelled.select("doc_id", "digest", F.coalesce("label", "digest").alias("label"))
    classes = labelled.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    return labelled.join(classes, "label").select("doc_id", "digest", "label", "class_id")


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near duplicates: of each class the row with the least doc_id, null last.

    If several rows of a class share that id, the one with the least digest stays, and of equal rows one. All columns
    are kept. Only rows that come up several times are shuffled with their texts.
    """
    classes = near_duplicate_classes(documents, threshold).checkpoint()
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest")).alias("best")
    counted = classes.groupBy("label", "doc_id", "digest").agg(F.count("*").alias("copies"))
    chosen = counted.join(counted.groupBy("label").agg(best), "label").where(
        F.expr("doc_id <=> best.doc_id and digest = best.digest")
    )
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("copies").alias("_copies"))
    kept = documents.withColumn("_text", _digest()).join(chosen, F.expr("_text = _digest and doc_id <=> _id"))
    single, several = kept.where("_copies = 1"), kept.where("_copies > 1").dropDuplicates(["_id", "_digest"])
    return single.union(several).select(*documents.columns)
