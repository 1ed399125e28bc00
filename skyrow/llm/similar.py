"""Join documents whose sets of word shingles are nearly equal.

Sets ``A`` and ``B`` link when their Jaccard similarity reaches a threshold.  The join
treats light and heavy sets differently:

- A light set is listed under its subsets of fixed sizes, leaving out up to two
  shingles: similar light sets have one of those in common.
- A heavy set is cut into blocks by ranges of shingle hashes and stands in the
  inverted lists of its fullest blocks.  These are more than the shingles in which
  similar sets differ, so two such sets meet in at least one list.

The size that divides them is the one with the fewest list entries over the corpus.
Sets that meet in a list form clusters, and within a cluster exact overlaps are
counted by scanning its inverted lists.  Equal sets count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyrow.llm.components import connected_components
from skyrow.llm.rows import once, without
from skyrow.llm.words import SPACED_FOLDED, HashFilter, chunks, hash_words, keyed, mix, signed, small_batches
from skyrow.session import checkpoint_root

#: Words of a shingle, and the least similarity of linked sets in hundredths.
SHINGLE, PERCENT = 3, 90
#: Sets and shingles that are compared in one task at most; larger clusters are split into pairs of blocks.
BLOCK_SETS, BLOCK_SHINGLES = 4000, 1_000_000


def _sets(part: pa.RecordBatch, shingle: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text in ascending order; a shorter text is one shingle."""
    words = hash_words(part.column("text"), SPACED_FOLDED)
    grams, counts = words.ngrams(shingle), words.counts
    for first, count in zip(words.first[:-1], counts):
        if count >= shingle:
            yield np.unique(grams[first : first + count - shingle + 1])
        else:
            yield words.spans(np.array([first]), np.array([count])) if count else np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> np.uint64:
    return mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0]


def _difference(size: int, percent: int) -> int:
    """In how many shingles two similar sets of ``size`` together can differ."""
    return size * (100 - percent) // (100 + percent)


def _size_classes(percent: int, upto: int = 1 << 31) -> np.ndarray:
    """Largest size of each class; similar sets are in the same class or in neighbouring ones."""
    tops = [1]
    while tops[-1] < upto:
        tops.append((tops[-1] + 1) * 100 // percent)
    return np.array(tops)


def _left_out(size: int, percent: int) -> int:
    """How many shingles a light set of this size leaves out at most to equal a similar, smaller set."""
    return size - -(-size * percent // 100)


def _light_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the subsets that leave out up to two shingles, as far as similar sets can."""
    values = mix(shingles)
    total, size, out = values.sum(keepdims=True), len(values), _left_out(len(values), percent)
    sums = [total]
    if out >= 1:
        sums.append(total - values)
    if out >= 2:
        a, b = np.triu_indices(size, 1)
        sums.append(total - values[a] - values[b])
    left = np.repeat([size, size - 1, size - 2][: len(sums)], [len(x) for x in sums])
    return mix(np.concatenate(sums) ^ left.astype(np.uint64))


def _blocks(top: int, percent: int) -> int:
    """Blocks for sets of up to ``top`` shingles: half as many again as a set is listed under."""
    return max(2, (_difference(2 * top, percent) + 1) * 3 // 2)


def _listed(size: int, top: int, percent: int) -> int:
    """Blocks that a set is listed under: one more than can differ from a similar set of up to ``top`` shingles."""
    return _difference(size + min(top, size * 100 // percent), percent) + 1


def _heavy_keys(shingles: np.ndarray, percent: int, tops: np.ndarray) -> np.ndarray:
    """Hashes of the fullest blocks of a set, cut as for its own size class and for the next.

    All sets rank blocks alike, by shingles and then by hash.  Of two similar sets, each
    has fewer blocks that the other lacks than it is listed under, so the first block in
    that order that they share is among the listed ones of both.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    size, keys = len(shingles), []
    own = int(np.searchsorted(tops, size))
    for size_class in (own, own + 1):
        top = int(tops[size_class])
        count = _blocks(top, percent)
        cuts = np.searchsorted(shingles, np.arange(1, count, dtype=np.uint64) * np.uint64((1 << 64) // count))
        cuts = np.concatenate([[0], cuts, [size]])
        label = mix(np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40))
        block = mix((sums[cuts[1:]] - sums[cuts[:-1]]) + label)
        keys.append(block[np.lexsort((block, -np.diff(cuts)))[: _listed(size, top, percent)]])
    return np.concatenate(keys)


def _boundary(sizes: dict[int, int], percent: int) -> int:
    """The size below which sets are light: the one with the fewest list entries over all sets.

    ``sizes`` counts the sets of each size.  Leaving out up to two shingles finds all
    partners of sets that can differ by two at most, which limits the choice.
    """
    tops = _size_classes(percent, 1000)
    limit = next(n for n in range(2, 1000) if n == 999 or _difference(2 * n, percent) > 2)

    def entries(boundary: int) -> int:
        total = 0
        for size, n in sizes.items():
            if size < boundary:
                total += n * sum(comb(size, k) for k in range(_left_out(size, percent) + 1))
            if 100 * size >= percent * boundary:
                own = int(np.searchsorted(tops, size))
                total += n * sum(_listed(size, int(tops[c]), percent) for c in (own, own + 1))
        return total

    return min(range(1, limit + 1), key=entries)


def shingle_sets(rows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_id`` per row; equal sets have equal ids, and empty sets ids of their own."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = [(len(s), _set_id(s)) for s in _sets(part, shingle)]
                size = np.array([n for n, _ in found], np.int64)
                ids = np.array([i for _, i in found], np.uint64).view(np.int64)
                own = part.column("row_key").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row_key"), pa.array(size), pa.array(np.where(size == 0, own, ids))],
                    names=["doc_id", "row_key", "n_shingles", "set_id"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, row_key long, n_shingles long, set_id long")


def _list_entries(rows: DataFrame, shingle: int, percent: int, boundary: int) -> DataFrame:
    """``key, set_id`` for each list that a set stands in; a task enters equal sets once."""
    tops = _size_classes(percent)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entered = set()
        for batch in batches:
            for part in chunks(batch):
                keys, ids = [np.zeros(0, np.uint64)], []
                for shingles in _sets(part, shingle):
                    size, own = len(shingles), int(_set_id(shingles))
                    if own in entered:
                        continue
                    entered.add(own)
                    if 0 < size < boundary:
                        keys.append(_light_keys(shingles, percent))
                        ids.append((own, len(keys[-1])))
                    if size and 100 * size >= percent * boundary:
                        keys.append(_heavy_keys(shingles, percent, tops))
                        ids.append((own, len(keys[-1])))
                owner = np.repeat(np.array([i for i, _ in ids], np.uint64), [n for _, n in ids])
                yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(keys))), pa.array(signed(owner))],
                                                 names=["key", "set_id"])

    return rows.select("text").mapInArrow(enter, "key long, set_id long")


def _blocks_to_meet(sized: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Places of the sets of all clusters, and which blocks are compared.

    ``sized`` has ``set_id, cluster, n_shingles``.  The first result adds the ``size_class`` of each
    set, the second has ``cluster, size_class, blocks`` and ``others``, the blocks that its sets meet.
    Clusters that fit in one task are of one class.  In larger ones the sizes of a class are as
    far apart as those of similar sets can be, so these are in the same class or in neighbouring ones.
    """

    def blocks() -> Column:
        return F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")

    step = log(100 / percent * 1.0001)
    size_class = F.when(F.col("blocks") > 1, F.floor(F.log("n_shingles") / step)).otherwise(0).cast("int")
    placed = sized.join(sized.groupBy("cluster").agg(blocks().alias("blocks")), "cluster").select(
        "set_id", "cluster", "n_shingles", size_class.alias("size_class")).checkpoint()
    classes = placed.groupBy("cluster", "size_class").agg(blocks().alias("blocks"))
    each = classes.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    others = each.select("cluster", F.struct("size_class", "block").alias("other"),
                         F.explode(F.expr("sequence(size_class - 1, size_class + 1)")).alias("size_class"))
    others = others.groupBy("cluster", "size_class").agg(F.collect_list("other").alias("others"))
    return placed.drop("n_shingles"), classes.join(others, ["cluster", "size_class"])


def _compare(group: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of one group, as (set, least set it leads to)."""
    ids, lists = group.column("set_id").to_numpy(), group.column("shingles").combine_chunks()
    order = np.argsort(ids)
    lists, ids = lists.take(pa.array(order)), ids[order]
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in lists]
    sizes = np.array([len(s) for s in sets])
    _, term = np.unique(np.concatenate(sets), return_inverse=True)
    posting = np.repeat(np.arange(len(sets)), sizes)[np.argsort(term, kind="stable")]
    ends = np.cumsum(np.bincount(term))
    begins, firsts = np.concatenate([[0], ends[:-1]]), np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    for i, (first, size) in enumerate(zip(firsts, sizes)):
        mine = term[first : first + size]
        length = ends[mine] - begins[mine]
        at = np.repeat(begins[mine] - np.cumsum(length) + length, length) + np.arange(length.sum())
        both = np.bincount(posting[at], minlength=len(sets))
        linked = np.flatnonzero(100 * both >= percent * (sizes + size - both))
        if len(groups := np.unique(root[linked])) > 1:
            root[np.isin(root, groups)] = groups[0]
    return pa.table({"a": ids, "b": ids[root]})


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the least doc_id that links lead to, the document's own
    included.  A text of fewer than ``shingle`` words is one shingle; a null text, or
    one without words, has none and links with nothing.  Repeated rows are copies of
    each other, and other columns are ignored.
    """
    grouped = grouped_rows(docs, shingle, percent)
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root").select("doc_id", "n_shingles", "component_id")


def grouped_rows(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``doc_id, row_key, n_shingles, root`` per row; the rows of a group share their ``root``."""
    checkpoint_root(docs.sparkSession)
    small_batches(docs)
    rows = keyed(docs)
    members = shingle_sets(rows, shingle).checkpoint()
    sizes = {r["n_shingles"]: r["count"] for r in members.where("n_shingles between 1 and 99")
             .groupBy("n_shingles").count().collect()}
    entries = _list_entries(rows, shingle, percent, _boundary(sizes, percent))
    # the sets of a list lead to its least one; lists of a single set, which are most, end here
    least = F.min("set_id").over(Window.partitionBy("key"))
    clusters = connected_components(entries.select(least.alias("a"), F.col("set_id").alias("b")).where("a < b"))
    clusters = clusters.select(F.col("node").alias("set_id"), F.col("root").alias("cluster")).checkpoint()
    placed, meeting = _blocks_to_meet(members.select("set_id", "n_shingles").distinct().join(clusters, "set_id"), percent)
    wanted = HashFilter(clusters.select("set_id"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = {int(i): s for s in _sets(part, shingle) if len(s) and wanted.may_hold(np.array([i := _set_id(s)]))[0]}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(list(found), np.uint64).view(np.int64)),
                     pa.array([s.tobytes() for s in found.values()], pa.binary())], names=["set_id", "shingles"])

    sets = (rows.select("text").mapInArrow(fetch, "set_id long, shingles binary")
            .join(placed, "set_id").groupBy("set_id", "cluster", "size_class").agg(F.first("shingles").alias("shingles")))
    own = F.struct("size_class", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("block"))
    pairs = (sets.join(meeting, ["cluster", "size_class"]).withColumn("own", own).withColumn("other", F.explode("others"))
             .groupBy("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = connected_components(pairs.applyInArrow(lambda group: _compare(group.select(["set_id", "shingles"]), percent),
                                                    "a long, b long"))
    return (members.join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", F.coalesce("root", "set_id").alias("root")))


def similarity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and group of similar documents for each document."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One document of each group, with all its columns: the one with the least doc_id.

    A null id counts as greater than all others; rows that share the least id are told apart
    by a hash of their text.  Of rows repeated as a whole one stays, also if they have no words.
    Different rows without words are never copies of each other.
    """
    rows = grouped_rows(docs, shingle, percent).groupBy("root", "row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = rows.groupBy("root").agg(F.min(order).alias("first"))
    judged = rows.join(first, "root").withColumn("stays", F.col("row_key") == F.col("first.row_key")).select("row_key", "copies", "stays").checkpoint()
    # copies in one row_key are equal in id and text; one row stands for them
    return without(docs, judged.where("copies > 1 or not stays")).unionAll(once(docs, judged.where("copies > 1 and stays")))
