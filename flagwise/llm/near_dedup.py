"""Near duplicates: MinHash signatures, banding, verified links and connected components.

1. Every text becomes the set of its distinct five-word shingles, as 64-bit hashes. Equal sets are
   one node. Each set gets a signature of ``BANDS * ROWS`` minima under universal hash functions.
2. Sets that agree on a whole band share a bucket. At a similarity of 0.75, two sets miss each
   other in all 48 bands with a chance of about 2 in a million, and at 0.8 of 1 in a hundred million.
3. In each bucket all sets are held against one of them. So a large group of copies costs as many
   comparisons as it has members. Buckets whose sets are still in several components after that
   have those sets compared across components, where they share a shingle that is rare enough for
   them to be similar. No link is given up.
4. A pair is dropped if the signatures differ far more than similar sets can; the rest is compared
   on the full sets.
5. Components grow by alternating large-star and small-star steps, each a join and an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.llm.scratch import Scratch
from flagwise.llm.text import join_by_key, text_of

SHINGLE = 5
BANDS, ROWS = 48, 5
#: Links need at least this many hundredths of the union in common.
SIMILARITY = 75
#: Equal minima, of 240, below which no pair of similarity 0.75 falls (six standard deviations).
LEAST_EQUAL = 140
#: Bytes of text hashed at once.
PART_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20_240_601)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = _RANDOM.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_A = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_B = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _BASE
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, A-Z counting as a-z; a long text is hashed part by part."""
    found, start = [], 0
    while start < len(text):
        end = min(len(text), start + PART_BYTES)
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        codes = np.frombuffer(text, dtype=np.uint8, count=end - start, offset=start)
        start = end
        word = ~_SPACE[codes]
        first = np.flatnonzero(word & ~np.concatenate(([False], word[:-1])))
        if len(first) == 0:
            continue
        place = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes)))) if first[0] == 0 else None
        if place is None:
            codes, first = codes[first[0] :], first - first[0]
            place = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
        powers = np.multiply.accumulate(np.full(int(place.max()) + 1, _BASE))
        found.append(_mix(np.add.reduceat(_BYTE[codes] * powers[place], first)))
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted distinct hashes of a text's five-word shingles; fewer words are one shingle."""
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return words
    if n < SHINGLE:
        return _mix((words * _PLACE[:n]).sum(keepdims=True) + np.uint64(n))
    sums = words[: n - SHINGLE + 1] * _PLACE[0]
    for k in range(1, SHINGLE):
        sums += words[k : n - SHINGLE + 1 + k] * _PLACE[k]
    sums = np.sort(_mix(sums))
    return sums[np.concatenate(([True], sums[1:] != sums[:-1]))]


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the minimum under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_A), np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 2048):
        part = short[start : start + 2048]
        np.minimum(least, (_A[:, None] * part[None, :] + _B[:, None]).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_a, set_b, signatures = [], [], [], []
        for value in batch.column(1):
            own = shingle_set(value.as_buffer().to_pybytes()) if value.is_valid else np.empty(0, dtype=np.uint64)
            sizes.append(len(own))
            # Two sums over the set name it with 128 bits.
            set_a.append(int(own.sum().astype(np.int64)))
            set_b.append(int(_mix(own ^ _PLACE[0]).sum().astype(np.int64)))
            signatures.append(signature(own) if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(set_a, pa.int64()), pa.array(set_b, pa.int64()), pa.array(signatures, pa.binary())],
            names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "signature"],
        )


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a text, with the text's other columns."""
    for batch in batches:
        for i in range(batch.num_rows):
            own = shingle_set(batch.column(3)[i].as_buffer().to_pybytes())
            rest = [pa.array(np.full(len(own), batch.column(c)[i].as_py(), dtype=np.int64)) for c in range(3)]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(own.view(np.int64))], names=["node", "root", "n", "shingle"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose signatures agree often enough."""
    for batch in batches:
        if batch.num_rows:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, BANDS * ROWS) for c in (2, 3))
            keep = (left == right).sum(axis=1) >= LEAST_EQUAL
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], names=["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose full shingle sets are similar enough."""
    last, known = None, np.empty(0, dtype=np.uint64)
    for batch in batches:
        keep = []
        for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
            if a != last:
                last, known = a, shingle_set(text_a.as_buffer().to_pybytes())
            other = shingle_set(text_b.as_buffer().to_pybytes())
            both = len(np.intersect1d(known, other, assume_unique=True))
            keep.append(100 * both >= SIMILARITY * (len(known) + len(other) - both))
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep, pa.bool_())), batch.column(1).filter(pa.array(keep, pa.bool_()))], names=["a", "b"])


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each node but the smallest of its component, with that one as ``root``."""
    links = scratch.save(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        # Large star: every larger neighbour is linked to the smallest node of the neighbourhood.
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        large = scratch.save(large, "large-star")
        # Small star: the smaller neighbours and the node itself are.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root"))
        )
        small = scratch.save(small.where("node != root").distinct(), "small-star")
        scratch.drop(large)
        scratch.drop(links)
        links = small
        if _all_stars(links):
            return links


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one root, and no root has one itself: then each component is known."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("at"), F.lit(1).alias("up")), F.struct(F.col("root").alias("at"), F.lit(0).alias("up")))).alias("end"))
    roots = ends.groupBy("end.at").agg(F.sum("end.up").alias("n"), F.min("end.up").alias("least"))
    return roots.where((F.col("n") > 1) | ((F.col("n") == 1) & (F.col("least") == 0))).limit(1).count() == 0


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by similar texts: at least 0.75 of all five-word shingles in common.

    Returns per row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to),
    ``kept`` (whether it is the row's own) and ``text_key``.

    Words are parted by white space, and A-Z count as a-z. A text of fewer than five words is one
    shingle. A null text, or one without words, is linked with nothing. Null ids count only where a
    group has no other. Rows that repeat an id share its group and its verdict. Other columns are
    ignored; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_of(text_col)).alias("text_key"))
    sketched = scratch.save(
        texts.mapInArrow(_sketch, f"doc_id {id_type}, text_key long, n_shingles long, set_a long, set_b long, signature binary"), "sketches"
    )
    same = ["n_shingles", "set_a", "set_b"]
    nodes = sketched.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first"), F.first("signature").alias("signature")
    )
    nodes = scratch.save(nodes.select(F.monotonically_increasing_id().alias("node"), *same, "first.doc_id", "first.text_key", "signature"), "nodes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * ROWS + 1, F.lit(ROWS))))
    members = nodes.select("node", F.explode(bands).alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = scratch.save(members.join(centres, "bucket"), "buckets")
    tried = scratch.save(members.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    links = scratch.save(_verify(tried, nodes, texts, scratch), "links")

    found = components(links, scratch)
    placed = members.join(found, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    open_buckets = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("bucket")
    unsettled = placed.join(open_buckets, "bucket", "left_semi").select("node", "root").distinct()
    unsettled = scratch.save(unsettled.join(nodes.select("node", "doc_id", "text_key", "n_shingles"), "node"), "unsettled")
    across = scratch.save(_across_components(unsettled, texts, scratch).join(tried, ["a", "b"], "left_anti"), "pairs")
    more = scratch.save(_verify(across, nodes, texts, scratch), "links")
    if more.limit(1).count():
        found = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more), scratch)

    rooted = nodes.join(found, "node", "left").select(*same, "doc_id", F.coalesce("root", "node").alias("root"))
    rooted = scratch.save(rooted, "roots")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = rooted.drop("doc_id").join(smallest, "root").drop("root")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketched.join(groups, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key"
    )


def _across_components(unsettled: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes of different components that can still be similar enough.

    Shingles are put in one order, those found in a single component first and then rare before common.
    Of two similar sets of ``n_a`` and ``n_b`` shingles, at least 3/7 of ``n_a`` + ``n_b`` are common, so
    the first common one has that many left behind it, itself included, in both sets. Only pairs with such
    a shingle are made. Texts that share a passage but differ in the rest have none.
    """
    sought = unsettled.select("node", "root", F.col("n_shingles").alias("n"), F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    held = join_by_key(texts.select("doc_id", "text"), sought, "inner").select("node", "root", "n", "text").dropDuplicates(["node"])
    held = scratch.save(held, "unsettled-texts")
    shingles = held.mapInArrow(_shingle_rows, "node long, root long, n long, shingle long")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("root").alias("low"), F.max("root").alias("high"))
    common = common.where("low != high").select("shingle", "uses")
    ordered = shingles.join(common, "shingle").groupBy("node", "root", "n").agg(F.array_sort(F.collect_list(F.struct("uses", "shingle"))).alias("own"))
    # ``left`` counts a shingle and all behind it.
    size, least = F.size("own"), F.ceil(F.col("n") * SIMILARITY / 100).cast("int")
    first = ordered.where(size >= least).select("node", "root", "n", size.alias("size"), F.posexplode(F.slice("own", 1, size - least + 1)).alias("at", "own"))
    first = first.select("node", "root", "n", "own.shingle", (F.col("size") - F.col("at")).alias("left"))
    first = scratch.save(first, "first-shingles")
    small = first.where(F.col("left") * (100 + SIMILARITY) >= 2 * SIMILARITY * F.col("n"))
    large = first.select("shingle", *[F.col(c).alias(f"{c}_2") for c in ("node", "root", "n", "left")])
    pairs = small.join(large, "shingle").where(
        (F.col("root") != F.col("root_2"))
        & ((F.col("n") < F.col("n_2")) | ((F.col("n") == F.col("n_2")) & (F.col("node") < F.col("node_2"))))
        & (F.least("left", "left_2") * (100 + SIMILARITY) >= SIMILARITY * (F.col("n") + F.col("n_2")))
    )
    return pairs.select(F.least("node", "node_2").alias("a"), F.greatest("node", "node_2").alias("b")).distinct()


def _verify(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that are linked: first by signature, then by the full sets."""
    signatures = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    alike = pairs.join(signatures("a"), "a").join(signatures("b"), "b").select("a", "b", "signature_a", "signature_b").mapInArrow(_alike, "a long, b long")
    alike = scratch.save(alike, "alike")
    sought = alike.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id", "text_key"), "node")
    sought = sought.select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    held = scratch.save(join_by_key(texts.select("doc_id", "text"), sought, "inner").select("node", "text"), "texts")
    side = lambda name: held.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}"))
    return alike.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long").distinct()


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that a kept one is linked with; all columns stay as they are."""
    groups = near_duplicates(docs, id_col, text_col)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).distinct()
    dropped = Scratch(docs.sparkSession, "near-dedup-dropped").save(dropped, "dropped")
    return join_by_key(docs, dropped, "left_anti", id_col, text_col)
