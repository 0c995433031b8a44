"""Exact duplicates by deterministic block naming.

Every normalised text is cut into blocks of a fixed size. The distinct blocks are
sorted and numbered; adjacent numbers of a text are then paired, the distinct pairs
numbered in turn, and so on until each text has a single number. Two texts of the
same block count have the same number exactly when they are equal, whatever their
length, and no step holds more than one block or one pair of numbers per row.

Block texts are shuffled once, to be numbered. Documents look their blocks up by a
128-bit fingerprint, which is checked first to stand for one block each; should two
blocks ever share one, another seed is taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.llm.scratch import Scratch
from flagwise.llm.text import ascii_lower

BLOCK_CHARS = 8192


def fingerprint(block: Column, seed: int) -> Column:
    """Two 64-bit hashes of a block."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def text_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    fingerprint: Callable[[Column, int], Column] = fingerprint,
) -> DataFrame:
    """Group rows whose texts are equal after lower-casing A-Z, and choose the row that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept``, ``text_sha256`` and ``row`` (a number of the row).

    A null text counts as empty; empty texts are equal to each other. Null ids rank below
    all others. Of rows repeated with the same id and text exactly one is kept. Other
    columns of ``docs`` are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    text = ascii_lower(text_col)
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    source = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), blocks.alias("blocks"))

    for seed in range(100):
        distinct = source.select(F.explode("blocks").alias("block")).select(fingerprint(F.col("block"), seed).alias("key"), "block")
        names = scratch.save(_numbered(distinct.distinct(), ["block"]).drop("block"), "block-names")
        if names.groupBy("key").count().where("count > 1").limit(1).count() == 0:
            break
    else:
        raise ValueError("the fingerprint function gives different blocks the same value under every seed")

    rows = scratch.save(
        source.select(
            "doc_id",
            F.sha2(F.col("text"), 256).alias("text_sha256"),
            F.transform("blocks", lambda b: fingerprint(b, seed)).alias("keys"),
        ).select(F.monotonically_increasing_id().alias("row"), "*", F.size("keys").alias("n_blocks")),
        "rows",
    )
    named = rows.select("row", "n_blocks", F.posexplode("keys").alias("pos", "key")).join(names, "key").drop("key")
    identities = _name_pairs(scratch, named, rows.agg(F.max("n_blocks")).first()[0] or 1)

    rows = scratch.save(rows.select("row", "doc_id", "text_sha256").join(identities, "row"), "identities")
    groups = rows.groupBy("n_blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("keep.row") == F.col("row")).alias("kept"),
        "text_sha256",
        "row",
    )


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Give each row of a table of distinct values a number of its own, ascending within each sorted partition."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_pairs(scratch: Scratch, named: DataFrame, longest: int) -> DataFrame:
    """Name adjacent pairs again and again; returns ``row``, ``n_blocks`` and the one ``name`` left of each row."""
    if longest <= 1:
        return named.select("row", "n_blocks", "name")
    named = scratch.save(named, "names")
    done = [named.where("n_blocks = 1").select("row", "n_blocks", "name")]
    level, width = named.where("n_blocks > 1"), longest
    size = 1
    while width > 1:
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = level.groupBy("row", "n_blocks", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            side(0).alias("left"), F.coalesce(side(1), F.lit(-1)).alias("right")
        )
        pairs = scratch.save(pairs, "pairs")
        names = scratch.save(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
        named = scratch.save(pairs.join(names, ["left", "right"]).drop("left", "right"), "names")
        width, size = (width + 1) // 2, size * 2
        finished = F.col("n_blocks") <= size
        done.append(named.where(finished).select("row", "n_blocks", "name"))
        level = named.where(~finished)
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose text another kept row has; all columns stay as they are."""
    scratch = Scratch(docs.sparkSession, "exact-dedup-kept")
    groups = scratch.save(text_groups(docs, id_col, text_col).select("doc_id", "text_sha256", "kept"), "groups")
    kept = groups.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("kept")
    sha = F.sha2(ascii_lower(docs[text_col]), 256)

    def only(found: DataFrame) -> DataFrame:
        return docs.join(found, docs[id_col].eqNullSafe(found["doc_id"]) & (sha == found["text_sha256"]), "left_semi")

    stay, repeated = only(kept.where("rows = 1")), kept.where("rows > 1")
    if repeated.limit(1).count() == 0:
        return stay
    # Rows that repeat an id and its text: one of them stays.
    once = only(repeated).withColumn("_sha_of_text", F.sha2(ascii_lower(text_col), 256))
    return stay.unionByName(once.dropDuplicates([id_col, "_sha_of_text"]).drop("_sha_of_text"))
