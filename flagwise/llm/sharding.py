"""Cut a corpus into shards of near equal bytes by histogram sort.

Rows are ordered by a 64-bit key. For every wanted cut the bytes below candidate
boundaries are counted exactly over all partitions; the interval that holds the cut
is then divided again, until the bytes below a boundary are within the tolerance.
Only these counts reach the driver: at most ``PROBES`` per open cut and pass. After
that each row knows its shard, and the rows are exchanged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flagwise.llm.scratch import Scratch
from flagwise.llm.text import text_of

KEY_BITS = 62
#: Each pass divides an open interval into 2**PROBE_BITS parts.
PROBE_BITS = 8
#: Rows that one task numbers, on average.
CELL_ROWS = 200_000


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[int]:
    """Boundaries of ``key`` (0 to 2**62) that cut the summed ``size`` into ``shards`` near equal parts.

    A boundary is final when the bytes below it differ from the wanted amount by at most
    ``tolerance`` of a shard, or when its interval holds a single key.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = {i: total * i / shards for i in range(1, shards)}
    splitters: dict[int, int] = {}
    # An interval is named by the leading bits of its keys; with it go the bytes below it.
    open_cuts = {i: (0, 0) for i in wanted}
    bits = 0
    while open_cuts:
        step = min(PROBE_BITS, KEY_BITS - bits)
        inside = rows
        if bits:
            prefixes = sorted({prefix for prefix, _ in open_cuts.values()})
            inside = rows.where(F.shiftright("key", KEY_BITS - bits).isin(prefixes))
        bits += step
        counted: dict[int, list[tuple[int, int]]] = {}
        cells = inside.groupBy(F.shiftright("key", KEY_BITS - bits).alias("cell")).agg(F.sum("size").alias("bytes"))
        for cell, size in sorted((r["cell"], r["bytes"]) for r in cells.collect()):
            counted.setdefault(cell >> step, []).append((cell, size))
        still_open = {}
        for i, (prefix, below) in open_cuts.items():
            splitters[i], holds = _nearest(counted.get(prefix, []), below, wanted[i], bits)
            if holds and bits < KEY_BITS and holds[2] > tolerance * total / shards:
                still_open[i] = holds[:2]
        open_cuts = still_open
    return [splitters[i] for i in sorted(splitters)]


def _nearest(cells: list[tuple[int, int]], below: int, wanted: float, bits: int) -> tuple[int, tuple[int, int, float] | None]:
    """The cell boundary nearest to ``wanted``, and the cell that holds the cut: name, bytes below, bytes off."""
    unit = 1 << (KEY_BITS - bits)
    for cell, size in cells:
        if below + size > wanted:
            under, over = wanted - below, below + size - wanted
            return (cell if under <= over else cell + 1) * unit, (cell, below, min(under, over))
        below += size
    return (cells[-1][0] + 1) * unit if cells else 0, None


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """Binary search for the number of splitters at or below ``key``, as nested conditions."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(key < splitters[mid], _shard_of(key, splitters[:mid], first)).otherwise(
        _shard_of(key, splitters[mid + 1 :], first + mid + 1)
    )


def shard_by_bytes(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Place every row in one of ``shards`` shards of near equal bytes.

    Returns per row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    The sort key is a hash of id and text, so every shard is a random mixture and a large
    group of equal texts spreads over all shards. A null text counts as empty. Rows that
    repeat both id and text have the same key and stay in one shard. A shard is off by more
    than the tolerance only where a single text is larger than that. An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = text_of(text_col)
    rows = scratch.save(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 64 - KEY_BITS).alias("key"),
        ),
        "rows",
    )
    splitters = find_splitters(rows, shards, tolerance)
    # Within a shard, rows are numbered by cells of the key; a count per cell says where each begins.
    cell_bits = max(0, (rows.count() // CELL_ROWS).bit_length())
    placed = rows.withColumn("shard", _shard_of(F.col("key"), splitters)).withColumn(
        "cell", F.shiftright("key", KEY_BITS - cell_bits)
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    in_cell = Window.partitionBy("shard", "cell").orderBy("key", "doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(in_cell))
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
    )
