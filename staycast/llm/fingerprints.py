"""Near-duplicate documents by SimHash fingerprints, joined in the space of their bit counts.

1. A fingerprint has a bit set where more than half of the hashes of a text's
   word shingles have it set, so similar texts get fingerprints that differ in
   few bits. Equal fingerprints are one node from here on.
2. Each half of a fingerprint is cut into segments of two bits, and the number
   of set bits per segment makes it a point on a grid. Flipping a bit moves the
   point by one step, so the Manhattan distance of two points never exceeds the
   number of bits that differ, and fingerprints within ``MOST_BITS`` bits are
   within half as many steps in one of their halves.
3. Every point is entered in its own grid cell and in those one step away.
   Points within two steps then share a cell, and the bits of such pairs are
   compared exactly.

Fingerprints in the very same cell are linked to its first one beforehand. Only
members of different groups are compared afterwards, so that a dense family of
variants costs one comparison per member and not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.llm.graph import components
from staycast.llm.storage import stored

#: Fingerprints link at up to this many differing bits; steps 2 and 3 are exact up to 5.
MOST_BITS = 4
SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), width) for text in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    return run


def _points(bits: Column) -> list[Column]:
    """Set bits per two-bit segment of the lower and the upper half, each count in two bits of a number."""
    halves = [bits.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(bits, 32)]
    return [half - F.shiftright(half, 1).bitwiseAND(0x55555555) + (upper << 32) for upper, half in enumerate(halves)]


def _near_cells(bits: Column) -> Column:
    """The cells of both halves' points and of all points one step away; null where a count would leave 0 to 2."""
    cells = []
    for point in _points(bits):
        cells.append(point)
        for segment in range(0, 32, 2):
            count = F.shiftright(point, segment).bitwiseAND(3)
            cells += [F.when(count > 0, point - (1 << segment)), F.when(count < 2, point + (1 << segment))]
    return F.array(*cells)


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _links_in_own_cells(nodes: DataFrame) -> DataFrame:
    """Links from each fingerprint to the first one with the same point in either half."""
    members = nodes.select("node", "bits", F.explode(F.array(*_points(F.col("bits")))).alias("cell"))
    heads = members.groupBy("cell").agg(F.min(F.struct("node", "bits")).alias("head"))
    return (members.join(heads, "cell").where((F.col("node") != F.col("head.node")) & (_differing_bits("bits", "head.bits") <= MOST_BITS))
            .select(F.col("node").alias("a"), F.col("head.node").alias("b")))


def _links_between_groups(grouped: DataFrame) -> DataFrame:
    """Links between different groups of ``grouped`` (bits, component, size) that have near fingerprints.

    Within a cell, members of its largest group meet only the members of other groups.
    """
    members = (grouped.select(F.struct("size", "component", "bits").alias("member"), F.explode(_near_cells(F.col("bits"))).alias("cell"))
               .where("cell is not null").repartition("cell"))
    cell = Window.partitionBy("cell")
    others = (members.withColumn("top", F.max("member").over(cell)).withColumn("bottom", F.min("member").over(cell))
              .where("top.component != bottom.component and member.component != top.component").select("cell", F.col("member").alias("other")))
    return (others.join(members, "cell")
            .where((F.col("other.component") != F.col("member.component")) & (_differing_bits("other.bits", "member.bits") <= MOST_BITS))
            .select(F.col("other.component").alias("a"), F.col("member.component").alias("b")).distinct())


def fingerprint_groups(docs: DataFrame, width: int = 5) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored. Returns
    (doc_id, fingerprint, component_id) with one row per input row: the
    fingerprint of all shingles of ``width`` words as 16 hexadecimal digits, and
    the smallest doc_id that can be reached over links. A text with fewer words
    is one shingle. Texts that are null or have no words have the fingerprint
    zero and link like any other. A row without doc_id gets the component of its
    fingerprint, or null if no row with a doc_id has the same.
    """
    prints = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_fingerprints(width), "doc_id long, bits long"), "fingerprints")
    nodes = stored(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")

    close = _links_in_own_cells(nodes)
    found = stored(components(close), "fingerprint-groups")
    grouped = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component"))
    sizes = grouped.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    between = _links_between_groups(grouped.join(sizes, "component"))
    whole = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(between))

    named = nodes.join(whole, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(named, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
