"""Near-duplicate detection by SimHash fingerprints and a pigeonring filter.

A 64-bit fingerprint is cut into ``SEGMENTS`` segments on a ring.  If two
fingerprints differ in at most ``max_bits`` bits, then some start on the ring
has the pigeonring property: for every chain length ``l``, the first ``l``
segments from there differ in at most ``l * max_bits / SEGMENTS`` bits.  While
that budget is below one, the segments must be equal.  This equal arc is the
key on which candidates meet; the longer chains prune them before the full
distance is computed.

A key that very many different fingerprints share would mean comparing them all
with each other.  Those fingerprints meet on another exact key: two of them
differ in at most ``2 r`` bits if and only if some bit string is within ``r``
bits of both.  So few fingerprints share such a string that no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spanforest.llm.common import only, read_table, row_key, whole_text
from spanforest.plans.components import connected_components
from spanforest.plans.iteration import WorkDir

SEGMENTS = 16
WIDTH = 64 // SEGMENTS
LARGE_BUCKET = 64
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 (seed 42) of every shingle of ``words`` words, repeats included."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if len(found) <= words:
        return [xxhash.xxh64_intdigest(b" ".join(found), 42)] if found else []
    digest = xxhash.xxh64_intdigest
    return [digest(b" ".join(shingle), 42) for shingle in zip(*(found[i:] for i in range(words)))]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of the hashes.

    Eight bits at a time are counted in the eight bytes of a 64-bit sum; at
    most 255 hashes go into one sum, so no byte overflows.
    """
    if not len(hashes):
        return 0
    cuts = np.arange(0, len(hashes), 255)
    fingerprint = 0
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            fingerprint |= 1 << (8 * int(byte) + bit)
    return fingerprint


def fingerprints(documents: DataFrame, words: int = 3, name: str = "doc_id") -> DataFrame:
    """``bits``, the SimHash of every whole text as a signed long, beside the column ``name``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [
                majority_bits(np.array(shingle_hashes(text.as_py(), words), np.uint64)) for text in batch.column("text")
            ]
            signed = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(name), signed], [name, "bits"])

    named = documents.select(name, whole_text())
    return named.mapInArrow(scan, T.StructType([named.schema[name], T.StructField("bits", T.LongType())]))


def _turned(bits: Column, places: int) -> Column:
    return F.shiftleft(bits, places).bitwiseOR(F.shiftrightunsigned(bits, 64 - places)) if places else bits


def _arc_segments(max_bits: int) -> int:
    """Segments from the start that the budget forces to be equal."""
    return SEGMENTS if max_bits == 0 else -(-SEGMENTS // max_bits) - 1


def ring_matches(bits: np.ndarray, start: int, max_bits: int) -> np.ndarray:
    """Pairs ``(i, j)``, ``i < j``, that pass every chain from ``start`` and the full distance."""
    i, j = np.triu_indices(len(bits), 1)
    differ = bits[i] ^ bits[j]
    if start:
        turn = np.uint64(start * WIDTH)
        differ = (differ << turn) | (differ >> (np.uint64(64) - turn))
    for length in range(1, SEGMENTS):
        budget = length * max_bits // SEGMENTS
        if (length + 1) * max_bits // SEGMENTS > budget:  # the longest chain with this budget
            alive = np.bitwise_count(differ >> np.uint64(64 - length * WIDTH)) <= budget
            i, j, differ = i[alive], j[alive], differ[alive]
    near = np.bitwise_count(differ) <= max_bits
    return np.stack([i[near], j[near]], 1)


def _spanning(n: int, pairs: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what ``pairs`` connect, at most ``n - 1``."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    links = []
    for a, b in pairs.tolist():
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            links.append((a, b))
    return links


def near_links(prints: DataFrame, work: WorkDir, max_bits: int = 2, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """``src, dst`` links that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds distinct ``bits`` with an ``id`` each.  Links between
    fingerprints that other links already connect may be missing.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    arc = _arc_segments(max_bits) * WIDTH
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("start"), F.shiftrightunsigned(_turned(F.col("bits"), i * WIDTH), 64 - arc).alias("key"))
            for i in range(SEGMENTS)
        ]
    )
    met = prints.select("bits", "id", F.explode(keys).alias("k")).select("k.start", "k.key", "bits", "id")
    sizes, _ = work.write(
        met.groupBy("start", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_keys"
    )
    shared = met.join(sizes, ["start", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for start, members in zip(batch.column("start").to_pylist(), batch.column("members").to_pylist()):
                bits = np.array([m["bits"] for m in members], np.int64).view(np.uint64)
                for a, b in _spanning(len(bits), ring_matches(bits, start, max_bits)):
                    src.append(members[a]["id"])
                    dst.append(members[b]["id"])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    small = (
        shared.where(F.col("n") <= large_bucket)
        .groupBy("start", "key")
        .agg(F.collect_list(F.struct("bits", "id")).alias("members"))
        .mapInArrow(compare, "src long, dst long")
    )
    flips = [sum(1 << b for b in flip) for r in range(max_bits // 2 + 1) for flip in combinations(range(64), r)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    crowd = shared.where(F.col("n") > large_bucket).select("bits", "id").distinct()
    around = crowd.select(
        "id", F.explode(F.transform(F.array(*[F.lit(x).cast("long") for x in signed]), lambda x: x.bitwiseXOR(F.col("bits")))).alias("near")
    )
    # A string within reach of one fingerprint only links nothing.
    meeting = around.groupBy("near").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    large = meeting.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).where("src != dst")
    return small.unionByName(large).distinct()


def linked_prints(prints: DataFrame, work: WorkDir, max_bits: int = 2) -> DataFrame:
    """``bits, component``: the smallest ``id`` among the ``prints`` that links connect with each one."""
    links, _ = work.write(near_links(prints, work, max_bits), "links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    components = connected_components(linked, links, work)
    return prints.join(components, "id", "left").select("bits", F.coalesce("component", "id").alias("component"))


def near_groups(documents: DataFrame, work: WorkDir, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Words are runs of characters other than ASCII white space, with A–Z
    lower-cased; shingles keep their repeats.  A text of fewer words is one
    shingle; a null, empty or blank text has fingerprint zero and links like any
    other.  ``component_id`` is the smallest ``doc_id`` reachable over links of
    at most ``max_bits`` differing bits.  Rows with a null ``doc_id`` link
    nothing and have a null component; repeated rows are returned as often as
    they occur.  An empty table gives an empty result.
    """
    marked, _ = work.write(fingerprints(documents, words), "fingerprints")
    prints, _ = work.write(
        marked.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct_fingerprints"
    )
    return marked.join(linked_prints(prints, work, max_bits), "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, two bits or fewer."""
    return near_groups(read_table(spark, data_dir, "documents"), WorkDir.create(spark, prefix="simhash"))


def drop_near_copies(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """``documents`` with one row per near-duplicate group: its smallest ``doc_id``.

    Fingerprints are linked by themselves, so texts that share an id, or have
    none, are told apart.  Texts without a word form one group, nulls included; an
    empty table stays empty.
    """
    work = WorkDir.create(spark, prefix="simhash")
    marked = fingerprints(documents.withColumn("row_key", row_key()), name="row_key")
    first, _ = work.write(marked.groupBy("bits").agg(F.min("row_key").alias("row_key")), "distinct_fingerprints")
    groups = linked_prints(first.select("bits", F.col("bits").alias("id")), work)
    return only(documents, first.join(groups, "bits").groupBy("component").agg(F.min("row_key").alias("row_key")))
