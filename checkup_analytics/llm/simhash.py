"""Near-duplicate documents by SimHash and ball hashing.

Two fingerprints within three bits of each other differ in two bits at most
once the right block of bits is left out: any of three blocks that holds one
of the differing bits. So each fingerprint leaves out one block after the
other and emits every variant of the rest within half the remaining radius,
one flipped bit. Two such fingerprints meet at a variant half way. Rows are
shuffled on variants; the distinct fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkup_analytics.llm.numbering import with_row_key
from checkup_analytics.operators.linking import connected_components
from checkup_analytics.session import work_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_EACH_BYTE = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. A bit is set if it is set in over half of the shingles' hashes,
    repeats included. Fewer words than a shingle needs form one together.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter(
        (digest(line[a:b - 1], seed) for a, b in zip([0, *ends], ends[min(shingle_words, len(words)) - 1:])), np.uint64, n
    )
    # Counts eight bits at a time, one in each byte, over 255 hashes at most.
    rows = np.zeros((-(-n // 255), 255), np.uint64)
    rows.reshape(-1)[:n] = hashes
    counts = np.empty((8, 8), np.int64)
    for bit in range(8):
        lanes = ((rows >> np.uint64(bit)) & _EACH_BYTE).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts.reshape(-1) * 2 > n, bitorder="little").view("<u8")[0])


def simhash(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp): the fingerprint of each text as a signed 64-bit integer."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    schema = documents.select("doc_id").schema.add("fp", "long")
    return documents.select("doc_id", "text").mapInArrow(digest, schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def ball_variants(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(variant, fp): every variant under which a fingerprint can be met.

    The radius is split in half after leaving out one block, so max_bits is 3
    at most: 64 bits in max_bits blocks, or one if it is smaller.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("ball hashing with one flipped bit finds at most 3 differing bits")
    cuts = [0, 22, 43, 64] if max_bits == 3 else [0, 0]
    flips = []
    for low, high in zip(cuts, cuts[1:]):
        keep = [b for b in range(64) if not low <= b < high]
        mask = _signed(sum(1 << b for b in keep))
        flips += [F.struct(F.lit(mask).alias("mask"), F.lit(f).alias("flip")) for f in (0, *(_signed(1 << b) for b in keep))]
    way = F.explode(F.array(*flips)).alias("way")
    return fingerprints.select("fp", way).select(
        F.col("fp").bitwiseAND(F.col("way.mask")).bitwiseXOR(F.col("way.flip")).alias("variant"), "fp"
    )


def _links(group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is within max_bits in a group, at most one per member."""
    rest = group
    while len(rest):
        found, rest = [rest[0]], rest[1:]
        while found and len(rest):
            one = found.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                yield np.full(near.sum(), one), rest[near]
                found.extend(rest[near])
                rest = rest[~near]


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within max_bits.

    Where many meet at one variant only as many links are made as connect
    them, not all pairs.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        empty = np.empty(0, np.int64)
        keys, prints = empty, empty  # the last variant may go on in the next batch
        for batch in (*batches, None):
            if batch is not None:
                keys, prints = np.append(keys, batch["variant"].to_numpy()), np.append(prints, batch["fp"].to_numpy())
                whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            else:
                whole = len(keys)
            done, members = keys[:whole], prints[:whole].view(np.uint64)
            keys, prints = keys[whole:], prints[whole:]
            starts = np.flatnonzero(np.append(True, done[1:] != done[:-1])) if whole else empty
            sizes = np.diff(np.append(starts, whole))
            pairs = starts[sizes == 2]
            near = np.bitwise_count(members[pairs] ^ members[pairs + 1]) <= max_bits
            a, b = [members[pairs[near]]], [members[pairs[near] + 1]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
                for one, others in _links(members[start:start + size], max_bits):
                    a.append(one)
                    b.append(others)
            found = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], schema=schema)

    # Each fingerprint grows to many rows: keep them spread over all partitions.
    n_parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = ball_variants(fingerprints.select("fp").distinct().repartition(n_parts, "fp"), max_bits)
    return met.repartition("variant").sortWithinPartitions("variant").mapInArrow(verify, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every document.

    component_id is the smallest doc_id that a chain of links reaches, links
    joining fingerprints that differ in at most max_bits bits. NULL and
    word-free texts have fingerprint 0. Equal texts share a fingerprint, so
    copies meet once, as one fingerprint, however many there are.
    """
    work_root(documents.sparkSession)  # ensures a checkpoint folder is set
    prints = simhash(documents, shingle_words).checkpoint()
    firsts = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_fingerprints(prints, max_bits)).withColumnRenamed("node", "fp")
    near = linked.join(firsts, "fp")
    lowest = near.groupBy("component").agg(F.min("first").alias("lowest"))
    known = firsts.join(near.join(lowest, "component").select("fp", "lowest"), "fp", "left").select(
        "fp", F.coalesce("lowest", "first").alias("component_id")
    )
    return prints.join(known, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest doc_id.

    Rows that share a doc_id, or have none, are separate documents. A row
    without an id stays only if its whole group has none.
    """
    keyed = with_row_key(documents)
    rank = F.struct(F.col("record.doc_id").isNull().alias("unnamed"), F.col("record.doc_id").alias("doc_id"), "_row")
    groups = near_duplicate_groups(keyed.select(rank.alias("doc_id"), "record.text"), shingle_words, max_bits)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id._row")
    return keyed.join(kept, "_row", "left_semi").select("record.*")
