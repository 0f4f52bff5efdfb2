"""Near-duplicate documents by the lowest hashes of their word pairs.

Each document's set of shingles is hashed with one function, and the lowest
values are retained. A single retained value can belong to a phrase that very
many documents use, so the inverted lists hold groups of three: retained
values are dealt into classes, and the three lowest of a class name a list.
Near duplicates share many lists, others hardly any.

Marks, which are short, collect whatever could be linked in families. Only the
texts of families are read again, each one once, and compared on their full
sets in blocks of bounded size. A family that fits in one block is settled
there. Larger ones are first grouped block by block; then the sets outside
the largest group meet all other blocks. A block returns only which sets or
groups belong together, not the pairs. So no link is lost, and texts just
below the threshold make no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from checkup_analytics.operators.linking import connected_components
from checkup_analytics.session import fresh_location

SHINGLE_WORDS = 2
# Least similarity in percent: shared shingles among all shingles of both.
MIN_PERCENT = 80
# Values retained of each document. A smaller set is retained whole.
SKETCH = 192
# Lists of each document, at least 32. Two sets at the least similarity miss all common ones once in some 10 million.
LISTS = 40
HASH_SEED = 42
# Bits of a set's mark, each one taken from its lowest value after another spreading.
MARK_BITS = 128
# Marks of similar sets differ in a tenth of the bits on average, and over five standard deviations more hardly ever.
MAX_MARK_BITS = 32
# Shingles, with so many more for each set, that a block of sets has at most, unless one set is larger.
BLOCK_SIZE = 600_000
SET_SIZE = 500
# Size of the filter of texts that are read again: a full one only moves more texts.
FILTER_BITS = 1 << 25
# Different shingles that a block counts at a time.
SHINGLES_AT_A_TIME = 1_024
# Odd factors that spread the retained values anew.
_SPREAD = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(MARK_BITS)], np.uint64)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _shingles(words: list[bytes], size: int) -> set[bytes]:
    if len(words) <= size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's different shingles in ascending order.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Fewer words than a shingle needs form one together.
    """
    shingles = _shingles(_words(text), size)
    digest = xxhash.xxh64_intdigest
    return np.unique(np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles)))


def list_names(values: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """The inverted lists that a set of hashes (ascending) belongs to.

    Sets are dealt into more classes the larger they are, in steps of double
    size. A set also joins the lists of the next step if a similar set can be
    that large.
    """
    if not len(values):
        return np.empty(0, np.uint64)
    names = []
    for step in {min(7, n.bit_length() - 1) for n in (len(values), len(values) * 100 // min_percent)}:
        # Four to eight values in a class.
        bits = max(0, step - 2)
        rounds = max(1, LISTS >> bits)
        mixed = values[:SKETCH] * _SPREAD[:rounds, None]
        group = mixed >> np.uint64(32) & np.uint64((1 << bits) - 1)
        by_class = np.sort(group << np.uint64(59) | mixed >> np.uint64(5), axis=1)
        group = (by_class >> np.uint64(59)) + (np.arange(rounds, dtype=np.uint64) << np.uint64(5))[:, None]
        group, by_class = np.append(group.ravel(), np.full(2, -1).astype(np.uint64)), np.append(by_class.ravel(), np.zeros(2, np.uint64))
        first = np.flatnonzero(np.append(True, group[1:-2] != group[:-3]))
        name = group[first] + np.uint64(step << 20)
        for place in range(3):
            name = (name ^ np.where(group[first + place] == group[first], by_class[first + place], 0)) * _MIX
            name ^= name >> np.uint64(29)
        names.append(name)
    return np.concatenate(names)


def mark(values: np.ndarray) -> np.ndarray:
    """Two 64-bit numbers that differ in the fewer bits the more similar two sets are."""
    if not len(values):
        return np.zeros(2, np.uint64)
    lowest = (values[:SKETCH] * _SPREAD[:, None]).min(axis=1)
    return np.packbits((lowest >> np.uint64(17) & np.uint64(1)).astype(np.uint8)).view("<u8")


def sketches(documents: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, text_hash, n, set, mark_1, mark_2, lists) for each document.

    n is the size of its set and the number in set names it: a hash of 64
    bits, the same for equal sets. Of those in one partition, only the first
    one lists anything.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            hashes = [shingle_hashes(t.as_py(), size) for t in batch["text"]]
            names = [xxhash.xxh3_64_intdigest(h.tobytes()) for h in hashes]
            marks = np.array([mark(h) for h in hashes], np.uint64).reshape(-1, 2).view(np.int64)
            lists = []
            for name, values in zip(names, hashes):
                lists.append(list_names(values[:0] if name in seen else values, min_percent))
                seen.add(name)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], batch["text_hash"], pa.array(map(len, hashes), pa.int64()), pa.array(np.array(names, np.uint64).view(np.int64)),
                    pa.array(marks[:, 0]), pa.array(marks[:, 1]), _lists(lists),
                ],
                ["doc_id", "text_hash", "n", "set", "mark_1", "mark_2", "lists"],
            )

    read = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = read.drop("text").schema.add("n", "long").add("set", "long").add("mark_1", "long").add("mark_2", "long")
    return read.mapInArrow(digest, schema.add("lists", ArrayType(LongType())))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """rows written to the shared work folder and read again, so that joins know their size."""
    written = fresh_location(rows.sparkSession, name)
    rows.write.parquet(written)
    return rows.sparkSession.read.parquet(written)


def _texts(sets: DataFrame, documents: DataFrame) -> DataFrame:
    """(set, text) for sets (set, text_hash, ...).

    A filter of fixed size holds back most other texts before any is moved.
    """

    def slot(of: str) -> Column:
        # Bitmap functions count from 1.
        return F.pmod(of, F.lit(FILTER_BITS)) + 1

    wanted = sets.groupBy(F.bitmap_bucket_number(slot("text_hash")).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot("text_hash"))).alias("bits")
    )
    place = F.bitmap_bit_position(slot("hash"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    in_filter = (F.bitmap_bucket_number(slot("hash")) == F.col("part")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    read = documents.select(F.xxhash64("text").alias("hash"), "text").join(F.broadcast(wanted), in_filter, "left_semi")
    texts = read.groupBy("hash").agg(F.first("text").alias("text"))
    return texts.join(sets.select("set", "text_hash"), F.col("hash") == F.col("text_hash")).select("set", "text")


def _near(a: str, b: str, min_percent: int) -> Column:
    """Whether the sizes and marks of two sets, in columns with these prefixes, allow them to be similar."""
    differing = sum(F.bit_count(F.col(f"{a}{c}").bitwiseXOR(F.col(f"{b}{c}"))) for c in ("mark_1", "mark_2"))
    in_size = F.least(f"{a}n", f"{b}n") * 100 >= F.greatest(f"{a}n", f"{b}n") * min_percent
    return in_size & (differing <= MAX_MARK_BITS)


def _of_several_groups(rows: DataFrame, whole: str) -> DataFrame:
    """(whole, main): the largest component of each list or family in rows that has several."""
    return (
        rows.groupBy(whole, "component").agg(F.count(F.lit(1)).alias("size"))
        .groupBy(whole).agg(F.max(F.struct("size", "component")).alias("main"), F.count(F.lit(1)).alias("groups")).filter("groups > 1")
        .select(whole, F.col("main.component").alias("main"))
    )


def linked_groups(sets: list[np.ndarray], groups: np.ndarray, min_percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set's group, the least group that a chain of similar sets reaches.

    Sets are ascending hashes. Sets of one group count as linked.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    shingles, holders = np.unique(np.concatenate(sets), return_inverse=True)[1], np.repeat(np.arange(len(sets)), sizes)
    # A shingle that one set alone has is in no intersection.
    often = np.bincount(shingles) > 1
    holders, shingles = holders[often[shingles]], (np.cumsum(often) - 1)[shingles[often[shingles]]]
    order = np.argsort(shingles, kind="stable")
    holders, shingles = holders[order], shingles[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), SHINGLES_AT_A_TIME):
        part = slice(*np.searchsorted(shingles, (first, first + SHINGLES_AT_A_TIME)))
        held = np.zeros((len(sets), min(SHINGLES_AT_A_TIME, int(often.sum()) - first)), np.float32)
        held[holders[part], shingles[part] - first] = 1
        shared += held @ held.T
    names, group = np.unique(groups, return_inverse=True)
    links = []
    for i, both in enumerate(shared):
        similar = both.astype(np.int64) * (100 + min_percent) >= (sizes[i] + sizes) * min_percent
        others = np.unique(group[similar & (group != group[i])])
        links.append(np.stack([np.full(len(others), group[i]), others]))
    one, other = np.concatenate(links, axis=1)
    least, before = np.arange(len(names)), None
    while not np.array_equal(least, before):
        before = least.copy()
        np.minimum.at(least, one, before[other])
    return names[least[group]]


def _compared(dealt: DataFrame, texts: DataFrame, block: list[str], size: int, min_percent: int) -> DataFrame:
    """Pairs (a, b) of components that similar sets link, for sets (set, component, ...) dealt into blocks."""

    def compare(sets: pa.Table) -> pa.Table:
        groups = sets["component"].to_numpy()
        least = linked_groups([shingle_hashes(t.as_py(), size) for t in sets["text"]], groups, min_percent)
        links = np.unique(np.stack([groups, least])[:, groups != least], axis=1)
        return pa.table({"a": links[0], "b": links[1]})

    return dealt.select("set", "component", *block).join(texts, "set").groupBy(*block).applyInArrow(compare, "a long, b long")


def _links_inside_blocks(families: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Pairs (a, b) of similar sets, for families (set, family, blocks) dealt into so many blocks.

    Each block lends one set to the others of its family, so that a group
    that is spread over all blocks holds together.
    """
    dealt = families.withColumn("block", F.pmod(F.xxhash64("set"), "blocks")).withColumn("component", F.col("set"))
    lent = (
        dealt.filter("blocks > 1").groupBy("family", "blocks", F.col("block").alias("own")).agg(F.min("set").alias("set"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("block != own").withColumn("component", F.col("set"))
    )
    columns = ["set", "component", "family", "block"]
    return _compared(dealt.select(columns).union(lent.select(columns)), texts, ["family", "block"], size, min_percent)


def _links_across_blocks(families: DataFrame, texts: DataFrame, size: int, min_percent: int) -> DataFrame:
    """Pairs (a, b) of components that similar sets link, for families (set, family, component, n).

    Each family's sets outside its main component are dealt into blocks, and
    so are those inside. Each block from outside meets all other blocks.
    """
    inside = F.col("component") == F.col("main")
    rows = families.join(_of_several_groups(families, "family"), "family")

    def blocks(of):
        return F.ceil(F.sum(F.when(of, F.col("n") + SET_SIZE)) / BLOCK_SIZE)

    numbers = rows.groupBy("family").agg(blocks(~inside).alias("outer"), blocks(inside).alias("inner"))
    mixed = F.xxhash64("set")
    block = F.when(inside, F.col("outer") + F.pmod(mixed, "inner")).otherwise(F.pmod(mixed, "outer"))
    met = F.sequence(F.lit(0), F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    dealt = (
        rows.join(numbers, "family").withColumn("block", block).withColumn("other", F.explode(met)).filter("block != other")
        .withColumns({"one": F.least("block", "other"), "two": F.greatest("block", "other")})
    )
    return _compared(dealt, texts, ["family", "one", "two"], size, min_percent)


def _families(all_sets: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """(node, component) for the sets that could be linked to others: similar ones are in one component."""
    marks = sets.select("set", "n", "mark_1", "mark_2")

    def marked(prefix: str, name: str) -> DataFrame:
        return marks.select(F.col("set").alias(name), *(F.col(c).alias(prefix + c) for c in ("n", "mark_1", "mark_2")))

    members = all_sets.select(F.explode("lists").alias("list"), "set")
    shared = members.groupBy("list").agg(F.min("set").alias("a"), F.max("set").alias("last"), F.count(F.lit(1)).alias("size")).filter("a != last").drop("last")
    together = _stored(members.join(_stored(shared, "shared-lists"), "list").distinct(), "list-members")
    met = together.filter("set != a").select("a", F.col("set").alias("b")).distinct()
    pairs = met.join(marked("a_", "a"), "a").join(marked("b_", "b"), "b").filter(_near("a_", "b_", min_percent)).select("a", "b")
    families = connected_components(pairs)

    # Lists of three or more whose members are not all in one family yet.
    grouped = together.filter("size > 2").join(families, F.col("set") == F.col("node"), "left").select(
        "list", "set", F.coalesce("component", "set").alias("component")
    )
    mixed = _stored(grouped.join(_of_several_groups(grouped, "list"), "list").join(marks, "set"), "lists-of-several-families")
    outside = mixed.filter("component != main").select("list", *(F.col(c).alias(f"other_{c}") for c in mixed.columns if c != "list"))
    across = (F.col("component") != F.col("other_component")) & _near("", "other_", min_percent)
    further = (
        mixed.alias("g").join(outside.alias("o"), (F.col("g.list") == F.col("o.list")) & across)
        .select(F.least("component", "other_component").alias("node"), F.greatest("component", "other_component").alias("component")).distinct()
    )
    return connected_components(families.union(further))


def near_duplicate_groups(documents: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document (doc_id, text).

    component_id is the smallest doc_id that a chain of links reaches, links
    joining sets that share min_percent of their shingles. NULL, empty and
    word-free texts have no shingles and no links. Equal sets are compared as
    one, however many documents have them. Rows that share a doc_id, or have
    none, are separate documents; a group without any id has component NULL.
    """
    all_sets = _stored(sketches(documents, size, min_percent), "sketches")
    filled = all_sets.filter("n > 0")
    lowest = (F.min(c).alias(c) for c in ("n", "mark_1", "mark_2", "text_hash"))
    sets = _stored(filled.groupBy("set").agg(F.min("doc_id").alias("first"), *lowest), "different-sets")

    families = _families(filled, sets, min_percent).select(F.col("node").alias("set"), F.col("component").alias("family"))
    families = families.join(sets.select("set", "n", "text_hash"), "set")
    blocks = families.groupBy("family").agg(F.ceil(F.sum(F.col("n") + SET_SIZE) / BLOCK_SIZE).alias("blocks"))
    families = _stored(families.join(blocks, "family"), "families")
    texts = _stored(_texts(families, documents), "texts-of-families")
    links = _links_inside_blocks(families, texts, size, min_percent).checkpoint()
    groups = connected_components(links)
    large = families.filter("blocks > 1")
    if not large.isEmpty():
        split = large.join(groups, F.col("set") == F.col("node"), "left").select("set", "family", "n", F.coalesce("component", "set").alias("component"))
        groups = connected_components(links.union(_links_across_blocks(_stored(split, "large-families"), texts, size, min_percent)))

    named = sets.join(groups, F.col("set") == F.col("node"), "left").select("set", "first", F.coalesce("component", "set").alias("component"))
    found = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("set", "component_id")
    alone = all_sets.filter("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return filled.select("doc_id", "n", "set").join(found, "set").select("doc_id", F.col("n").alias("n_shingles"), "component_id").union(alone)
