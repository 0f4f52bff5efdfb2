"""Document fingerprints: a Merkle tree over sections and paragraphs.

Empty lines end sections, line breaks end paragraphs, and sentences (long ones
cut) are the leaves. A paragraph's hash covers those of its sentences, a
section's the hashes of its paragraphs, and the root those of the sections:
equal roots mean equal texts, and the branches that differ show where a text
was edited. The leaves tell how much two texts share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence, or the next 40 characters of a longer one.
LEAF = r"[^.!?\n]{1,40}[.!?]{0,8}|[.!?]{1,8}"
# The low bits of a leaf hold its length, the other 56 its hash.
LENGTH_BITS = 8


def _leaf(piece: Column) -> Column:
    return F.shiftleft(F.xxhash64(piece), LENGTH_BITS).bitwiseOR(F.char_length(piece))


def _leaves(paragraph: Column) -> Column:
    return F.transform(F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), _leaf)


def _paragraph(leaves: Column) -> Column:
    return F.sha2(F.array_join(leaves.cast("array<string>"), ","), 256)


def merkle_tree(text: Column) -> Column:
    """Struct of sections, paragraphs (arrays of SHA-256 in hex) and leaves.

    NULL counts as empty; the empty text has one section with one empty
    paragraph and no leaves.
    """
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n")
    leaves = F.transform(sections, lambda s: F.transform(F.split(s, "\n"), _leaves))
    # Transforms of one element name the levels, so that each is computed once.
    hashed = F.transform(
        F.array(leaves), lambda t: F.struct(F.transform(t, lambda s: F.transform(s, _paragraph)).alias("hashes"), F.flatten(F.flatten(t)).alias("leaves"))
    )
    levels = F.transform(
        hashed,
        lambda t: F.struct(
            F.transform(t["hashes"], lambda s: F.sha2(F.array_join(s, ""), 256)).alias("sections"),
            F.flatten(t["hashes"]).alias("paragraphs"),
            t["leaves"].alias("leaves"),
        ),
    )
    return F.element_at(levels, 1)


def root(tree: Column) -> Column:
    """SHA-256 over the sections' hashes, in hex: equal for equal texts only."""
    return F.sha2(F.array_join(tree["sections"], ""), 256)


def fingerprint(tree: Column) -> Column:
    """The tree as text: its root, a colon and its leaves, in hexadecimal."""
    leaves = F.transform(tree["leaves"], lambda x: F.lpad(F.hex(x), 16, "0"))
    return F.concat(root(tree), F.lit(":"), F.array_join(leaves, ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of two trees' different leaves, by length, that both have: 0 to 1.

    1 for equal roots, and only near 1 for texts that merely repeat or
    reorder the same sentences.
    """

    def weight(leaves: Column) -> Column:
        return F.aggregate(leaves, F.lit(0).cast("long"), lambda total, x: total + x.bitwiseAND((1 << LENGTH_BITS) - 1))

    both = weight(F.array_intersect(a["leaves"], b["leaves"]))
    either = weight(F.array_distinct(a["leaves"])) + weight(F.array_distinct(b["leaves"]))
    shared = F.when(either > 0, 2 * both / either).otherwise(0.0)
    return F.when(a["sections"] == b["sections"], 1.0).otherwise(F.least(shared, F.lit(0.999)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Struct (first, last_in_a, last_in_b, changed_in_a): where two texts differ, in paragraphs from 0.

    Before first and after the last ones the paragraphs are equal; a last one
    below first means that nothing was there. changed_in_a lists the differing
    paragraphs between them: one by one if both texts have as many, else all.
    NULL for equal texts.
    """

    def common(x: Column, y: Column) -> Column:
        same = F.transform(F.arrays_zip(x.alias("x"), y.alias("y")), lambda p: F.coalesce(p["x"] == p["y"], F.lit(False)))
        ends = F.array_position(same, F.lit(False))
        return F.when(ends > 0, ends - 1).otherwise(F.size(same))

    x, y = a["paragraphs"], b["paragraphs"]
    before = common(x, y)
    shorter = F.least(F.size(x), F.size(y))
    after = F.least(common(F.reverse(x), F.reverse(y)), shorter - before)
    last_in_a, last_in_b = F.size(x) - after - 1, F.size(y) - after - 1
    # Places of equal paragraphs are marked -1; arrays of unequal length are only trimmed at both ends.
    differing = F.transform(x, lambda p, i: F.when((F.size(x) == F.size(y)) & (p == F.get(y, i)), -1).otherwise(i))
    changed = F.filter(differing, lambda i: (i >= before) & (i <= last_in_a))
    ends = F.struct(before.alias("first"), last_in_a.alias("last_in_a"), last_in_b.alias("last_in_b"), changed.alias("changed_in_a"))
    return F.when(a["sections"] != b["sections"], ends)
