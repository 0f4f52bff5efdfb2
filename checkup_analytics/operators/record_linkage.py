"""Finds customer records that probably belong to one person, without a shared id.

Each field that two records agree on makes it likelier that they are one
person, the more so the rarer such an agreement is among strangers; each
field they differ in makes it less likely (Fellegi and Sunter's model). How
often strangers agree is counted from the values. How often records of one
person agree is learned by expectation maximisation from the pairs that meet,
without any known pairs.

Records meet if they are equal in all fields of one of several blocks, so no
record is compared with all others.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkup_analytics.functions.dates import date_key

log = logging.getLogger(__name__)

FIELDS = ("name", "sex", "birth", "company", "job", "industry")
# Any one field of a true pair may be missing or wrong: some block still brings the pair together.
BLOCKS = (("name", "birth"), ("name", "sex", "company"), ("birth", "sex", "company"))
ROUNDS = 200


@dataclass(frozen=True)
class LinkModel:
    """What agreement and difference in each field tell, as learned from two record sets."""

    same: dict[str, float]  # how often a field agrees in records of one person
    chance: dict[str, float]  # how often it agrees in records of two
    prior: float  # share of all pairs that are one person

    def weights(self) -> dict[str, tuple[float, float]]:
        """Bits of evidence for each field: if it agrees, and if it differs."""
        return {
            f: (float(np.log2(self.same[f] / self.chance[f])), float(np.log2((1 - self.same[f]) / (1 - self.chance[f])))) for f in self.same
        }


def customer_records(bookings: DataFrame) -> DataFrame:
    """One record per cid: the greatest known value of each field and the least readable birth date."""
    source = {"name": "cust_name", "sex": "cust_xb", "company": "dwdm", "job": "cust_zy", "industry": "cust_gzhy"}
    return bookings.groupBy("cid").agg(F.min(date_key("cust_csrq")).cast("string").alias("birth"), *(F.max(c).alias(f) for f, c in source.items()))


def _chance_agreement(a: DataFrame, b: DataFrame) -> dict[str, float]:
    """How often two records picked from a and b agree in each field that both have."""

    def values(records: DataFrame, side: str) -> DataFrame:
        known = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS))).alias("known")
        return records.select(known).select("known.*").filter("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).cast("double").alias(side))

    counts = values(a, "a").join(values(b, "b"), ["field", "value"], "full").na.fill(0.0)
    sums = counts.groupBy("field").agg((F.sum(F.col("a") * F.col("b")) / F.greatest(F.sum("a") * F.sum("b"), F.lit(1.0))).alias("chance")).collect()
    found = {r["field"]: r["chance"] for r in sums}
    return {f: min(max(found.get(f, 0.0), 1e-12), 1 - 1e-6) for f in FIELDS}


def _agreement(field: str) -> Column:
    """1 if both records agree in a field, 0 if they differ, -1 if either lacks it."""
    return F.coalesce((F.col(f"a.{field}") == F.col(f"b.{field}")).cast("int"), F.lit(-1)).alias(field)


def _met(a: DataFrame, b: DataFrame, block: tuple[str, ...]) -> DataFrame:
    same = [F.col(f"a.{f}") == F.col(f"b.{f}") for f in block]
    return a.alias("a").join(b.alias("b"), same).select(F.col("a.cid").alias("cid_a"), F.col("b.cid").alias("cid_b"), *map(_agreement, FIELDS))


def _learn(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Agreeing and differing fields of true pairs, by expectation maximisation over agreement patterns."""
    agree, differ = patterns == 1, patterns == 0
    same, share = np.full(patterns.shape[1], 0.9), 0.5
    for _ in range(ROUNDS):
        one = share * np.prod(np.where(agree, same, np.where(differ, 1 - same, 1)), axis=1)
        two = (1 - share) * np.prod(np.where(agree, chance, np.where(differ, 1 - chance, 1)), axis=1)
        true = counts * one / (one + two)
        share = min(max(true.sum() / counts.sum(), 1e-9), 1 - 1e-9)
        # One pair more of each kind keeps what never occurred possible.
        hits, misses = true @ agree, true @ differ
        same = (hits + 1) / (hits + misses + 2)
    return hits, misses


def learn_links(a: DataFrame, b: DataFrame) -> LinkModel:
    """The model of two record sets (cid and FIELDS, all text).

    In each block the fields that it doesn't fix are learned. At most three
    to the power of their number patterns reach the driver.
    """
    chance = _chance_agreement(a, b)
    hits, misses, matches = dict.fromkeys(FIELDS, 0.0), dict.fromkeys(FIELDS, 0.0), 0.0
    for block in BLOCKS:
        free = [f for f in FIELDS if f not in block]
        rows = _met(a, b, block).groupBy(*free).count().collect()
        if not rows:
            continue
        counts = np.array([r["count"] for r in rows], float)
        agreeing, differing = _learn(np.array([[r[f] for f in free] for r in rows]), counts, np.array([chance[f] for f in free]))
        matches = max(matches, *(agreeing + differing))
        for f, yes, no in zip(free, agreeing, differing):
            hits[f] += yes
            misses[f] += no
    same = {f: (hits[f] + 1) / (hits[f] + misses[f] + 2) for f in FIELDS}
    pairs = max(float(a.count()) * b.count(), 2.0)
    return LinkModel(same, chance, min(max(matches, 1.0) / pairs, 0.5))


def probable_links(a: DataFrame, b: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """(cid_a, cid_b, match_probability) for the records of a and b that are probably one person.

    A missing field is no evidence either way, and records that lack a field
    of every block meet no other. The learned weight of each field is logged.
    """
    model = learn_links(a, b)
    for field, (agrees, differs) in model.weights().items():
        log.info("%s: %+.1f bits if equal, %+.1f if different", field, agrees, differs)
    pairs = _met(a, b, BLOCKS[0])
    for block in BLOCKS[1:]:
        pairs = pairs.union(_met(a, b, block))
    bits = F.lit(float(np.log2(model.prior / (1 - model.prior))))
    for field, (agrees, differs) in model.weights().items():
        bits = bits + F.when(F.col(field) == 1, agrees).when(F.col(field) == 0, differs).otherwise(0.0)
    scored = pairs.distinct().select("cid_a", "cid_b", (1 / (1 + F.pow(F.lit(2.0), -bits))).alias("match_probability"))
    return scored.filter(F.col("match_probability") >= min_probability)
