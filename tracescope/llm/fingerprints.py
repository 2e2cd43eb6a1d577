"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the k smallest distinct shingle hashes in ascending order.
Two of them estimate how much the texts resemble or contain each other and how
many distinct shingles a text has, and those of a text's parts merge into that
of the whole.  All functions build column expressions that run inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
HASHES = 64
#: Ranges of document ids that are put in order side by side.
RANGES = 2**12


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def fingerprint(text: Column, k: int = HASHES) -> Column:
    """Bottom-k sketch of a text; null and blank texts have an empty one.

    Words stand between ASCII white space and are compared in lower case.  A
    text with fewer words than a shingle is one shingle.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # Bound as a lambda's argument, the word hashes are computed once.
    shingles = F.transform(F.array(hashes), lambda h: F.when(
        F.size(h) >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - SHINGLE_WORDS, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(SHINGLE_WORDS)]))
    ).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))
    return _smallest(F.get(shingles, F.lit(0)), k)


def merged(a: Column, b: Column, k: int = HASHES) -> Column:
    """Fingerprint of all shingles of two parts."""
    return _smallest(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the shingles of both texts that they have in common; 1 for two empty texts."""
    union = merged(a, b, k)
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union))


def distinct_shingles(a: Column, k: int = HASHES) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    reach = (F.get(a, F.lit(k - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / reach)


def containment(a: Column, b: Column, k: int = HASHES) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    r = resemblance(a, b, k)
    both = r / (1 + r) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with a struct ``next`` of the row that follows by ascending ``key``; the first follows the last.

    Quantiles of the key cut the rows into ranges, each ordered by itself.  The
    smallest key of a range is also sent to the range before it, so every row
    meets its successor.  Null keys come first; rows with equal keys follow in
    the order of ``columns``.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    shares = ", ".join(f"{i / RANGES}D" for i in range(RANGES))
    found = docs.select(order.alias("o")).agg(
        F.min("o").alias("least"), F.expr(f"percentile_approx(o, array({shares}), {4 * RANGES})").alias("cuts")).first()
    cuts = sorted({found["least"], *(found["cuts"] or [])} - {None}) or [0]
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = [2**i for i in reversed(range(len(cuts).bit_length()))]
    # Binary search for the last cut that is not above the key.
    place = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(listed, at + step) <= F.col("_order"), F.lit(False)), at + step).otherwise(at))
    rows = docs.withColumn("_order", order).withColumn("_range", place)
    before = F.when(F.get(listed, F.col("_range")) == F.col("_order"), F.pmod(F.col("_range") - 1, F.lit(len(cuts))))
    rows = rows.withColumn("_to", F.explode(F.array_compact(F.array(
        F.struct(F.col("_range").alias("r"), F.lit(0).alias("guest")),
        F.when(before.isNotNull(), F.struct(before.alias("r"), F.lit(1).alias("guest")))))))
    w = Window.partitionBy("_to.r").orderBy("_to.guest", "_order", *columns)
    return (rows.withColumn("next", F.lead(F.struct(*columns)).over(w)).where("_to.guest = 0")
            .drop("_order", "_range", "_to"))
