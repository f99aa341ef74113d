"""Find near-duplicate contents with an exact set similarity join that avoids comparing all pairs.

Two tag sets are *similar* if their cosine similarity is at least 0.8. Identical sets are
deduplicated first. Each set then emits blocking keys, as the smaller or the larger set of a pair,
and only sets that share a key become candidate pairs:

* Small sets use their subsets as keys, sized to the minimum overlap that makes two sets similar.
  Every candidate pair is then a match, however frequent the tags are.
* Large sets have too many subsets. They use their rarest tags, enough of them that two similar
  sets must have one in common (prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008).

When listing pairs, small sets also use prefix filtering on their rare tags, since those generate
few candidates. They then only need subset keys for their frequent tags.
"""

from fractions import Fraction
from itertools import combinations
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerscore.functions.columns import nested_literal
from offerscore.functions.ids import fingerprint
from offerscore.functions.tags import overlap, set_cosine
from offerscore.operators.similarity import sort_tags_by_frequency
from offerscore.primitives.components import connected_components
from offerscore.primitives.staging import (
    Measured,
    checkpoint,
    checkpoint_with_size,
    repartition_by_keys,
)
from offerscore.primitives.tiles import tiled_join

MIN_COSINE = Fraction(4, 5)
# Maximum size of a set that is matched by subset keys; a set of ten tags has 175 such subsets.
MAX_SMALL_SET_SIZE = 10
# Minimum size of a set that can be similar to a large set.
MIN_SIZE_TO_MATCH_LARGE = ceil(MIN_COSINE**2 * (MAX_SMALL_SET_SIZE + 1))
# A tag is rare if at most this many sets contain it. Comparing a set with that many candidates
# costs about as much as using its subset keys.
MAX_RARE_TAG_FREQUENCY = 8
BOTH_SIDES = [True, False]


def find_variant_pairs(contents: DataFrame) -> DataFrame:
    """Find content pairs with similar ``tags``, with their shared tag count and cosine similarity."""
    tag_sets, members = _assign_set_ids(contents)
    self_pairs = tag_sets.rows.select(
        F.col("set_id").alias("a"),
        F.col("set_id").alias("b"),
        F.size("tags").alias("shared_tags"),
        F.lit(1.0).alias("sim"),
    )
    set_pairs = _find_similar_sets(_blocking_keys(tag_sets.rows), tag_sets).unionByName(
        self_pairs
    )
    left_expanded = checkpoint(set_pairs.join(members.toDF("a", "one"), "a"))
    return (
        tiled_join(left_expanded, members.toDF("b", "other"), ["b"])
        .filter((F.col("a") != F.col("b")) | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("content_a"),
            F.greatest("one", "other").alias("content_b"),
            "shared_tags",
            "sim",
        )
    )


def find_variant_groups(contents: DataFrame) -> DataFrame:
    """Group contents into connected components of similar tag sets.

    Each content gets its group's smallest content id as ``group_id``, and the ``group_size``.

    Sets that share a subset key are all connected, so each needs only an edge to one hub. Large
    sets are first compared with one hub per key, and then only across the components found so far.
    In both cases, the cost of a large group is linear in its size.
    """
    tag_sets, members = _assign_set_ids(contents)
    keys = checkpoint(
        _subset_keys(repartition_by_keys(tag_sets.rows), first_place=F.lit(0))
    )
    hubs = (
        keys.groupBy("key")
        .agg(
            F.min("set_id").alias("hub"),
            (
                F.bool_or("as_smaller") & F.bool_or("as_larger") & (F.count("*") > 1)
            ).alias("links"),
        )
        .filter("links")
    )
    edges = keys.join(
        checkpoint_with_size(hubs.drop("links")).for_join(), "key"
    ).select("set_id", "hub")
    labels = (
        _merge_large_set_components(edges.toDF("a", "b"), tag_sets)
        .for_join()
        .toDF("set_id", "component")
    )
    groups = members.join(labels, "set_id", "left").select(
        "content_id", F.coalesce("component", "set_id").alias("family")
    )
    summary = groups.groupBy("family").agg(
        F.min("content_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return groups.join(checkpoint_with_size(summary).for_join(), "family").drop(
        "family"
    )


def _merge_large_set_components(edges: DataFrame, tag_sets: Measured) -> Measured:
    """Compute the connected components of ``edges`` plus the similar pairs that involve a large set."""
    sorted_sets = sort_tags_by_frequency(
        tag_sets.rows.filter(F.size("tags") >= MIN_SIZE_TO_MATCH_LARGE), "set_id"
    )
    keys = checkpoint(_prefix_keys(sorted_sets, rare_uses=0))
    # Use the set with the key at the lowest position as the hub: it has the fewest rarer tags,
    # so it is the closest match for most other sets.
    hubs = keys.groupBy("key").agg(
        F.min(F.struct("place", "set_id"))["set_id"].alias("b")
    )
    hub_pairs = keys.join(checkpoint_with_size(hubs).for_join(), "key").select(
        F.col("set_id").alias("a"), "b"
    )
    edges = checkpoint(
        _verify_candidates(hub_pairs.distinct(), tag_sets).select("a", "b").union(edges)
    )
    components = connected_components(edges)

    labelled = keys.join(
        components.for_join().toDF("set_id", "family"), "set_id", "left"
    )
    labelled = labelled.withColumn("family", F.coalesce("family", "set_id"))
    sizes_by_key = labelled.groupBy("key", "family").count().groupBy("key")
    largest = F.max(F.struct("count", "family"))["family"].alias("largest")
    shared_keys = checkpoint_with_size(
        sizes_by_key.agg(largest, F.count("*").alias("parties")).filter("parties > 1")
    )
    if not shared_keys.count:
        return components
    # On either join side, sets in a key's largest component are only paired with sets outside it.
    is_minority = F.col("family") != F.col("largest")
    is_minority_probe = F.col("strays_ask")
    unresolved = labelled.join(shared_keys.for_join(), "key").withColumn(
        "strays_ask", F.explode(F.lit(BOTH_SIDES))
    )
    candidate_keys = unresolved.select(
        fingerprint("key", is_minority_probe).alias("key"),
        "set_id",
        (F.col("as_smaller") & (is_minority == is_minority_probe)).alias("as_smaller"),
        (F.col("as_larger") & (is_minority | is_minority_probe)).alias("as_larger"),
    )
    new_edges = checkpoint_with_size(
        _find_similar_sets(candidate_keys, tag_sets).select("a", "b")
    )
    return (
        connected_components(edges.union(new_edges.rows))
        if new_edges.count
        else components
    )


def _assign_set_ids(contents: DataFrame) -> tuple[Measured, DataFrame]:
    """Return the distinct ``tags``, each with a ``set_id``, and a ``content_id`` to ``set_id`` mapping."""
    contents = checkpoint(contents)
    distinct_sets = contents.select("tags").distinct()
    tag_sets = checkpoint_with_size(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
    )
    return tag_sets, checkpoint(
        contents.join(tag_sets.for_join(), "tags").select("set_id", "content_id")
    )


def _find_similar_sets(keys: DataFrame, tag_sets: Measured) -> DataFrame:
    """Return the set pairs ``a`` < ``b`` that share a blocking key and are verified as similar."""
    # Every candidate pair is verified, so collisions from a shorter hash key are harmless.
    keys = checkpoint(keys.withColumn("key", F.xxhash64("key")))
    smaller = keys.filter("as_smaller").select("key", F.col("set_id").alias("one"))
    larger = keys.filter("as_larger").select("key", F.col("set_id").alias("other"))
    candidates = (
        tiled_join(smaller, larger, ["key"])
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .distinct()
    )
    return _verify_candidates(candidates, tag_sets)


def _verify_candidates(pairs: DataFrame, tag_sets: Measured) -> DataFrame:
    """Keep the pairs (``a``, ``b``) that reach ``MIN_COSINE``, adding ``shared_tags`` and ``sim``."""
    tags_by_id = tag_sets.select("set_id", "tags").for_join()
    for side in "ab":
        pairs = pairs.join(tags_by_id.toDF(side, f"tags_{side}"), side)
    shared = overlap("tags_a", "tags_b")
    threshold = MIN_COSINE**2
    size_product = F.size("tags_a").cast("long") * F.size("tags_b")
    return pairs.filter(
        shared * shared * threshold.denominator >= size_product * threshold.numerator
    ).select(
        "a",
        "b",
        shared.alias("shared_tags"),
        set_cosine("tags_a", "tags_b").alias("sim"),
    )


def _blocking_keys(tag_sets: DataFrame) -> DataFrame:
    """Generate blocking keys that cover every similar pair with few false positives.

    Two small sets match on their rarest shared tag, if that tag is rare. Otherwise they share only
    frequent tags, and match on a subset of those.
    """
    # Shuffle tags as hashes. A collision can add candidate pairs, but never drops one.
    hashed = tag_sets.withColumn(
        "tags", F.transform("tags", lambda tag: F.xxhash64(tag))
    )
    # The vocabulary grows with the catalog, so it is not broadcast.
    sorted_sets = checkpoint(
        sort_tags_by_frequency(hashed, "set_id", may_broadcast=False)
    )
    rare_tag_count = F.size(
        F.filter("uses", lambda frequency: frequency <= MAX_RARE_TAG_FREQUENCY)
    )
    subset_keys = _subset_keys(sorted_sets, first_place=rare_tag_count)
    return subset_keys.unionByName(
        _prefix_keys(sorted_sets, MAX_RARE_TAG_FREQUENCY).drop("place")
    )


def _subset_keys(tag_sets: DataFrame, first_place: Column) -> DataFrame:
    """Generate blocking keys that combine a tag subset with the size of the pair's larger set.

    Tags before index ``first_place`` are excluded from all subsets.
    """
    plans = nested_literal(
        [_subset_plan(size) for size in range(MAX_SMALL_SET_SIZE + 1)],
        "array<array<struct<places: array<int>, size: int, as_smaller: boolean>>>",
    )
    size = F.size("tags")
    subset = F.transform("places", lambda index: F.col("tags")[index])
    # A set must share at least this fraction of its tags with any similar set.
    tag_sets = tag_sets.filter(
        (size <= MAX_SMALL_SET_SIZE)
        & _has_min_suffix_fraction(first_place, MIN_COSINE**2)
    )
    sets_with_offset = tag_sets.select(
        "set_id", "tags", first_place.alias("first_place")
    )
    subsets = sets_with_offset.select("*", F.inline(F.get(plans, size)))
    return subsets.filter(F.col("places")[0] >= F.col("first_place")).select(
        fingerprint("size", subset).alias("key"),
        "set_id",
        "as_smaller",
        (F.col("size") == size).alias("as_larger"),
    )


def _subset_plan(size: int) -> list[dict]:
    """List the subsets a set of this size emits, as indexes into its sorted tags, per larger set size."""
    as_smaller = {
        (_min_overlap(size, larger), larger)
        for larger in range(size, MAX_SMALL_SET_SIZE + 1)
    }
    as_larger = {
        (_min_overlap(n, size), size)
        for n in range(1, size)
        if _min_overlap(n, size) <= n
    }
    return [
        {
            "places": indexes,
            "size": larger,
            "as_smaller": (shared, larger) in as_smaller,
        }
        for shared, larger in sorted(as_smaller | as_larger)
        # Distinct sets cannot share all tags of the larger one.
        if 0 < shared < larger
        for indexes in combinations(range(size), shared)
    ]


def _min_overlap(size_a: int, size_b: int) -> int:
    """Return the minimum number of shared tags for sets of these sizes to be similar."""
    min_overlap_squared = ceil(MIN_COSINE**2 * size_a * size_b)
    return isqrt(min_overlap_squared - 1) + 1 if min_overlap_squared else 0


def _prefix_keys(sorted_sets: DataFrame, rare_uses: int) -> DataFrame:
    """Generate blocking keys from each set's rarest tags, skipping tags that occur in only one set.

    Two small sets only match on a tag with a frequency of at most ``rare_uses``.
    """
    size, index = F.size("tags"), F.col("place")
    frequency = F.col("uses")[index]
    is_rare = frequency <= rare_uses
    as_smaller = _has_min_suffix_fraction(index, MIN_COSINE) & (
        is_rare | (size >= MIN_SIZE_TO_MATCH_LARGE)
    )
    as_larger = _has_min_suffix_fraction(index, MIN_COSINE**2) & (
        is_rare | (size > MAX_SMALL_SET_SIZE)
    )
    return (
        sorted_sets.select("*", F.posexplode("tags").alias("place", "tag"))
        .filter((frequency > 1) & (as_smaller | as_larger))
        .select(
            fingerprint("tag").alias("key"),
            "set_id",
            "place",
            as_smaller.alias("as_smaller"),
            as_larger.alias("as_larger"),
        )
    )


def _has_min_suffix_fraction(start_index: Column, min_fraction: Fraction) -> Column:
    """Check whether the ``tags`` from ``start_index`` onward are at least ``min_fraction`` of the set."""
    size = F.size("tags")
    return (
        size - start_index
    ) * min_fraction.denominator >= size * min_fraction.numerator
