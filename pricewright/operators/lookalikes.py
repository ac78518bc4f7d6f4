"""Find similar products (lookalikes) and detect conflicts between their recommended price changes.

Products with the same category, pack size and tags share a *profile*, and only profiles are compared. The
similarity join uses prefix filtering: two similar profiles must share one of their rarest tags (Bayardo, Ma
and Srikant, 2007), so only those tags are used as join keys. The join runs in blocks of bounded size, and
matches are aggregated without being materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join, get_shuffle_partitions
from pricewright.functions.sql import (
    with_columns,
    with_columns_no_inline,
    named_columns,
)
from pricewright.functions.text import tags
from pricewright.sources.scratch import stage

_BLOCKING_KEYS = ("category", "pack_size")
_TAG_BLOCKING_KEYS = (*_BLOCKING_KEYS, "tag")
_COUNT_AGGREGATES = {
    "products": "count(*)",
    "raised": "count_if(change > 0)",
    "cut": "count_if(change < 0)",
}


def find_lookalike_price_conflicts(
    recommendations: DataFrame,
    raw_products: DataFrame,
    min_percent: int = 60,
    block_profiles: int = 512,
) -> DataFrame:
    """Return ``lookalikes`` and ``opposed`` counts, lookalike price range and closest match per recommended product.

    Lookalikes have the same category and pack size, and a Jaccard similarity of at least ``min_percent``
    over their claims and ingredients. A lookalike is opposed if its price moves in the opposite direction.
    Pass the raw catalogue, before missing ingredient lists are filled with a placeholder. ``block_profiles``
    is the target block size for spreading a skewed tag across tasks, and does not affect the result.
    """
    products = _stage_product_profiles(recommendations, raw_products)
    min_max_by_aggs = {
        "cheapest": "min_by(product_id, price)",
        "dearest": "max_by(product_id, price)",
    }
    min_max_aggs = {
        "lowest": "min(price)",
        "highest": "max(price)",
        "first_id": "min(product_id)",
    }
    by_profile = products.where("size(tags) > 0").groupBy(
        "profile", *_BLOCKING_KEYS, "tags"
    )
    profiles = stage(
        by_profile.agg(
            *named_columns(**_COUNT_AGGREGATES, **min_max_by_aggs, **min_max_aggs)
        ),
        "profiles",
    )

    # Exclude self-matches: if a product holds its profile's minimum or maximum, use the next-ranked value.
    members = lookup_join(
        products.drop(*_BLOCKING_KEYS, "tags"),
        profiles.drop(*_BLOCKING_KEYS, "tags"),
        ["profile"],
        "left",
    )
    next_ranked_aggs = named_columns(
        next_lowest="min(price) FILTER (WHERE product_id <> cheapest)",
        next_highest="max(price) FILTER (WHERE product_id <> dearest)",
        next_id="min(product_id) FILTER (WHERE product_id <> first_id)",
    )
    match_stats = _aggregate_similar_profiles(
        _generate_candidate_pairs(
            _build_prefix_index(profiles, min_percent), min_percent, block_profiles
        ),
        min_percent,
    )
    profile_stats = (
        members.groupBy("profile")
        .agg(*next_ranked_aggs)
        .join(match_stats, "profile", "left")
    )
    enriched = with_columns(
        lookup_join(members, profile_stats, ["profile"]),
        twin="if(product_id = first_id, next_id, first_id)",
    )
    opposed_count = "CASE WHEN change > 0 THEN cut + ifnull(near.cut, 0) WHEN change < 0 THEN raised + ifnull(near.raised, 0)"
    return enriched.select(
        "product_id",
        *named_columns(
            recommended_price="price",
            lookalikes="coalesce(products - 1, 0) + coalesce(near.products, 0)",
            opposed=f"coalesce({opposed_count} END, 0)",
            lowest_price="least(if(product_id = cheapest, next_lowest, lowest), near.lowest)",
            highest_price="greatest(if(product_id = dearest, next_highest, highest), near.highest)",
            closest_product="coalesce(twin, near.closest)",
            closest_similarity="if(twin IS NULL, near.similarity, 1)",
        ),
    )


def _stage_product_profiles(
    recommendations: DataFrame, raw_products: DataFrame
) -> DataFrame:
    claims = f"transform({tags('claims')}, tag -> concat('claim:', tag))"
    ingredients = (
        f"transform({tags('ingredient_tags')}, tag -> concat('ingredient:', tag))"
    )
    catalogue = raw_products.selectExpr(
        "product_id", f"sort_array(concat({claims}, {ingredients})) AS tags"
    )
    price_columns = ("recommended_price AS price", "price_change_abs AS change")
    products = recommendations.selectExpr(
        "product_id", *_BLOCKING_KEYS, *price_columns
    ).join(catalogue, "product_id")
    return stage(
        with_columns(
            products, profile="md5(to_json(struct(category, pack_size, tags)))"
        ),
        "tagged-products",
    )


def _build_prefix_index(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per profile and prefix ``tag``, with ``tags`` sorted by ascending frequency.

    The prefix contains every tag that could be the first one shared with a lookalike.
    ``tags_left`` counts the current tag and those after it.
    """
    profile_tags = profiles.selectExpr(
        "profile", *_BLOCKING_KEYS, "explode(tags) AS tag"
    )
    by_profile = lookup_join(
        profile_tags,
        profile_tags.groupBy(*_TAG_BLOCKING_KEYS).count(),
        _TAG_BLOCKING_KEYS,
    ).groupBy("profile")
    sorted_tags = by_profile.agg(
        *named_columns(tags="sort_array(collect_list(struct(count, tag))).tag")
    )
    prefix = (
        f"slice(tags, 1, size(tags) - ({min_percent} * size(tags) + 99) div 100 + 1)"
    )
    prefix_index = (
        profiles.drop("tags")
        .join(sorted_tags, "profile")
        .selectExpr("*", f"posexplode({prefix}) AS (place, tag)")
    )
    return stage(
        with_columns(prefix_index, tags_left="size(tags) - place").drop("place"),
        "rarest-tags",
    )


def _generate_candidate_pairs(
    prefix_index: DataFrame, min_percent: int, block_profiles: int
) -> DataFrame:
    """Self-join the prefix index by tag, adding each candidate match as the struct ``other``.

    Positional filtering keeps only pairs with enough remaining tags to be similar (Xiao et al., 2008).
    Each tag's entries are hashed into blocks, and each block pair gets its own join key, so the work per
    key stays bounded however skewed the tag is.
    """
    prefix_index = with_columns(
        prefix_index, crowd=f"md5(to_json(struct({', '.join(_TAG_BLOCKING_KEYS)})))"
    ).drop(*_BLOCKING_KEYS)
    tag_counts = prefix_index.groupBy("crowd").count().where("count > 1")
    with_block_counts = with_columns(
        lookup_join(prefix_index, tag_counts, ["crowd"]),
        blocks=f"ceil(count / {block_profiles})",
    )
    salted = stage(
        with_columns(with_block_counts, own="pmod(xxhash64(profile), blocks)"), "blocks"
    )
    replicated = with_columns(salted, visited="explode(sequence(0, blocks - 1))")
    join_sides = (
        replicated.selectExpr(
            "crowd",
            "own AS first",
            "visited AS second",
            "profile",
            "tag",
            "tags",
            "tags_left",
        ),
        replicated.selectExpr(
            "crowd", "visited AS first", "own AS second", "struct(*) AS other"
        ),
    )
    # Blocks are small in bytes but slow to compare, so set the partition count to stop Spark coalescing them.
    join_keys = ["crowd", "first", "second"]
    left, right = (
        side.repartition(get_shuffle_partitions(prefix_index.sparkSession), *join_keys)
        for side in join_sides
    )
    max_overlap = "least(tags_left, other.tags_left)"
    total_size = "(size(tags) + size(other.tags))"
    is_candidate = f"{100 + min_percent} * {max_overlap} >= {min_percent} * {total_size} AND profile <> other.profile"
    return left.join(right.hint("merge"), join_keys).where(is_candidate)


def _aggregate_similar_profiles(candidates: DataFrame, min_percent: int) -> DataFrame:
    """For each ``profile``, aggregate the products of other, similar profiles into the struct ``near``."""
    with_overlap = with_columns_no_inline(
        candidates, shared="array_intersect(tags, other.tags)"
    )
    union_size = "(size(tags) + size(other.tags) - size(shared))"
    matches = with_overlap.where(
        f"shared[0] = tag AND 100 * size(shared) >= {min_percent} * {union_size}"
    )
    aggregates = {name: f"sum(other.{name})" for name in _COUNT_AGGREGATES} | {
        "lowest": "min(other.lowest)",
        "highest": "max(other.highest)",
        "similarity": f"max(size(shared) / {union_size})",
        "closest": f"min_by(other.first_id, struct(-size(shared) / {union_size}, other.first_id))",
    }
    match_stats = matches.groupBy("profile").agg(*named_columns(**aggregates))
    return match_stats.selectExpr("profile", f"struct({', '.join(aggregates)}) AS near")
