"""Bootstrap confidence intervals for the banded elasticity.

Resampling changes only the multiplicity of each sale, never the sort order. Each product's sales are
therefore ranked once and split into slices, which are resampled separately regardless of product size.
The first pass over the slices finds the trim ranks of each resample. The second regenerates the same
resamples and aggregates their bands for the standard estimator. Most products fit in a single slice.
Those are resampled once and estimated within the task, which avoids shuffling their bands.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.distributed.joins import lookup_join, get_shuffle_partitions
from pricewright.distributed.ordered import OrderedGroups
from pricewright.functions.sql import with_columns, named_columns
from pricewright.operators.bands import SALE_ORDER
from pricewright.operators.elasticity import (
    ESTIMATE_INPUTS,
    elasticity_class_case_expr,
    estimate_elasticity,
    pair_adjacent_bands,
    step_elasticity,
    weighted_elasticity,
)
from pricewright.operators.sales import PRODUCT_KEYS, ensure_weight_columns
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import stage

SALES_PER_SLICE = 2048

_SLICES_PER_BATCH = 64
_RESAMPLE_KEY = (*PRODUCT_KEYS, "resample")
_TRIM_RANKS_SCHEMA = "resample long, too_cheap long, last_kept long"
_BAND_SUMS_SCHEMA = "resample long, price_band long, sale_rows long, prices double, units double, low double, high double"
_ESTIMATES_SCHEMA = (
    "resample long, elasticity double, estimation_confidence long, usable_steps long"
)


class SliceSample(NamedTuple):
    """Draw counts per resample: the total from earlier slices, and the count for each sale in this slice."""

    before: np.ndarray
    counts: np.ndarray


def elasticity_intervals(
    sales: DataFrame,
    coverage: float = 0.9,
    resamples: int = 200,
    seed: int = 0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each estimate with its percentile interval. Bounds are deterministic for the same sales and seed.

    ``class_stable`` indicates whether the whole interval lies in one elasticity class. If it does not, the
    product's base adjustment may be due to sampling noise.
    """
    quantiles = {"lower_bound": (1 - coverage) / 2, "upper_bound": (1 + coverage) / 2}
    bound_exprs = {
        name: f"percentile_disc({quantile:.12f}) WITHIN GROUP (ORDER BY elasticity)"
        for name, quantile in quantiles.items()
    }
    bounds = (
        resampled_estimates(sales, resamples, seed, settings)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(**bound_exprs))
    )
    intervals = (
        estimate_elasticity(sales, settings)
        .join(bounds, "product_id", "left")
        .selectExpr(
            *PRODUCT_KEYS,
            "elasticity",
            *(f"coalesce({name}, elasticity) AS {name}" for name in quantiles),
        )
    )
    nearest_zero = "greatest(lower_bound, least(upper_bound, 0))"
    least_elastic_class = elasticity_class_case_expr(range(4), settings, nearest_zero)
    most_elastic_class = elasticity_class_case_expr(
        range(4), settings, "greatest(-lower_bound, upper_bound)"
    )
    return with_columns(
        intervals, class_stable=f"{least_elastic_class} = {most_elastic_class}"
    )


def resampled_estimates(
    sales: DataFrame, resamples: int, seed: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ``elasticity`` per product and ``resample``, omitting resamples with no estimate."""
    slices = _build_slices(ensure_weight_columns(sales), seed, settings)
    single_slice = slices.where(f"size <= {SALES_PER_SLICE}")
    multi_slice = slices.where(f"size > {SALES_PER_SLICE}")
    single_slice_estimates = _map_slices(
        single_slice,
        partial(_estimate_single_slice, settings=settings),
        _ESTIMATES_SCHEMA,
        resamples,
    )
    return single_slice_estimates.unionByName(
        _estimate_across_slices(multi_slice, resamples, settings)
    )


def _estimate_across_slices(
    slices: DataFrame, resamples: int, settings: Settings
) -> DataFrame:
    candidate_ranks = _map_slices(
        slices,
        partial(_find_trim_ranks, settings=settings),
        _TRIM_RANKS_SCHEMA,
        resamples,
    )
    rank_aggs = named_columns(
        limits="struct(resample, max(too_cheap) AS too_cheap, min(last_kept) AS last_kept)"
    )
    trim_ranks = (
        candidate_ranks.groupBy(*_RESAMPLE_KEY)
        .agg(*rank_aggs)
        .groupBy(*PRODUCT_KEYS)
        .agg(*named_columns(kept="sort_array(collect_list(limits))"))
    )
    slices_with_ranks = lookup_join(
        slices,
        trim_ranks.select(*PRODUCT_KEYS, "kept.too_cheap", "kept.last_kept"),
        PRODUCT_KEYS,
    )

    partial_sums = _map_slices(
        slices_with_ranks,
        partial(_band_sums, bands=settings.bands),
        _BAND_SUMS_SCHEMA,
        resamples,
    )
    band_aggs = named_columns(
        band_price="sum(prices) / sum(sale_rows)",
        band_qty="sum(units)",
        band_orders="sum(sale_rows)",
        lowest_price="min(low)",
        highest_price="max(high)",
    )
    bands = (
        partial_sums.repartition(*_RESAMPLE_KEY)
        .groupBy(*_RESAMPLE_KEY, "price_band")
        .agg(*band_aggs)
    )
    pairs = pair_adjacent_bands(
        bands.where(f"band_orders >= {settings.min_band_orders}"), _RESAMPLE_KEY
    )
    return weighted_elasticity(
        step_elasticity(pairs, settings, _RESAMPLE_KEY), settings, _RESAMPLE_KEY
    )


def resample_slice(
    seed: int, size: int, slice_index: int, resamples: int
) -> SliceSample:
    """Return one slice's draw counts when resampling ``size`` sales with replacement.

    The draws are split binomially between two halves of the slices, repeating until one slice remains. Each
    split has its own seed, so all slices compute the same split without communication between tasks.
    """
    start, end = 0, math.ceil(size / SALES_PER_SLICE)
    preceding_draws = np.zeros(resamples, np.int64)
    num_draws = np.full(resamples, size)
    while end - start > 1:
        middle = (start + end) // 2
        left_probability = (
            (middle - start)
            * SALES_PER_SLICE
            / (min(end * SALES_PER_SLICE, size) - start * SALES_PER_SLICE)
        )
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            num_draws, left_probability
        )
        if slice_index < middle:
            end, num_draws = middle, left_draws
        else:
            start = middle
            preceding_draws = preceding_draws + left_draws
            num_draws = num_draws - left_draws
    slice_size = min(SALES_PER_SLICE, size - slice_index * SALES_PER_SLICE)
    flat_indices = np.random.default_rng([seed, start, end]).integers(
        slice_size, size=num_draws.sum()
    )
    flat_indices += np.repeat(np.arange(resamples) * slice_size, num_draws)
    return SliceSample(
        preceding_draws,
        np.bincount(flat_indices, minlength=resamples * slice_size).reshape(
            resamples, slice_size
        ),
    )


def _build_slices(sales: DataFrame, seed: int, settings: Settings) -> DataFrame:
    """Stage one row per ``SALES_PER_SLICE`` consecutive sales of a product, with one array element per sale."""
    ordered = OrderedGroups.of_stored(
        sales.select(*ESTIMATE_INPUTS), PRODUCT_KEYS, SALE_ORDER
    )
    ranked = (
        ordered.running_sums(last_rank="weight")
        .totals(size="weight")
        .following(next_price="price")
        .frame()
    )
    exploded = with_columns(
        ranked.where(f"size >= {settings.min_trimmed_sales}"),
        number=f"explode(sequence((last_rank - weight) div {SALES_PER_SLICE}, (last_rank - 1) div {SALES_PER_SLICE}))",
    )
    repeat_count = f"least(last_rank, (number + 1) * {SALES_PER_SLICE}) - greatest(last_rank - weight, number * {SALES_PER_SLICE})"
    sale_struct = "struct(last_rank, price, double(quantity) AS quantity, next_price IS DISTINCT FROM price AS ends_level)"
    slices = exploded.groupBy(*PRODUCT_KEYS, "size", "number").agg(
        *named_columns(
            sales=f"flatten(sort_array(collect_list(array_repeat({sale_struct}, int({repeat_count})))))"
        )
    )
    product_seed = f"shiftrightunsigned(xxhash64(product_id, {seed}L), 1) AS seed"
    columns = (
        *PRODUCT_KEYS,
        product_seed,
        "size",
        "number",
        "sales.price",
        "sales.quantity",
        "sales.ends_level",
    )
    return stage(slices.selectExpr(*columns), "slices")


def _map_slices(
    slices: DataFrame,
    slice_func: Callable[[dict, int], dict],
    schema: str,
    resamples: int,
) -> DataFrame:
    """Apply ``slice_func`` to each slice and return ``product_id`` followed by the function's output columns."""
    product_id_type = slices.schema["product_id"].dataType.simpleString()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.schema.names
            }
            for row_indices in batched(range(batch.num_rows), _SLICES_PER_BATCH):
                rows = (
                    {name: values[index] for name, values in columns.items()}
                    for index in row_indices
                )
                results = [slice_func(row, resamples) for row in rows]
                product_ids = batch["product_id"].take(
                    np.repeat(
                        row_indices, [len(result["resample"]) for result in results]
                    )
                )
                output_columns = {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
                yield pa.record_batch({"product_id": product_ids, **output_columns})

    # Each row is expensive to process, so set the partition count to stop AQE from coalescing small partitions.
    repartitioned = slices.repartition(
        get_shuffle_partitions(slices.sparkSession), *PRODUCT_KEYS, "number"
    )
    return repartitioned.mapInArrow(
        process_batches, f"product_id {product_id_type}, {schema}"
    )


def _trimming_rank(size: int, quantile: float) -> int:
    return max(1, math.ceil(Fraction(str(quantile)) * size))


def _band_boundaries(
    num_trimmed_low: np.ndarray, last_kept_rank: np.ndarray, bands: int
) -> np.ndarray:
    """Return, for each resample, the rank preceding the first band and the last rank of every band."""
    num_retained = (last_kept_rank - num_trimmed_low)[:, None]
    band = np.arange(bands + 1)
    return (
        num_trimmed_low[:, None]
        + band * (num_retained // bands)
        + np.minimum(band, num_retained % bands)
    )


def _estimate_single_slice(
    row: dict, resamples: int, settings: Settings
) -> dict[str, np.ndarray]:
    """Reproduce ``estimate_elasticity`` for each resample of a single-slice product. Draws match ``resample_slice``."""
    size = int(row["size"])
    sale_indices = np.random.default_rng([row["seed"], 0, 1]).integers(
        size, size=(resamples, size)
    )
    sale_indices = np.sort(sale_indices.astype(np.int32)).astype(np.intp)
    prices = row["price"][sale_indices]
    levels = (row["ends_level"].cumsum(dtype=np.int32) - row["ends_level"])[
        sale_indices
    ]
    min_level, max_level = (
        levels[:, [_trimming_rank(size, quantile) - 1]]
        for quantile in (settings.trim_low, settings.trim_high)
    )
    boundaries = _band_boundaries(
        (levels < min_level).sum(axis=1),
        (levels <= max_level).sum(axis=1),
        settings.bands,
    )
    offsets = boundaries + size * np.arange(resamples)[:, None]
    band_orders = np.diff(boundaries)

    def sum_by_band(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.append(values, 0), offsets.ravel()).reshape(
            offsets.shape
        )[:, :-1]

    min_pair_orders = np.minimum(band_orders[:, :-1], band_orders[:, 1:])
    price_varies = prices.take(offsets[:, 2:] - 1, mode="clip") > prices.take(
        offsets[:, :-2], mode="clip"
    )
    is_usable = price_varies & (min_pair_orders >= max(settings.min_band_orders, 1))
    mean_prices = sum_by_band(prices) / np.maximum(band_orders, 1)
    units = sum_by_band(row["quantity"][sale_indices])
    log_price_ratios = np.maximum(
        np.log1p(np.diff(mean_prices)[is_usable] / mean_prices[:, :-1][is_usable]),
        1e-300,
    )
    slopes = np.zeros(is_usable.shape)
    weights = min_pair_orders * is_usable
    slopes[is_usable] = (
        np.log(units[:, 1:][is_usable] / units[:, :-1][is_usable]) / log_price_ratios
    )

    resample_ids = np.flatnonzero(is_usable.any(axis=1))
    confidence = weights.sum(axis=1)[resample_ids]
    mean_slopes = (
        slopes.clip(-settings.step_limit, settings.step_limit) * weights
    ).sum(axis=1)[resample_ids] / confidence
    # Round to 12 decimal places, then to 4 with ties away from zero.
    magnitudes = (
        np.rint(np.minimum(abs(mean_slopes), settings.elasticity_limit) * 1e12) + 5e7
    ) // 1e8
    return {
        "resample": resample_ids,
        "elasticity": np.copysign(magnitudes, mean_slopes).astype(np.int64) / 1e4,
        "estimation_confidence": confidence,
        "usable_steps": is_usable.sum(axis=1)[resample_ids],
    }


def _find_trim_ranks(
    row: dict, resamples: int, settings: Settings
) -> dict[str, np.ndarray]:
    """Find the price-level end ranks in this slice that most tightly bracket each resample's trim ranks."""
    size = int(row["size"])
    sample = resample_slice(row["seed"], size, row["number"], resamples)
    low_rank, high_rank = (
        _trimming_rank(size, quantile)
        for quantile in (settings.trim_low, settings.trim_high)
    )
    level_ends = (
        sample.before[:, None] + sample.counts.cumsum(axis=1)[:, row["ends_level"]]
    )
    return {
        "resample": np.arange(len(level_ends)),
        "too_cheap": level_ends.max(axis=1, where=level_ends < low_rank, initial=0),
        "last_kept": level_ends.min(
            axis=1, where=level_ends >= high_rank, initial=size
        ),
    }


def _band_sums(row: dict, resamples: int, bands: int) -> dict[str, np.ndarray]:
    """Compute this slice's partial aggregates for each resample and band."""
    sample = resample_slice(row["seed"], row["size"], row["number"], resamples)
    boundaries = _band_boundaries(row["too_cheap"], row["last_kept"], bands)
    # Flatten the draws of all resamples into one array and convert the band boundaries to offsets into it.
    sale_indices = np.repeat(
        np.tile(np.arange(sample.counts.shape[1]), len(boundaries)),
        sample.counts.ravel(),
    )
    num_draws = sample.counts.sum(axis=1, keepdims=True)
    offsets = (
        np.clip(boundaries - sample.before[:, None], 0, num_draws)
        + num_draws.cumsum(axis=0)
        - num_draws
    )
    resample_ids, band_indices = np.nonzero(np.diff(offsets))
    starts = offsets[resample_ids, band_indices]
    ends = offsets[resample_ids, band_indices + 1]

    def sum_by_band(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.append(values[sale_indices], 0), np.column_stack([starts, ends]).ravel()
        )[::2]

    return {
        "resample": resample_ids,
        "price_band": band_indices + 1,
        "sale_rows": ends - starts,
        "prices": sum_by_band(row["price"]),
        "units": sum_by_band(row["quantity"]),
        "low": row["price"][sale_indices[starts]],
        "high": row["price"][sale_indices[ends - 1]],
    }
