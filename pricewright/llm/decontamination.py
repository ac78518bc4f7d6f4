"""Detect benchmark contamination, even with altered numbers, names or units. Uses only built-in Spark functions.

Documents and benchmark items are normalized to templates: "Ann walks two miles" and "Bob walks 12 km" both
become "<name> walks <number> <unit>". Sliding windows (n-grams) of the templates are joined on their hash.
Aligned windows form a passage, which counts only if its slot bindings are consistent, so that one name cannot
map to two. A window that is nearly all slots would match unrelated text, so it is joined on its literal tokens instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
    zip_with,
)

from pricewright.distributed.joins import bloom_semi_join
from pricewright.functions.sql import (
    with_columns,
    with_columns_no_inline,
    named_columns,
)
from pricewright.llm.documents import ROW_KEY, left_join_to_row_keys, texts
from pricewright.llm.spans import count_covered_items, window_starts
from pricewright.sources.scratch import stage

# Unicode ranges of scripts that are written without spaces between words.
_UNSPACED_SCRIPT_RANGES = (
    r"฀-႟ក-៿"  # Thai, Lao, Tibetan, Myanmar, Khmer
    r"ᥐ-᧟ᨠ-᪯ᬀ-᭿ꦀ-꧿ꩠ-꫟"  # Tai scripts, Balinese, Javanese
    r"々-ㄯㆠ-꓏豈-﫿ｦ-ﾟ\x{1AFF0}-\x{1B16F}\x{20000}-\x{3FFFF}"  # Han, kana, Yi
)

# Matches a word, a number with separators, a unit symbol, or one letter of an unspaced script. Other punctuation is ignored.
TOKEN_PATTERN = (
    r"(?:[a-zA-Z]++|[\p{L}\p{M}&&[^"
    + _UNSPACED_SCRIPT_RANGES
    + r"]])++|[0-9]+(?:[.,][0-9]+)*+|[%°\p{Sc}]|[\p{L}\p{M}]\p{M}*+"
)

# Spelled-out numbers. "One" is excluded because it is just as often a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of currency, percentage, length, mass, volume, time and speed.
UNITS = """
    $ € £ ¥ ₹ dollar dollars cent cents euro euros pound pounds yen rupee rupees % percent ° degree degrees
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
""".split()

# Common sentence-initial words, which are not treated as names when capitalized.
SENTENCE_STARTERS = """
    the an this that these those each every all some there it he she we you they his her its our their
    what which who when where why how if then and but or so as at by for from in of on to with after before
    is are was were do does did can will find compute calculate solve suppose given let
""".split()

# Spark buffers all matches for an input row in memory, so texts are split into overlapping blocks of this size for the join.
BLOCK_TOKENS = 1024

_ITEM_VARIANT_COLUMNS = ("item_id", "reading", "width", "item_tokens", "needed")


@dataclass(frozen=True)
class MatchConfig:
    """Settings for detecting leaked benchmark items.

    A document leaks an item if matching windows of ``window`` tokens cover ``min_tokens`` of the item, or all of
    a shorter item. A window with fewer than ``min_words`` non-slot tokens must match literally, so a copy with
    different slot values only needs to cover at most the item's remaining windows.
    ``min_consistency`` is the fraction of a passage's slot bindings that must be conflict-free. Benchmark
    windows use a broadcast join up to an estimated size of ``broadcast_bytes``, and a shuffle join above that.
    """

    window: int = 8
    min_tokens: int = 13
    min_words: int = 3
    min_consistency: float = 0.9
    broadcast_bytes: int = 64 << 20


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leak count ``n_items`` and highest-coverage ``find_leaks`` match.

    Null and empty texts are not flagged, and long texts are searched in full. Each row is evaluated on its own
    text, even if its ID is null or duplicated. Coverage ties are broken by the lowest item ID. An empty
    benchmark flags nothing, and empty input produces empty output.
    """
    leak_struct = "struct(item_id, coverage, reparameterised)"
    aggregations = named_columns(
        n_items="count(*)", best=f"min_by({leak_struct}, struct(-coverage, item_id))"
    )
    leaks = find_leaks(docs, benchmark, config).groupBy(*ROW_KEY).agg(*aggregations)
    return left_join_to_row_keys(docs, leaks).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "best.reparameterised IS TRUE AS reparameterised",
        "text_hash",
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per (document, leaked item). ``benchmark`` must have ``item_id`` and ``text`` columns.

    ``coverage`` is the fraction of the item's tokens matched, and ``first_token`` is the zero-based position of
    the first match in the document. ``reparameterised`` is true if any slot value differs from the item's. Items
    with null or empty text never match. Items that share an ID, including a null ID, are reported as one.
    """
    matches = _match_windows(docs, _build_item_windows(benchmark, config), config)
    passages = _find_consistent_passages(matches, config.min_consistency)
    by_variant = passages.selectExpr("*", "inline(starts)").groupBy(
        *ROW_KEY, *_ITEM_VARIANT_COLUMNS
    )
    candidates = by_variant.agg(
        *named_columns(
            starts="collect_set(item_at)",
            template_starts="collect_set(item_at) FILTER (WHERE NOT is_literal)",
        ),
        *named_columns(first_token="min(shift + item_at)", changed="bool_or(changed)"),
    )
    candidates = with_columns(
        candidates,
        covered=count_covered_items("starts", "width"),
        templated=count_covered_items("template_starts", "width"),
    )
    leaks = candidates.where(
        f"covered >= least({config.min_tokens}, item_tokens) OR templated >= greatest(needed, 1)"
    )
    best_match_expr = "max(struct(covered / item_tokens AS coverage, NOT changed AS verbatim, first_token))"
    return (
        leaks.groupBy(*ROW_KEY, "item_id")
        .agg(*named_columns(best=best_match_expr))
        .selectExpr(
            *ROW_KEY,
            "item_id",
            "best.coverage",
            "best.first_token",
            "NOT best.verbatim AS reparameterised",
        )
    )


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``tokens`` and a ``template`` that masks names, numbers and units."""
    df = df.withColumn(
        "written", regexp_extract_all("text", lit(TOKEN_PATTERN), 0)
    ).drop("text")
    df = df.withColumn("tokens", transform("written", lambda token: lower(token)))
    return df.withColumn("template", zip_with("written", "tokens", _mask_token)).drop(
        "written"
    )


def _mask_token(written: Column, token: Column) -> Column:
    is_name = (
        (written != token)
        & written.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        & ~token.isin(SENTENCE_STARTERS)
    )
    is_number = F.ascii(token).between(ord("0"), ord("9")) | token.isin(NUMBER_WORDS)
    return (
        when(token.isin(UNITS), "<unit>")
        .when(is_number, "<number>")
        .when(is_name, "<name>")
        .otherwise(token)
    )


def _build_windows(df: DataFrame, widths_expr: str, min_words: int) -> DataFrame:
    """Explode templates into sliding windows of each ``width``, with offset ``at``, ``window_hash`` and ``values``.

    Windows with fewer than ``min_words`` non-slot tokens are marked ``is_literal`` and hashed on their unmasked tokens.
    """
    df = with_columns_no_inline(
        df,
        hashes="transform(template, token -> xxhash64(token))",
        is_slot="transform(template, token -> startswith(token, '<'))",
    )
    df = with_columns(df, width=f"explode({widths_expr})")
    df = with_columns(df, at=f"explode({window_starts('size(hashes)', 'width')})")
    non_slot_count_expr = "size(array_remove(slice(is_slot, at + 1, width), true))"
    df = with_columns(df, is_literal=f"{non_slot_count_expr} < {min_words}")
    hash_expr = "if(is_literal, xxhash64(slice(tokens, at + 1, width)), xxhash64(slice(hashes, at + 1, width)))"
    return with_columns(
        df, window_hash=hash_expr, values="slice(tokens, at + 1, width)"
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build windows for each item's original text and for a lowercase variant, in which names are not masked."""
    variants = benchmark.selectExpr(
        "item_id", "explode(array(text, lower(text))) AS text"
    ).distinct()
    items = with_template(
        with_columns(variants.where("text IS NOT NULL"), reading="xxhash64(text)")
    )
    windows = _build_windows(
        items, f"array(least(size(tokens), {config.window}))", config.min_words
    ).where("width > 0")
    windows = with_columns_no_inline(
        windows, kinds="slice(template, at + 1, width)", item_tokens="size(tokens)"
    )
    by_item = windows.groupBy("item_id", "reading", "width", "item_tokens").agg(
        *named_columns(
            windows="collect_list(struct(window_hash, at AS item_at, is_literal, kinds, values AS item_values))"
        ),
        *named_columns(
            template_starts="collect_list(at) FILTER (WHERE NOT is_literal)"
        ),
    )
    by_item = with_columns_no_inline(
        by_item,
        needed=f"least({config.min_tokens}, {count_covered_items('template_starts', 'width')})",
    )
    return stage(
        by_item.selectExpr(*_ITEM_VARIANT_COLUMNS, "inline(windows)"), "benchmark"
    )


def _match_windows(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document windows to the benchmark item windows with the same template or literal tokens."""
    row_bytes_expr = "128 + 48 * width + 2 * octet_length(concat_ws('', item_values, string(item_id)))"
    widths, estimated_bytes = item_windows.selectExpr(
        "collect_set(width)", f"coalesce(sum({row_bytes_expr}), 0)"
    ).first()
    blocks = with_columns(
        with_template(texts(docs)),
        block=f"explode(sequence(0, size(tokens), {BLOCK_TOKENS}))",
    )
    slice_length = BLOCK_TOKENS + max(widths, default=0)
    blocks = with_columns(
        blocks,
        **{
            column: f"slice({column}, block + 1, {slice_length})"
            for column in ("tokens", "template")
        },
    )
    doc_windows = _build_windows(
        blocks,
        f"cast(array({', '.join(map(str, widths))}) AS array<int>)",
        config.min_words,
    )
    doc_windows = doc_windows.where(f"at < {BLOCK_TOKENS}").selectExpr(
        *ROW_KEY, "block + at AS at", "window_hash", "values"
    )
    if estimated_bytes <= config.broadcast_bytes:
        return doc_windows.join(broadcast(item_windows), "window_hash")
    return bloom_semi_join(doc_windows, item_windows, ["window_hash"]).join(
        item_windows, "window_hash"
    )


def _find_consistent_passages(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Group matches into passages by alignment offset (``shift``) and keep those with consistent slot bindings.

    Bindings are consistent when each item value maps to a single document value and distinct names stay
    distinct. Literal windows have no slots. A passage has no more windows than its item, so the groups are small.
    """
    slots_expr = "filter(arrays_zip(kinds, item_values, values), slot -> NOT is_literal AND startswith(slot.kinds, '<'))"
    by_alignment = with_columns(
        matches, shift="at - item_at", slots=slots_expr
    ).groupBy(*ROW_KEY, *_ITEM_VARIANT_COLUMNS, "shift")
    passages = by_alignment.agg(
        *named_columns(
            starts="collect_set(struct(item_at, is_literal))",
            slots="collect_set(slots)",
        )
    )
    passages = with_columns_no_inline(
        passages, bindings="array_distinct(flatten(slots))"
    )
    sources_expr = "transform(bindings, slot -> slot.item_values)"
    targets_expr = "transform(bindings, slot -> concat(slot.values, ' ', if(slot.kinds = '<name>', '', slot.item_values)))"
    consistent_count_expr = f"least(size(array_distinct({sources_expr})), size(array_distinct({targets_expr})))"
    consistent_passages = passages.where(
        f"{consistent_count_expr} >= {min_consistency} * size(bindings)"
    )
    changed_expr = (
        "exists(bindings, slot -> slot.values != slot.item_values) AS changed"
    )
    return consistent_passages.selectExpr(
        *ROW_KEY, *_ITEM_VARIANT_COLUMNS, "shift", "starts", changed_expr
    )
