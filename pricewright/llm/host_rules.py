"""Rule-based document quality filtering and host blocking. Uses only built-in Spark functions.

Raw failure rates are noisy for hosts with few documents. Rates are therefore shrunk towards a beta prior
fitted across all hosts (empirical Bayes), so that a host is blocked only when there is enough evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, expr, split

from pricewright.functions.sql import (
    with_columns,
    with_columns_no_inline,
    literal_double,
    named_columns,
)
from pricewright.llm.documents import ROW_KEY, WHITESPACE, texts
from pricewright.llm.spans import count_covered_items, window_starts
from pricewright.sources.scratch import stage

SYMBOLS = "#*$%&|<>"

# Bounds on the prior's effective sample size, in documents. The lower bound is that of a uniform prior.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Quality thresholds for documents and hosts.

    A document is dropped if it fails either of the first two rules (the base rules). Failing any of the five
    document rules counts towards its host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5

    def violations(self) -> dict[str, str]:
        """Map each rule name to a SQL predicate that is true when the rule is violated."""
        min_length, max_length = self.mean_word_length
        return {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "duplicate_lines": f"100 * n_dup_lines > {self.max_duplicate_line_percent} * n_lines",
            "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
        }


def apply_host_rules(
    docs: DataFrame,
    host_expr: str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return each row's ``text_measures``, ``base_failed``, ``kept``, ``failed_rules`` and host block status.

    ``host_expr`` is a column name or SQL expression, such as ``parse_url(url, 'HOST')``. A document is kept
    unless it fails a base rule or its host is blocked.

    Null and empty texts have no words and fail. Long texts are measured in full. Documents with a null
    host are filtered by the base rules only. Rows with null IDs and duplicate rows each count towards their
    host like any other row. Values exactly at a threshold pass. Empty input produces empty output.
    """
    violations = thresholds.violations()
    failed_rule_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in violations.items()
    )
    metrics = text_measures(texts(docs, expr(host_expr).cast("string").alias("host")))
    rule_results = with_columns(
        stage(metrics, "measures"),
        base_failed=f"{violations['too_short']} OR {violations['repetitive']}",
        failed_rules=f"array_compact(array({failed_rule_exprs}))",
    )
    # Both join inputs are plain scans, so Spark can split a partition skewed by a dominant host.
    joined = rule_results.join(
        evaluate_hosts(rule_results, thresholds.max_host_failure_rate), "host", "left"
    )
    return joined.selectExpr(
        "doc_id",
        *(
            column
            for column in metrics.columns
            if column not in (*ROW_KEY, "host", "n_lines")
        ),
        "base_failed",
        "NOT base_failed AND host_blocked IS NOT TRUE AS kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked",
        "text_hash",
    )


def text_measures(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with text quality metrics.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by
    trigrams that occur more than once).
    """
    passthrough_columns = [column for column in df.columns if column != "text"]
    tokenized = df.withColumns(
        {
            "words": array_remove(split("text", f"[{WHITESPACE}]+"), ""),
            "lines": F.filter(
                split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
            ),
        }
    )
    return _with_repeated_windows(tokenized).select(
        *passthrough_columns,
        *named_columns(
            n_words="bigint(size(words))",
            word_chars="bigint(length(concat_ws('', words)))",
            n_symbols=f"bigint(regexp_count(text, '[{SYMBOLS}]'))",
            n_lines="bigint(size(lines))",
            n_dup_lines="bigint(size(lines) - size(array_distinct(lines)))",
            n_repeat_words=f"bigint({count_covered_items('repeated.at', 3)})",
        ),
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return each ``host`` with its posterior mean failure rate and whether it is blocked."""
    aggregations = named_columns(
        documents="count(*)", failures="count_if(size(failed_rules) > 0)"
    )
    host_counts = stage(
        rule_results.where("host IS NOT NULL").groupBy("host").agg(*aggregations),
        "hosts",
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate_expr = f"(failures + {literal_double(alpha)}) / (documents + {literal_double(alpha + beta)})"
    return host_counts.select(
        "host",
        *named_columns(
            host_failure_rate=rate_expr,
            host_blocked=f"{rate_expr} > {max_failure_rate}",
        ),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior on failure rates from per-host ``failures`` and ``documents``, returning (alpha, beta).

    Uses the weighted method-of-moments estimator of Kleinman (1973): the variance of the host rates, minus the
    expected sampling variance, gives the intraclass correlation between documents from the same host.
    """
    totals = host_counts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    )
    num_hosts, num_docs, num_failures, sum_squared_sizes, weighted_sum_squares = (
        totals.first()
    )
    if not num_hosts:
        return 1.0, 1.0
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    mean_rate = num_failures / num_docs
    bernoulli_variance = mean_rate * (1 - mean_rate)
    overdispersion = (
        weighted_sum_squares
        - num_failures * mean_rate
        - bernoulli_variance * (num_hosts - 1)
    )
    max_overdispersion = bernoulli_variance * (
        num_docs - sum_squared_sizes / num_docs - (num_hosts - 1)
    )
    strength = (
        min(max(max_overdispersion / overdispersion - 1, min_strength), max_strength)
        if overdispersion > 0
        else max_strength
    )
    return mean_rate * strength, (1 - mean_rate) * strength


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add ``repeated``, an array of the word trigrams that occur more than once, each with its offset ``at``.

    Sorting strings is slow, so trigrams are first sorted as integers, with a hash in the high 32 bits and the offset
    in the low 32. Only those that share a hash are then sorted and compared as strings, which keeps the result exact.
    """
    trigram_args = "words[at], words[at + 1], words[at + 2]"
    codes_expr = f"transform({window_starts('size(words)', 3)}, at -> shiftleft(xxhash64({trigram_args}), 32) | at)"
    offsets_expr = f"transform({_filter_adjacent_duplicates('codes', 'shiftright({}, 32)')}, code -> int(code & 4294967295))"
    candidates_expr = f"transform({offsets_expr}, at -> named_struct('words', concat_ws(' ', {trigram_args}), 'at', at))"
    df = with_columns_no_inline(df, unsorted_codes=codes_expr)
    df = with_columns_no_inline(df, codes="sort_array(unsorted_codes)")
    df = with_columns_no_inline(df, suspects=f"sort_array({candidates_expr})")
    return with_columns(
        df, repeated=_filter_adjacent_duplicates("suspects", "{}.words")
    )


def _filter_adjacent_duplicates(array_expr: str, key_template: str) -> str:
    """Build SQL that keeps the elements of a sorted array whose key equals an adjacent element's.

    ``key_template`` is a format string for the key expression, with ``{}`` in place of the element.
    """
    current_key, prev_key, next_key = (
        key_template.format(item)
        for item in ("item", f"get({array_expr}, i - 1)", f"get({array_expr}, i + 1)")
    )
    return f"filter({array_expr}, (item, i) -> {current_key} = {prev_key} OR {current_key} = {next_key})"
