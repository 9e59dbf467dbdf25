"""Quality filters with cutoffs calibrated to bound the false-rejection rate on good documents.

Each rule has a grid of candidate cutoffs that is fixed before seeing any labels, so all labelled documents act as a
holdout set. For each stratum, rule and cutoff, the number of good documents rejected gives an exact binomial
(Clopper-Pearson) upper bound on the false-rejection rate. A Bonferroni correction makes all bounds hold
simultaneously, so any combination of cutoffs whose bounds sum to at most the allowed risk preserves the guarantee.
See Angelopoulos et al., "Learn then Test" (2021).
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    pandas_udf,
    rank,
    struct,
    to_json,
    zeroifnull,
)

from tallyhouse.llm.batches import apply_row_udf
from tallyhouse.llm.carrying import stash_columns
from tallyhouse.llm.texts import WHITESPACE_BYTES, sanitise_text
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.workspace import materialize

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_REPEAT_WINDOW = 8
_BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """A filter that rejects documents whose ``measure`` exceeds the cutoff selected from ``cutoffs``.

    ``measure`` is a SQL expression over :data:`COUNTS`.
    """

    name: str
    measure: str
    cutoffs: tuple[float, ...]


def _geometric_cutoffs(start: float, stop: float) -> tuple[float, ...]:
    return tuple(np.geomspace(start, stop, 12).round(4).tolist())


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", _geometric_cutoffs(0.005, 2)),
    Rule(
        "duplicate_lines",
        "try_divide(n_dup_lines, n_lines)",
        _geometric_cutoffs(0.05, 0.9),
    ),
    Rule(
        "repeated_words",
        "try_divide(n_repeat_words, n_words)",
        _geometric_cutoffs(0.02, 0.28),
    ),
    Rule(
        "capitals", "try_divide(n_capitals, word_chars)", _geometric_cutoffs(0.05, 0.8)
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", _geometric_cutoffs(5, 20)),
    Rule(
        "short_words", "try_divide(n_words, word_chars)", _geometric_cutoffs(0.2, 0.7)
    ),
)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNTS` of each full ``text``, and a ``base_failed`` flag for overly short or repetitive texts.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by
    any 8-gram that occurs more than once. Null or empty text has all-zero counts and so fails the base check.
    """
    schema = ", ".join(f"{name} long" for name in COUNTS)
    work_df, restore_columns = stash_columns(
        docs, counts=apply_row_udf(_compute_text_counts, schema, sanitise_text())
    )
    return restore_columns(
        work_df.select("*", "counts.*"), *COUNTS, base_failed=expr(_BASE_FAILED)
    )


def calibrate(
    counts_df: DataFrame,
    labels_df: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: float = 0.05,
    confidence: float = 0.9,
) -> DataFrame:
    """Select cutoffs whose false-rejection rate is at most ``risk`` in every stratum, at the given ``confidence``.

    ``counts_df`` is the output of :func:`with_counts`; the guarantee covers documents that pass the base check.
    ``labels_df`` assigns a ``quality`` of 1 (good) or 0 to a subset of ``doc_id`` values. The result has one row per
    ``stratum`` and selected ``rule``, with its ``cutoff``, its ``bound`` and the underlying counts. Each rule uses the
    cutoff with the fewest misclassifications, taking the median on ties. Rules are then selected greedily, by largest
    reduction in errors, until the risk budget is exhausted.

    A stratum gets no rules if it has no bad labels, or too few good labels for a guarantee. Null is treated as a
    regular stratum. Labels containing a null are ignored. A duplicate id is counted once: as good if any of its labels
    is good, and as rejected if any of its rows is rejected.
    """
    rejections_df = materialize(
        _count_rejections(counts_df, labels_df, stratum, rules), "cutoff-tallies"
    )
    compute_bound = partial(
        binomial_upper_bound, error=(1 - confidence) / max(rejections_df.count(), 1)
    )
    candidates_df = (
        rejections_df.where(
            col("good_rejected") < least("bad_rejected", risk * col("good"))
        )
        .groupBy("stratum", "rule", "good", "good_rejected", "bad_rejected")
        .agg(expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY cutoff) AS cutoff"))
        .withColumn(
            "bound",
            pandas_udf(lambda k, n: k.combine(n, compute_bound), "double")(
                "good_rejected", "good"
            ),
        )
        .where(col("bound") <= risk)
    )
    # These window partitions hold at most one row per candidate cutoff.
    priority_order = [col("good_rejected") - col("bad_rejected"), "bound", "rule"]
    return (
        candidates_df.withColumn(
            "choice",
            rank().over(Window.partitionBy("stratum", "rule").orderBy(*priority_order)),
        )
        .where("choice = 1")
        .withColumn(
            "spent",
            F.sum("bound").over(Window.partitionBy("stratum").orderBy(*priority_order)),
        )
        .where(col("spent") <= risk)
        .drop("choice", "spent")
    )


def with_verdicts(
    counts_df: DataFrame,
    cutoffs_df: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Apply the cutoffs, adding ``kept``, ``failed_rules`` and the stratum's ``false_rejection_bound``.

    ``cutoffs_df`` is the output of :func:`calibrate` on these or similarly distributed documents. Every row is
    evaluated, including duplicates, and a measure equal to its cutoff passes. Other columns are preserved.
    """
    stratum_cutoffs_df = cutoffs_df.groupBy(
        _null_safe_key(col("stratum")).alias("stratum")
    ).agg(
        expr("map_from_entries(collect_list(struct(rule, cutoff))) AS cutoffs"),
        F.sum("bound").alias("bound"),
    )
    work_df, restore_columns = stash_columns(
        counts_df,
        stratum=_null_safe_key(col(stratum)),
        measures=_measures(rules),
        base_failed=col("base_failed"),
    )
    evaluated_df = lookup_join(
        work_df,
        materialize(stratum_cutoffs_df, "cutoffs"),
        ["stratum"],
        spread_by="measures",
    )
    evaluated_df = evaluated_df.withColumn(
        "failed_rules", expr("filter(measures, m -> m.value > cutoffs[m.rule]).rule")
    )
    return restore_columns(
        evaluated_df,
        kept=expr("NOT base_failed AND size(failed_rules) = 0"),
        failed_rules=col("failed_rules"),
        false_rejection_bound=zeroifnull("bound"),
    )


def binomial_upper_bound(failures: int, trials: int, error: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at significance level ``error``."""
    counts = np.arange(failures + 1)
    log_choose = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        tail = np.exp(
            log_choose + counts * np.log(rate) + (trials - counts) * np.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail > error else (low, rate)
    return high


def _count_rejections(
    counts_df: DataFrame, labels_df: DataFrame, stratum: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count good, rejected good and rejected bad documents for each stratum, rule and candidate cutoff."""
    doc_labels_df = (
        labels_df.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(quality)) > 0 AS is_good"))
    )
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"),
            F.max(expr(rule.measure)).cast("double").alias("value"),
            lit(sorted(set(rule.cutoffs))).cast("array<double>").alias("ladder"),
        )
        for rule in rules
    ]
    return (
        counts_df.where("NOT base_failed")
        .groupBy("doc_id", col(stratum).cast("string").alias("stratum"))
        .agg(array(*rule_structs).alias("ladders"))
        .join(doc_labels_df, "doc_id")
        .select("stratum", "is_good", inline("ladders"))
        .withColumn("cutoff", explode("ladder"))
        .groupBy("stratum", "rule", "cutoff")
        .agg(
            count_if("is_good").alias("good"),
            expr("count_if(is_good AND value > cutoff) AS good_rejected"),
            expr("count_if(NOT is_good AND value > cutoff) AS bad_rejected"),
        )
    )


def _measures(rules: Sequence[Rule]) -> Column:
    values = {rule.name: expr(rule.measure).cast("double") for rule in rules}
    return array(
        *(
            struct(lit(name).alias("rule"), value.alias("value"))
            for name, value in values.items()
        )
    )


def _null_safe_key(stratum: Column) -> Column:
    """Encode the stratum as a null-safe join key."""
    return to_json(array(stratum.cast("string")))


def _compute_text_counts(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces, symbols, capitals = (
        len(data) - len(data.translate(None, chars))
        for chars in (WHITESPACE_BYTES, _SYMBOLS, _CAPITALS)
    )
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len(text) - spaces,
        symbols,
        duplicate_lines,
        _count_repeated_words(words),
        len(lines),
        capitals,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words covered by repeated n-grams. Hashes are compared first, so only candidates are held in memory."""
    ngrams = zip(
        *(islice(words, shift, None) for shift in range(_REPEAT_WINDOW)), strict=False
    )
    _, group_ids, counts = np.unique(
        np.fromiter(map(hash, ngrams), np.int64),
        return_inverse=True,
        return_counts=True,
    )
    candidates = np.flatnonzero(counts[group_ids] > 1).tolist()
    ngram_counts = Counter(
        tuple(words[pos : pos + _REPEAT_WINDOW]) for pos in candidates
    )
    starts = [
        pos
        for pos in candidates
        if ngram_counts[tuple(words[pos : pos + _REPEAT_WINDOW])] > 1
    ]
    return (
        int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW
        if starts
        else 0
    )
