"""Quality rules for documents, and verdicts on the hosts they come from. No Python runs on rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from panelcast.llm.support.documents import clean_text
from panelcast.operators.joins import join_lookup
from panelcast.runtime.scratch import stage
from panelcast.runtime.session import apply_performance_defaults

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# The prior counts for at least one document, and for at most so many.
MAX_PRIOR_DOCUMENTS = 1000

_POSITION_BITS = 30
_POSITION_MASK = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class QualityRules:
    """The limits of a good document, and the share of bad ones at which a host is given up."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.7
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.6

    def too_short_or_repetitive(self) -> Column:
        repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | repetitive

    def any_failed(self) -> Column:
        return (
            self.too_short_or_repetitive()
            | (col("n_symbols") > self.max_symbols_per_word * col("n_words"))
            | (col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines"))
            | (col("word_chars") > self.max_mean_word_length * col("n_words"))
        )


def apply_host_quality_rules(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the rules to each document, then reject the hosts whose documents mostly fail.

    Gives `text_measures` with `base_failed` (too short or repetitive), `failed` (any rule),
    `host_failure_rate`, `host_rejected`, and `kept` for a document that passes on a host that does.
    A value exactly at a limit passes. A null or empty text fails as too short. A document without a
    host stands alone, with a null rate. Every row counts and is answered, also a repeated one or
    one without an id; other columns are ignored, and an empty table gives no rows.
    """
    apply_performance_defaults(documents.sparkSession)
    checks = {
        "base_failed": rules.too_short_or_repetitive(),
        "failed": rules.any_failed(),
    }
    measured = stage(
        compute_text_metrics(documents, host).withColumns(checks), "measures"
    )
    judged = join_lookup(measured, host_failure_rates(measured), ["host"])
    rejected = coalesce(
        col("host_failure_rate") > rules.max_host_failure_rate, lit(False)
    )
    return judged.withColumns(
        {"host_rejected": rejected, "kept": ~col("failed") & ~rejected}
    )


def host_failure_rates(checked: DataFrame) -> DataFrame:
    """Each `host`'s share of `failed` rows, as the posterior mean under an empirical beta prior.

    A host with two bad pages stays near the corpus's rate, and one with thousands speaks for
    itself.
    """
    counts = [
        F.count("*").cast("double").alias("n"),
        count_if("failed").alias("failures"),
    ]
    hosts = stage(
        checked.filter("host is not null").groupBy("host").agg(*counts), "hosts"
    )
    mean, weight = _estimate_beta_prior(hosts)
    shrunk = (col("failures") + mean * weight) / (col("n") + weight)
    return hosts.select("host", shrunk.alias("host_failure_rate"))


def compute_text_metrics(documents: DataFrame, host: Column) -> DataFrame:
    """`doc_id`, `host` and the counts that the rules look at.

    `word_chars` are the code points in words. `n_lines` have a word, and `n_dup_lines` of them
    equal an earlier one. `n_repeat_words` lie in a window of three words that the text has twice or
    more.
    """
    texts = documents.select("doc_id", host.cast("string").alias("host"), clean_text())
    split = texts.withColumns(
        {
            "words": regexp_extract_all("text", lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    covered = flatten(
        transform("repeated", lambda start: array(start, start + 1, start + 2))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(covered)),
    }
    columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeated_windows(split).select("doc_id", "host", *columns)


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add `repeated`: where the three-word windows start that occur more than once in `words`.

    Each window's hash and place share one number, because numbers sort many times faster than
    structures. Only windows whose hashes meet are then sorted and compared as text.
    """

    def window(start: Column) -> list[Column]:
        return [get("words", start + step) for step in range(3)]

    def tagged(start: Column) -> Column:
        return shiftleft(xxhash64(*window(start)), _POSITION_BITS) + start

    def spelled(tag: Column) -> Column:
        start = tag.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def like_a_neighbour(name: str, key) -> Column:
        return F.filter(
            name,
            lambda item, at: (key(item) == key(get(name, at - 1)))
            | (key(item) == key(get(name, at + 1))),
        )

    # A text of under three words gets one window, which has nothing to equal.
    starts = sequence(lit(0), greatest(size("words") - 3, lit(0)))
    colliding = like_a_neighbour("tags", lambda tag: shiftright(tag, _POSITION_BITS))
    return (
        rows.withColumn("tags", sort_array(transform(starts, tagged)))
        .withColumn("suspects", sort_array(transform(colliding, spelled)))
        .withColumn(
            "repeated",
            like_a_neighbour("suspects", lambda item: item["words"])["start"],
        )
    )


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The prior's mean and its weight in documents, by the method of moments (Kleinman, 1973)."""
    host_count, total, failures, squares, size_squares = hosts.selectExpr(
        "count(*)",
        "sum(n)",
        "sum(failures)",
        "sum(failures / n * failures)",
        "sum(n * n)",
    ).first()
    mean = failures / total if host_count else 0.0
    if host_count < 2 or host_count == total or mean in (0, 1):
        return mean, MAX_PRIOR_DOCUMENTS
    chi_square = (squares - total * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - host_count + 1) / (
        total - size_squares / total - host_count + 1
    )
    return mean, 1 / min(max(correlation, 1 / (MAX_PRIOR_DOCUMENTS + 1)), 0.5) - 1
