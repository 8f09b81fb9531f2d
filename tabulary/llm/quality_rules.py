"""Rules for single documents, and verdicts on the hosts whose documents keep failing them.

Everything here is built-in expressions. Texts are measured where they are read; only the measures
are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zeroifnull,
)

from tabulary.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_small,
    doc_id,
    doc_join_key,
    eval_once,
    text_or_empty,
)
from tabulary.operators.joins import join_null_safe, join_skewed, salts_used
from tabulary.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The prior counts as at least and at most this many documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must keep to, and how bad a host must be to lose all its documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 30
    max_dup_line_percent: int = 50
    max_mean_word_chars: int = 20
    max_host_rate: float = 0.5
    host_deviations: float = 2.0


def evaluate_documents(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """One row per input row: its measures, the rules it fails and its host's verdict.

    ``base_failed`` marks texts that are too short or too repetitive, which includes null and empty
    ones. ``kept`` marks those that fail no rule and whose host is not rejected. Rows with a null
    host stand on the rules alone. Repeated rows each count towards their host.
    """
    measured = docs.select(
        doc_id(),
        doc_join_key(),
        _host_column(host),
        inline(array(text_signals(text_or_empty()))),
    )
    rules = _failure_conditions(limits)
    failed = array_compact(array(*[when(rule, name) for name, rule in rules.items()]))
    ruled = materialize(measured).withColumns(
        {"failed_rules": failed, "base_failed": rules["short"] | rules["repetitive"]}
    )
    hosts = materialize(evaluate_hosts(ruled, limits))
    rejected = coalesce("host_rejected", lit(False))
    return join_skewed(ruled, hosts, ["host"], ["doc"], "left").withColumns(
        {"host_rejected": rejected, "kept": (size("failed_rules") == 0) & ~rejected}
    )


def filter_by_quality(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """The input rows that ``judge_documents`` keeps, unchanged."""
    rejected = (
        evaluate_documents(docs, limits, host).filter("NOT kept").select("doc", "host")
    )
    unwanted = broadcast_if_small(
        materialize(rejected), zeroifnull(octet_length("host"))
    )
    rows = docs.select(struct("*").alias("row"), doc_join_key(), _host_column(host))
    return join_null_safe(rows, unwanted, ["doc", "host"], "left_anti").select("row.*")


def evaluate_hosts(ruled: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Each host's failure rate, shrunk towards that of all hosts, and whether it is rejected.

    A host is rejected when its posterior mean lies ``host_deviations`` standard deviations above
    both ``max_host_rate`` and the typical host. A few bad documents therefore condemn no host.
    """
    counts = materialize(
        ruled.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
            salts_used(["doc"]),
        )
    )
    mean, strength = fit_beta_prior(counts)
    weight = col("documents") + strength
    rate = (col("failures") + mean * strength) / weight
    at_least = rate - limits.host_deviations * sqrt(rate * (1 - rate) / (weight + 1))
    rejected = at_least > max(limits.max_host_rate, mean)
    return counts.select(
        "host", "salts_used", rate.alias("host_rate"), rejected.alias("host_rejected")
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """The mean and strength of the beta distribution of hosts' true rates, by their moments.

    Every host counts once, so the largest does not set the prior. The part of the variance that
    sampling alone would cause is taken out.
    """
    rate = col("failures") / col("documents")
    mean, variance, noise = counts.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    weakest, strongest = PRIOR_STRENGTHS
    if mean is None:
        return 0.0, strongest
    between_hosts = variance - noise * mean * (1 - mean)
    if between_hosts <= 1e-12:
        return mean, strongest
    return mean, min(
        strongest, max(weakest, (mean * (1 - mean) - variance) / between_hosts)
    )


def text_signals(text: Column) -> Column:
    """A struct of the ``SIGNALS`` and ``n_lines``, the number of lines that hold a word."""

    def measure(words: Column, lines: Column) -> Column:
        values = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in values.items()]
        )

    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return eval_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: eval_once(worded_lines, lambda lines: measure(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Windows are first sorted as longs that hold a hash above their position, which is far cheaper
    than sorting strings. The few that share a hash are then compared word for word.
    """

    def hashed(word: Column, at: Column) -> Column:
        return (
            shiftleft(F.hash(word, words[at + 1], words[at + 2]).cast("bigint"), 32)
            + at
        )

    def spelled(entry: Column) -> Column:
        at = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        window = concat_ws(" ", words[at], words[at + 1], words[at + 2])
        return struct(window.alias("window"), at.alias("at"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    suspects = _duplicate_entries(
        transform(first_words, hashed), lambda entry: shiftright(entry, 32)
    )
    repeats = _duplicate_entries(
        transform(suspects, spelled), lambda entry: entry["window"]
    )
    covered = transform(repeats, lambda entry: sequence(entry["at"], entry["at"] + 2))
    return size(array_distinct(flatten(covered)))


def _duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries that share their ``key`` with another. Entries must sort by that key first."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (key(entry) == key(get(ordered, i - 1)))
            | (key(entry) == key(get(ordered, i + 1))),
        )

    return eval_once(sort_array(entries), twins)


def _failure_conditions(limits: QualityThresholds) -> dict[str, Column]:
    words = col("n_words")
    return {
        "short": words < limits.min_words,
        "repetitive": 100 * col("n_repeat_words") > limits.max_repeat_percent * words,
        "symbols": 100 * col("n_symbols") > limits.max_symbols_per_100_words * words,
        "dup_lines": 100 * col("n_dup_lines")
        > limits.max_dup_line_percent * col("n_lines"),
        "long_words": col("word_chars") > limits.max_mean_word_chars * words,
    }


def _host_column(name: str) -> Column:
    return col(name).cast("string").alias("host")
