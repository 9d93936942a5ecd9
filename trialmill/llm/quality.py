"""Rule-based quality filtering for documents and their hosts.

A host is scored by the fraction of its documents that fail a rule. That rate is unreliable for
hosts with few documents, so it is shrunk towards the mean under a beta prior, which is fitted to
all hosts by the method of moments (Kleinman, 1973).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from trialmill.functions.sql import assign, assign_once, literal, aliased_columns
from trialmill.llm.skew import salted_join
from trialmill.llm.text import WORD_PATTERN, let, split_on_whitespace
from trialmill.scale.staging import stage

WINDOW_WORDS = 5

# SQL predicates over the output of ``measure``. True means the document fails the rule.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}


@dataclass(frozen=True)
class QualityRules:
    """Filter settings: ``base`` rules reject a document, ``host`` rules only count against its host.

    A host and all its documents are rejected if its smoothed failure rate exceeds ``max_host_rate``.
    """

    base: Mapping[str, str] = field(default_factory=BASE_RULES.copy)
    host: Mapping[str, str] = field(default_factory=HOST_RULES.copy)
    max_host_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterised by mean and correlation, 1 / (alpha + beta + 1)."""

    mean: float
    correlation: float

    def posterior_mean(self, failures: str, trials: str) -> str:
        rho = literal(self.correlation)
        weight = f"({trials} * {rho} / (1 + ({trials} - 1) * {rho}))"
        return (
            f"{weight} * {failures} / {trials} + (1 - {weight}) * {literal(self.mean)}"
        )


def evaluate_quality(
    docs_df: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's metrics, ``failed_rules``, ``base_failed``, host result and ``kept`` flag.

    ``host`` is a SQL expression such as ``text.extract_host("url")``. Rows with a null host skip
    host-level filtering. Null text has no words. Duplicate rows are preserved, and each counts
    towards its host. Extra columns are ignored, and empty input returns no rows.
    """
    all_rules = {**rules.base, **rules.host}
    failed_rules_sql = ", ".join(
        f"if({sql}, {literal(name)}, NULL)" for name, sql in all_rules.items()
    )
    evaluated_df = stage(
        assign(
            measure(docs_df, host),
            failed_rules=f"array_compact(CAST(array({failed_rules_sql}) AS array<string>))",
            base_failed=" OR ".join(f"({sql})" for sql in rules.base.values())
            or "false",
        )
    )
    hosts_df = evaluate_hosts(evaluated_df, rules).select(
        "host", "host_rate", "host_rejected"
    )
    joined_df = salted_join(evaluated_df, hosts_df, ["host"], "doc_id", "left").fillna(
        {"host_rejected": False}
    )
    keep_flag = aliased_columns(kept="NOT (base_failed OR host_rejected)")
    return joined_df.select(
        *evaluated_df.columns, "host_rate", "host_rejected", *keep_flag
    )


def measure(docs_df: DataFrame, host: str = "source") -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and quality metrics, computed over its full text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once in the text.
    """
    texts_df = docs_df.select(
        "doc_id", *aliased_columns(host=host, text="coalesce(text, '')")
    )
    lines_expr = f"filter(split(text, '\\n'), line -> line RLIKE {WORD_PATTERN})"
    metrics = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) <= {WINDOW_WORDS}, 0, {_count_repeated_words()})",
    }
    return assign_once(
        texts_df, words=split_on_whitespace("text"), lines=lines_expr
    ).select(
        "doc_id",
        "host",
        *aliased_columns(**{name: f"bigint({sql})" for name, sql in metrics.items()}),
    )


def _count_repeated_words() -> str:
    """Return SQL that counts the words covered by repeated n-grams.

    Sorting makes duplicates adjacent. Each repeated n-gram counts only the words before the next
    one starts, so overlaps are not double-counted.
    """
    ngram_args = ", ' ', ".join(f"words[start + {n}]" for n in range(WINDOW_WORDS))
    coverage_expr = let(
        f"""aggregate(
            transform(starts, (start, n) -> least({WINDOW_WORDS}, get(starts, n + 1) - start)),
            0, (total, n) -> total + n)""",
        sorted="sort_array(transform(windows, (run, start) -> named_struct('run', run, 'at', start)))",
        starts="""sort_array(filter(sorted, (own, n) ->
            own.run <=> get(sorted, n - 1).run OR own.run <=> get(sorted, n + 1).run).at)""",
    )
    return let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {coverage_expr})",
        windows=f"transform(sequence(0, size(words) - {WINDOW_WORDS}), start -> concat({ngram_args}))",
    )


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, the smoothed ``host_rate`` and ``host_rejected`` per host."""
    hosts_df = stage(
        evaluated_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(
            *aliased_columns(
                n_docs="count(*)", n_failed="count_if(size(failed_rules) > 0)"
            )
        )
    )
    smoothed_df = assign(
        hosts_df, host_rate=fit_prior(hosts_df).posterior_mean("n_failed", "n_docs")
    )
    return assign(
        smoothed_df, host_rejected=f"host_rate > {literal(float(rules.max_host_rate))}"
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to the overdispersion of the hosts' failure rates.

    If there is no overdispersion, or too little data to estimate it, every host gets the mean rate.
    """
    n_hosts, n_docs, n_failed, squared_sizes, squared_failures = hosts_df.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 0.0)
    mean = n_failed / n_docs
    bernoulli_variance = mean * (1 - mean)
    excess = squared_failures - n_failed * mean - bernoulli_variance * (n_hosts - 1)
    max_excess = bernoulli_variance * (n_docs - squared_sizes / n_docs - (n_hosts - 1))
    return BetaPrior(
        mean, min(max(excess / max_excess, 0.0), 1.0) if max_excess > 1e-9 else 0.0
    )
