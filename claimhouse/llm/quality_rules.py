"""A cascade of quality rules that short-circuits on a document's first failure. No Python runs on the executors.

Rule order affects the cost but not which documents are kept. Each rule is therefore timed on a sample, and rules are
ordered greedily by how many of the remaining sampled documents they reject per second.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, size, when

from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.text_measures import text_measures
from claimhouse.llm.words import split_words
from claimhouse.storage import materialise, drop_scratch_tables

# Differences in Spark job duration below this threshold are noise.
MIN_RULE_SECONDS = 0.005


class Rule(NamedTuple):
    """A named predicate. ``rejects`` gets ``text``, ``words`` and :func:`text_measures` by name; null means pass."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


class CascadeStep(NamedTuple):
    """A rule, its runtime on the sample, and its rejection rate among documents that passed the earlier steps."""

    rule: Rule
    seconds: float
    rejected_share: float


STANDARD_RULES = (
    Rule("too_short", lambda cols: cols["n_words"] < 50),
    Rule(
        "repetitive", lambda cols: 100 * cols["n_repeat_words"] > 50 * cols["n_words"]
    ),
    Rule(
        "repeated_lines", lambda cols: 100 * cols["n_dup_lines"] > 70 * cols["n_lines"]
    ),
    Rule("symbols", lambda cols: 100 * cols["n_symbols"] > 20 * cols["n_words"]),
    Rule("shouting", lambda cols: 100 * cols["n_capital_runs"] > 40 * cols["n_words"]),
    Rule(
        "few_letters", lambda cols: 100 * cols["n_letter_words"] < 70 * cols["n_words"]
    ),
    Rule(
        "odd_word_length",
        lambda cols: ~cols["word_chars"].between(
            2 * cols["n_words"], 15 * cols["n_words"]
        ),
    ),
)


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] | None = None, reported: Sequence[str] = ()
) -> DataFrame:
    """Add the ``reported`` measures, ``rejected_by`` (the first failed rule) and ``kept`` to every row.

    ``rules`` run in the given order. If omitted, the standard rules are re-planned on each call; timings vary, so
    ``rejected_by`` may change for rows that fail several rules, but ``kept`` is deterministic. Each row is evaluated
    independently on its full text, so duplicates get the same result. Null or empty text counts as too short. Existing
    columns with output names are overwritten and all others pass through. Empty input returns an empty result.
    """
    if rules is None:
        rules = [step.rule for step in plan_cascade(docs, reported=reported)]
    rows, measures = _with_measures(docs, reported)
    failures = [when(rule.rejects(measures), rule.name) for rule in rules]
    # coalesce short-circuits on its first non-null argument.
    evaluated = rows.withColumn(
        "rejected_by", coalesce(*failures, lit(None).cast("string"))
    )
    result_cols = {name: col(name) for name in (*reported, "rejected_by")}
    return unwrap_rows(evaluated, **result_cols, kept=col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    reported: Sequence[str] = (),
    sample_size: int = 500,
) -> list[CascadeStep]:
    """Order the rules by rejections per second, estimated on at most ``sample_size`` random documents.

    The ``reported`` measures are computed for every document anyway, so a rule that only reads them is nearly free.
    """
    sampled_docs = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    rows, measures = _with_measures(sampled_docs.limit(sample_size), reported)
    sample = materialise(rows.drop("row"))
    predicates = [rule.rejects(measures).eqNullSafe(True) for rule in rules]
    rejections = [tuple(row) for row in sample.select(*predicates).collect()]
    scan_seconds = _time_rule(sample, lit(True))
    seconds = [
        max(_time_rule(sample, predicate) - scan_seconds, MIN_RULE_SECONDS)
        for predicate in predicates
    ]
    drop_scratch_tables(sample)
    return order_rules(rules, seconds, rejections)


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    rejections: Sequence[Sequence[bool]],
) -> list[CascadeStep]:
    """Order rules greedily, given each rule's runtime and each sampled document's per-rule rejection flags.

    Only documents not yet rejected are counted, so a rule moves later if a cheaper one rejects the same documents.
    Ties are broken by lower cost, then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        reject_counts = {i: sum(flags[i] for flags in rejections) for i in remaining}
        best = max(
            remaining, key=lambda i: (reject_counts[i] / seconds[i], -seconds[i])
        )
        steps.append(
            CascadeStep(
                rules[best],
                seconds[best],
                reject_counts[best] / max(len(rejections), 1),
            )
        )
        rejections = [flags for flags in rejections if not flags[best]]
        remaining.remove(best)
    return steps


def _with_measures(
    docs: DataFrame, reported: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return wrapped rows with ``words`` and the reported measures added, plus the expressions available to rules."""
    rows = wrap_rows(docs, text=col("text"), words=split_words(col("text")))
    measures = text_measures(col("text"), col("words"))
    columns = {name: col(name) for name in ("text", "words", *reported)}
    return (
        rows.withColumns({name: measures[name] for name in reported}),
        measures | columns,
    )


def _time_rule(sample: DataFrame, predicate: Column) -> float:
    """Return the seconds taken to scan the sample and evaluate one rule, excluding query planning."""
    query = sample.select(predicate, octet_length("text"), size("words"))
    query._jdf.queryExecution().toRdd()
    start_time = time.perf_counter()
    query.collect()
    return time.perf_counter() - start_time
