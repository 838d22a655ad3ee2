"""Text quality metrics, each a Spark expression over a text column and its array of words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from claimhouse.llm.words import WORD_PATTERN

# Characters that are common in markup, menus and spam, but rare in prose.
SYMBOL_PATTERN = "[#*$%&|<>]"


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions by name, all 0 for a null text. Spark only evaluates those a query uses."""
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    measures = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_lines": size(lines),
        "n_dup_lines": _evaluate_once(
            lines, lambda all_lines: size(all_lines) - size(array_distinct(all_lines))
        ),
        "n_repeat_words": _words_in_repeated_triples(words),
        "n_capital_runs": regexp_count(text, lit(r"\p{Lu}{2,}")),
        "n_letter_words": size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
    }
    return {name: count.cast("long") for name, count in measures.items()}


def _words_in_repeated_triples(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting the 64-bit trigram hashes makes duplicates adjacent, so this is O(n log n) per text and needs no shuffle.
    """

    def hash_trigram(word: Column, i: Column) -> Column:
        return struct(
            xxhash64(word, words[i + 1], words[i + 2]).alias("hash"), i.alias("at")
        )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return F.filter(
            sorted_trigrams,
            lambda x, i: x.hash.isin(
                *[get(sorted_trigrams, i + step).hash for step in (-1, 1)]
            ),
        )

    trigrams = transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), hash_trigram
    )
    positions = transform(
        _evaluate_once(sort_array(trigrams), find_duplicates),
        lambda x: sequence(x.at, x.at + 2),
    )
    return size(array_distinct(flatten(positions)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so it is not recomputed at every reference."""
    return transform(array(value), lambda bound: func(bound))[0]
