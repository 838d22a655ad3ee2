"""Detect benchmark text in training documents, so that a model is not evaluated on its training data. No Python runs
on the executors.

Both sides are winnowed (Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting", 2003): each word
window is fingerprinted by its leftmost minimum k-gram hash. Identical windows select the same k-gram, so joining on
fingerprints finds every shared window. Each candidate match is then expanded to its surrounding windows and confirmed
if a benchmark item has an identical one. Confirmation is an equality check, so a short phrase common to many items and
documents does not cause a many-to-many join explosion.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from claimhouse.llm.bitmap import join_with_prefilter, bitmap_prefilter
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.words import word_count
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise, drop_scratch_tables

# All non-alphanumeric ASCII characters separate words, so matching ignores differences in punctuation and spacing.
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Java's regex engine matches a class of individual characters about twice as fast as the equivalent ranges.
NORMALIZED_WORD_PATTERN = (
    "[^" + "".join(rf"\x{ord(separator):02X}" for separator in SEPARATORS) + "]+"
)
# Join keys that confirm a candidate window against a benchmark item.
WINDOW_JOIN_KEYS = ["fingerprint", "passage"]


def find_contaminated_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Return spans matching benchmark items: ``doc_id``, ``version`` (text hash), ``item_id``, ``start`` and ``end``.

    Spans use zero-based word offsets and may overlap. Together they cover exactly the occurrences of any
    ``window_size`` consecutive words of an item, or of the whole item if it is shorter. ``ngram_size`` affects
    performance but not coverage.
    """
    doc_windows_df, item_windows_df = _build_candidate_windows(
        docs_df, benchmark_df, window_size, ngram_size
    )
    matches_df = join_lookup(
        doc_windows_df,
        item_windows_df.select(*WINDOW_JOIN_KEYS, "item_id").distinct(),
        WINDOW_JOIN_KEYS,
    )
    spans_df = materialise(
        matches_df.select("doc_id", "version", "item_id", "start", "end")
    )
    drop_scratch_tables(doc_windows_df, item_windows_df)
    return spans_df


def measure_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and the matching ``item_ids`` for each document row.

    ``n_hit`` counts the words covered by :func:`find_contaminated_spans`. Null and empty texts have no words in either
    input. Items with a null id count toward ``n_hit`` but are not listed, and duplicate items count once. Each row is
    scored on its own text, even if its id is null or duplicated. Other columns are ignored. An empty benchmark
    produces no matches.
    """
    matched_positions = array_distinct(
        flatten(collect_set(sequence("start", col("end") - 1)))
    )
    spans_by_doc = find_contaminated_spans(
        docs_df, benchmark_df, window_size, ngram_size
    ).groupBy("doc_id", "version")
    summary_df = spans_by_doc.agg(
        size(matched_positions).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    word_counts_df = docs_df.select(
        "doc_id",
        _version_hash(),
        word_count(col("text"), NORMALIZED_WORD_PATTERN).alias("n_words"),
    )
    join_condition = word_counts_df["doc_id"].eqNullSafe(summary_df["doc_id"]) & (
        word_counts_df["version"] == summary_df["version"]
    )
    return word_counts_df.join(summary_df, join_condition, "left").select(
        word_counts_df["doc_id"],
        "n_words",
        zeroifnull("n_hit").cast("long").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 10,
    ngram_size: int = 5,
) -> DataFrame:
    """Drop the rows in which :func:`measure_contamination` would find a match, leaving the rest unchanged."""
    doc_windows_df, item_windows_df = _build_candidate_windows(
        docs_df, benchmark_df, window_size, ngram_size
    )
    matches_df = join_lookup(
        doc_windows_df,
        item_windows_df.select(*WINDOW_JOIN_KEYS).distinct(),
        WINDOW_JOIN_KEYS,
        "semi",
    )
    contaminated_df = materialise(matches_df.select("doc_id", "version").distinct())
    drop_scratch_tables(doc_windows_df, item_windows_df)
    wrapped_df = wrap_rows(docs_df, doc_id=col("doc_id"), version=_version_hash())
    return unwrap_rows(
        join_with_prefilter(
            wrapped_df, contaminated_df, contaminated_df.columns, "anti"
        )
    )


def _build_candidate_windows(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int, ngram_size: int
) -> tuple[DataFrame, DataFrame]:
    """Materialise and return the document windows whose fingerprint occurs in the benchmark, and the item windows."""
    if not 0 < ngram_size <= window_size:
        raise ValueError(
            "A k-gram needs at least one word, and no more than the window."
        )
    items_df = benchmark_df.select("item_id", _normalized_words())
    n_words = size("words")
    short_items_df = items_df.filter(n_words.between(1, window_size - 1))
    short_lengths = sorted(
        length for (length,) in short_items_df.select(n_words).distinct().collect()
    )
    short_fingerprints_df = short_items_df.select(
        "*",
        inline(
            array(
                _fingerprint_struct(xxhash64(_word_hashes()), lit(0), lit(0), n_words)
            )
        ),
    )
    item_windows_df = materialise(
        _explode_windows(
            _slice_context_words(
                _winnow(items_df, window_size, ngram_size).union(short_fingerprints_df)
            )
        )
    )

    fingerprints_df = _winnow(
        docs_df.select("doc_id", _version_hash(), _normalized_words()),
        window_size,
        ngram_size,
        short_lengths,
    )
    prefiltered_df = materialise(
        _slice_context_words(
            bitmap_prefilter(fingerprints_df, item_windows_df, col("fingerprint"))
        )
    )
    candidates_df = join_lookup(
        prefiltered_df,
        item_windows_df.select("fingerprint").distinct(),
        ["fingerprint"],
        "semi",
    )
    doc_windows_df = materialise(_explode_windows(candidates_df))
    drop_scratch_tables(prefiltered_df)
    return doc_windows_df, item_windows_df


def _version_hash() -> Column:
    return xxhash64("text").alias("version")


def _normalized_words() -> Column:
    """Split the text into words, lowercasing A to Z. A translate and a plain split cost half as much as a regex."""
    replacements = string.ascii_lowercase + " " * len(SEPARATORS)
    normalized = translate(
        coalesce("text", lit("")), string.ascii_uppercase + SEPARATORS, replacements
    )
    return array_remove(split(normalized, " "), "").alias("words")


def _word_hashes() -> Column:
    return transform("words", lambda word: xxhash64(word))


def _winnow(
    df: DataFrame, window_size: int, ngram_size: int, short_lengths: Sequence[int] = ()
) -> DataFrame:
    """Explode each row into one row per fingerprint of its ``words``, adding the :func:`_fingerprint_struct` fields.

    Items shorter than the window are hashed whole, so every word sequence with a length in ``short_lengths`` is
    fingerprinted too.
    """
    ngram_hashes = transform(
        "hashes", lambda _, index: xxhash64(F.slice("hashes", index + 1, ngram_size))
    )
    hashed_df = df.withColumn("hashes", _word_hashes()).withColumn(
        "grams", ngram_hashes
    )
    # A non-outer explode would make Spark check for an empty array first, recomputing the hashes inside the loop.
    windows_df = hashed_df.select("*", posexplode_outer("grams").alias("start", "gram"))

    start = col("start")
    ngrams_per_window = window_size - ngram_size + 1
    min_hash_df = windows_df.withColumn(
        "seen", F.slice("grams", start + 1, ngrams_per_window)
    ).withColumn("least", array_min("seen"))
    min_offset_df = min_hash_df.withColumn(
        "offset", array_position("seen", col("least")).cast("int") - 1
    )
    # The previous window selected the same k-gram, unless it just entered or a smaller or equal hash just left.
    is_new = (
        (start == 0)
        | (col("offset") == ngrams_per_window - 1)
        | (get("grams", start - 1) <= col("least"))
    )
    n_words = size("words")
    fingerprint_structs = [
        _fingerprint_struct(
            when(is_new, col("least")),
            start,
            least(start + col("offset"), n_words - window_size),
            window_size,
        )
    ]
    fingerprint_structs += [
        _fingerprint_struct(
            xxhash64(F.slice("hashes", start + 1, length)), start, start, length
        )
        for length in short_lengths
    ]
    fingerprints_df = min_offset_df.select(
        *df.columns, inline(array(*fingerprint_structs))
    )
    return fingerprints_df.filter(
        col("fingerprint").isNotNull() & (col("first") + col("length") <= n_words)
    )


def _fingerprint_struct(
    fingerprint: Column, first_start: Column, last_start: Column, length: Column | int
) -> Column:
    """Build a struct of a fingerprint and the first start, last start and length of windows that could select it."""
    fields = {
        "fingerprint": fingerprint,
        "first": first_start,
        "last": last_start,
        "length": lit(length),
    }
    return struct(*[value.alias(name) for name, value in fields.items()])


def _slice_context_words(fingerprints_df: DataFrame) -> DataFrame:
    """Slice ``words`` to the range covered by the fingerprint's windows."""
    first_start = col("first")
    return fingerprints_df.withColumn(
        "words",
        F.slice("words", first_start + 1, col("last") - first_start + col("length")),
    )


def _explode_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, with that window's ``start``, ``end`` and ``passage``."""
    start, length = col("start"), col("length")
    passage = array_join(F.slice("words", start - col("first") + 1, length), " ")
    windows_df = fingerprints_df.withColumn("start", explode(sequence("first", "last")))
    return windows_df.withColumns({"end": start + length, "passage": passage}).drop(
        "words", "first", "last", "length"
    )
