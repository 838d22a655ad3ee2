"""Queries that run each corpus operator on its full table. Text is output as digests to make runs easy to compare."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size, sort_array

from claimhouse.llm.decontamination import measure_contamination
from claimhouse.llm.jaccard import similarity_join
from claimhouse.llm.language import fit_language_model, identify_languages
from claimhouse.llm.mixing import mix_corpus
from claimhouse.llm.quality_rules import apply_rules
from claimhouse.llm.recipes import TRAINING_MIX
from claimhouse.llm.site_quality import Site, score_quality
from claimhouse.llm.substrings import remove_repeats
from claimhouse.llm.tables import read_corpus
from claimhouse.llm.toxicity import fit_toxicity, score_toxicity
from claimhouse.llm.warc import read_archive, resolve_payloads, write_archive
from claimhouse.llm.words import split_words
from claimhouse.storage import create_scratch_folder

REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence. Return word counts and a digest per document."""
    deduplicated = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    return deduplicated.withColumn("kept", split_words(col("text"))).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document from its text and its source/language prior, and flag whether it is kept."""
    scores = score_quality(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels"),
        Site.of_source(),
    )
    return scores.drop("version").withColumn("kept", col("score") >= 0.5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram, and summarise the matched items."""
    contamination = measure_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.75 on five-word shingles."""
    return similarity_join(read_corpus(spark, data_dir)).components


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict every document's primary language."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", _in_fold(2, of=4).alias("held_out")
    )
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and report each page's payload and revisit target."""
    archive_dir = create_scratch_folder(spark, "archive")
    write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    return resolve_payloads(read_archive(spark, archive_dir))


def quality_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text measures and apply the standard rules. ``base_failed`` flags short or repetitive documents."""
    evaluated = apply_rules(
        read_corpus(spark, data_dir).select("doc_id", "text"),
        reported=REPORTED_MEASURES,
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return evaluated.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-weight the corpus by domain, language and source at its original size, with one row per document and epoch."""
    mixed = mix_corpus(read_corpus(spark, data_dir), TRAINING_MIX)
    domain = TRAINING_MIX.levels[0].node().alias("domain")
    return mixed.select(
        "doc_id", domain, "lang", "source", "epoch", "n_tokens", "shuffle_key"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    held_out = _in_fold(0, of=5)
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold`` out of ``of`` folds. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
