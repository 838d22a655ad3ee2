"""Build a training mixture from raw documents in five stages.

Quality filtering runs first so that a low-quality document cannot be chosen to represent a duplicate cluster.
Document deduplication precedes substring deduplication, which would otherwise reduce duplicates to fragments. The
remaining documents are decontaminated against the benchmark and then mixed.

Each stage takes the session, the previous stage's output and the directory of the corpus tables. Null and empty
texts, null ids, duplicate rows and extra columns are handled as documented by the stage's operator. Every stage
returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from claimhouse.llm.decontamination import drop_contaminated
from claimhouse.llm.exchange import materialize_and_clean_shuffles
from claimhouse.llm.jaccard import drop_near_duplicates
from claimhouse.llm.mixing import mix_corpus
from claimhouse.llm.recipes import TRAINING_MIX
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.site_quality import Site, drop_low_quality
from claimhouse.llm.substrings import remove_repeats
from claimhouse.llm.tables import read_corpus
from claimhouse.session import start_session
from claimhouse.storage import drop_scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on ``labels``, scores as more likely low quality than high."""
    return drop_low_quality(
        docs, read_corpus(spark, sf_dir, "labels"), Site.of_source()
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars`` for affected documents and drop any that become empty."""
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    # Wrapping avoids name collisions with the operator's columns. Blank the nested text to avoid carrying it twice.
    deduped = remove_repeats(
        wrapped.withColumn("row", col("row").withField("text", lit("")))
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unwrap_rows(
        deduped.filter(is_unchanged | (col("text") != "")),
        text=col("text"),
        n_chars=n_chars,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat documents to meet the target weights, returning one row per document and ``epoch``."""
    return mix_corpus(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each stage's output as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        stage_output = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
        drop_scratch_tables(docs)
        docs = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the mixture as Parquet")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_dir).write.parquet(arguments.output)
