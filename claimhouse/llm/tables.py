"""Schemas and reader for the corpus tables, stored as ``<data_dir>/<name>.parquet``. Extra columns are allowed."""

from pyspark.sql import DataFrame, SparkSession

from claimhouse.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` with all of its stored columns."""
    if name not in CORPUS_TABLES:
        raise ValueError(f"{name} is not one of {', '.join(CORPUS_TABLES)}.")
    return spark.read.parquet(table_path(data_dir, name))
