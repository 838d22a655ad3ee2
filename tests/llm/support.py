"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

import duckdb
import pyarrow.parquet as pq

from claimhouse.llm.tables import CORPUS_TABLES
from claimhouse.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "nul\x00 nul\x00\x00 no break   🙂 İ ΟΔΟΣ",
    "x" * 5000,
]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def random_words(seed, length, vocabulary=5000):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string", num_partitions)


def table(spark, rows, schema, num_partitions=3):
    """Create a checkpointed DataFrame. ``schema`` is either a schema or the name of a corpus table."""
    return (
        spark.createDataFrame(list(rows), CORPUS_TABLES.get(schema, schema))
        .repartition(num_partitions)
        .checkpoint()
    )


def read_stored_rows(data_dir, name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sql_rows(statement, data_dir):
    """Run a DuckDB statement against the corpus tables and return a list of tuples."""
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).fetchall()
