"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

The classifier in :mod:`claimhouse.llm.prose_model` predicts each document's probability of being high quality. These
are summed per path and per host to form beta-binomial posteriors: hosts are shrunk toward the corpus mean and paths
toward their host, with more shrinkage for smaller groups. Prior strength is estimated from the variance between hosts
and between paths within a host. Each path's posterior then serves as the prior for its documents.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    tanh,
    try_divide,
    try_parse_url,
    xxhash64,
)

from claimhouse.llm.bitmap import join_with_prefilter
from claimhouse.llm.exchange import materialize_and_clean_shuffles
from claimhouse.llm.prose_model import fit_prose_model, shape_features
from claimhouse.llm.rows import unwrap_rows, wrap_rows
from claimhouse.llm.sampling import bounded_sample, resolve_labels
from claimhouse.operators.skew import join_lookup
from claimhouse.storage import materialise, drop_scratch_tables

# Prior strength ranges from one to this many pseudo-documents. Priors are clipped so neither class is ruled out.
MAX_PRIOR_DOCUMENTS = 10_000
MIN_PRIOR = 1e-4


class Site(NamedTuple):
    """Column expressions identifying where a document was published: a host and a section of that host."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> "Site":
        """Extract the lowercase host (without 'www.') and the top-level directory. Both are null for an invalid URL."""
        host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
        return cls(
            regexp_replace(lower(host), r"^www\.", ""),
            regexp_extract(path, "^/([^/]*)/", 1),
        )

    @classmethod
    def of_source(cls) -> "Site":
        """Use ``source`` as the host and ``lang`` as the path, for documents without a URL."""
        return cls(col("source"), col("lang"))


def score_quality(
    docs: DataFrame, labels: DataFrame, site: Site, max_examples: int = 50_000
) -> DataFrame:
    """Return ``doc_id``, ``version`` (a hash of text and site) and the :func:`apply_site_priors` columns for each row.

    The classifier is fitted on at most ``max_examples`` documents with a non-null ``quality`` in ``labels``; all
    other statistics use the full corpus. With no labels, every score is 0.5. Null text is scored as empty text, and
    duplicate rows count as separate documents. Other columns are ignored. Empty input returns an empty result.
    """
    site_cols = site.host.cast("string").alias("host"), site.path.cast("string").alias(
        "path"
    )
    features = shape_features(col("text")).alias("features")
    doc_features = materialize_and_clean_shuffles(
        docs.select(
            "doc_id", _version_hash(site).alias("version"), *site_cols, features
        )
    )
    labelled = materialise(
        doc_features.select("doc_id", "features").join(
            resolve_labels(labels, "quality"), "doc_id"
        )
    )
    model = fit_prose_model(
        bounded_sample(labelled, max_examples, "doc_id", "features").toArrow()
    )
    predictions = materialise(
        doc_features.withColumn("log_odds", model.log_odds(col("features"))).drop(
            "features"
        )
    )
    drop_scratch_tables(doc_features, labelled)
    return apply_site_priors(predictions, model.prior_log_odds)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, site: Site, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score_quality` score is at least ``threshold``, unchanged."""
    scores = score_quality(docs, labels, site)
    rejected = materialise(
        scores.filter(col("score") < threshold).select("doc_id", "version")
    )
    rows = wrap_rows(docs, doc_id=col("doc_id"), version=_version_hash(site))
    return unwrap_rows(join_with_prefilter(rows, rejected, rejected.columns, "anti"))


def apply_site_priors(predictions: DataFrame, prior_log_odds: float) -> DataFrame:
    """Compute posterior quality scores from each row's ``host``, ``path`` and classifier ``log_odds``.

    Adds ``text_score`` (classifier only), ``host_prior``, ``path_prior`` and ``score``. ``prior_log_odds`` is the
    classifier's training prior, which is replaced by the path prior. Priors are leave-one-out, so a document's
    evidence is not double-counted. Rows with a null host use the corpus prior; a null path forms its own group.
    """
    rows = predictions.withColumn("text_score", _sigmoid(col("log_odds")))
    path_stats = materialise(
        rows.groupBy("host", "path").agg(
            count("*").alias("n"), F.sum("text_score").alias("good")
        )
    )
    host_stats = materialise(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )
    non_null_hosts = host_stats.dropna(subset="host")
    site_stats = materialise(
        join_lookup(
            path_stats, non_null_hosts.toDF("host", "parent_n", "parent_good"), ["host"]
        )
    )
    total_docs, total_good = (
        value or 0 for value in host_stats.select(F.sum("n"), F.sum("good")).first()
    )
    hosts_with_totals = non_null_hosts.withColumns(
        {"parent_n": lit(total_docs), "parent_good": lit(total_good)}
    )
    host_strength = estimate_prior_strength(hosts_with_totals)
    path_strength = estimate_prior_strength(site_stats)
    drop_scratch_tables(path_stats, host_stats)

    def shrink_rate(
        n_col: str, good_col: str, prior_mean: Column, strength: int
    ) -> Column:
        return coalesce(
            (col(good_col) - col("text_score") + strength * prior_mean)
            / (col(n_col) - 1 + strength),
            prior_mean,
        )

    prior = least(greatest("path_prior", lit(MIN_PRIOR)), lit(1 - MIN_PRIOR))
    return (
        join_lookup(rows, site_stats, ["host", "path"], "left")
        .withColumn(
            "host_prior",
            shrink_rate(
                "parent_n",
                "parent_good",
                lit((total_good + 1) / (total_docs + 2)),
                host_strength,
            ),
        )
        .withColumn(
            "path_prior", shrink_rate("n", "good", col("host_prior"), path_strength)
        )
        .withColumn(
            "score",
            _sigmoid(col("log_odds") - prior_log_odds + log(prior / (1 - prior))),
        )
        .select(
            *predictions.drop("log_odds").columns,
            "text_score",
            "host_prior",
            "path_prior",
            "score",
        )
    )


def estimate_prior_strength(group_stats: DataFrame) -> int:
    """Estimate the strength of the parent rate as a prior, in pseudo-documents, by the method of moments.

    Each row holds a group's ``n`` and ``good`` along with ``parent_n`` and ``parent_good``. The more overdispersed
    the groups are around their parent's rate, the weaker the prior.
    """
    rate = try_divide("parent_good", "parent_n")
    dof = 1 - try_divide("n", "parent_n")
    chi_squared = (col("good") - col("n") * rate) ** 2 / (col("n") * rate * (1 - rate))
    informative = group_stats.filter(rate.between(MIN_PRIOR, 1 - MIN_PRIOR))
    overdispersion = try_divide(F.sum(chi_squared - dof), F.sum((col("n") - 1) * dof))
    correlation = max(
        informative.select(overdispersion).first()[0] or 0,
        1 / (MAX_PRIOR_DOCUMENTS + 1),
    )
    return max(round(1 / correlation - 1), 1)


def _version_hash(site: Site) -> Column:
    return xxhash64("text", site.host, lit("/"), site.path)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
