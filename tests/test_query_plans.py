"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from claimhouse.operators.bronze import build_bronze
from claimhouse.reports import queries as reports
from claimhouse.sources.tables import read_records
from tests.support import frame, physical_plan


@pytest.fixture
def bronze(spark, sample_dir):
    return build_bronze(read_records(spark, sample_dir))


def shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", physical_plan(df))


def scanned_columns(df):
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", physical_plan(df))
    return {column.split("#")[0] for column in columns.split(",")}


def test_bronze_avoids_shuffle_and_hashes_before_explode(bronze):
    plan = physical_plan(bronze)
    assert "Exchange" not in plan
    assert plan.index("Generate") < plan.index("sha2")


@pytest.mark.parametrize(
    "query", [reports.top_policies_by_city, reports.claim_audit_sample]
)
def test_top_n_queries_apply_partial_window_group_limit_before_shuffle(
    spark, sample_dir, query
):
    assert re.search(
        "WindowGroupLimit .* Partial", physical_plan(query(spark, sample_dir))
    )
