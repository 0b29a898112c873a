"""Tests that shuffle partition count scales with table size to keep partition size bounded."""

import re

import pytest
from studiolake.plans.quality import warehouse_referential_integrity
from studiolake.sources import sizing

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def session(spark):
    return spark.newSession()


def test_partition_count_scales_with_largest_table_unless_overridden(session):
    for num_partitions in (20, 50, 30):
        sizing.tune_shuffle_partitions(
            session, num_partitions * sizing.BYTES_PER_PARTITION
        )
    assert session.conf.get(INITIAL_PARTITIONS) == "50"
    session.conf.set(INITIAL_PARTITIONS, "12")
    sizing.tune_shuffle_partitions(session, 99 * sizing.BYTES_PER_PARTITION)
    assert session.conf.get(INITIAL_PARTITIONS) == "12"
