"""KPI views are accessible by name and from SQL, and stay in sync with the warehouse."""

import pytest
from studiolake.jobs.catalog import KpiCatalog, kpi_view_catalog
from studiolake.sources.operational import Sources
from tests.datasets import day


def test_unknown_names_are_rejected(spark, small_gym):
    with pytest.raises(KeyError, match="unknown view 'members'"):
        KpiCatalog(Sources.from_files(spark, small_gym)).fetch("members")
