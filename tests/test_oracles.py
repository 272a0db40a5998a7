"""Every query with a SQL statement of its result agrees with DuckDB."""

from __future__ import annotations

import pytest

from streamtherm.plans import (
    analysis_jobs, archive_jobs, downloads, ingest_jobs, partner_jobs, publish, season_jobs,
)
from streamtherm.plans.oracles import ORACLE_SQL
from tests.helpers import duck, duck_rows, same_rows, spark_rows

JOBS = {
    **{name: getattr(downloads, name) for name in downloads.DOWNLOAD_ORACLES},
    **{name: getattr(ingest_jobs, name) for name in ingest_jobs.INGEST_ORACLES},
    **{name: getattr(archive_jobs, name) for name in archive_jobs.ARCHIVE_ORACLES},
    **{name: getattr(partner_jobs, name) for name in partner_jobs.PARTNER_ORACLES},
    **{name: getattr(season_jobs, name) for name in season_jobs.DECISION_ORACLES},
    **{name: getattr(season_jobs, name) for name in season_jobs.SEASON_ORACLES},
    **{name: getattr(analysis_jobs, name) for name in analysis_jobs.ANALYSIS_ORACLES},
    **{name: getattr(publish, name) for name in publish.PUBLISH_ORACLES},
}


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    root = f"{data_root}/{folder}"
    got = JOBS[name](spark, root)
    expected = duck_rows(duck(root), ORACLE_SQL[name], got.columns)
    assert same_rows(spark_rows(got), expected)
