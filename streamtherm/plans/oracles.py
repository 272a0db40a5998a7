"""DuckDB SQL stating the result of queries whose result SQL can state.

Each statement runs over the program's tables registered as views under
their own names; tests compare the Spark jobs with it.
"""

from __future__ import annotations

from streamtherm.plans.analysis_jobs import ANALYSIS_ORACLES
from streamtherm.plans.archive_jobs import ARCHIVE_ORACLES
from streamtherm.plans.downloads import DOWNLOAD_ORACLES
from streamtherm.plans.ingest_jobs import INGEST_ORACLES
from streamtherm.plans.partner_jobs import PARTNER_ORACLES
from streamtherm.plans.publish import PUBLISH_ORACLES
from streamtherm.plans.season_jobs import DECISION_ORACLES, SEASON_ORACLES

ORACLE_SQL: dict[str, str] = {**DOWNLOAD_ORACLES, **INGEST_ORACLES, **ARCHIVE_ORACLES, **PARTNER_ORACLES,
                               **DECISION_ORACLES, **SEASON_ORACLES, **PUBLISH_ORACLES,
                               **ANALYSIS_ORACLES}
