"""Approximate archive statistics stay within their stated error."""

from __future__ import annotations

from streamtherm.plans import archive_jobs
from tests.helpers import duck


def test_daily_quantiles_rank_error(spark, sf001):
    """Each percentile is a value of its day whose rank is within 1% of the
    day's count of the exact rank ``p * n``, plus the one rank that a
    whole-numbered rank needs to reach a fractional ``p * n``."""
    got = archive_jobs.approx_daily_quantiles(spark, sf001).toPandas()
    con = duck(sf001)
    con.register("got", got)
    bad = con.execute("""
        WITH v AS (SELECT watershed, medium, CAST(ts AS DATE) AS date, temp
                   FROM archive_hourly WHERE temp IS NOT NULL),
        n AS (SELECT watershed, medium, date, count(*) AS n FROM v GROUP BY ALL),
        q AS (SELECT g.*, p.p, p.val FROM got g,
              LATERAL (SELECT unnest([0.1, 0.5, 0.9]) AS p, unnest([g.p10, g.p50, g.p90]) AS val) p),
        ranks AS (
          SELECT q.watershed, q.medium, q.date, q.p, q.n AS got_n, n.n,
                 (SELECT count(*) FROM v WHERE v.watershed = q.watershed AND v.medium = q.medium
                    AND v.date = q.date AND v.temp < q.val) + 1 AS lo_rank,
                 (SELECT count(*) FROM v WHERE v.watershed = q.watershed AND v.medium = q.medium
                    AND v.date = q.date AND v.temp <= q.val) AS hi_rank
          FROM q JOIN n USING (watershed, medium, date))
        SELECT * FROM ranks
        WHERE got_n <> n OR hi_rank < lo_rank
           OR greatest(lo_rank - p * n, p * n - hi_rank, 0) > 1 + 0.01 * n
    """).fetchall()
    assert bad == []
    expected_groups = con.execute("""
        SELECT count(DISTINCT (watershed, medium, CAST(ts AS DATE)))
        FROM archive_hourly WHERE temp IS NOT NULL""").fetchone()[0]
    assert len(got) == expected_groups


def test_site_hours_relative_error(spark, sf001):
    got = {(r.watershed, r.water_year): r.site_hours
           for r in archive_jobs.approx_site_hours(spark, sf001).collect()}
    exact = dict(((w, y), n) for w, y, n in duck(sf001).execute("""
        SELECT watershed, CAST(year(ts) + CASE WHEN month(ts) >= 10 THEN 1 ELSE 0 END AS INTEGER),
               count(DISTINCT (site, medium, date_trunc('hour', ts)))
        FROM archive_hourly WHERE temp IS NOT NULL GROUP BY 1, 2""").fetchall())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n
