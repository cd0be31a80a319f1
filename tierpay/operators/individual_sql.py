"""Reference SQL (DuckDB dialect) for the per-consultant bonus inputs."""

HOURS = "CAST(logged_hours AS DECIMAL(26,12))"

ELIGIBLE_CONSULTANTS_SQL = """
SELECT consultant_id, consultant_name, plan_type FROM consultant_master WHERE eligible_for_comp AND active
"""

INDIVIDUAL_TCV_SQL = """
SELECT consultant_id, year, quarter, CAST(SUM(CAST(deal_amount AS DECIMAL(28,6))) AS DOUBLE) AS tcv_total,
  COUNT(*) AS deal_rows
FROM deals_report GROUP BY consultant_id, year, quarter
"""

PROJECT_UTILIZATION_SQL = f"""
WITH n AS (SELECT project_id, consultant_id, COUNT(*) AS n FROM consultant_projects_master
           GROUP BY project_id, consultant_id)
SELECT r.consultant_id, r.year, r.quarter,
  CAST(ROUND(SUM({HOURS} * n.n), 6) AS DOUBLE) AS project_hours,
  CAST(ROUND(SUM({HOURS}), 6) AS DOUBLE) AS total_quarter_hours
FROM consultant_report r LEFT JOIN n USING (project_id, consultant_id)
GROUP BY r.consultant_id, r.year, r.quarter
HAVING COUNT(n.n) > 0
"""

TIMELINE_ADHERENCE_SQL = """
SELECT consultant_id, year, quarter, COUNT(*) AS completed_projects,
  COUNT(*) FILTER (WHERE actual_end_date <= planned_end_date) AS on_time_projects,
  CAST(COUNT(*) FILTER (WHERE actual_end_date <= planned_end_date) AS DOUBLE) / COUNT(*) * 100.0
    AS timeline_adherence_pct
FROM consultant_projects_master WHERE actual_end_date IS NOT NULL
GROUP BY consultant_id, year, quarter
"""
