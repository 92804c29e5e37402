"""DuckDB SQL for the risk history after retention."""

from cairnwatch.plans.scoring_sql import RISK_BACKFILL

RISK_HISTORY_RETENTION = f"""
SELECT event_date, hut_id,
    if(event_date < DATE '2024-06-20' - 90, NULL, event_id) AS event_id,
    count(*) AS records,
    count(*) FILTER (weather_risk_index = 2) AS danger_records,
    max(weather_risk_index) AS worst_class,
    min(wind_chill) FILTER (NOT isnan(wind_chill)) AS min_wind_chill
FROM ({RISK_BACKFILL})
GROUP BY ALL
"""
