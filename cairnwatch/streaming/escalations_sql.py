"""DuckDB SQL for the final set of alerts after all readings have arrived."""

from cairnwatch.plans.readings_sql import TIMED_READINGS
from cairnwatch.streaming.windows_sql import IS_LATE

STREAM_RISK_ESCALATIONS = f"""
SELECT event_id, name_key, event_time,
    lag(risk_class) OVER (PARTITION BY name_key ORDER BY event_time, event_id) AS previous_class,
    risk_class
FROM {TIMED_READINGS}
WHERE NOT {IS_LATE}
QUALIFY risk_class > previous_class
"""
