"""DuckDB SQL for the risk ledger."""

from cairnwatch.plans.readings_sql import NAMED_HUTS, TIMED_READINGS

RISK_RECORD_UPSERT = f"""
SELECT name_key, event_time, hut_id, event_id, hut.region, risk_class AS weather_risk_index
FROM {TIMED_READINGS} LEFT JOIN {NAMED_HUTS} hut USING (name_key)
QUALIFY row_number() OVER (
    PARTITION BY name_key, event_time, hut_id ORDER BY received_at DESC, event_id DESC
) = 1
"""
