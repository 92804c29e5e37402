"""DuckDB SQL for the final contents of the live tables."""

from cairnwatch.functions.expressions_sql import observed, record_time
from cairnwatch.plans.messages_sql import HUT_RECORDS
from cairnwatch.plans.readings_sql import IS_LATEST_READING, TIMED_READINGS

STREAM_HUT_STATUS = f"""
SELECT name_key, event_id, hut_name, event_time,
    coalesce({observed("temperature")}, 0) AS temperature,
    coalesce({observed("humidity")}, 50) AS humidity,
    coalesce({observed("wind_speed")}, 5) AS wind_speed,
    risk_class
FROM {TIMED_READINGS}
QUALIFY {IS_LATEST_READING}
"""

STREAM_CATALOG_UPSERT = f"""
SELECT hut_id, name, lat, lon, region,
    {record_time("ingestion_time", "broker_time")} AS record_time, message_id
FROM {HUT_RECORDS}
QUALIFY row_number() OVER (PARTITION BY hut_id ORDER BY record_time DESC, message_id DESC) = 1
"""
