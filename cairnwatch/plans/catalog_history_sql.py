"""DuckDB SQL for the catalog history."""

from cairnwatch.functions.expressions_sql import record_time
from cairnwatch.plans.messages_sql import HUT_RECORDS

HUT_RECORD_HISTORY = f"""
WITH moments AS (
    SELECT *, {record_time("ingestion_time", "broker_time")} AS valid_from,
        struct_pack(name, lat, lon, region) AS fields
    FROM {HUT_RECORDS}
    QUALIFY message_id = max(message_id) OVER (PARTITION BY hut_id, valid_from)
), changes AS (
    FROM moments
    QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY hut_id ORDER BY valid_from)
)
SELECT hut_id, row_number() OVER in_time AS "version", name, lat, lon, region, valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY hut_id ORDER BY valid_from)
"""
