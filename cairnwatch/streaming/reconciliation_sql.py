"""DuckDB SQL for each line's delivery count and status after both streams have ended."""

from cairnwatch.functions.expressions_sql import json_text
from cairnwatch.plans.messages_sql import DOCUMENTS, LINE_DOCUMENTS

_EVENT_KEY = f"""{json_text("document", "hut_name")} AS hut_name,
    {json_text("document", "timestamp")} AS stamp"""

STREAM_DELIVERY_RECONCILIATION = f"""
WITH sent AS (
    SELECT line_id, read_at, {_EVENT_KEY}
    FROM {LINE_DOCUMENTS}
    WHERE file_name = 'weather.json' AND hut_name IS NOT NULL AND stamp IS NOT NULL
), held AS (
    SELECT broker_time, {_EVENT_KEY} FROM {DOCUMENTS} WHERE topic = 'meteo'
)
SELECT line_id, count(broker_time) AS deliveries,
    make_timestamp(min(epoch_us(broker_time))) AS first_delivered_at,
    CASE deliveries WHEN 0 THEN 'missing' WHEN 1 THEN 'delivered' ELSE 'duplicated' END AS status
FROM sent
LEFT JOIN held ON sent.hut_name = held.hut_name AND sent.stamp = held.stamp
    AND epoch_us(broker_time) - epoch_us(read_at) BETWEEN 0 AND 600000000
GROUP BY line_id
"""
