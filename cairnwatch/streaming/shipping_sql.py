"""DuckDB SQL for the messages published by the line shipping stream."""

from cairnwatch.functions.expressions_sql import json_text, record_time
from cairnwatch.plans.messages_sql import LINE_DOCUMENTS

LINE_SHIPPING_STREAM = f"""
SELECT line_id, tag, topic,
    {record_time(json_text("document", "ingestion_time"), "read_at")} AS record_time,
    line AS value
FROM {LINE_DOCUMENTS}
JOIN (
    VALUES ('huts.json', 'huts.data', 'rifugi'), ('weather.json', 'weather.data', 'meteo')
) routes(file_name, tag, topic) USING (file_name)
WHERE strlen(line) <= 32768
"""
