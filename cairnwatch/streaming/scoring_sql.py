"""DuckDB SQL for the risk records written by the rule-based scoring stream."""

from cairnwatch.plans.messages_sql import DECODED_READINGS
from cairnwatch.plans.scoring_sql import RECORD_FIELDS, build_risk_records_sql

RISK_STREAM_RESTART = f"""
SELECT message_id, hut_id, {RECORD_FIELDS} FROM {build_risk_records_sql(f"({DECODED_READINGS})")}
"""
