"""DuckDB SQL for the risk records derived from stored weather responses."""

from cairnwatch.plans.collection_sql import WEATHER_EVENT_COLLECTION
from cairnwatch.plans.scoring_sql import RECORD_FIELDS, build_risk_records_sql

RESPONSES_TO_ADVICE = f"""
SELECT event_time, hut_id, {RECORD_FIELDS} FROM {build_risk_records_sql(f"({WEATHER_EVENT_COLLECTION})")}
"""
