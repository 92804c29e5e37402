"""Registry of queries by name. Each takes a SparkSession and a directory of archived tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairnwatch.models import climate, features, forecast, training
from cairnwatch.plans import (
    catalog,
    catalog_audit,
    catalog_history,
    collection,
    collection_audit,
    feed_quality,
    hut_history,
    matching,
    messages,
    neighbours,
    retention,
    risk_ledger,
    risk_reports,
    scoring,
    scoring_audit,
    sketches,
)
from cairnwatch.streaming import climate as streaming_climate
from cairnwatch.streaming import (
    catalog_feed,
    deduplication,
    end_to_end,
    escalations,
    live_tables,
    model_swap,
    reconciliation,
    shipping,
    windows,
)
from cairnwatch.streaming import scoring as streaming_scoring

_ALL_QUERIES = (
    catalog.hut_catalog_build,
    catalog.hut_catalog_from_extract,
    catalog.catalog_refresh_merge,
    catalog.huts_per_region,
    collection.weather_request_plan,
    collection.weather_event_collection,
    scoring.risk_backfill,
    scoring.reading_hut_enrichment,
    scoring.daylight_outlook,
    scoring.cold_exposure,
    scoring.hiker_advice,
    scoring_audit.daylight_error_report,
    scoring_audit.station_blind_spots,
    scoring_audit.implausible_value_impact,
    messages.decoded_readings,
    messages.archive_replay_messages,
    messages.message_quarantine,
    messages.catalog_file_load,
    risk_ledger.risk_record_upsert,
    retention.risk_history_retention,
    matching.reading_hut_resolution,
    matching.readings_with_catalog_as_of,
    matching.namesake_fanout,
    matching.unmatched_name_suggestions,
    catalog_audit.rejected_hut_nodes,
    catalog_audit.region_overlap_claims,
    catalog_audit.blocklist_impact,
    catalog_audit.map_fetch_health,
    catalog_audit.duplicate_hut_sites,
    catalog_audit.misplaced_huts,
    catalog_history.hut_record_history,
    collection_audit.cycle_coverage,
    collection_audit.cycle_progress,
    collection_audit.missed_polls,
    collection_audit.mispaired_readings,
    collection_audit.retry_request_plan,
    collection_audit.polling_list_drift,
    feed_quality.silent_huts,
    feed_quality.default_fill_report,
    feed_quality.readings_carried_forward,
    feed_quality.temperature_outliers,
    feed_quality.delivery_lag_report,
    feed_quality.conflicting_readings,
    hut_history.hut_daily_weather,
    hut_history.danger_episodes,
    hut_history.risk_transitions,
    hut_history.trailing_weather_trend,
    hut_history.safe_hiking_windows,
    risk_reports.region_month_risk_rollup,
    risk_reports.most_dangerous_huts,
    risk_reports.advice_mix_by_hour,
    risk_reports.cold_hazard_by_elevation,
    risk_reports.risk_map_grid,
    neighbours.nearest_safer_hut,
    neighbours.unmonitored_hut_estimates,
    sketches.approx_reporting_huts,
    sketches.approx_weather_quantiles,
    sketches.approx_chatty_huts,
    shipping.line_shipping_stream,
    streaming_scoring.risk_scoring_stream,
    streaming_scoring.risk_stream_restart,
    end_to_end.responses_to_advice,
    catalog_feed.catalog_publication_to_topic,
    deduplication.stream_deduplicated_readings,
    live_tables.stream_hut_status,
    live_tables.stream_catalog_upsert,
    windows.stream_region_hourly_risk,
    windows.stream_sliding_storm_watch,
    windows.stream_reporting_sessions,
    escalations.stream_risk_escalations,
    reconciliation.stream_delivery_reconciliation,
    model_swap.stream_model_swap,
    streaming_climate.stream_climate_cluster_updates,
    training.model_training,
    training.saved_model_batch_scoring,
    features.training_table_synthesis,
    features.training_feature_table,
    forecast.next_hour_risk_forecast,
    climate.climate_cluster_profiles,
    climate.climate_centroid_refinement,
    climate.climate_cluster_count_sweep,
    climate.hut_climate_zones,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    q.__name__: q for q in _ALL_QUERIES
}
