"""DuckDB SQL stating what some queries return, gathered by query name.

Each statement is defined beside its query's code; this module only collects
them. Tables are referenced by their names, as views.
"""

from geopush.plans import flagship, offers, pings, pushlog, routes

ORACLE_SQL: dict[str, str] = {
    "decode_pings": pings.DECODE_PINGS_SQL,
    "dedup_pings": pings.DEDUP_PINGS_SQL,
    "late_ping_report": pings.LATE_PING_REPORT_SQL,
    "client_sessions": pings.CLIENT_SESSIONS_SQL,
    "client_daily_travel": pings.CLIENT_DAILY_TRAVEL_SQL,
    "decode_push_log": pushlog.DECODE_PUSH_LOG_SQL,
    "geo_pushes_batch": flagship.geo_pushes_batch_sql(),
    "geo_pushes_event_time": flagship.geo_pushes_event_time_sql(),
    "dedup_pings_full_precision": pings.DEDUP_PINGS_FULL_PRECISION_SQL,
    "client_daily_activity": pings.CLIENT_DAILY_ACTIVITY_SQL,
    "ping_density_grid": pings.PING_DENSITY_GRID_SQL,
    "client_home_cell": pings.CLIENT_HOME_CELL_SQL,
    "heavy_clients": pings.HEAVY_CLIENTS_SQL,
    "speed_outliers": pings.SPEED_OUTLIERS_SQL,
    "device_clock_offsets": pings.DEVICE_CLOCK_OFFSETS_SQL,
    "push_log_dedup": pushlog.PUSH_LOG_DEDUP_SQL,
    "push_run_summary": pushlog.PUSH_RUN_SUMMARY_SQL,
    "radius_matches": flagship.radius_matches_sql(),
    "radius_matches_event_time": "SELECT * EXCLUDE (provider_id) FROM (" + flagship.radius_matches_event_time_sql() + ")",
    "nearest_campaign": flagship.nearest_campaign_sql(),
    "pushes_not_yet_sent": flagship.pushes_not_yet_sent_sql(),
    "daily_feed_quality": pings.DAILY_FEED_QUALITY_SQL,
    "push_daily_summary": pushlog.PUSH_DAILY_SUMMARY_SQL,
    "ping_campaign_distance": flagship.ping_campaign_distance_sql(),
    "geo_pushes_full_precision": flagship.geo_pushes_full_precision_sql(),
    "nearest_offers_daily": offers.NEAREST_OFFERS_DAILY_SQL,
    "route_union": routes.ROUTE_UNION_SQL,
}
