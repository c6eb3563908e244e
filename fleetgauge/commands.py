"""Registry mapping CLI command names to job and report functions."""

from fleetgauge.learning import forecast
from fleetgauge.operators import json_lines, log_lines
from fleetgauge.plans import (
    analyze,
    archive,
    chain,
    copies,
    daily,
    export,
    ingest,
    keyed,
    offboard,
    restore,
    sketches,
    snapshot,
    training,
)
from fleetgauge.reports import (
    audit,
    coverage,
    devices,
    estimates,
    geography,
    history,
    maintenance,
    presence,
    signal,
    streams,
)
from fleetgauge.streaming import correlation, movement, series, sessions
from fleetgauge.streaming import coverage as live_coverage

# Jobs write their own output.
JOBS = {
    "load": ingest.load_logs,
    "load-new": ingest.load_new_logs,
    "check-logs": ingest.check_logs,
    "merge-logs": ingest.merge_logs,
    "export": export.export_store,
    "export-analytics": export.export_analytics,
    "analyze": analyze.analyze_datapoints,
    "analyze-export": analyze.analyze_json_lines,
    "keyed-insert": keyed.insert_keyed,
    "keyed-upsert": keyed.upsert_keyed,
    "daily": daily.refresh_daily,
    "chain": chain.run_chain,
    "snapshot": snapshot.publish_table,
    "liveness": snapshot.check_liveness,
    "clone": copies.clone_store,
    "migrate": copies.migrate_table,
    "offboard": offboard.offboard,
    "dedupe": copies.write_deduplicated,
    "fill-calendar": copies.write_with_calendar,
    "repair-clocks": copies.write_with_repaired_clocks,
    "compact-analytics": copies.write_current_analytics,
    "restore": restore.restore_store,
    "retention": archive.apply_retention,
    "compact-store": archive.compact_store,
    "superseded": archive.superseded_folders,
    "sketch-devices": sketches.add_device_sketches,
    "live-load": movement.load_logs_live,
    "live-export": movement.export_live,
    "live-dedupe": movement.deduplicate_live,
    "live-analytics": series.analyze_live,
    "live-last-values": series.track_last_values,
    "live-windows": live_coverage.monitor_windows,
    "live-closed-hours": live_coverage.publish_closed_hours,
    "live-alerts": live_coverage.raise_alerts,
    "live-sessions": sessions.track_sessions,
    "live-down-after-weak": correlation.match_down_after_weak,
}

# Reports return a DataFrame, which the CLI displays or saves.
REPORTS = {
    "sql": snapshot.run_sql,
    "log-census": log_lines.file_census,
    "decode-export": json_lines.decode_lines,
    "profile-export": json_lines.profile_fields,
    "reconcile": audit.reconcile,
    "quality": audit.quality_report,
    "conflicts": audit.conflicts,
    "arrival-lag": audit.arrival_lag,
    "clock-faults": audit.clock_faults,
    "streams": streams.catalog,
    "value-counts": streams.value_counts,
    "dominant-values": streams.dominant_values,
    "window-stats": streams.window_stats,
    "compare-flavours": streams.compare_flavours,
    "lifetime-coverage": history.lifetime_coverage,
    "lifetime-values": history.lifetime_value_counts,
    "coverage-drift": history.coverage_drift,
    "histogram-drift": history.histogram_drift,
    "hourly": coverage.hourly,
    "rollup": coverage.rollup,
    "text-extremes": coverage.text_extremes,
    "percentiles": coverage.percentiles,
    "outliers": coverage.outliers,
    "worst-devices": coverage.worst_devices,
    "trend": coverage.trend,
    "smooth": signal.trailing_stats,
    "resample": signal.resample,
    "time-weighted": signal.time_weighted,
    "weak-episodes": signal.weak_episodes,
    "stuck-readings": signal.stuck_readings,
    "outages": presence.outages,
    "availability": presence.daily_availability,
    "transitions": presence.transitions,
    "reliability": presence.reliability,
    "peak-outages": presence.peak_concurrent_outages,
    "incidents": presence.incidents,
    "before-outages": presence.coverage_before_outages,
    "register": devices.register,
    "inventory": devices.inventory_history,
    "channel-moves": devices.channel_moves,
    "sim-swaps": devices.sim_swaps,
    "gaps": devices.reporting_gaps,
    "completeness": devices.delivery_completeness,
    "firmware": devices.firmware_adoption,
    "equipment": devices.coverage_by_equipment,
    "shared-identifiers": devices.shared_identifiers,
    "identity-clusters": devices.identity_clusters,
    "batteries": maintenance.battery_outlook,
    "firmware-effects": maintenance.firmware_effects,
    "stops": geography.stops,
    "neighbours": geography.neighbour_comparison,
    "distance": geography.daily_distance,
    "position-jumps": geography.position_jumps,
    "map": geography.coverage_map,
    "weak-zones": geography.weak_zones,
    "active-devices": estimates.active_devices,
    "active-devices-in": estimates.active_devices_in,
    "approx-quantiles": estimates.coverage_quantiles,
    "frequent-values": estimates.frequent_values,
    "forecast": forecast.backtest,
    "train-segments": training.train_segments,
    "assign-segments": training.assign_segments,
    "train-faults": training.train_faults,
    "score-faults": training.score_faults,
    "train-outages": training.train_outages,
    "score-outages": training.score_outages,
    "train-behaviour": training.train_behaviour,
    "score-behaviour": training.score_behaviour,
}
