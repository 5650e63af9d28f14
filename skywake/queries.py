"""Registry of dataset jobs, keyed by name. Each job takes (spark, data_dir)."""

import skywake.analytics.airspace
import skywake.analytics.encounters
import skywake.analytics.events
import skywake.analytics.flights
import skywake.analytics.places
import skywake.analytics.replay
import skywake.analytics.routes
import skywake.analytics.simplify
import skywake.analytics.sketches
import skywake.analytics.traffic
import skywake.models.anomalies
import skywake.models.classes
import skywake.models.experiments
import skywake.models.forecast
import skywake.models.outliers
import skywake.models.profiles
import skywake.models.routes
import skywake.models.scoring
import skywake.plans.archive
import skywake.plans.compact
import skywake.plans.cycle
import skywake.plans.export
import skywake.plans.features
import skywake.plans.snapshots
import skywake.plans.transform
import skywake.plans.validate
import skywake.quality.airframes
import skywake.quality.feeds
import skywake.quality.profiles
import skywake.quality.tracks
import skywake.streaming.alerts
import skywake.streaming.features
import skywake.streaming.flights
import skywake.streaming.ingest
import skywake.streaming.reports
import skywake.streaming.state
import skywake.streaming.totals
import skywake.streaming.traffic
import skywake.warehouse.deliveries
import skywake.warehouse.integrity
import skywake.warehouse.load
import skywake.warehouse.maintenance
import skywake.warehouse.reports
import skywake.warehouse.summaries
import skywake.warehouse.withdrawal

QUERIES = {
    query.__name__: query
    for query in (
        skywake.plans.validate.validate_snapshots,
        skywake.plans.validate.rejected_contacts,
        skywake.plans.validate.readmit_future_contacts,
        skywake.plans.transform.transform_tracks,
        skywake.plans.transform.dedupe_observations,
        skywake.plans.cycle.raw_to_warehouse,
        skywake.plans.cycle.stage_counts,
        skywake.plans.cycle.refresh_from_new_snapshots,
        skywake.plans.features.ml_feature_table,
        skywake.plans.snapshots.snapshot_file_audit,
        skywake.plans.snapshots.flatten_contacts,
        skywake.plans.export.sorted_track_export,
        skywake.plans.compact.compact_validated_runs,
        skywake.plans.archive.version_raw_snapshots,
        skywake.warehouse.load.load_warehouse,
        skywake.warehouse.load.load_aircraft_dimension,
        skywake.warehouse.load.load_location_dimension,
        skywake.warehouse.reports.report_aircraft_by_class,
        skywake.warehouse.reports.report_altitude_by_region,
        skywake.warehouse.reports.report_speed_by_class,
        skywake.warehouse.integrity.fact_key_conflicts,
        skywake.warehouse.integrity.orphan_references,
        skywake.warehouse.deliveries.incremental_run_loads,
        skywake.warehouse.maintenance.repair_late_rates,
        skywake.warehouse.withdrawal.withdraw_run,
        skywake.warehouse.maintenance.refresh_aircraft_dimension,
        skywake.warehouse.maintenance.aircraft_attribute_history,
        skywake.warehouse.summaries.activity_with_aircraft,
        skywake.warehouse.summaries.activity_cube,
        skywake.warehouse.summaries.conus_vs_overseas,
        skywake.warehouse.summaries.speed_distribution_by_class,
        skywake.quality.profiles.classify_type_codes,
        skywake.quality.profiles.position_quality_by_region,
        skywake.quality.profiles.climb_rate_agreement,
        skywake.quality.profiles.feature_profile,
        skywake.quality.feeds.reject_rates_by_hour,
        skywake.quality.feeds.feed_key_profile,
        skywake.quality.feeds.feed_outages,
        skywake.quality.feeds.feed_contribution,
        skywake.quality.tracks.late_arrivals_by_run,
        skywake.quality.tracks.position_jumps,
        skywake.quality.tracks.shared_addresses,
        skywake.quality.airframes.split_shared_tracks,
        skywake.analytics.traffic.assign_regions,
        skywake.analytics.traffic.traffic_density_grid,
        skywake.analytics.traffic.top_aircraft_by_region,
        skywake.analytics.traffic.activity_surges,
        skywake.analytics.airspace.region_boundary_check,
        skywake.analytics.airspace.zone_occupancy,
        skywake.analytics.flights.flight_sessions,
        skywake.analytics.flights.holding_patterns,
        skywake.analytics.flights.operator_utilization,
        skywake.analytics.flights.peak_concurrent_flights,
        skywake.analytics.events.takeoffs_and_landings,
        skywake.analytics.events.flight_phases,
        skywake.analytics.events.region_visits,
        skywake.analytics.events.emergency_episodes,
        skywake.analytics.events.transponder_gaps,
        skywake.analytics.encounters.close_encounters,
        skywake.analytics.encounters.formation_groups,
        skywake.analytics.encounters.refuelling_events,
        skywake.analytics.replay.resample_tracks,
        skywake.analytics.replay.hourly_air_picture,
        skywake.analytics.places.origin_destination_flows,
        skywake.analytics.places.discover_airfields,
        skywake.analytics.places.airfield_movements,
        skywake.analytics.places.hub_rank,
        skywake.analytics.sketches.approx_distinct_aircraft,
        skywake.analytics.sketches.approx_altitude_quantiles,
        skywake.analytics.sketches.approx_busy_cells,
        skywake.analytics.routes.approx_similar_routes,
        skywake.analytics.simplify.simplify_tracks,
        skywake.streaming.ingest.stream_validate_snapshots,
        skywake.streaming.ingest.stream_warehouse_load,
        skywake.streaming.reports.reports_after_each_load,
        skywake.streaming.features.stream_feature_updates,
        skywake.streaming.traffic.stream_region_traffic,
        skywake.streaming.state.stream_latest_state,
        skywake.streaming.flights.stream_flight_sessions,
        skywake.streaming.alerts.stream_emergency_alerts,
        skywake.streaming.totals.stream_report_totals,
        skywake.models.outliers.motion_anomaly_scores,
        skywake.models.anomalies.anomaly_classifier,
        skywake.models.scoring.score_new_snapshots,
        skywake.models.classes.predict_unknown_class,
        skywake.models.profiles.cluster_flight_profiles,
        skywake.models.forecast.forecast_region_activity,
        skywake.models.routes.unusual_routes,
        skywake.models.experiments.anomaly_model_experiments,
    )
}
