"""Key columns of each job's result, used to match rows in comparisons."""

KEYS = {
    "samples_typed": ["series_id", "step"],
    "series_filter": ["series_id", "step"],
    "events_typed": ["series_id", "night", "event"],
    "sample_clock": ["series_id", "step"],
    "event_intervals": ["series_id", "night", "event"],
    "event_bounds_imputed": ["series_id", "night", "event"],
    "imputed_events": ["series_id", "night", "event"],
    "events_on_samples": ["series_id", "step"],
    "sleep_state_labels": ["series_id", "step"],
    "proximity_bands_before": ["series_id", "step", "band_score"],
    "proximity_bands_after": ["series_id", "step", "band_score"],
    "event_proximity_scores": ["series_id", "step"],
    "angle_change_mask": ["series_id", "step"],
    "whole_day_grid": ["series_id", "index"],
    "slot_reading_counter": ["series_id", "index"],
    "grid_calendar": ["series_id", "index"],
    "day_labels": ["series_id", "index"],
    "day_filter": ["series_id", "index"],
    "series_days": ["series_id", "day_index", "time_label"],
    "cross_day_repeats": ["series_id", "index"],
    "slot_coverage": ["series_id", "index"],
    "running_repeat_days": ["series_id", "index"],
    "validity_flags": ["series_id", "index"],
    "slot_statistics": ["series_id", "daily_step"],
    "slot_deviation": ["series_id", "index"],
    "accel_components": ["series_id", "index"],
    "sleep_feature_table": ["series_id", "index"],
    "inference_feature_table": ["series_id", "index"],
    "reference_window_features": ["series_id", "index"],
    "feature_preview": ["series_id", "index"],
    "label_balance": ["series_id"],
    "daily_wear_coverage": ["series_id", "day_index"],
    "cohort_slot_profile": ["daily_step"],
    "proximity_score_histogram": ["series_id", "target_sw"],
    "daily_sleep_minutes": ["series_id", "date"],
    "night_label_coverage": ["series_id"],
    "nightly_sleep_summary": ["series_id", "night"],
    "events_off_series": ["series_id", "night", "event"],
    "clock_offset_changes": ["series_id", "step"],
    "step_gaps": ["series_id", "last_step"],
    "reading_dropouts": ["series_id", "start_step"],
    "sleep_bouts": ["series_id", "start_step"],
    "unscored_night_runs": ["series_id", "first_night"],
    "series_summary": ["series_id"],
    "nonwear_recall": ["series_id"],
    "sleep_regularity": ["series_id"],
    "nonwear_periods": ["series_id", "start_index"],
    "movement_slot_profile": ["series_id", "daily_step"],
    "day_slot_matrix": ["series_id", "daily_step"],
}
