"""Each query against its SQL statement run in DuckDB over the same Parquet tables.

Runs at sf0.01 and on the odd copy (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from slotcast.operators import attributes as at
from slotcast.operators import forecasts as fx
from slotcast.operators import panel as pn
from slotcast.operators import reference as ref
from slotcast.operators import tail
from slotcast.operators import series as se

from .conftest import assert_frames_match, duck_for, scale_dir

CASES = [
    ("time_slots", pn.run_time_slots, pn.TIME_SLOTS_SQL, ["Index"]),
    ("cyclic_features", pn.run_cyclic_features, pn.CYCLIC_FEATURES_SQL, ["Index"]),
    ("geohash_prefixes", pn.run_geohash_prefixes, pn.GEOHASH_PREFIXES_SQL, ["Index"]),
    ("fill_categories", pn.run_fill_categories, pn.FILL_CATEGORIES_SQL, ["Index"]),
    ("period_slice", pn.run_period_slice, pn.PERIOD_SLICE_SQL, ["Index"]),
    ("coerce_features", pn.run_coerce_features, pn.COERCE_FEATURES_SQL, ["Index"]),
    ("interaction_keys", pn.run_interaction_keys, pn.INTERACTION_KEYS_SQL, ["Index"]),
    ("target_bins", pn.run_target_bins, pn.TARGET_BINS_SQL, ["Index"]),
    ("tail_weights", pn.run_tail_weights, pn.TAIL_WEIGHTS_SQL, ["Index"]),
    ("union_splits", pn.run_union_splits, pn.UNION_SPLITS_SQL, ["Index"]),
    ("distinct_cells", pn.run_distinct_cells, pn.DISTINCT_CELLS_SQL, ["geohash"]),
    ("cell_coverage", pn.run_cell_coverage, pn.CELL_COVERAGE_SQL, ["geohash"]),
    ("slot_panel", pn.run_slot_panel, pn.SLOT_PANEL_SQL, ["geohash", "day", "slot"]),
    ("validation_report", pn.run_validation_report, pn.VALIDATION_REPORT_SQL, ["table_name", "reason"]),
    ("align_predictions", fx.run_align_predictions, fx.ALIGN_PREDICTIONS_SQL, ["Index"]),
    ("clip_predictions", fx.run_clip_predictions, fx.CLIP_PREDICTIONS_SQL, ["model", "Index"]),
    ("check_alignment", fx.run_check_alignment, fx.CHECK_ALIGNMENT_SQL, ["model", "Index", "issue"]),
    ("weighted_blend", fx.run_weighted_blend, fx.WEIGHTED_BLEND_SQL, ["Index"]),
    ("blend_sweep", fx.run_blend_sweep, fx.BLEND_SWEEP_SQL, ["weight", "Index"]),
    ("candidate_report", fx.run_candidate_report, fx.CANDIDATE_REPORT_SQL, ["weight"]),
    ("fold_average", fx.run_fold_average, fx.FOLD_AVERAGE_SQL, ["Index"]),
    ("candidate_agreement", fx.run_candidate_agreement, fx.CANDIDATE_AGREEMENT_SQL, ["weight_a", "weight_b"]),
    ("prediction_summary", fx.run_prediction_summary, fx.PREDICTION_SUMMARY_SQL, ["model"]),
    ("prediction_drift", fx.run_prediction_drift, fx.PREDICTION_DRIFT_SQL, []),
    ("top_quantile", tail.run_top_quantile, tail.TOP_QUANTILE_SQL, ["Index"]),
    ("tail_boost", tail.run_tail_boost, tail.TAIL_BOOST_SQL, ["Index"]),
    ("extreme_stretch", tail.run_extreme_stretch, tail.EXTREME_STRETCH_SQL, ["Index"]),
    ("max_jump_quantile", tail.run_max_jump_quantile, tail.MAX_JUMP_QUANTILE_SQL, ["Index"]),
    ("max_jump_gap", tail.run_max_jump_gap, tail.MAX_JUMP_GAP_SQL, ["Index"]),
    ("force_saturation", tail.run_force_saturation, tail.FORCE_SATURATION_SQL, ["Index"]),
    ("reference_cell_stats", ref.run_cell_stats, ref.CELL_STATS_SQL, ["geohash"]),
    ("reference_area_stats", ref.run_area_stats, ref.AREA_STATS_SQL, ["gh_p4"]),
    ("reference_slot_stats", ref.run_slot_stats, ref.SLOT_STATS_SQL, ["slot"]),
    ("reference_same_slot", ref.run_same_slot, ref.SAME_SLOT_SQL, ["Index"]),
    ("reference_offsets", ref.run_offsets, ref.OFFSETS_SQL, ["Index"]),
    ("prior_day_features", ref.run_prior_day_features, ref.PRIOR_DAY_FEATURES_SQL, ["Index"]),
    ("complete_panel", se.run_complete_panel, se.COMPLETE_PANEL_SQL, ["geohash", "day", "slot"]),
    ("reference_day_forecast", ref.run_reference_day_forecast, ref.REFERENCE_DAY_FORECAST_SQL, ["Index"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,query,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, fn, query, key):
    base = scale_dir(scale)
    got = fn(spark, base).toPandas()
    want = duck_for(base).execute(query).df()
    assert_frames_match(got, want, key)
