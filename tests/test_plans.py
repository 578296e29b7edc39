"""Plan checks: the batch jobs run on built-in functions, with filters and columns
pushed into the scan."""

from __future__ import annotations

import pytest

from tessera.plans import cars, dumps, orders, passengers, points, ratings, roads, scans

JOBS = [
    (roads, "link_segments"), (roads, "vertex_mesh"), (roads, "mesh_segment_counts"), (roads, "cross_mesh_segments"),
    (roads, "link_shape_audit"), (roads, "segment_index_table"), (dumps, "trim_lines"), (dumps, "dump_to_value_list"),
    (dumps, "dump_line_index"), (dumps, "pair_dump_lines_by_position"), (dumps, "duplicate_mapdata_keys"),
    (dumps, "unmatched_segment_links"), (dumps, "mesh_speed_profile"), (dumps, "dump_pair_difference"),
    (orders, "select_order_ids"), (orders, "orders_employee_below_5"), (orders, "orders_preview"),
    (orders, "orders_by_country_month"), (ratings, "user_activity"), (ratings, "movie_top_rated"),
    (ratings, "genre_rating_counts"), (ratings, "approx_movie_audience"), (ratings, "rating_split_counts"),
    (cars, "car_profile"), (cars, "score_linear"), (passengers, "passenger_examples"),
    (passengers, "passenger_random_split"), (points, "shuffle_points"), (points, "assign_clusters"),
    (scans, "scan_libsvm"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_udf(spark, odd, module, name):
    plan = _plan(getattr(module, name)(spark, odd))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_and_pushes(spark, odd):
    # Jobs that keep a table cached (the order report) would make plans read the cache.
    spark.catalog.clearCache()
    plan = _plan(roads.link_segments(spark, odd))
    assert "PushedFilters: [IsNotNull(shape_type), EqualTo(shape_type,3), IsNotNull(coords)]" in plan
    assert "road_rank" not in plan and "road_name" not in plan
    plan = _plan(orders.orders_employee_below_5(spark, odd).select("order_id"))
    assert "ReadSchema: struct<order_id:string,employee_id:string>" in plan


def test_no_broadcast_hints(spark, odd):
    """Broadcasts are left to the planner's size checks: no job carries a hint."""
    for module, name in JOBS:
        logical = getattr(module, name)(spark, odd)._jdf.queryExecution().logical().toString()
        assert "broadcast" not in logical.lower()


NUMBERING_JOBS = [(cars, "car_correlations"), (passengers, "fare_survival_auc")]
POSITION_JOBS = [(roads, "segment_index_table"), (dumps, "dump_line_index"), (points, "shuffle_points")]


@pytest.mark.parametrize("module,name", NUMBERING_JOBS, ids=[n for _, n in NUMBERING_JOBS])
def test_single_partition_only_over_aggregates(spark, odd, module, name):
    """Every single-partition exchange sits on an aggregate (a small per-bucket or
    one-row table), never directly on full-size rows."""
    lines = [ln.strip(" +-:") for ln in _plan(getattr(module, name)(spark, odd)).splitlines()]
    assert any(ln.startswith("Exchange SinglePartition") for ln in lines)
    for i, ln in enumerate(lines):
        if ln.startswith("Exchange SinglePartition"):
            child = next(c for c in lines[i + 1:] if c)
            assert child.startswith("HashAggregate") or child.startswith("ObjectHashAggregate"), (name, child)


@pytest.mark.parametrize("module,name", POSITION_JOBS, ids=[n for _, n in POSITION_JOBS])
def test_positions_need_no_second_shuffle(spark, odd, module, name):
    """Rows are sorted into files once; their numbers then come from where they stand."""
    lines = [ln.strip(" +-:") for ln in _plan(getattr(module, name)(spark, odd)).splitlines()]
    assert not [ln for ln in lines if ln.startswith("Exchange")]
