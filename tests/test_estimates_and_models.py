"""Test approximate jobs against error bounds and ML jobs for accuracy on held-out cameras."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from stillwatch.learning.clusters import cluster_box_sizes
from stillwatch.plans import activity, health, learning
from tests import fleet, naive
from tests.compare import run_and_check_schema
from tests.fleet import SECOND, to_dicts, read_rows


def day_of(row):
    return date(1970, 1, 1) + timedelta(days=row["received_at"] // (86_400 * SECOND))


def assert_quantiles(values, estimates, tolerance):
    values = np.sort(values)
    for quantile, estimate in estimates.items():
        ranks = np.flatnonzero(values == estimate) + 1
        assert (
            np.abs(ranks - quantile * len(values)).min() <= tolerance * len(values) + 1
        )


def assert_valid_clusters(rows, num_clusters):
    points = np.log([[row["w"], row["h"]] for row in rows])
    labels = np.array([row["cluster"] for row in rows])
    clusters = sorted(
        {(row["cluster"], row["centre_ln_w"], row["centre_ln_h"]) for row in rows}
    )
    centroids = np.array(clusters)[:, 1:]
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]

    assert [cluster for cluster, _, _ in clusters] == list(range(num_clusters))
    assert (np.diff(centroids[:, 0]) >= 0).all()
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    for cluster, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == cluster].mean(axis=0) - centroid) <= 0.02
    assert (assigned_distances**2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2 + 1e-12


def test_area_quantiles(spark, tables):
    areas = defaultdict(list)
    for row in naive.deduplicate_deliveries(
        read_rows(tables, "edge_contours"), naive.has_outlines
    ):
        areas[row["camera_id"]] += map(naive.area, naive.outlines_of(row))
    actual = run_and_check_schema(
        activity.contour_area_quantiles, spark, tables
    ).collect()
    assert len(actual) == sum(map(bool, areas.values()))
    for row in actual:
        camera_areas = areas[row.camera_id]
        assert (row.contour_count, row.max_area) == (
            len(camera_areas),
            max(camera_areas),
        )
        assert_quantiles(
            camera_areas, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.005
        )


def test_delay_quantiles(spark, tables):
    delays = defaultdict(dict)
    for row in read_rows(tables, "edge_contours"):
        if row["ts"] is not None:
            delays[day_of(row)][row["delivery_id"]] = row["received_at"] - row["ts"]
    actual = run_and_check_schema(
        health.delivery_delay_quantiles, spark, tables
    ).collect()
    assert len(actual) == len(delays)
    for row in actual:
        day_delays = list(delays[row.day].values())
        assert (row.deliveries, row.max_delay_us) == (len(day_delays), max(day_delays))
        assert_quantiles(
            day_delays, {0.5: row.p50_us, 0.95: row.p95_us, 0.99: row.p99_us}, 0.002
        )


def test_daily_estimates(spark, tables):
    rows = naive.filter_valid_rows(
        read_rows(tables, "edge_contours"), naive.has_outlines
    )
    moving = [
        row
        for row in rows
        if any(naive.area(p) >= 2000 for p in naive.outlines_of(row))
    ]
    actual = run_and_check_schema(
        activity.daily_motion_estimates, spark, tables
    ).collect()
    assert sorted(daily.day for daily in actual) == sorted(set(map(day_of, rows)))
    for daily in actual:
        cameras = [row["camera_id"] for row in rows if day_of(row) == daily.day]
        frames = {
            (row["camera_id"], row["frame_no"])
            for row in moving
            if day_of(row) == daily.day
        }
        cameras_7d = {
            row["camera_id"]
            for row in moving
            if 0 <= (daily.day - day_of(row)).days < 7
        }
        assert daily.row_count == len(cameras)
        estimates = [daily.cameras, daily.moving_frames, daily.moving_cameras_7d]
        assert estimates == pytest.approx(
            [len(set(cameras)), len(frames), len(cameras_7d)], rel=0.05
        )


def test_shape_clusters(spark, tables):
    assert_valid_clusters(
        to_dicts(run_and_check_schema(learning.contour_shape_clusters, spark, tables)),
        4,
    )


@pytest.mark.parametrize(
    "sizes",
    [
        [(50, 50)] * 3,
        [(50, 60), (50, 50), (50, 50), (90, 50)],
        [(50, 50), (60, 50), (50, 60), (60, 60)] * 3000
        + [(600, 9), (9, 400), (640, 480), (9, 300)],
        [(w, h) for w in range(40, 640, 7) for h in range(40, 480, 7)],
    ],
)
def test_clustering_handles_small_skewed_and_high_cardinality_inputs(spark, sizes):
    rows = to_dicts(cluster_box_sizes(spark.createDataFrame(sizes, "w int, h int")))
    assert len(rows) == len(sizes)
    assert_valid_clusters(rows, min(4, len(set(sizes))))


def test_false_alarm_model_auc_on_held_out_cameras(spark, large_tables):
    rows = run_and_check_schema(
        learning.false_alarm_model, spark, large_tables
    ).collect()
    positive_scores, negative_scores = (
        np.array(
            [row.real_score for row in rows if row.held_out and row.verdict is verdict]
        )
        for verdict in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert min(len(positive_scores), len(negative_scores)) >= 50
    assert auc >= 0.75
    assert all(0 <= row.real_score <= 1 for row in rows)
    assert all(row.held_out == (row.camera_id % 4 == 0) for row in rows)


def test_subject_model_accuracy_on_held_out_cameras(spark, large_tables):
    rows = run_and_check_schema(
        learning.motion_subject_model, spark, large_tables
    ).collect()
    is_correct = [
        row.predicted == row.label for row in rows if row.held_out and row.label
    ]
    assert len(is_correct) >= 100
    assert np.mean(is_correct) >= 0.75


@pytest.mark.parametrize(
    "job", [learning.false_alarm_model, learning.motion_subject_model]
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_tables, tmp_path, job
):
    rows = {
        name: read_rows(awkward_tables, name)
        for name in ("edge_contours", "frame_reviews")
    }
    rows["frame_reviews"] = [
        row for row in rows["frame_reviews"] if row["camera_id"] % 4
    ]

    def get_predictions(tables):
        return sorted(
            run_and_check_schema(job, spark, tables).drop("verdict", "label").collect()
        )

    assert get_predictions(fleet.write_tables(tmp_path, **rows)) == get_predictions(
        awkward_tables
    )


@pytest.mark.parametrize(
    "labelled, score, subject", [(0, 0.5, "person"), (1, 0, "animal"), (3, 0, "animal")]
)
def test_models_predict_with_empty_or_single_class_training_data(
    spark, tmp_path, labelled, score, subject
):
    frames = [
        fleet.make_delivery(n, 1, n, contours=[fleet.make_rectangle(n, n, 99, 99)])
        for n in range(5)
    ]
    review = {"reviewed_at": 0, "real_motion": False, "subject": "animal"}
    reviews = [
        row | review | {"review_id": n} for n, row in enumerate(frames[:labelled])
    ]
    tables = fleet.write_tables(tmp_path, edge_contours=frames, frame_reviews=reviews)
    scored = run_and_check_schema(learning.false_alarm_model, spark, tables).collect()
    assert [row.real_score for row in scored] == [score] * 5
    classified = run_and_check_schema(
        learning.motion_subject_model, spark, tables
    ).collect()
    assert [row.predicted for row in classified] == [subject] * 5
