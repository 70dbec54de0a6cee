from pathlib import Path

import numpy as np

from stillwatch import folders
from stillwatch.cli import main
from stillwatch.plans import discover_jobs
from tests import fleet

SMALL_FRAME_ARGS = [
    "--width",
    "16",
    "--height",
    "8",
    "--blur-size",
    "1",
    "--min-area",
    "20",
]


def test_published_spool_can_be_watched_and_replayed(spark, tmp_path, capsys):
    images = [np.full((8, 16), 200 if frame_no == 6 else 50) for frame_no in range(9)]
    rows = [
        row | {"capture_id": row["delivery_id"]} for row in fleet.make_recording(images)
    ]
    captures_path = f"{fleet.write_tables(tmp_path, captures=rows)}/captures.parquet"
    spool_dir = f"{tmp_path}/run/spool"

    main(
        [
            "live",
            captures_path,
            f"{tmp_path}/run",
            "--last-frame",
            "7",
            *SMALL_FRAME_ARGS,
        ]
    )
    results_df = spark.read.parquet(f"{tmp_path}/run/results")
    contour_counts = dict(results_df.select("frame_no", "contours_len").collect())
    assert contour_counts == dict.fromkeys(range(8), 0) | {6: 1}
    assert "Batch: 0" in capsys.readouterr().out

    main(["watch", spool_dir, f"{tmp_path}/checkpoint", "--once", *SMALL_FRAME_ARGS])
    stdout = capsys.readouterr().out
    assert (stdout.count("warmup"), stdout.count("true"), stdout.count("late")) == (
        4,
        1,
        0,
    )

    main(["replay", spool_dir, f"{tmp_path}/replayed", *SMALL_FRAME_ARGS])
    assert "[6] Movement Noticed: 1" in capsys.readouterr().out


def test_jobs_can_be_listed_and_run(spark, awkward_tables, tmp_path, capsys):
    main(["jobs"])
    assert "motion_detect_batch" in capsys.readouterr().out
    main(["run", "motion_events", awkward_tables, "--output", f"{tmp_path}/events"])
    assert "message" in spark.read.parquet(f"{tmp_path}/events").columns


def test_run_cleans_up_intermediate_tables(spark, awkward_tables, tmp_path):
    def list_intermediate_tables():
        names = folders.list_dir(spark, folders.get_checkpoint_dir(spark))
        return [name for name in names if not name.endswith(".zip")]

    tables_before = list_intermediate_tables()
    main(["run", "frame_numbering", awkward_tables, "--output", f"{tmp_path}/numbered"])
    assert list_intermediate_tables() == tables_before
    assert not spark.read.parquet(f"{tmp_path}/numbered").isEmpty()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text()
    assert [name for name in discover_jobs() if f"`{name}`" not in jobs_doc] == []
