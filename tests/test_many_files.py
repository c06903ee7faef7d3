"""Tests that small market files do not each require their own task or sidecar file."""

from lendspark.sources.market_csv import read_exported_files, write_market_files
from lendspark.workspace import configured, get_shuffle_partitions
from tests.support import day, jobs_started


def test_small_files_have_no_sidecars_and_are_coalesced_on_read(spark, tmp_path):
    lines = [(request_id, None, "Date,A_Close,A_Volume") for request_id in range(60)]
    lines += [
        (request_id, day(0), f"2025-01-01,1.5,{request_id}") for request_id in range(60)
    ]
    output_dir = tmp_path / "market"
    write_market_files(
        spark.createDataFrame(lines, "request_id bigint, bar_date date, line string"),
        str(output_dir),
    )
    assert len(list(output_dir.glob("*/*"))) == 60

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}), jobs_started(
        spark
    ) as job_ids:
        rows = (
            read_exported_files(spark, str(output_dir))
            .select("request_id", "line_no", "volume")
            .collect()
        )
    assert sorted(rows) == [(request_id, 2, request_id) for request_id in range(60)]
    tracker = spark.sparkContext.statusTracker()
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= get_shuffle_partitions(
        spark
    )
