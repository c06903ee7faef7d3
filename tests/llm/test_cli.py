"""Tests for the command-line interface of the corpus jobs."""

import json

from lendspark.llm.__main__ import JOBS
from lendspark.llm.cli import main
from lendspark.llm.token_store import read_token_store


def test_prints_result_and_token_file_paths(spark, small_data, tmp_path, capsys):
    main(JOBS, ["token_files", "--data-dir", small_data, "--output-dir", str(tmp_path)])
    output_paths = json.loads(capsys.readouterr().out)
    result_row = spark.read.parquet(output_paths["result"]).filter("doc_id = 7").first()
    assert (
        read_token_store(spark, output_paths["files"], [7]).first()[:3]
        == result_row[:3]
    )
