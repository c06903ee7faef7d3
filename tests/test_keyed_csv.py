"""Tests that the partitioned CSV writer for high-cardinality keys matches Spark's built-in writer."""

from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from lendspark.sources.filesystem import FileSystem
from lendspark.sources.keyed_csv import write_partitioned_csv
from lendspark.sources.rate_csv import CSV_OPTIONS
from lendspark.workspace import configured
from tests.support import day

TICKERS = [
    "A",
    "",
    None,
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "#hash",
    "back\\slash",
    "Ünï",
    "cr\r",
]


def read_partition_bytes(output_dir):
    return {
        part_file.parent.name: part_file.read_bytes()
        for part_file in output_dir.glob("*/part-*.csv")
    }


def test_direct_write_is_byte_identical_to_spark_writer(spark, tmp_path):
    dated_rates = [(day(0), 1e-9), (None, None), (day(1), float("nan"))]
    rows = [
        (key, ticker, *dated_rate)
        for key in (-1, 7, None)
        for ticker in TICKERS
        for dated_rate in dated_rates
    ]
    df = spark.createDataFrame(rows, "id bigint, Ticker string, Date date, Rate double")
    df = df.repartition(2, "id").sortWithinPartitions(*df.columns)
    direct_dir = tmp_path / "a 100% folder"
    builtin_dir = tmp_path / "plain"
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        write_partitioned_csv(df, str(direct_dir), ["id"], **CSV_OPTIONS)
    with patch.object(FileSystem, "mounted_path", return_value=None):
        write_partitioned_csv(df, str(builtin_dir), ["id"], **CSV_OPTIONS)
    assert read_partition_bytes(direct_dir) == read_partition_bytes(builtin_dir)
    assert (
        len(list(direct_dir.glob("*/*"))) == len(read_partition_bytes(builtin_dir)) == 3
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_partitioned_csv(df, str(direct_dir), ["id"], **CSV_OPTIONS)
