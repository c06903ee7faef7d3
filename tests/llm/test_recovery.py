"""The corpus jobs give the same results when shuffle output is lost between their steps and during them."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lendspark.llm import queries
from tests.test_recovery import lose_shuffle_output

JOBS = [
    queries.token_files,
    queries.near_duplicates,
    queries.page_archives,
    queries.repaired_conversations,
    queries.vector_codes,
    queries.repeated_lines,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_survives_losing_the_work_of_every_step(spark, small_data, job):
    def after_a_lost_attempt(step):
        def repeated(rows):
            rows.toArrow()
            lose_shuffle_output(spark)
            return step(rows)

        return repeated

    expected = Counter(job(spark, small_data).collect())
    checkpoint = after_a_lost_attempt(DataFrame.checkpoint)
    write = after_a_lost_attempt(DataFrame.write.fget)
    with patch.multiple(DataFrame, checkpoint=checkpoint, write=property(write)):
        result = job(spark, small_data)
    assert Counter(after_a_lost_attempt(DataFrame.collect)(result)) == expected
