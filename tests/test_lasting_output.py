"""Jobs with a lasting output location continue from what an earlier call left there."""

import os
import tempfile
from collections import Counter

import pytest

from carestar import jobs
from conftest import data_dir


def files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names
            if f.endswith(".parquet")}


@pytest.mark.parametrize("job", [jobs.scd2_dim_patient, jobs.upsert_silver_patients, jobs.incremental_silver_encounters,
                                 jobs.merge_fact_medication_admin,
                                 jobs.stream_late_administrations, jobs.stream_patient_upserts])
def test_second_call_adds_nothing(spark, job):
    out = tempfile.mkdtemp(prefix="lasting-")
    first = Counter(job(spark, data_dir("odd"), out).collect())
    written = files_below(out)
    assert Counter(job(spark, data_dir("odd"), out).collect()) == first
    assert written and files_below(out) == written
