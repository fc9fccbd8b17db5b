"""The job catalog and the README list the same jobs, and every job runs on tiny input."""

from __future__ import annotations

import pathlib
import re

import pytest

from tickframe.plans.catalog import JOBS

README = pathlib.Path(__file__).resolve().parent.parent / "README.md"


def test_readme_lists_every_job():
    listed = set(re.findall(r"^\| `([a-z_0-9]+)` \|", README.read_text(), re.M))
    assert listed == set(JOBS)


@pytest.mark.parametrize("name", sorted(n for n in JOBS if not n.startswith("stream_")))
def test_every_batch_job_produces_its_columns(spark, data_root, name):
    job, _ = JOBS[name]
    df = job(spark, f"{data_root}/sf0.001")
    assert df.columns
    df.limit(1).collect()
