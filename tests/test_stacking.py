"""The stacked model: kept, loaded elsewhere and applied to rows it has not seen. Few rounds keep it fast."""

import subprocess
import sys

import pytest

from cadence.operators import dataset as ds
from cadence.plans import runs

KEEPS = """
import sys
from cadence.plans.stacking import StackedModel
from cadence.session import build_session
spark = build_session("local[2]", shuffle_partitions=3)
StackedModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2])).write.parquet(sys.argv[3])
"""


@pytest.fixture(scope="module")
def offline(shop):
    return ds.split_offline(shop).checkpoint()


def test_scores_of_later_cohorts(shop, tmp_path):
    found = runs.scored_by_kept_model(shop, str(tmp_path / "kept"), folds=2, bags=1, rounds=3)
    expected = ds.split_online(shop).where("cohort in (24209, 24210)").select("cohort", "user_id")
    assert found.count() == expected.count() and found.select("cohort", "user_id").exceptAll(expected).isEmpty()
