"""Tests for stopping and resuming the end-to-end churn pipeline."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from churnlab import cli


@pytest.mark.parametrize(
    ("job", "option"),
    [
        ("churn_feature_preparation", "extract"),
    ],
)
def test_missing_input_raises_instead_of_rebuilding(
    spark, small_dir, tmp_path, job, option
):
    with pytest.raises((AnalysisException, FileNotFoundError), match="nowhere"):
        cli.get_jobs()[job](spark, small_dir, **{option: str(tmp_path / "nowhere")})
