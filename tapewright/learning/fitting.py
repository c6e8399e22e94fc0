"""Shared helpers for the supervised learning jobs."""

import logging
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the model's evaluation metrics on the held-out data."""

    rows: DataFrame
    metrics: dict[str, float | None] = field(default_factory=dict)

    def report(self, job_name: str) -> DataFrame:
        """Log the metrics and return the rows."""
        logger.info("%s: %s", job_name, self.metrics)
        return self.rows


def fit_and_save(pipeline: Pipeline, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a model, save it to a new directory and reload it, so that scoring uses the persisted model."""
    pipeline.fit(train_df).save(path)
    return PipelineModel.load(path)
