"""Tracking of model evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from practice_marts.schemas import DOUBLE, TEXT, layout
from practice_marts.session import create_small_dataframe
from practice_marts.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

MODEL_SCORES = TableSpec(
    "reports.model_scores", layout(model=TEXT, metric=TEXT, value=DOUBLE)
)

# Metric values by name; None where there was no data to compute the metric.
Scores = Mapping[str, float | None]


def report_scores(warehouse: Warehouse, model_name: str, scores: Scores) -> None:
    """Log a model's held-out scores and append them to the model scores table."""
    records = [
        {
            "model": model_name,
            "metric": metric,
            "value": None if value is None else float(value),
        }
        for metric, value in scores.items()
    ]
    df = create_small_dataframe(warehouse.spark, records, MODEL_SCORES.schema)
    warehouse.table(MODEL_SCORES).append(df.coalesce(1))
    log.info("held-out scores of the %s model: %s", model_name, dict(scores))
