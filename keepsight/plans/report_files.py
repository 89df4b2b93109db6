"""Single-file metrics and feature importance reports. Their size scales with the models, not the account count."""

import csv
import io
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keepsight.core import files
from keepsight.core.runtime import create_local_dataframe
from keepsight.evaluation.decisions import SELECTION_METRIC
from keepsight.evaluation.documents import Document, flatten_scalars
from keepsight.modeling.splitting import SplitPlan


def write_metrics_report(
    spark: SparkSession,
    models: Mapping[str, Document],
    path: str,
    plan: SplitPlan = SplitPlan(),
) -> None:
    """Write the models' metrics documents to one JSON file, with the settings needed to reproduce them."""
    report = {
        "random_state": plan.seed,
        "validation_size": plan.validation_size,
        "test_size": plan.test_size,
        "threshold_selection_metric": SELECTION_METRIC,
        "models": models,
    }
    files.write_text(
        spark, path, json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    )


def read_metrics_report(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a metrics report to one row per value, so two runs can be compared by joining on `json_path`."""
    rows = [
        (
            (json_path, None, value)
            if isinstance(value, str)
            else (json_path, float(value), None)
        )
        for json_path, value in flatten_scalars(
            json.loads(files.read_text(spark, path))
        )
    ]
    return create_local_dataframe(
        spark, rows, "json_path string, number_value double, text_value string"
    )


def write_importance_report(importances: DataFrame, path: str) -> None:
    """Write `feature_importances` to one CSV file, largest first per model. Empty input writes only the header."""
    rows = sorted(
        importances.collect(), key=lambda row: (row.model_name, row.importance_rank)
    )
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(["model", "feature", "importance"])
    writer.writerows((row.model_name, row.feature, row.importance) for row in rows)
    files.write_text(importances.sparkSession, path, buffer.getvalue())
