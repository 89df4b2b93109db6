"""Convert evaluation results to nested documents for the metrics report and model bundles."""

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import struct

from keepsight.evaluation.comparison import METRIC_NAMES
from keepsight.evaluation.decisions import classification_report

Document = dict[str, Any]

# Maps per-class document keys to classification report columns.
_CLASS_KEYS = {
    "precision": "precision",
    "recall": "recall",
    "f1-score": "f1",
    "support": "support",
}


def _build_metrics_document(record: Row, report_rows: Sequence[Row]) -> Document:
    metrics_by_class = {
        row.report_row: {key: row[column] for key, column in _CLASS_KEYS.items()}
        for row in report_rows
    }
    return {
        **{name: record[name] for name in ("threshold", *METRIC_NAMES)},
        "confusion_matrix": [[record.tn, record.fp], [record.fn, record.tp]],
        "classification_report": {**metrics_by_class, "accuracy": record.accuracy},
    }


def build_model_documents(comparison_df: DataFrame) -> dict[str, Document]:
    """Collect each model's two comparison rows into `threshold`, `validation_metrics` and `test_metrics`."""
    report_rows_by_record: dict[Row, list[Row]] = {}
    for row in classification_report(
        comparison_df.withColumn("record", struct("*")), ["record"]
    ).collect():
        report_rows_by_record.setdefault(row.record, []).append(row)

    documents: dict[str, Document] = {}
    for record in sorted(
        report_rows_by_record,
        key=lambda record: (record.model_name, record.split_name == "test"),
    ):
        document = documents.setdefault(
            record.model_name, {"threshold": record.threshold}
        )
        document[f"{record.split_name}_metrics"] = _build_metrics_document(
            record, report_rows_by_record[record]
        )
    return documents


def flatten_scalars(
    node: Any, path: tuple[str, ...] = ()
) -> Iterator[tuple[str, float | str]]:
    """Yield (path, value) for every non-null scalar in a document. Paths join keys and list indices with `/`."""
    if isinstance(node, dict | list):
        for key, child in node.items() if isinstance(node, dict) else enumerate(node):
            yield from flatten_scalars(child, (*path, str(key)))
    elif node is not None:
        yield "/".join(path), node
