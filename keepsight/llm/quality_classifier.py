"""Score document quality with an additive model over simple text features."""

from collections import Counter
from math import log1p
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from keepsight.functions.names import named
from keepsight.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from keepsight.llm.texts import make_text_udf, whole_text

# UTF-8 byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "lower_case_share": bytes(range(ord("a"), ord("z") + 1)),
    "upper_case_share": bytes(range(ord("A"), ord("Z") + 1)),
    "digit_share": b"0123456789",
    "stop_and_comma_share": b".,;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

FEATURES = (
    "log_words",
    "mean_word_bytes",
    "distinct_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
    *_BYTE_CLASSES,
)


def measure(text: str) -> list[float]:
    """Compute the `FEATURES` vector over the full text. All features are zero for empty text."""
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = [line for line in map(bytes.strip, text_bytes.split(b"\n")) if line]
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text_bytes, np.uint8), minlength=256)
    return [
        log1p(len(words)),
        int(byte_counts[ord(" ") + 1 :].sum()) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        *(byte_counts @ _BYTE_CLASS_MATRIX / max(len(text_bytes), 1)).tolist(),
    ]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    boosting: BoostingConfig | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Fit a binary classifier on the text of at most `max_training_rows` documents, sampled by id hash.

    The cap makes it possible to broadcast the sampled labels and run boosting in a single process.
    Null ids, labels other than 0 and 1, and labels with no matching document are excluded. Duplicate
    rows count once, and an id with both labels counts once per label. Null text is treated as empty.
    With no valid labels, the model scores everything 0.5. Other columns are ignored.
    """
    texts_df = documents.select(
        named(id_column).alias("doc_id"), named(text_column).alias("text")
    )
    labels_df = labels.select(
        named(id_column).alias("doc_id"),
        named(label_column).try_cast("double").alias("label"),
    )
    valid_labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .distinct()
        .join(texts_df.select("doc_id"), "doc_id", "semi")
    )
    sort_columns = (xxhash64("doc_id"), "doc_id", "label")
    sampled_labels_df = valid_labels_df.orderBy(*sort_columns).limit(max_training_rows)

    features_udf = make_text_udf(
        lambda: lambda batch: [measure(text) for text in batch], "array<double>"
    )
    features_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").withColumn(
        "text", features_udf(whole_text("text"))
    )
    training_df = (
        features_df.withColumnRenamed("text", "features")
        .distinct()
        .orderBy(*sort_columns, "features")
    )
    training_table = training_df.limit(max_training_rows).toArrow()
    feature_matrix = (
        training_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(
        np.asfortranarray(feature_matrix),
        training_table["label"].to_numpy(),
        boosting or BoostingConfig(),
    )


def score_quality(
    documents: DataFrame, model: AdditiveModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a quality `score` from 0 to 1 for each full text, replacing any existing column of that name.

    Null text is scored as empty. Rows are scored independently with no shuffle, so duplicate rows
    get the same score and empty input returns an empty result.
    """
    score_udf = make_text_udf(
        lambda: lambda texts: model.probabilities(np.array(list(map(measure, texts)))),
        "double",
    )
    return documents.withColumn("score", score_udf(whole_text(text_column)))
