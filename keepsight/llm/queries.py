"""Corpus operators with production settings, exposed as functions of (spark, folder).

The folder contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark`
(item_id, text) and `pages` (page_id, url, html). Every query processes its full input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from keepsight.core.runtime import new_scratch_path
from keepsight.llm.chat_format import (
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from keepsight.llm.decontamination import find_contamination
from keepsight.llm.encoding import resolve_tokenizer_path
from keepsight.llm.language_id import fit_language_model, identify_languages
from keepsight.llm.mixing import Mixture, plan_mix
from keepsight.llm.page_differencing import extract_main_text
from keepsight.llm.quality_classifier import fit_quality_model, score_quality
from keepsight.llm.quality_rules import apply_quality_rules
from keepsight.llm.simhash import find_near_duplicate_groups
from keepsight.llm.token_counts import count_tokens
from keepsight.llm.token_store import write_tokens
from keepsight.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_epochs=2)
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality `score` and a `predicted` label for whether it meets the threshold."""
    documents = read_table(spark, folder, "documents")
    model = fit_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out())
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Run `compute_stored_token_checksums` on all documents."""
    return compute_stored_token_checksums(
        read_table(spark, folder, "documents"), new_scratch_path(spark, "tokens")
    )


def compute_stored_token_checksums(
    documents: DataFrame, output_folder: str
) -> DataFrame:
    """Write a token store, and read back each document's `start`, `n_tokens` and the CRC-32 of its token ids."""
    store = write_tokens(
        documents, output_folder, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed rules and outlier test (`kept`)."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = apply_quality_rules(read_table(spark, folder, "documents"))
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `fingerprint` as 16 hex digits and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `size` in words, its source's size and `target`, and its sampled word count (`taken`)."""
    plan_df = plan_mix(read_table(spark, folder, "documents"), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main `text`, its length, and the partner page it was diffed against."""
    texts_df = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts_df.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def token_counts(
    spark: SparkSession, folder: str, cache_folder: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length.

    By default, the cache starts empty.
    """
    documents = read_table(spark, folder, "documents")
    cache_folder = cache_folder or new_scratch_path(spark, "token-counts")
    counts_df = count_tokens(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER), cache_folder
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, cosine `score`, and whether it is `rejected` for low similarity."""
    predictions_df = with_languages(read_table(spark, folder, "documents"))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def with_languages(documents: DataFrame) -> DataFrame:
    """Fit a language identification model on the training split and predict the language of every document."""
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out()))
    )


def compute_chat_checksums(turns: DataFrame) -> DataFrame:
    """Format conversations, then checksum the turns and loss text parsed back from the output."""
    parsed_df = format_conversations(turns).withColumns(
        {
            "turns": parse_turns(col("text")),
            "learned": extract_loss_text(col("segments")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "valid",
        "complete",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, item count and checksum, and `contaminated` flag."""
    overlap_df = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


# Reference implementation of `benchmark_overlap` in DuckDB SQL, written for clarity rather than scale.
BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
placed AS (
    SELECT doc_id, item_id, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS onwards
    FROM (
        SELECT doc_id, item_id, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT *, row_number() OVER () AS row_no FROM worded)
    )
),
hits AS (
    SELECT d.doc_id, w.item_id::VARCHAR AS item, unnest(range(d.place, d.place + len(w.onwards))) AS place
    FROM placed w JOIN placed d ON d.onwards[1] = w.onwards[1] AND d.onwards[:len(w.onwards)] = w.onwards
    WHERE w.doc_id IS NULL AND (len(w.onwards) = 13 OR w.place = 1)
),
per_document AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN per_document USING (doc_id)
WHERE doc_id IS NOT NULL
"""
