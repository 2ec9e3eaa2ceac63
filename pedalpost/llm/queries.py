"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.llm import bpe, toxicity
from pedalpost.llm.corpus import load_corpus_table, select_and_cast, get_tokenizer_path
from pedalpost.llm.decontamination import flag_contaminated
from pedalpost.llm.line_chunks import strip_repeated_chunks
from pedalpost.llm.minhash import SimilarityConfig
from pedalpost.llm.near_duplicates import near_duplicate_groups
from pedalpost.llm.substrings import remove_repeated_passages
from pedalpost.llm.token_store import read_token_store, write_token_store
from pedalpost.llm.url_filter import Rule, classify_urls
from pedalpost.workspace import materialize, new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load toxicity labels for training and threshold calibration, excluding the holdout split."""
    labels = select_and_cast(
        load_corpus_table(spark, data_dir, "labels"), doc_id="bigint", toxic="int"
    )
    return labels.filter(~is_held_out())


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.read_vocabulary(get_tokenizer_path(RANK_FILE))
    encoded = bpe.encode_documents(
        load_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(bpe.pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_token_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, with the matched benchmark items and positions."""
    docs, items = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


REPEATED_PASSAGES_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
        FROM numbered
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER ahead = 13
    ), removed AS (
        SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
    ), kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM numbered ANTI JOIN removed USING (doc_id, place)
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept.text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents and count removed words per document."""
    cleaned = remove_repeated_passages(load_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and apply both the default and per-language thresholds."""
    docs = load_corpus_table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir)
    scores = materialize(
        toxicity.score_documents(docs, toxicity.train_classifier(docs, labels))
    )
    return toxicity.apply_thresholds(
        scores, toxicity.calibrate_thresholds(scores, labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return offsets and checksums."""
    docs = load_corpus_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_store(docs, path, get_tokenizer_path(TOKENIZER_FILE), END_ID)
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.crc32(bpe.pack_token_ids("ids")).alias("ids_crc32"),
    )


NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
        FROM numbered
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY count(*) OVER ahead = 5 OR place = 1
    ), members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS src, b.doc_id AS dst
        FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
    ), reach (doc_id, other) AS (
        SELECT doc_id, doc_id FROM texts
        UNION
        SELECT doc_id, dst FROM reach JOIN links ON other = src
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
        doc_id = min(other) AS kept
    FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
    GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by Jaccard similarity >= 0.85 on five-word shingles."""
    return near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"), SimilarityConfig(0.85)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with line chunks seen earlier in the corpus removed."""
    return strip_repeated_chunks(load_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(load_corpus_table(spark, data_dir, "pages"), URL_RULES)
