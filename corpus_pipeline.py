"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also holds
the labels and the benchmark. All stages but the last preserve the input schema. Null and empty
texts pass every filter and produce no token ids; duplicate rows are reduced to one. See the
operator docstrings for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalpost.llm import bpe, toxicity
from pedalpost.llm.corpus import load_corpus_table, select_and_cast, get_tokenizer_path
from pedalpost.llm.decontamination import drop_contaminated
from pedalpost.llm.line_chunks import drop_repeated_chunks
from pedalpost.llm.near_duplicates import drop_near_duplicates
from pedalpost.llm.queries import RANK_FILE, load_training_labels
from pedalpost.session import build_session
from pedalpost.workspace import checkpoint_iteration, cleanup_scratch_folders


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels = load_training_labels(spark, sf_dir)
    corpus = load_corpus_table(spark, sf_dir, "documents")
    examples = select_and_cast(corpus, doc_id="bigint", lang="string", text="string")
    model = toxicity.train_classifier(examples, labels)
    scores = toxicity.score_documents(
        examples.join(labels, "doc_id", "left_semi"), model
    )
    return toxicity.drop_toxic(
        docs, model, toxicity.calibrate_thresholds(scores, labels)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_chunks(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component, at 80% similarity of five-word shingle sets."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id, n_tokens, ids`` and a SHA-256 of the decoded bytes."""
    vocabulary = bpe.read_vocabulary(get_tokenizer_path(RANK_FILE))
    return bpe.encode_documents(docs, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2(bpe.decode_token_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each to shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_iteration(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--master", help="cluster address, such as local[8] or spark://host:7077"
    )
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder")
    options = parser.parse_args()
    with build_session(options.master) as spark:
        try:
            run(spark, options.data_dir).write.parquet(options.output)
        finally:
            cleanup_scratch_folders(spark)


if __name__ == "__main__":
    main()
