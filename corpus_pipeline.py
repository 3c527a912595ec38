"""Filter, deduplicate and pack raw documents into training sequences.

Run with `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`. The data directory must
contain `documents.parquet` and `labels.parquet`.

Every stage except packing returns a subset of its input rows with all columns preserved. The
filters evaluate each row independently. From deduplication onward, rows with a null id are dropped
and only the greatest row per id is kept. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens import build_session
from bridgelens.llm.documents import deduplicate_by_id, read_table, exclude_ids
from bridgelens.llm.exact_copies import find_exact_duplicates
from bridgelens.llm.language import fit_language_model, has_letter
from bridgelens.llm.near_copies import JaccardJoin
from bridgelens.llm.packing import pack_documents
from bridgelens.llm.pieces import get_tokenizer_path
from bridgelens.llm.toxicity import fit_toxicity_model
from bridgelens.operators.lineage import materialize
from bridgelens.scratch import scratch_scope

MIN_LANGUAGE_SCORE = 0.5
MAX_TOXICITY = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters and, if language labels exist, those in no known language."""
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    return docs.filter(model.predict("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") < MAX_TOXICITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest id."""
    docs = deduplicate_by_id(docs, "doc_id")
    return exclude_ids(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    docs = deduplicate_by_id(docs, "doc_id")
    components_df = JaccardJoin(docs).components()
    return exclude_ids(
        docs, components_df.filter(F.col("doc_id") != F.col("component_id"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split tokenized documents into pieces and pack them into 1,024-token sequences."""
    pieces_df = pack_documents(docs, get_tokenizer_path("byte_bpe_50k.json"))
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids")).select(*columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the packed pieces of a data folder to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
