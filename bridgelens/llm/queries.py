"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgelens.llm import bpe, packing
from bridgelens.llm.documents import in_fold, read_table
from bridgelens.llm.exact_copies import find_exact_duplicates
from bridgelens.llm.hamming import find_nearest_codes, sign_code
from bridgelens.llm.language import fit_language_model
from bridgelens.llm.likelihood import fit_suffix_tree
from bridgelens.llm.near_copies import JaccardJoin
from bridgelens.llm.pieces import get_tokenizer_path
from bridgelens.llm.toxicity import fit_toxicity_model
from bridgelens.llm.urls import ALLOW, BLOCK, UrlRule, is_junk, classify_urls
from bridgelens.llm.warc_reader import describe_payloads, read_archives
from bridgelens.llm.warc_writer import write_archives
from bridgelens.scratch import scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on 5-word shingles."""
    return JaccardJoin(read_table(spark, sf_dir, "documents")).components()


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(2, 4)
    prediction = fit_language_model(documents.filter(~is_held_out)).predict("text")
    predictions = documents.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.select("doc_id", "held_out", "guess.*").withColumnRenamed(
        "language", "lang_pred"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its host's junk page ratio."""
    return classify_urls(
        read_table(spark, sf_dir, "pages"), is_junk(F.col("html")), URL_RULES
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a suffix tree trained on 6/7 of the documents."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(2, 7)
    scores = fit_suffix_tree(documents.filter(~is_held_out)).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a fifth of the labels."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        documents, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", is_held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and describe each record."""
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    return describe_payloads(read_archives(spark, archive_dir))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, sf_dir, "documents")
    return piece_layout(
        packing.pack_documents(documents, get_tokenizer_path("byte_bpe_50k.json"))
    )


def piece_layout(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their CRC-32 checksum."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 20th embedding by Hamming distance on sign bits."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code("embedding").alias("code"))
    return find_nearest_codes(codes, codes.filter(F.col("vec_id") % 20 == 0))
