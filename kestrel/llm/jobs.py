"""The operators of this package applied to the tables of a folder.

Each job takes a session and the folder that holds ``<table>.parquet`` and
returns a DataFrame with one row per document, vector, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (alignment, chat, files, knn, mixing, neardup_vectors, overlap, pieces, quality, token_files,
                         toxicity, vectors, warc)
from kestrel.llm.words import held_out
from kestrel.operators.materialize import materialize
from kestrel.sources.tables import load_table


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times all documents takes from each of them."""
    docs = mixing.measured(load_table(spark, tables_dir, "documents")).select("doc_id", "mix")
    mixed = mixing.mix_sources(materialize(docs, "measured"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def encode_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and of the text decoded from them.

    ``model_file`` is the 32k piece model in ``TOKENIZER_DIR`` unless given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = pieces.encode_texts(load_table(spark, tables_dir, "documents"), model_file)
    listed = F.concat_ws(",", F.col("piece_ids").cast("array<string>"))
    return docs.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                       F.sha2(listed, 256).alias("ids_sha256"),
                       F.sha2(pieces.decoded(F.col("piece_ids"), model_file), 256)
                       .alias("decoded_sha256"))


def align_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None,
                 piece_file: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers cover its text.

    The files are the ranks of the 50k byte tokenizer and the 32k piece model in ``TOKENIZER_DIR`` unless given.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    aligned = alignment.align_tokens(load_table(spark, tables_dir, "documents"),
                                     rank_file or os.path.join(folder, "byte_bpe_50k.tiktoken"),
                                     piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back from them."""
    archives = warc.write_archives(load_table(spark, tables_dir, "pages"),
                                   files.shared_folder(spark, "warc"))
    return warc.read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def write_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None,
                      end_id: int = 2) -> DataFrame:
    """Write all documents as token ids and list the documents read back from the files.

    ``tokenizer_file`` is the 49k word tokenizer in ``TOKENIZER_DIR`` unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    written = token_files.write_tokens(load_table(spark, tables_dir, "documents"), tokenizer_file,
                                       files.shared_folder(spark, "tokens"), end_id)
    return token_files.read_tokens(written).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"),
        token_files.crc32(F.col("ids")).alias("ids_crc32"))


def format_chats(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Format conversations for training and list what is read back from the result.

    ``tokenizer_file`` is the 50k byte tokenizer in ``TOKENIZER_DIR`` unless given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat.conversation_digests(chat.format_conversations(turns, tokenizer_file), tokenizer_file)


def _scored(docs: DataFrame, left_out: tuple[int, int], threshold: float) -> DataFrame:
    return docs.select("doc_id", held_out(F.col("doc_id"), *left_out).alias("held_out"), "score",
                       (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str, left_out: tuple[int, int] = (4, 2),
                   threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of those left out.

    ``left_out`` is (divisor, remainder) of the CRC-32 of doc_id as text.
    """
    docs = load_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, load_table(spark, tables_dir, "labels"), left_out=left_out)
    return _scored(toxicity.with_score(docs, model), left_out, threshold)


def score_quality(spark: SparkSession, tables_dir: str, left_out: tuple[int, int] = (3, 1),
                  threshold: float = 0.5) -> DataFrame:
    """Quality of every document by a model that never saw the labels of those left out.

    ``left_out`` is (divisor, remainder) of the CRC-32 of doc_id as text.
    """
    docs = load_table(spark, tables_dir, "documents")
    model = quality.fit(docs, load_table(spark, tables_dir, "labels"), left_out=left_out)
    return _scored(quality.with_score(docs, model), left_out, threshold)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by word shingles that it shares with others."""
    return overlap.near_duplicates(load_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every ``every``-th vector with all others.

    Components are compared as whole 256ths.
    """
    found = vectors.usable(load_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    data = found.select(F.col("vec_id").alias("id"),
                        F.transform("embedding", lambda x: F.floor(256 * x).cast("double")).alias("vector"))
    best = knn.top_k(data.where(F.col("id") % every == 0), data, k, whole=True)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str, cosine: float = 0.93) -> DataFrame:
    """Links and group of every vector among those of its label."""
    embeddings = load_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return neardup_vectors.near_duplicates(embeddings, cosine).withColumnRenamed("id", "vec_id")
