"""One ready-made job per operator, each over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import alignment, bpe, packing, pages, passages, quality, ranked_bpe, simhash, syncmers, toxicity, wavelet
from tablekit.llm.tokens import default_tokenizer, tokenizer_path
from tablekit.runtime import fresh_path, prepare_session
from tablekit.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare_session(spark), data_dir, "documents")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group it belongs to."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected severity and grade, and whether it is toxic."""
    docs = _documents(spark, data_dir)
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return toxicity.grade(docs, model, "doc_id").select("row.doc_id", "expected_severity", "grade", "toxic")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document an earlier one holds already, and what stays."""
    cut = passages.remove_repeats(_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of up to 1024 ids, one per piece of a document."""
    pieces = packing.pack(_documents(spark, data_dir), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = pages.main_text(read_table(prepare_session(spark), data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints recognise a document half of which was replaced."""
    return syncmers.compare_edited(_documents(spark, data_dir))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(_documents(spark, data_dir), default_tokenizer())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it is kept."""
    return quality.judged(_documents(spark, data_dir), "doc_id").select("row.doc_id", "*").drop("row")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to compressed shards and describe each document as
    read back from them."""
    path = fresh_path(spark, "token-files")
    wavelet.write_shards(_documents(spark, data_dir), path, default_tokenizer())
    return wavelet.read_documents(spark, path)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids by a rank file and of the bytes decoded from them."""
    coded = ranked_bpe.encode_and_decode(_documents(spark, data_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far two tokenizers cut each document alike, and how usual the pairs of
    tokens are that end together."""
    files = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    aligned = alignment.align(_documents(spark, data_dir), *files)
    scores = alignment.link_scores(aligned, alignment.linked_pairs(aligned))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return scores.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
