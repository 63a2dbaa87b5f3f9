"""The operators with their production settings, as jobs over the stored tables."""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm.bpe import encode_texts
from kegline.llm.embedding_links import linked_vectors
from kegline.llm.licenses import find_licenses
from kegline.llm.mixing import cycled_weights, mix_sources
from kegline.llm.nearest import nearest_neighbours
from kegline.llm.ngram_join import near_duplicates
from kegline.llm.pseudonyms import pseudonymize
from kegline.llm.quality_votes import judge
from kegline.llm.token_counts import count_tokens
from kegline.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 or more of their 3-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources weighted 5, 2, 1 in turn takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, cycled_weights(docs)).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies"
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Documents kept by learnt quality votes, after a base check of length and repetition."""
    judged = judge(read_table(spark, root, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Lines of documents that state a license."""
    return find_licenses(read_table(spark, root, "documents"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def pseudonym_key() -> str:
    """The secret in ``PSEUDONYM_KEY``. Without one, a new key each time: values then stay
    linked within a result, but not from one to the next."""
    return os.environ.get("PSEUDONYM_KEY") or token_hex(32)


def pseudonymous_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with pseudonyms in place of private values."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(), "n_replaced")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Vectors of one label with a cosine similarity of 0.93 or more; the first of each group is kept."""
    linked = linked_vectors(read_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's tokens and decoded text under the word vocabulary in ``TOKENIZER_DIR``."""
    docs = read_table(spark, root, "documents")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), digests=True)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
