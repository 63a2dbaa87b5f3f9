"""From raw documents to training tokens in five stages.

Each stage works on what its predecessor kept: documents of low quality go, one
of each group of near-duplicates stays, private values become pseudonyms,
sources are mixed to target weights, and texts are encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.llm.bpe import encode_texts
from kegline.llm.mixing import cycled_weights, mix_sources
from kegline.llm.ngram_join import BROADCAST_ROWS, near_duplicates
from kegline.llm.pseudonyms import pseudonymize
from kegline.llm.queries import pseudonym_key
from kegline.llm.quality_votes import judge
from kegline.operators.joins import join_small
from kegline.sources.lake import stored
from kegline.sources.tables import read_table


def _named(docs: DataFrame) -> DataFrame:
    """Each row as (row, doc): its id and all its columns. Where ids are missing or
    shared, rows are named by id and text instead, so only equal ones share a name."""
    n = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    name = F.col("doc_id").cast("long") if n["rows"] == n["ids"] else F.xxhash64("doc_id", "text")
    return docs.select(name.alias("row"), F.struct("*").alias("doc"))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "doc.text")


def _without(rows: DataFrame, names: DataFrame) -> DataFrame:
    """``rows`` without those of ``names`` (row)."""
    return join_small(rows, stored(names.select("row").distinct(), "pipeline"), "row", "left_anti", BROADCAST_ROWS)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by the votes of all quality rules."""
    rows = _named(docs)
    return _without(rows, judge(_texts(rows)).where("quality < 0.5").select(F.col("doc_id").alias("row"))).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and all
    without words. One without an id stays only if its whole group has none."""
    rows = _named(docs)
    groups = stored(near_duplicates(_texts(rows)).where("n_shingles > 0").select("component_id", F.col("doc_id").alias("row")), "pipeline")
    copies = groups.where("component_id < row").distinct()
    members = stored(copies.union(copies.select("component_id", F.col("component_id").alias("row")).distinct()), "pipeline")
    members = join_small(rows.select("row", "doc.doc_id"), members, "row", max_rows=BROADCAST_ROWS)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    members = stored(members.groupBy("component_id", "row").agg(F.min(order).alias("order")), "pipeline")
    first = members.groupBy("component_id").agg(F.min("order")["row"].alias("first"))
    kept = _without(rows, members.join(first, "component_id").where("row != first"))
    repeated = stored(groups.groupBy("row").count().where("count > 1").select("row"), "pipeline")
    if not repeated.isEmpty():  # equal rows share a name, so one of each is taken
        kept = _without(kept, repeated).union(join_small(kept, repeated, "row", "left_semi", BROADCAST_ROWS).dropDuplicates(["row"]))
    return kept.select("doc.*")


def pseudonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of private values."""
    new = pseudonymize(docs, pseudonym_key())
    return new.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else new


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    taken = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "text", "source"), cycled_weights(docs))
    return taken.select(F.explode(F.array_repeat("doc", F.col("mix.copies").cast("int"))).alias("doc")).select("doc.*")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text under the word vocabulary in ``TOKENIZER_DIR``."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("n-gram Jaccard join", one_of_each),
    ("private values", pseudonymous),
    ("source mixing", mixed),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; each stage's result is stored."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
