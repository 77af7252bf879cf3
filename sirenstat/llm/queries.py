"""The operators of this package applied to whole tables under one folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenstat.llm import (decontamination, fingerprints, graph_search, line_alignment, packing, quality, secret_tags, shingle_join,
                           suffix_tree, token_alignment, token_files, warc)
from sirenstat.sources.storage import output_path

END_ID = 2
LABELLED_ROWS = 6000


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Fold of a document: checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per pair."""
    return decontamination.find_contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC records, read them back and describe each."""
    path = output_path(spark, "archives", uuid.uuid4().hex)
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    return line_alignment.remove_shared_passages(_table(spark, root, "documents")).select("doc_id", "text", "removed_words")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id of its near-duplicate group."""
    return shingle_join.shingle_groups(_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id", "set_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, root, "embeddings")
    return graph_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; every tenth is held out."""
    docs = _table(spark, root, "documents")
    scored = suffix_tree.score_texts(docs, docs.where(F.coalesce(_fold(10), F.lit(1)) != 0))
    return scored.select("doc_id", (F.coalesce(_fold(10), F.lit(1)) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and check what is read back."""
    path = output_path(spark, "tokens", uuid.uuid4().hex)
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 4096 ids beside similar ones."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of all documents, counted by kind and listed."""
    docs = _table(spark, root, "documents")
    found = secret_tags.find_secrets(docs, secret_tags.train_field(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = listed(F.filter("spans", lambda s: s.kind != "tagged"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def fingerprint_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its
    group of similar fingerprints."""
    return fingerprints.fingerprint_groups(_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual
    the links between them are in all documents."""
    aligned = token_alignment.align_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def _quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality.QualityModel:
    """Fitted on at most ``LABELLED_ROWS`` labelled documents outside the
    held-out third."""
    labels = (_table(spark, root, "labels").where("quality is not null").where(_fold(3) != 1).groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id")).limit(LABELLED_ROWS))
    return quality.train_quality(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), LABELLED_ROWS)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is of good quality, for all documents."""
    docs = _table(spark, root, "documents")
    scored = quality.score_quality(docs.select("doc_id", "text"), _quality_model(spark, docs, root))
    return scored.select("doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.score_quality(docs, _quality_model(spark, docs, root)).where("score >= 0.5").select(*docs.columns)


def _with_length(docs: DataFrame, changed: Column) -> DataFrame:
    """Keep ``n_chars``, where there is one, true to a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))


def drop_shared_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of earlier ones; what is left without any
    word goes."""
    cut = _with_length(line_alignment.remove_shared_passages(docs), F.col("removed_words") > 0)
    return cut.where((F.col("removed_words") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]")).select(*docs.columns)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates: the smallest id (null comes
    last), then the smallest hash of id and text. Rows without words stay."""
    keyed = docs.withColumn("__key", F.xxhash64("doc_id", "text"))
    groups = shingle_join.shingle_groups(keyed.select(F.col("__key").alias("doc_id"), "text")).select(F.col("doc_id").alias("__key"), "group_id").distinct()
    first = (groups.where("group_id is not null").join(keyed.select("__key", "doc_id").distinct(), "__key")
             .groupBy("group_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__key")).alias("first")))
    kept = first.select("first.__key", F.lit(True).alias("__once")).union(groups.where("group_id is null").select("__key", F.lit(False)))
    row = F.when(F.col("__once"), F.lit(-1)).otherwise(F.monotonically_increasing_id())
    return keyed.join(kept, "__key").withColumn("__row", row).dropDuplicates(["__key", "__row"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return decontamination.remove_contaminated(docs, _table(spark, root, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents as training windows of token ids."""
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), END_ID)
