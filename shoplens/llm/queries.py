"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import benchmark_overlap as overlap
from shoplens.llm import credentials, host_quality, licences, merkle, mixing, ngram_join, ngram_scores, page_text, sharding, token_store, toxicity, vector_codes
from shoplens.llm.common import stored


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of abuse for every document, learned from the labelled ones."""
    docs = table(spark, root, "documents")
    model = toxicity.train_severity(docs, table(spark, root, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).drop("text")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix 150% of the corpus, sources weighing 3, 1, 2 in turn, and list what the mix takes of each document, and where to.

    ``taken`` counts the words of the document's copies in the mix, which are whole; ``copies`` holds the shard, words and slot of each.
    """
    docs = table(spark, root, "documents").select("doc_id", "source", "text", F.xxhash64("text").alias("digest"))
    plan = stored(mixing.mix_plan(docs, columns=["doc_id", "digest"]).withColumn("nr", F.monotonically_increasing_id()), "mix_plan")
    mix = mixing.placed_documents(plan, ["nr"], text_col="digest")
    places = mix.groupBy(F.col("row.nr").alias("nr")).agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places"))
    found = F.coalesce("places", F.expr("cast(array() as array<struct<shard:int,slot:bigint>>)"))
    return plan.drop("copies", "taken").join(places, "nr", "left").withColumn("places", found).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"),
        F.transform("places", lambda p: F.struct(p["shard"].alias("shard"), F.col("size").alias("words"), p["slot"].alias("slot"))).alias("copies"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into 24 shuffled shards and list where each one went.

    ``grown_shard`` is the shard it would be in if there were one more.
    """
    seed, shards = 7, 24
    written = sharding.shard_documents(table(spark, root, "documents").select("doc_id", "text"), shards, seed=seed)
    text, key = F.col("row.text"), F.col("row.doc_id")
    return written.select(
        key.alias("doc_id"), "size", F.crc32(F.encode(F.coalesce(text, F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(key, shards + 1, seed).alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    hits = overlap.benchmark_hits(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")


def host_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it, and its source, pass the rules."""
    return host_quality.host_quality(table(spark, root, "documents"))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with its family."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return licences.find_licences(docs, licences.train(docs))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents are linked to it."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return ngram_join.link_documents(docs).select("doc_id", "class_id", "links", "is_first")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, write the ids in order of doc_id, and describe what the written files hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    blocks = token_store.write_tokens(table(spark, root, "documents"), path, end_id=2)
    return token_store.read_tokens(blocks, lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),), "ids_crc32 long")


def credential_findings(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has credentials, by fixed patterns and by learned formats."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = credentials.find_credentials(docs, credentials.learn_formats(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("findings", lambda s: s["base"])
    counts = [F.size(F.filter("findings", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in credentials.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle leaf, roots and proof for every document, and whether the proof holds after a mock change.

    The change sets the text's letters A-Z in lower case in about a third of the documents, so a
    reader sees that changed documents, and no others, are found out.
    """
    docs = table(spark, root, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changes = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*fields, F.col("text")).alias("leaf"),
                         F.when(changes, merkle.row_digest(*fields, F.translate("text", upper, upper.lower()))).alias("changed"))
    folded = merkle.fold(F.coalesce("row.changed", "row.leaf"), F.col("path"))
    return merkle.prove(leaves, "leaf", "lang", ["doc_id"]).withColumn("folded_root", folded).select(
        "row.doc_id", "row.leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of eight bytes, with the error the code makes, also in sum over its label."""
    coded, codebooks = vector_codes.compress_vectors(table(spark, root, "embeddings"))
    numbers = ",".join(map(str, codebooks.entries.reshape(-1).tolist()))
    by_label = coded.groupBy(F.col("row.label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("row.label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"))


def held_out_of(key: str) -> Column:
    """True for about every fifth id; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by a model of word pairs and by word counts, learned from four documents in five."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = ngram_scores.learn(docs.where(~held_out_of("doc_id")))
    scored = ngram_scores.score_texts(docs, model).select("row.doc_id", "row.text", "n_tokens", "score")
    return ngram_scores.add_word_scores(scored, model).select(
        "row.doc_id", held_out_of("row.doc_id").alias("held_out"), "row.n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("word_score").alias("base_score"), "row.score")
