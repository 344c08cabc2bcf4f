"""The corpus operators applied to the tables of one folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (decontaminate, exact_topk, lexical_search, license_scan, line_dedup, mixing, ordinal_quality,
                        packing, secret_scan, shingle_join, url_reputation, vector_clusters, warc)
from strata.llm.common import stored

URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block")]
# Names below these belong to separate owners.
SHARED_SUFFIXES = ["example.com", "example.org", "example.net"]

SECRET_RULES = [
    secret_scan.Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    secret_scan.Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    secret_scan.Rule("hex", r"[0-9a-f]+", 0, 24),
    secret_scan.Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    secret_scan.Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    secret_scan.Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    secret_scan.Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
BASE_SECRETS = ["assign", "access", "hex"]

CLEAN = 2
SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary for packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    The number that ends a page's path is the id of the document taken from
    it, whose labels tell whether the page turned out bad (poor or toxic).
    """
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    labels = table(spark, sf_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    doc_id = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
    outcomes = pages.select("url", F.when(doc_id != "", doc_id).cast("long").alias("doc_id")).join(labels, "doc_id")
    return url_reputation.judge_urls(pages, outcomes.select("url", "bad"), URL_RULES, SHARED_SUFFIXES)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the secrets of every document and list where they are."""
    found = secret_scan.scan_secrets(table(spark, sf_dir, "documents"), SECRET_RULES)
    base = F.filter("secrets", lambda s: s["kind"].isin(BASE_SECRETS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind))

    return found.select(
        "doc_id",
        *[number(kind).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return shingle_join.near_duplicate_groups(table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others.

    Components are scaled to whole numbers first, which makes scores exact.
    """
    scaled = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double"))))
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", scaled.alias("embedding"))
    return exact_topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences for training."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_file(), END_OF_TEXT, SEQUENCE_TOKENS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, and describe each record as read back from the archives."""
    read = warc.read_records(warc.archive_pages(table(spark, sf_dir, "pages")))
    rows = read.select("page_id", F.length("payload").cast("long").alias("payload_bytes"), "payload_digest",
                       "record_type", "refers_to")
    return warc.with_payload_size(rows)


def ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels as grades: 0 for toxic text, 1 for junk, 2 for clean prose."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return table(spark, sf_dir, "labels").select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is probably clean prose."""
    documents = table(spark, sf_dir, "documents")
    grade = ordinal_quality.grader(ordinal_quality.fit_quality(documents, ratings(spark, sf_dir)), CLEAN)
    return (documents.select("doc_id", grade("text").alias("g"))
            .select("doc_id", "g.expected_grade", "g.probability", (F.col("g.probability") >= 0.5).alias("keep")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place where a document repeats an item of the benchmark."""
    return decontaminate.find_benchmark_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, give or take a few words."""
    return line_dedup.remove_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents, by family."""
    return license_scan.find_licenses(table(spark, sf_dir, "documents"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by its words."""
    return lexical_search.best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), 10)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources, by their weights, takes from each document."""
    mix = mixing.copies_to_take(table(spark, sf_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, after three rounds, and how tight they are."""
    scaled = F.transform("embedding", lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(64 * x.cast("double"))))
    vectors = (table(spark, sf_dir, "embeddings").select("vec_id", scaled.alias("vector"))
               .where((F.size("vector") == 64) & F.forall("vector", lambda x: x.isNotNull())))
    found, centroids = vector_clusters.cluster_vectors(vectors, vector_clusters.hashed_choice(vectors, 16, seed=1), rounds=3)
    found = stored(found, "clusters")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r.cluster_inertia for r in spread)
    rows = [(r.cluster, r.cluster_inertia, total, ",".join(map(str, centroids[r.cluster]))) for r in spread]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return (found.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")))
