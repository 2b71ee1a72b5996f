"""Jobs that apply the operators to the stored tables ``documents``, ``pages``, ``conversations`` and so on.

Each takes the session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkveil.llm.collocations import collocations
from sparkveil.llm.decontamination import benchmark_matches
from sparkveil.llm.embedding_join import near_duplicate_vectors
from sparkveil.llm.mixing import mix_sources
from sparkveil.llm.page_text import main_texts
from sparkveil.llm.periodic_runs import collapse_runs, longest_run
from sparkveil.llm.personal_data import KINDS, find_personal_data
from sparkveil.llm.quality import quality_scores
from sparkveil.llm.repeated_passages import without_repeats
from sparkveil.llm.secret_scan import BASE_KINDS, PATTERNS, with_secrets
from sparkveil.llm.simhash import simhash_components
from sparkveil.llm.url_filter import judge_urls
from sparkveil.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, in hexadecimal, and its group of near copies."""
    found = simhash_components(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage's place and how much of it is there."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chances of being poor or toxic, and whether to keep it."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def span_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, a digest of their spans, and all spans."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = list(PATTERNS)
    base = F.filter("secrets", lambda s: s.kind < len(BASE_KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kinds.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(span_text(base, kinds), 256).alias("base_sha256"), span_text(F.col("secrets"), kinds).alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix as ``doc_id, source, pass, mix_order``, with no source used more than twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=2.0).drop("text")


#: Host, path and verdict of each rule that pages are judged by.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of links at a cosine of 0.95 or more, its group, and whether it stands for the group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host and path, the rule that decides, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page, with its length."""
    texts = main_texts(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of each document: counts by form, a digest of those spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.kind < 4)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_text(base, list(KINDS)), 256).alias("base_sha256"), span_text(F.col("spans"), list(KINDS)).alias("spans")
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its longest run, and digests of all runs and of the text without their repeats."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("longest", longest_run("runs"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of 200 bytes and more that stand elsewhere too, and a digest of the rest."""
    found = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), length=200)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
