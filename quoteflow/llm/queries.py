"""Jobs over a folder of tables; each takes ``(spark, data_dir)`` and returns one row for each input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.byte_pairs import decode_ids, encode_texts, read_ranks
from quoteflow.llm.collocations import collocations
from quoteflow.llm.mixing import mix_sources, tempered_weights
from quoteflow.llm.personal_data import find_personal_data
from quoteflow.llm.personal_data import spans_text as personal_spans_text
from quoteflow.llm.quality_rules import fit_quality, score_quality
from quoteflow.llm.repeated_passages import remove_repeated_passages
from quoteflow.llm.secrets import KINDS, character_model, find_secrets, labelled_strings, spans_text
from quoteflow.llm.shingle_join import similar_groups
from quoteflow.llm.toxic_passages import fit_toxicity, score_toxicity
from quoteflow.llm.vector_links import linked_vectors
from quoteflow.llm.warc import capture_records, normalise_archives, read_archives, write_streams
from quoteflow.session import new_work_dir
from quoteflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth whose labels no classifier may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document, learned from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = fit_toxicity(documents, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document, learned from the labels that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = fit_quality(documents, _table(spark, data_dir, "labels").filter(~held_out()))
    scored = score_quality(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once 50-word passages of earlier documents are cut."""
    cut = remove_repeated_passages(_table(spark, data_dir, "documents"), window=50)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among those that share 85 % of their four-word shingles."""
    return similar_groups(_table(spark, data_dir, "documents"), shingle=4, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and group of each embedding among those with a cosine of at least 0.9."""
    return linked_vectors(_table(spark, data_dir, "embeddings"), cosine=0.9)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, give each record its own gzip member, and read the archives back."""
    root = new_work_dir(spark, "archives")
    write_streams(capture_records(_table(spark, data_dir, "pages"), date="2025-01-01T00:00:00Z"), f"{root}/streams")
    normalise_archives(spark, f"{root}/streams", f"{root}/records")
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")
    return read_archives(spark, f"{root}/records").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture that tempers the sources' sizes with their square root."""
    documents = _table(spark, data_dir, "documents").withColumn("n_chars", F.char_length("text"))
    return mix_sources(documents, tempered_weights(documents))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the secrets in each document."""
    documents = _table(spark, data_dir, "documents")
    model = character_model(labelled_strings(documents))
    found = documents.select("doc_id", find_secrets(F.col("text"), model).alias("spans")).withColumn(
        "base", F.filter("spans", lambda x: x["rank"] < KINDS.index("random")))
    count = lambda kind: F.size(F.filter("base", lambda x: x["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def token_ids(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them.

    ``ranks`` names a ``.tiktoken`` file; by default the multilingual one in the folder ``TOKENIZER_DIR``.
    """
    loaded = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), loaded)
    return decode_ids(encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids"), loaded).select(
        "doc_id", "n_tokens", F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two to four words in each language whose parts stand together most often."""
    return collocations(_table(spark, data_dir, "documents"), least=30, longest=4, top=2000)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and place of the personal data in each document."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda x: x["kind"].isin(*base))
    return found.select("doc_id", *map(count, base), F.sha2(personal_spans_text(known), 256).alias("base_sha256"),
                        personal_spans_text(F.col("spans")).alias("spans"))
