"""Predefined reports that each apply one corpus operator to a full table of a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fivestack.llm import (
    bpe,
    language,
    licences,
    mixing,
    near_duplicates,
    quality,
    search,
    warc,
)
from fivestack.llm.tables import filter_training_rows, is_held_out, load
from fivestack.sources.scratch import materialize, new_scratch_path

QUERY_EVERY = 50


def quality_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split of the labels."""
    docs = load(spark, dataset, "documents")
    model = quality.fit_quality_model(
        docs, filter_training_rows(load(spark, dataset, "labels"))
    )
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's language with models fitted on the training split."""
    docs = load(spark, dataset, "documents")
    predictions = language.identify_languages(
        docs, language.fit_languages(filter_training_rows(docs))
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def source_mixture(spark: SparkSession, dataset: str) -> DataFrame:
    """Build a source-balanced training schedule with a token budget equal to the corpus size."""
    mixed = mixing.mix_sources(load(spark, dataset, "documents"))
    return mixed.select(
        "doc_id", "source", "n_tokens", "weight", "epoch", "block", "position"
    )


def token_digests(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary()
    encoded = bpe.encode(load(spark, dataset, "documents"), vocabulary, packed=True)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = search.quantise(load(spark, dataset, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors)


def archived_pages(spark: SparkSession, dataset: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(load(spark, dataset, "pages"), archive_dir)
    index = warc.scan_archives(spark, archive_dir).select(
        "page_id",
        "record_id",
        "refers_to_id",
        "record_type",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    inherited_cols = ["payload_bytes", "payload_digest"]
    resolved = warc.resolve_revisits(materialize(index, "index"), inherited_cols)
    return resolved.select("page_id", *inherited_cols, "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = load(spark, dataset, "documents")
    return near_duplicates.near_duplicate_groups(docs, shingle_words=2)


def licence_labels(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the positions of licence names and the detected licence labels for each document."""
    scanned = licences.scan_licences(load(spark, dataset, "documents"))
    findings = F.col("findings")
    phrase_matches = F.filter(findings, lambda finding: finding["is_phrase"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.array_size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        licences.join_labels(phrase_matches).alias("base_labels"),
        licences.join_labels(findings).alias("labels"),
        F.coalesce(F.array_max(findings["coverage"]), F.lit(0.0)).alias("score"),
    )
