"""Corpus jobs over a folder of landed tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.embedding_links import link_embeddings
from reelhouse.llm.language_field import fit_language_field, language_predictor, sample_examples
from reelhouse.llm.lexicon_fingerprints import fingerprint_documents
from reelhouse.llm.license_scan import scan_licenses
from reelhouse.llm.line_quality import judge_documents
from reelhouse.llm.page_wrappers import extract_articles
from reelhouse.llm.phrase_mining import mine_collocations
from reelhouse.llm.shingle_join import link_documents
from reelhouse.llm.source_mix import mix_sources, text_quality, word_count
from reelhouse.llm.storage import cut_lineage
from reelhouse.llm.token_codec import codec_digests
from reelhouse.llm.token_counts import token_counter
from reelhouse.llm.toxicity_network import fit_toxicity, sample_labelled, toxicity_scorer
from reelhouse.llm.vector_codes import compress_vectors

CONTEXT_TOKENS = 512
# Rows that the classifiers are fitted on at most: texts for languages, toxic texts for toxicity (six times as many others).
LANGUAGE_EXAMPLES = 800
TOXIC_EXAMPLES = 500
TOXIC_FROM = 0.7
# Texts whose words are labelled with less certainty than this on average are in no language that was learned.
CERTAIN_FROM = 0.6


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    tokens = token_counter(spark)
    return (documents(spark, folder)
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    tokens(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def round_trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of the ids and of the decoded text."""
    digests = codec_digests(spark)
    return documents(spark, folder).select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weights 5, 2 and 1 takes."""
    text = F.col("text")
    sized = cut_lineage(documents(spark, folder)
                        .select("doc_id", "source", word_count(text).alias("words"), text_quality(text).alias("quality")))
    return (mix_sources(sized, F.col("words"), F.col("quality"), weights=(5, 2, 1), share=1.5, max_epochs=2)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def link_stored_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and which vector of each component stays."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.95)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def learn_languages(spark: SparkSession, folder: str) -> Callable[[Column], Column]:
    """A language predictor fitted on documents outside the held-out quarter."""
    examples = sample_examples(documents(spark, folder).where(_fold(4) != 2), "lang", LANGUAGE_EXAMPLES)
    return language_predictor(spark, fit_language_field(examples))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    predict = learn_languages(spark, folder)
    return (documents(spark, folder).select("doc_id", (_fold(4) == 2).alias("held_out"), predict(F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))


def learn_toxicity(spark: SparkSession, folder: str) -> Callable[[Column], Column]:
    """A toxicity scorer fitted on labelled documents outside the held-out third."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(_fold(3) != 1)
    return toxicity_scorer(spark, fit_toxicity(sample_labelled(documents(spark, folder), labels, TOXIC_EXAMPLES)))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document; a third of them is held out from learning."""
    score = learn_toxicity(spark, folder)
    return (documents(spark, folder).select("doc_id", (_fold(3) == 1).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose word shingles have a Jaccard similarity of 0.75 or more, as components."""
    return link_documents(documents(spark, folder), hundredths=75)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return (extract_articles(spark.read.parquet(f"{folder}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))


def fingerprint_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprint_documents(documents(spark, folder))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents."""
    return scan_licenses(documents(spark, folder))


def compress_stored_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, with the error of the vector and of its label."""
    return compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of two to four words in each language."""
    return mine_collocations(documents(spark, folder))


def judge_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text and whether it is kept."""
    return judge_documents(documents(spark, folder))
