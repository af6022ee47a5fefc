"""Encode reviews as sparse feature vectors over the dictionary terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsieve.operators.corpus import Corpus
from termsieve.operators.dictionary import DICTIONARY_SCHEMA, Dictionary
from termsieve.sources.versioned import VersionedTable

VECTOR_SCHEMA = "review_id bigint, category string, n_features int, indices array<int>"


def save_with_dictionary(
    df: DataFrame, dictionary: Dictionary, base_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Write ``df`` to ``table_name`` under ``base_dir``, along with its dictionary.

    Both tables get the same version. The dictionary is written first, so every version of the
    data has a matching dictionary.
    """
    table = VersionedTable(df.sparkSession, f"{base_dir}/{table_name}", schema)
    version = table.next_version()
    _get_dictionary_table(df.sparkSession, base_dir).replace(
        dictionary.terms.rows, version
    )
    return table.replace(df, version)


def load_with_dictionary(
    spark: SparkSession, base_dir: str, table_name: str, schema: str
) -> tuple[DataFrame, Dictionary]:
    """Load the latest table and matching dictionary written by ``save_with_dictionary``."""
    table = VersionedTable(spark, f"{base_dir}/{table_name}", schema)
    version = table.version()
    if version is None:
        raise FileNotFoundError(f"{table.path} holds no finished write")
    return table.read(version), Dictionary(
        _get_dictionary_table(spark, base_dir).read(version)
    )


def build_presence_vectors(
    corpus: Corpus, dictionary: Dictionary, *columns: str
) -> DataFrame:
    """Return ``columns`` and each review's dictionary term ``indices``; all ``values`` are 1."""
    return dictionary.encode(corpus.words().select(*columns, "words"), "words")


def export_vectors(corpus: Corpus, dictionary: Dictionary, base_dir: str) -> DataFrame:
    """Write each review's presence vector along with the dictionary, and return the vectors."""
    vectors = build_presence_vectors(corpus, dictionary, "review_id", "category")
    vectors = vectors.withColumn("n_features", F.lit(dictionary.size))
    return save_with_dictionary(vectors, dictionary, base_dir, "vectors", VECTOR_SCHEMA)


def load_vectors(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Dictionary]:
    """Load the vectors and dictionary written by ``export_vectors``."""
    return load_with_dictionary(spark, base_dir, "vectors", VECTOR_SCHEMA)


def build_tfidf_rows(corpus: Corpus, dictionary: Dictionary) -> DataFrame:
    """Return the count ``tf`` and TF-IDF ``weight`` of each dictionary ``term`` in each review.

    The weights are ``tf * (1 + ln(N / n_t))``, L2-normalized per ``review_id``. The dictionary
    must have been selected from ``corpus``.
    """
    tokens = corpus.tokens(corpus.min_length).select("review_id", "tokens")
    entry = F.inline(F.arrays_zip("indices", "values")).alias("term_index", "raw")
    return (
        _with_idf(dictionary)
        .encode(tokens, "tokens", weight="idf")
        .withColumn("length", _l2_norm())
        .select("review_id", "length", entry)
        .join(dictionary.terms.for_join("term_index", "term", _idf()), "term_index")
        .select(
            "review_id",
            "term",
            F.rint(F.col("raw") / F.col("idf")).cast("bigint").alias("tf"),
            (F.col("raw") / F.col("length")).alias("weight"),
        )
    )


def build_tfidf_vectors(
    corpus: Corpus, dictionary: Dictionary, *columns: str
) -> DataFrame:
    """Return ``columns`` and each review's TF-IDF vector as ``indices`` and ``values``.

    The weights are the same as in ``build_tfidf_rows``.
    """
    tokens = corpus.tokens(corpus.min_length).select(*columns, "tokens")
    raw_vectors = _with_idf(dictionary).encode(tokens, "tokens", weight="idf")
    norms = F.array_repeat(_l2_norm(), F.size("values"))
    return raw_vectors.withColumn(
        "values", F.zip_with("values", norms, lambda x, norm: x / norm)
    )


def _l2_norm() -> Column:
    return F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))


def _idf() -> Column:
    return (1 + F.ln(F.col("n_docs") / F.col("n_t"))).alias("idf")


def _with_idf(dictionary: Dictionary) -> Dictionary:
    return Dictionary(dictionary.terms.rows.select("term", "term_index", _idf()))


def _get_dictionary_table(spark: SparkSession, base_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{base_dir}/dictionary", DICTIONARY_SCHEMA)
