"""The indexed term dictionary, used to encode reviews as sparse vectors."""

from __future__ import annotations

from functools import cached_property

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from termsieve.operators.joins import SideTable, with_row_ids
from termsieve.operators.selection import merge_selections

DICTIONARY_SCHEMA = "term string, term_index int"

_VECTOR_FIELDS = ("indices", "values")
_VECTOR_TYPE = "struct<indices: array<int>, values: array<double>>"


class Dictionary:
    """A classifier's vocabulary: materialized rows of ``term`` and a zero-based ``term_index``."""

    def __init__(self, terms: DataFrame) -> None:
        self.terms = SideTable(terms, is_stored=True)

    @classmethod
    def of_selection(cls, selection: DataFrame) -> Dictionary:
        """Build a dictionary from the distinct selected terms, indexed in code-point order."""
        return cls(merge_selections(selection))

    @property
    def size(self) -> int:
        """The number of terms."""
        return self.terms.n_rows

    def encode(
        self, df: DataFrame, tokens_col: str, weight: str | None = None
    ) -> DataFrame:
        """Replace the array column ``tokens_col`` with the arrays ``indices`` and ``values``.

        ``indices`` is sorted ascending; ``values`` holds term frequencies, multiplied by the
        dictionary's ``weight`` column if given. A dictionary that is small enough to broadcast is
        applied map-side. A larger one is joined, which shuffles ``df``.
        """
        other_cols = [column for column in df.columns if column != tokens_col]
        if self.size == 0:
            encoded = df.withColumn("_vector", F.lit(None).cast(_VECTOR_TYPE))
        elif self.terms.is_small:
            vectors = self._vectorize_in_place(df, tokens_col, weight)
            encoded = vectors.withColumn("_vector", F.unwrap_udt("features"))
        else:
            encoded = self._encode_by_join(df, tokens_col, weight)
        arrays = (
            F.coalesce(f"_vector.{name}", F.array()).alias(name)
            for name in _VECTOR_FIELDS
        )
        return encoded.select(*other_cols, *arrays)

    def vectorize(
        self, df: DataFrame, tokens_col: str, weight: str | None = None
    ) -> DataFrame:
        """Encode tokens as in ``encode``, but into a single MLlib vector column ``features``."""
        if self.terms.is_small:
            return self._vectorize_in_place(df, tokens_col, weight)
        # Parsing JSON is the only built-in way to construct a sparse vector from its fields.
        fields = F.struct(
            F.lit(0).alias("type"), F.lit(self.size).alias("size"), *_VECTOR_FIELDS
        )
        vector = F.from_json(F.to_json(F.array(fields)), ArrayType(VectorUDT()))[0]
        encoded = self.encode(df, tokens_col, weight)
        return encoded.withColumn("features", vector).drop(*_VECTOR_FIELDS)

    def _vectorize_in_place(
        self, df: DataFrame, tokens_col: str, weight: str | None
    ) -> DataFrame:
        vectors = self._vectorizer.transform(
            df.withColumnRenamed(tokens_col, "_tokens")
        )
        if weight is None:
            return vectors.withColumnRenamed("_counts", "features").drop("_tokens")
        weights = Vectors.dense(self._entries[weight].to_pylist())
        scaler = ElementwiseProduct(
            scalingVec=weights, inputCol="_counts", outputCol="features"
        )
        return scaler.transform(vectors).drop("_tokens", "_counts")

    @cached_property
    def _entries(self) -> pa.Table:
        return self.terms.in_memory().sort_by("term_index")

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        vocabulary = self._entries["term"].to_pylist()
        return CountVectorizerModel.from_vocabulary(vocabulary, "_tokens", "_counts")

    def _encode_by_join(
        self, df: DataFrame, tokens_col: str, weight: str | None
    ) -> DataFrame:
        df_with_ids = with_row_ids(df, "_row")
        value = F.count("*") * (F.first(weight) if weight else F.lit(1.0))
        entries = F.sort_array(F.collect_list(F.struct("term_index", "value")))
        vector = F.struct(entries["term_index"], entries["value"]).cast(_VECTOR_TYPE)
        vectors = (
            df_with_ids.select("_row", F.explode(tokens_col).alias("term"))
            .join(self.terms.rows, "term")
            .groupBy("_row", "term_index")
            .agg(value.alias("value"))
            .groupBy("_row")
            .agg(vector.alias("_vector"))
        )
        return df_with_ids.join(vectors, "_row", "left")
