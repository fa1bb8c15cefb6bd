"""Encode numeric and categorical columns as indexed features, with a layout that can be saved."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions.numbers import finite_or_null
from downrange.functions.text import column
from downrange.operators.joins import skew_aware_join
from downrange.operators.ordering import renumber
from downrange.runtime import checkpoint_as_table, is_broadcastable, create_local_df
from downrange.sources.outputs import (
    read_table_with_metadata,
    write_table_with_metadata,
)

_LAYOUT_SCHEMA = "feature_no bigint, column string, value string"


@dataclass(frozen=True)
class OneHotFeatureEncoder:
    """Indexes the ``numbers`` columns from 0, followed by the one-hot encoded ``categories``.

    Every value gets its own indicator, regardless of frequency or cardinality, so ``layout`` is a
    lookup table that is joined and never collected. Its columns are feature_no, column and value
    (null for numeric features).
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    n_features: int
    layout: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> OneHotFeatureEncoder:
        """Index the distinct non-null values of ``df``, ordered by column, then by code point."""
        numeric_rows = [(index, name, None) for index, name in enumerate(numeric_cols)]
        category_values = F.array(
            [column(name).cast("string") for name in categorical_cols]
        ).cast("array<string>")
        distinct_values = (
            df.select(F.posexplode(category_values).alias("place", "value"))
            .dropna()
            .distinct()
        )
        indicator_layout = renumber(distinct_values, ["place", "value"], "rank").select(
            F.col("rank") + (len(numeric_cols) - 1),
            F.get(F.lit(list(categorical_cols)), "place"),
            "value",
        )
        numeric_layout = create_local_df(
            df.sparkSession, numeric_rows, _LAYOUT_SCHEMA
        ).coalesce(1)
        layout = checkpoint_as_table(numeric_layout.union(indicator_layout))
        return cls(list(numeric_cols), list(categorical_cols), layout.count(), layout)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the arrays ``numbers`` (null where missing or non-finite) and ``indicators``.

        ``indicators`` holds the feature indices of the row's categorical values in ascending
        order. Null and unseen values are omitted.
        """
        encoded = df
        index_cols = [f"_feature_{i}" for i in range(len(self.categories))]
        for name, index_col in zip(self.categories, index_cols):
            lookup = self.layout.filter(F.col("column") == name).select(
                "value", "feature_no"
            )
            # Checkpoint each lookup separately, so a low-cardinality column is still broadcast
            # when another column has high cardinality.
            lookup = lookup if is_broadcastable(lookup) else checkpoint_as_table(lookup)
            join_key = column(name).cast("string").alias("_value")
            join_inputs = encoded.select("*", join_key), lookup.toDF(
                "_value", index_col
            )
            encoded = skew_aware_join(
                *join_inputs, "_value", "left", left_keys=df.select(join_key)
            )
            encoded = encoded.drop("_value")
        numbers = F.array(
            [finite_or_null(column(name).cast("double")) for name in self.numbers]
        )
        indicators = F.array_compact(F.array(index_cols)).cast("array<bigint>")
        output_cols = {
            "numbers": numbers.cast("array<double>"),
            "indicators": indicators,
        }
        return encoded.withColumns(output_cols).drop(*index_cols)

    def dense_features(self) -> Column:
        """Combine the output columns of ``transform`` into the dense vector the models expect."""
        indices = F.sequence(F.lit(len(self.numbers)), F.lit(self.n_features))
        one_hot = F.transform(
            indices, lambda i: F.array_contains("indicators", i).cast("double")
        )
        return F.slice(F.concat("numbers", one_hot), 1, self.n_features)

    def save(self, root: str) -> None:
        """Save the encoder under ``root``, overwriting any existing one."""
        metadata = {
            name: value for name, value in vars(self).items() if name != "layout"
        }
        write_table_with_metadata(self.layout, root, metadata)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> OneHotFeatureEncoder:
        """Load the encoder saved under ``root``."""
        layout, metadata = read_table_with_metadata(spark, root)
        return cls(**metadata, layout=layout)
