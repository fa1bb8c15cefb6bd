"""Expressions that derive labels and marker colours from landing outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def outcome_label(success: Column, landing_type: Column) -> Column:
    """Format an outcome label such as 'True Barge', using 'None' for either null part."""
    success_text = F.when(success, "True").when(~success, "False").otherwise("None")
    return F.concat_ws(" ", success_text, F.coalesce(landing_type, F.lit("None")))


def class_label(success: Column) -> Column:
    """Return the training label: 1 for a successful landing, 0 if failed or not attempted."""
    return F.when(success, 1).otherwise(0)


def class_color(label: Column) -> Column:
    """Return the marker colour: green for class 1, red for anything else, including null."""
    return F.when(label == 1, "green").otherwise("red")
