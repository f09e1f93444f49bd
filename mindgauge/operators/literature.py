"""Neuroimaging literature evidence: study counts and brain activation maps per paradigm."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, size

from mindgauge.functions.formulas import total
from mindgauge.functions.numeric import finite_or_null, strict_sum
from mindgauge.operators.reshape import pack_profiles


def count_study_labels(
    terms: DataFrame, labels: DataFrame, above: int = 1
) -> DataFrame:
    """Sum `occurrence` per study and paradigm, keeping totals greater than `above`.

    A term counts towards every paradigm it is labelled with. Any null count makes the total null,
    which excludes the study for that paradigm.
    """
    term_paradigms = labels.select("term_name", "meta_name").dropna().distinct()
    return (
        terms.join(term_paradigms, "term_name")
        .groupBy("study_id", "meta_name")
        .agg(strict_sum("occurrence").alias("occurrence"))
        .where(col("occurrence") > above)
    )


def rank_labels_by_support(counts: DataFrame, above: int = 16) -> DataFrame:
    """Return paradigms with more than `above` studies, in descending order of study count."""
    study_counts = counts.groupBy("meta_name").agg(count("*").alias("n_studies"))
    return study_counts.where(col("n_studies") > above).orderBy(
        desc("n_studies"), "meta_name"
    )


def merge_maps(maps: DataFrame) -> DataFrame:
    """Return one row per voxel, with a `profile` holding its finite activation in each map.

    This needs a single shuffle, whereas joining the maps individually would need one per map.
    """
    activations = maps.withColumn("activation", finite_or_null("activation"))
    return pack_profiles(activations, ["voxel_num"], "map_name", "activation")


def drop_empty_rows(profiles: DataFrame, map_names: Sequence[str]) -> DataFrame:
    """Keep the rows that have a value for every map and whose values sum to more than 0."""
    # Sum in key order so that floating-point rounding is deterministic across runs.
    row_sum = expr(total("sort_array(map_entries(profile)).value"))
    return profiles.where((size("profile") == len(map_names)) & (row_sum > 0))
