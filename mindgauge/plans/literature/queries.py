"""Queries on literature support for paradigms and the similarity of their activation maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col

from mindgauge.operators import factors, literature
from mindgauge.operators.bounded import collect_distinct_levels
from mindgauge.operators.correlation import correlation_matrix
from mindgauge.operators.ranking import add_fractional_rank
from mindgauge.operators.reshape import nest_rows, expand_profiles
from mindgauge.sources.stages import StageStore
from mindgauge.sources.tables import ParquetTables

_N_CORRELATED_FACTORS = 4
_N_GROUP_FACTORS = 3


def paradigm_support_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the paradigms mentioned in enough published studies to support a meta-analysis."""
    tables = ParquetTables(spark, data_dir)
    store = StageStore(spark, out_dir, job="literature", data=data_dir)
    studies = store.stage(
        "supporting_studies",
        lambda: literature.count_study_labels(
            tables["study_terms"], tables["term_labels"]
        ),
    )
    return literature.rank_labels_by_support(studies)


def map_similarity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the maps by voxel, drop inactive voxels and rank map pairs by correlation."""
    store = StageStore(spark, out_dir, job="literature", data=data_dir)
    maps = ParquetTables(spark, data_dir)["activation_maps"]
    names = collect_distinct_levels(maps, "map_name")
    voxels = store.stage("active_profiles", lambda: _get_active_voxels(maps, names))
    store.stage("active_voxels", lambda: expand_profiles(voxels, ["voxel_num"], names))
    pairs = store.stage("correlations", lambda: _correlate(voxels, names)).select(
        col("variable_x").alias("map_x"),
        col("variable_y").alias("map_y"),
        col("n").alias("n_voxels"),
        "r",
        bround("r", 2).alias("r_rounded"),
    )
    return store.stage(
        "similarity", lambda: add_fractional_rank(pairs, [], "r_rounded")
    )


def map_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and order the maps by their correlation profiles."""
    pairs = _compute_map_correlations(spark, data_dir).selectExpr(
        "variable_x AS variable", "variable_y", "r"
    )
    profiles = nest_rows(pairs, ["variable"], "variable_y", "row").withColumn(
        "r", col("row.r")
    )
    return _rename_variable_to_map_name(
        factors.cluster_variables(profiles, [], "r").drop("r")
    )


def map_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the maps in two dimensions so that similar maps are close together."""
    embedding = _rename_variable_to_map_name(
        factors.embed_variables(_compute_map_correlations(spark, data_dir), [])
    )
    return embedding.selectExpr(
        "map_name",
        "coordinates[0] AS x",
        "coordinates[1] AS y",
        "stress",
        "stress_share",
    )


def map_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare factor counts for the map correlations, rounded to two decimals."""
    return factors.compare_factor_counts(
        _round_correlations(_compute_map_correlations(spark, data_dir)), []
    )


def map_factor_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract four correlated factors from the map correlations, rounded to two decimals."""
    store = StageStore(spark, out_dir, job="literature", data=data_dir)
    correlations = _round_correlations(
        store.stage("correlations", lambda: _compute_map_correlations(spark, data_dir))
    )
    loadings = factors.dominant_loadings(
        factors.efa(correlations, [], [_N_CORRELATED_FACTORS]), []
    )
    with store.alongside(
        factor_counts=lambda: factors.compare_factor_counts(correlations, [])
    ):
        return store.stage(
            "loadings", lambda: _rename_variable_to_map_name(loadings.drop("n_factors"))
        )


def map_bifactor_omega(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the maps' shared variance into one general and three group factors."""
    return _rename_variable_to_map_name(
        factors.bifactor_omega(
            _compute_map_correlations(spark, data_dir), [], _N_GROUP_FACTORS
        )
    )


def _get_active_voxels(maps: DataFrame, names: list[str]) -> DataFrame:
    return literature.drop_empty_rows(literature.merge_maps(maps), names)


def _correlate(voxels: DataFrame, names: list[str]) -> DataFrame:
    return correlation_matrix(voxels, [], names, min_sd=0)


def _compute_map_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    maps = ParquetTables(spark, data_dir)["activation_maps"]
    names = collect_distinct_levels(maps, "map_name")
    return _correlate(_get_active_voxels(maps, names), names)


def _round_correlations(correlations: DataFrame) -> DataFrame:
    return correlations.withColumn("r", bround("r", 2))


def _rename_variable_to_map_name(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("variable", "map_name")
