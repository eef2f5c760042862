"""End-to-end pipelines from raw readings to clusters, pairing each cleaning step with a suitable trainer.

The archive must have a unique ``row_id`` and a ``source_file`` column. Each pipeline writes its
cleaned rows first so that training can be rerun without repeating the cleaning step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climasift.frames import select, uniform_schema
from climasift.functions.sql import quote
from climasift.operators import kmeans, lloyd
from climasift.operators.pointset import PointSet
from climasift.operators.scaling import SCALED_SUFFIX
from climasift.plans import clip, impute, report, training, zfilter
from climasift.presets import (
    CLIP,
    IMPUTE,
    ZFILTER,
    ClipRules,
    ImputeRules,
    ZFilterRules,
)
from climasift.sources.lines import materialize_parsed
from climasift.sources.model_files import write_centers_json, write_stats_csv
from climasift.sources.sinks import PART_ORDER, scan_csv_by_source, write_parquet


def zfilter_to_lloyd(
    archive: DataFrame,
    output: str,
    k: int = training.DEFAULT_K,
    rules: ZFilterRules = ZFILTER,
) -> training.TrainingResult:
    """Apply the z-score filter, then find weather regimes and their sizes with Lloyd's algorithm.

    Writes ``zscores`` (as doubles), ``_stats`` and the training outputs.
    """
    cleaned = zfilter.clean_zfilter(archive, rules)
    write_stats_csv(archive.sparkSession, cleaned.stats, output)
    points_df = write_parquet(
        select(cleaned.rows, ["row_id", *rules.features]),
        f"{output}/{zfilter.ZSCORES_FOLDER}",
    )
    return training.cluster_lloyd(points_df, ["row_id"], output, rules.features, k)


def zfilter_files_to_lloyd(
    spark: SparkSession,
    input_folder: str,
    output: str,
    k: int = training.DEFAULT_K,
    rules: ZFilterRules = ZFILTER,
) -> training.TrainingResult:
    """Run the z-score filter job on a directory tree of CSV files, then train on its CSV output.

    Centers are initialized from the first ``k`` points, ordered by source path and line.
    Writes the outputs of both jobs.
    """
    if (
        zfilter.run_zfilter_job(spark, input_folder, output, rules, keep_order=True)
        is None
    ):
        raise FileNotFoundError(f"No CSV file to train on in {input_folder}")
    zscores_path = f"{output}/{zfilter.ZSCORES_FOLDER}"
    schema = uniform_schema(rules.features, "float")
    points_df = materialize_parsed(
        scan_csv_by_source(spark, zscores_path, "file_path", schema, ordered=True)
    )
    return training.cluster_lloyd(
        points_df, ["file_path", *PART_ORDER], output, rules.features, k
    )


def clip_to_report(
    archive: DataFrame, output: str, rules: ClipRules = CLIP
) -> DataFrame:
    """Run the clipping pipeline and report the best clustering of the written z-scores.

    Writes the cleaning outputs to ``output`` and the training outputs to ``<output>/report``.
    """
    readings_df = select(archive, ["row_id", "source_file", *rules.features])
    clip_result = clip.write_outputs(
        clip.clean_clip(readings_df, "source_file", rules, reused=True),
        output,
        ["row_id"],
        rules,
    )
    return report.write_cluster_report(
        clip_result.zscores, "row_id", f"{output}/report", rules.features
    )


def impute_to_clusters(
    archive: DataFrame, output: str, k: int = 8, rules: ImputeRules = IMPUTE
) -> lloyd.ClusterTotals:
    """Run the imputation pipeline and cluster days by their scaled measurements, excluding geographic features.

    Writes the cleaning outputs and ``centers_k<k>.json``.
    """
    cleaned = impute.clean_impute(archive, rules)
    impute.write_outputs(cleaned, output)
    scaled_df = select(
        cleaned.rows, [], {name: quote(name + SCALED_SUFFIX) for name in rules.measures}
    )
    with PointSet(scaled_df, rules.measures) as points:
        totals = lloyd.cluster_totals(points, kmeans.kmeans_fit(points, k))
    write_centers_json(
        archive.sparkSession, totals.centers, f"{output}/centers_k{k}.json"
    )
    return totals
