"""Compare which rows the three cleaning pipelines accept, to help choose between them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climasift.frames import aggregate, select
from climasift.functions import sql
from climasift.operators.cleaning import is_complete
from climasift.plans.impute import deduplicate_readings
from climasift.presets import (
    CLIP,
    IMPUTE,
    ZFILTER,
    ClipRules,
    ImputeRules,
    ZFilterRules,
)


def cleaner_agreement(
    df: DataFrame,
    impute: ImputeRules = IMPUTE,
    clip: ClipRules = CLIP,
    zfilter: ZFilterRules = ZFILTER,
) -> DataFrame:
    """Return the ``row_count`` for each accept/reject combination, before quantile trimming or z-score filtering.

    Only the imputation pipeline deduplicates. Each distinct reading is therefore classified once and
    counted as one first occurrence plus its duplicates, which avoids a join back to the input.
    """

    def is_ordered(column_pair: tuple[str, str]) -> str:
        return f"{sql.quote(column_pair[0])} <= {sql.quote(column_pair[1])}"

    predicates = {
        "first_is_kept": is_ordered(impute.ordered_pair),
        "clip_keeps": is_complete(clip.features, clip.missing_codes),
        "zfilter_keeps": sql.all_of(
            [
                is_complete(zfilter.features, zfilter.missing_codes),
                is_ordered(zfilter.ordered_pair),
            ]
        ),
    }
    classified_df = select(
        deduplicate_readings(df, impute),
        ["copies"],
        {name: f"({expr}) IS TRUE" for name, expr in predicates.items()},
    )
    counts_df = classified_df.selectExpr(
        "*", "stack(2, first_is_kept, 1L, false, copies - 1) AS (impute_keeps, rows)"
    )
    return aggregate(
        counts_df.where("rows > 0"),
        ["impute_keeps", "clip_keeps", "zfilter_keeps"],
        {"row_count": "sum(rows)"},
    )
