"""Silver layer: trim, cast, validate and deduplicate each bronze table. This layer performs no joins."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlake.functions.calendar import ANNUAL_AVERAGE, QUARTERS
from quarterlake.functions.text import CONVERSIONS, quoted, sql_string
from quarterlake.operators.expectations import (
    Rules,
    combine_rules,
    count_by_condition,
    expect_drop,
    not_null_rules,
    violates,
)
from quarterlake.operators.relational import (
    repartition_by_keys,
    dedupe_by_key,
    folder_scoped_columns,
)
from quarterlake.plans import bronze

DEFAULT_NATION = "United States"
OBSERVATION_KEY = ["series_id", "year", "period"]
SERIES_CODES = (
    "sector_code",
    "class_code",
    "measure_code",
    "duration_code",
    "seasonal_code",
)


@dataclass(frozen=True)
class ColumnSpec:
    """A silver column definition: a ``trimmed`` or ``verbatim`` string, or an ``int``, ``bigint`` or ``double``."""

    name: str
    kind: str = "trimmed"
    source: str | None = None

    def raw(self) -> Column:
        """Return the raw source column."""
        return F.col(quoted(self.source or self.name))

    def cleaned(self) -> Column:
        """Return the cleaned column expression. Strings that cannot be cast to the numeric type become null."""
        if self.kind in CONVERSIONS:
            return CONVERSIONS[self.kind](self.source or self.name)
        return self.raw() if self.kind == "verbatim" else F.trim(self.raw())

    def failed(self) -> Column:
        """Return a condition that is true when a non-null raw value fails conversion."""
        return self.raw().isNotNull() & self.cleaned().isNull()


@dataclass(frozen=True)
class Cleaning:
    """The bronze-to-silver transformation for one table.

    Raw rows are filtered by the SQL predicate ``selection``, converted, and dropped if they violate
    a rule. ``dedupe`` removes duplicate keys only after validation, so that an invalid row is never
    chosen over a valid one.
    """

    table: str
    source: str
    fields: Sequence[ColumnSpec]
    rules: Rules = field(default_factory=dict)
    dedupe: Callable[[DataFrame], DataFrame] | None = None
    selection: str = "true"

    def with_rules(self, rules: Rules) -> Cleaning:
        """Return a copy with additional validation rules."""
        return replace(self, rules={**self.rules, **rules})

    def can_drop_rows(self) -> bool:
        """Return whether the cleaned table may have fewer rows than the raw one."""
        return bool(self.rules or self.dedupe or self.selection != "true")

    def columns(self) -> list[Column]:
        """Return the expressions that derive the cleaned columns from a raw row."""
        return [spec.cleaned().alias(spec.name) for spec in self.fields]

    def convert(self, raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Filter and convert the raw rows without validating them, appending ``extra_cols``."""
        return raw_df.where(self.selection).select(
            *folder_scoped_columns(raw_df), *self.columns(), *extra_cols
        )

    def valid(self, raw_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return the converted rows that pass validation, including duplicates."""
        return expect_drop(self.convert(raw_df, *extra_cols), self.rules)

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        """Return the valid rows, deduplicated if ``dedupe`` is set."""
        valid_df = self.valid(raw_df)
        return self.dedupe(valid_df) if self.dedupe else valid_df

    def tally(self, raw_df: DataFrame) -> DataFrame:
        """Return one row of data quality metrics: input rows, rejected rows, rule violations and failed conversions."""
        numeric_specs = [spec for spec in self.fields if spec.kind in CONVERSIONS]
        flagged_df = raw_df.select(
            *self.columns(),
            (~violates(self.selection)).alias("_selected"),
            *(spec.failed().alias(f"_failed_{spec.name}") for spec in numeric_specs),
        )
        is_selected = F.col("_selected")
        return flagged_df.agg(
            F.count("*").alias("rows_in"),
            F.count_if(~is_selected | violates(combine_rules(self.rules))).alias(
                "rows_rejected"
            ),
            count_by_condition(
                {
                    name: is_selected & violates(rule)
                    for name, rule in self.rules.items()
                }
            ).alias("violations"),
            count_by_condition(
                {
                    spec.name: is_selected & F.col(f"_failed_{spec.name}")
                    for spec in numeric_specs
                }
            ).alias("failed_conversions"),
        )


def greatest_per_period(observations: DataFrame) -> DataFrame:
    """Deduplicate by series, year and period, keeping the highest value, then the highest footnote, nulls last.

    Equivalent to ``dedupe_by_key``, which would sort every row of the largest table twice. Instead, each
    year's standard periods are pivoted into columns, so a hash aggregation does most of the work and only
    about a quarter of the rows are shuffled. The result is clustered by series, which halves the storage
    size and lets single-series queries skip most of each file.
    """
    series_year_keys = folder_scoped_columns(observations, "series_id", "year")
    standard_periods = [*QUARTERS, ANNUAL_AVERAGE]
    period = F.col("period")
    is_nonstandard = ~F.col("period").isin(standard_periods)
    # Values are finite, so -inf is a safe sentinel for a null value, leaving null to mean a missing row.
    filled_value = F.coalesce("value", F.lit(-math.inf))
    pivot_conditions = {
        **{name: period == name for name in standard_periods},
        "unusual": is_nonstandard,
    }
    by_footnote_df = observations.groupBy(
        *series_year_keys,
        F.when(is_nonstandard, period).alias("period"),
        "footnote_codes",
    ).agg(
        *(
            F.max(F.when(condition, filled_value)).alias(name)
            for name, condition in pivot_conditions.items()
        )
    )
    pivoted_df = (
        repartition_by_keys(by_footnote_df, *series_year_keys[:-1])
        .groupBy(*series_year_keys, "period")
        .agg(
            *(
                F.max(F.struct(F.col(name).alias("value"), "footnote_codes")).alias(
                    name
                )
                for name in pivot_conditions
            )
        )
    )
    stack_args = [
        *(column for name in standard_periods for column in (F.lit(name), F.col(name))),
        period,
        F.col("unusual"),
    ]
    unpivoted_df = pivoted_df.select(
        *series_year_keys,
        F.stack(F.lit(len(pivot_conditions)), *stack_args).alias("period", "best"),
    )
    return unpivoted_df.where(F.isnotnull("best.value")).select(
        *series_year_keys,
        "period",
        F.nullif("best.value", F.lit(-math.inf)).alias("value"),
        "best.footnote_codes",
    )


clean_observations = Cleaning(
    "silver_pr_data",
    bronze.DATA_FILE.table,
    [
        ColumnSpec("series_id"),
        ColumnSpec("year", "int"),
        ColumnSpec("period"),
        ColumnSpec("value", "double"),
        ColumnSpec("footnote_codes"),
    ],
    not_null_rules(*OBSERVATION_KEY),
    dedupe=greatest_per_period,
)

clean_series = Cleaning(
    "silver_pr_series",
    bronze.SERIES_FILE.table,
    [
        ColumnSpec("series_id"),
        *map(ColumnSpec, SERIES_CODES[:-1]),
        ColumnSpec("seasonal_code", source="seasonal"),
    ],
    not_null_rules("series_id"),
)


def lookup_cleaning(list_name: str) -> Cleaning:
    """Build a cleaner that trims a lookup's code and description. Null and duplicate codes are preserved."""
    source_file = bronze.LOOKUP_FILES[list_name]
    return Cleaning(
        f"silver_pr_{list_name}",
        source_file.table,
        [ColumnSpec(name) for name in source_file.columns],
    )


def build_population_cleaner(nation: str | None = DEFAULT_NATION) -> Cleaning:
    """Build a cleaner that keeps the highest valid population per nation and year.

    ``nation`` is matched exactly; pass ``None`` to include every nation.
    """
    return Cleaning(
        "silver_population",
        bronze.POPULATION_TABLE,
        [
            ColumnSpec("year", "int", "Year"),
            ColumnSpec("population", "bigint", "Population"),
            ColumnSpec("nation", "verbatim", "Nation"),
        ],
        not_null_rules("year", "population"),
        dedupe=partial(dedupe_by_key, keys=["nation", "year"]),
        selection=(
            "Nation IS NOT NULL" if nation is None else f"Nation = {sql_string(nation)}"
        ),
    )


def clean_lookup(raw_df: DataFrame, list_name: str) -> DataFrame:
    """Return a lookup's trimmed codes and descriptions."""
    return lookup_cleaning(list_name)(raw_df)


def clean_population(
    raw_df: DataFrame, nation: str | None = DEFAULT_NATION
) -> DataFrame:
    """Return ``year, population, nation``, deduplicated by nation and year."""
    return build_population_cleaner(nation)(raw_df)


# The lookups that make up a series' label, in label order.
LABEL_LOOKUPS = ("measure", "sector", "seasonal")


def build_cleaners(
    nation: str = DEFAULT_NATION, extra_rules: Mapping[str, Rules] | None = None
) -> list[Cleaning]:
    """Build the six silver table cleaners, adding any ``extra_rules`` by table name."""
    base_cleaners = [
        clean_observations,
        clean_series,
        *map(lookup_cleaning, LABEL_LOOKUPS),
        build_population_cleaner(nation),
    ]
    return [
        cleaner.with_rules((extra_rules or {}).get(cleaner.table, {}))
        for cleaner in base_cleaners
    ]
