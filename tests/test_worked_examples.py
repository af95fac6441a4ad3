"""Tests each report on small synthetic inputs against hand-calculated results rather than a reference query."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from quarterlake.cli import discover_jobs
from tests.deliveries import (
    DATA_HEADER,
    at,
    listed_series,
    make_quarterly_rows,
    write_input_tables,
)
from tests.support import assert_same_rows

DATA_FILE = "pr.data.1.AllData"
JANUARY, FEBRUARY, MARCH, MAY = (at(f"2026-{month:02d}-15") for month in (1, 2, 3, 5))


def make_change(change_id, published, value, year=2020, series_id="A", received=None):
    """Build a change row for a Q01 observation: an upsert, or a delete if `value` is None."""
    op = "D" if value is None else "U"
    return (
        change_id,
        op,
        series_id,
        str(year),
        "Q01",
        value and str(value),
        None,
        published,
        received or published,
    )


def make_notice(notice_id, published, sector, series_id="A", successor=None):
    """Build a change row that assigns a series to `sector`, or retires it if no sector is given."""
    codes = listed_series(series_id, sector=sector)[1:] if sector else [None] * 5
    return notice_id, "U" if sector else "D", series_id, *codes, successor, published


def population(*yearly_counts, nation="United States"):
    records = [
        {"Nation": nation, "Year": year, "Population": count}
        for year, count in yearly_counts
    ]
    return [(1, 200, json.dumps({"data": records}))]


def make_data_file_text(*lines, header=DATA_HEADER):
    return "\n".join([header, *lines]).replace("|", "\t")


INDEX = [listed_series("A")]
GROWTH = [listed_series("A", duration="1")]
TWO_YEARS = [("A", "2019", "Q01", "5"), ("A", "2020", "Q01", "9")]
SUCCESSOR_NOTICES = [
    make_notice(1, MAY, None, "A", "B"),
    make_notice(2, MAY, None, "B", "C"),
    make_notice(3, MAY, None, "L", "L"),
]

# Maps each job name to its input tables and expected output rows.
EXAMPLES = {
    "series_year_ranking": (
        {
            "raw_observations": make_quarterly_rows("A", 2019, [1, 2, None, None, 3])
            + [("A", "2021", "Q01", "-")]
        },
        [("A", 2020, 1, 3.0, 1), ("A", 2019, 2, 3.0, 2), ("A", 2021, 0, None, 3)],
    ),
    "series_range_stats": (
        {"raw_observations": make_quarterly_rows("A", 2018, [1, 3, None, 5, 100])},
        [("A", 3, 3.0, 2.0, 1.0, 5.0)],
    ),
    "growth_rates": (
        {
            "raw_observations": make_quarterly_rows(
                "A", 2020, [100, 110, None, None, 120]
            ),
            "raw_series": INDEX,
        },
        [
            ("A", 2020, "Q01", 100.0, None, None, None),
            ("A", 2020, "Q02", 110.0, 10.0, 46.41, None),
            ("A", 2021, "Q01", 120.0, None, None, 20.0),
        ],
    ),
    "trailing_year_stats": (
        {"raw_observations": make_quarterly_rows("A", 2020, [8, None, None, 2, 4])},
        [("A", 2020, "Q01", 8.0, 1, 8.0, 8.0), ("A", 2020, "Q04", 2.0, 2, 5.0, 10.0)]
        + [("A", 2021, "Q01", 4.0, 2, 3.0, 4.0)],
    ),
    "rebase_indexes": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [40, 50, 50, 60, 75]),
            "raw_series": INDEX,
        },
        [
            ("A", 2020, f"Q0{n}", 50.0, value)
            for n, value in enumerate([80.0, 100.0, 100.0, 120.0], 1)
        ]
        + [("A", 2021, "Q01", 50.0, 150.0)],
    ),
    "latest_readings": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [1, None, 4])
            + make_quarterly_rows("B", 2021, [None, 7])
        },
        [("A", 2020, "Q03", 4.0, 1.0, 3.0, 3), ("B", 2021, "Q02", 7.0, None, None, 0)],
    ),
    "fill_short_gaps": (
        {
            "raw_observations": make_quarterly_rows(
                "A", 2020, [1, None, 4, *[None] * 5, 9]
            )
        },
        [("A", 2020, "Q01", 1.0, False), ("A", 2020, "Q02", 2.5, True)]
        + [("A", 2020, "Q03", 4.0, False), ("A", 2022, "Q01", 9.0, False)],
    ),
    "decline_spells": (
        {
            "raw_observations": make_quarterly_rows(
                "A", 2020, [9, 8, 8, 7, 5, None, 4, 3]
            ),
            "raw_series": INDEX,
        },
        [("A", 2020, "Q04", 2, 8.0, 5.0)],
    ),
    "value_outliers": (
        {
            "raw_observations": make_quarterly_rows(
                "A", 2020, [1, 2, 3, 4, 5, 6, 7, 8, 25]
            )
        },
        [("A", 2022, "Q01", 25.0, 5.0, 2.0, 6.745)],
    ),
    "seasonal_decomposition": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [13, 9] * 4),
            "raw_series": [listed_series("A", seasonal="U")],
        },
        [
            (
                "A",
                2020 + n // 4,
                f"Q0{n % 4 + 1}",
                11.0 if 2 <= n <= 5 else None,
                [2.0, -2.0][n % 2],
                11.0,
            )
            for n in range(8)
        ],
    ),
    "growth_break_detection": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [1] * 10 + [3] * 10),
            "raw_series": GROWTH,
        },
        [("A", 2022, "Q03", 1.0, 3.0, 20.0)],
    ),
    "series_trend_fit": (
        {"raw_observations": make_quarterly_rows("A", 2001, range(10, 18))},
        [("A", 8, 4.0, 6.0, 1.0)],
    ),
    "quarters_wide_export": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [1, None, 3])
            + [("A", "2020", "Q05", "9")]
        },
        [("A", 2020, 1.0, None, 3.0, None, 9.0)],
    ),
    "sector_measure_cube": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [1, 2])
            + make_quarterly_rows("B", 2020, [6]),
            "raw_series": [listed_series("A"), listed_series("B", sector="11")],
        },
        [
            (
                "3",
                sector_grouping_bit + measure_grouping_bit + year_grouping_bit,
                sector,
                measure,
                year,
                *aggregates,
            )
            for sector_grouping_bit, sector, *aggregates in [
                (0, "10", 2, 1, 1.5),
                (0, "11", 1, 1, 6.0),
                (4, None, 3, 2, 3.0),
            ]
            for measure_grouping_bit, measure in [(0, "01"), (2, None)]
            for year_grouping_bit, year in [(0, 2020), (1, None)]
        ],
    ),
    "sector_year_leaders": (
        {
            "raw_observations": [
                (series_id, "2020", "Q01", value)
                for series_id, value in zip("ABCD", "1559")
            ],
            "raw_series": list(map(listed_series, "ABCD")),
        },
        [
            ("10", "3", 2020, *leader, 4, 5.0)
            for leader in [(1, "D", 9.0), (2, "B", 5.0), (3, "C", 5.0)]
        ],
    ),
    "sector_tree_rollup": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, [1, 2])
            + make_quarterly_rows("B", 2020, [6]),
            "raw_series": [*GROWTH, listed_series("B", duration="1", sector="20")],
            "raw_sectors": [
                ("10", "Leaf", "20"),
                ("20", "Branch", "30"),
                ("30", "Top", None),
            ],
        },
        [("10", 2020, 1, 2, 1.5), ("20", 2020, 2, 3, 3.0), ("30", 2020, 2, 3, 3.0)],
    ),
    "nation_population_stats": (
        {
            "population_docs": population(
                (2012, 1),
                (2013, 100),
                (2014, 250),
                (2015, 400),
                (2015, 7),
                nation="Nod",
            )
        },
        [("Nod", 3, 250.0, 150.0, 2.0)],
    ),
    "population_correlation": (
        {
            "raw_observations": [
                ("A", str(year), "Q01", value)
                for year, value in zip(range(2013, 2017), "1329")
            ],
            "population_docs": population((2013, 10), (2014, 20), (2015, 30)),
        },
        [("A", 3, 2013, 2015, 0.5)],
    ),
    "full_series_labels": (
        {
            "raw_series": [
                listed_series("A"),
                listed_series("B"),
                listed_series("C", duration="1"),
            ],
            "raw_measures": [("01", "Jobs ")],
            "raw_codes": [("duration", "3", "Index")],
        },
        [("A", "Jobs - Index", 2), ("B", "Jobs - Index", 2), ("C", "Jobs", 1)],
    ),
    "footnote_usage": (
        {
            "raw_observations": [
                ("A", "2020", f"Q0{n}", "1", footnote_codes)
                for n, footnote_codes in enumerate(["R, R,P", "R", "", ""])
            ],
            "raw_codes": [("footnote", "R", "Revised")],
        },
        [(2020, "R", "Revised", 2, 1, 0.5), (2020, "P", None, 1, 1, 0.25)],
    ),
    "cast_failure_report": (
        {
            "raw_observations": [
                ("A", "2013.0", "Q01", " - "),
                ("A ", "2013", "Q01", "-"),
                ("B", None, "Q01", "1"),
            ]
        },
        [("year", "2013.0", 1, 1), ("value", "-", 2, 1)],
    ),
    "duplicate_key_report": (
        {
            "raw_observations": [
                ("A", "2020", "Q01", value) for value in ("1", "1.0", "2")
            ]
            + TWO_YEARS[:1]
        },
        [("A", 2020, "Q01", 3, 2, 1.0, 2.0, True)],
    ),
    "observation_quarantine": (
        {"raw_observations": [(None, "2013.0", "Q01", "1"), (" ", "2013", " ", "-")]},
        [(None, "2013.0", "Q01", "1", None, "valid_series_id,valid_year")],
    ),
    "reference_integrity_report": (
        {
            "raw_observations": TWO_YEARS,
            "raw_series": [listed_series("B", sector=None)],
            "raw_measures": [("01",)],
            "raw_seasonals": [("S",)],
            "raw_codes": [("class", "6"), ("duration", "3"), ("period", "Q01")],
        },
        [
            ("unlisted_series", "A", 2),
            ("series_without_facts", "B", 1),
            ("unknown_sector", None, 1),
        ],
    ),
    "series_coverage_check": (
        {
            "raw_observations": TWO_YEARS,
            "raw_series": [
                (*listed_series(series_id), "-", None, "2018", "Q01", "2020")
                for series_id in "AB"
            ],
        },
        [
            ("A", 2018, 2020, 2019, 2020, 2, "short"),
            ("B", 2018, 2020, None, None, 0, "no_data"),
        ],
    ),
    "annual_average_check": (
        {
            "raw_observations": make_quarterly_rows("A", 2020, range(1, 6))
            + [("A", y, "Q05", "2.7") for y in ("2020", "2021")]
        },
        [
            ("A", 2020, 2.7, 4, 2.5, 0.2, "mismatch"),
            ("A", 2021, 2.7, 1, None, None, "incomplete"),
        ],
    ),
    "quarter_gaps": (
        {
            "raw_observations": make_quarterly_rows(
                "A", 2020, [None, 1, None, None, None, 2]
            )
        },
        [("A", 2020, "Q03", 2021, "Q01", 3)],
    ),
    "identical_histories": (
        {
            "raw_observations": [
                row
                for series_id, n in zip("ABC", (8, 8, 9))
                for row in make_quarterly_rows(series_id, 2020, range(n))
            ]
        },
        [("A", "A", 2, 8), ("B", "A", 2, 8)],
    ),
    "header_drift_report": (
        {
            "landed_files": [
                (
                    1,
                    DATA_FILE,
                    make_data_file_text(
                        "a|b|c|d|e", "", "a", header="Series_id |year|period|value|note"
                    ),
                )
            ]
        },
        [(1, DATA_FILE, "changed", "footnote_codes", "note", 2, 1)],
    ),
    "landing_verification": (
        {
            "landed_files": [
                (1, "pr.a", "cu"),
                (1, "pr.b", "é"),
                (1, "_manifest.json", '{"pr.a": "v1"}'),
            ],
            "remote_files": [
                (1, "pr.a", "v1", 200, "cut"),
                (1, "pr.b", "v2", 200, "é"),
            ],
        },
        [(1, "pr.a", "damaged", 2, 3), (1, "pr.b", "same_content", 2, 2)],
    ),
    "snapshot_diff": (
        {
            "landed_files": [
                (
                    1,
                    DATA_FILE,
                    make_data_file_text("A|1|Q01|1", "A|2|Q01|2", "A|3|Q01|3"),
                )
            ],
            "remote_files": [
                (
                    1,
                    DATA_FILE,
                    "v2",
                    200,
                    make_data_file_text("A|1|Q01| 1.0", "A|2|Q01|7|R", "A|4|Q01|4"),
                )
            ],
        },
        [
            (1, "A", 2, "Q01", "revised", 2.0, 7.0, None, "R"),
            (1, "A", 3, "Q01", "deleted", 3.0, None, None, None),
            (1, "A", 4, "Q01", "added", None, 4.0, None, None),
        ],
    ),
    "best_year_lineage": (
        {
            "landed_files": [
                (
                    1,
                    DATA_FILE,
                    "\n"
                    + make_data_file_text(
                        "A|1|Q01|3", "A|2|Q01|1\r\r", "A|2|Q01| 4", "A|2|Q01|4.0"
                    ),
                )
            ]
        },
        [
            (1, 4, "A", 2, "Q01", "1", 1.0, False, 4.0),
            (1, 6, "A", 2, "Q01", " 4", 4.0, True, 4.0),
        ]
        + [(1, 7, "A", 2, "Q01", "4.0", 4.0, False, 4.0)],
    ),
    "drifted_file_recovery": (
        {
            "landed_files": [
                (1, DATA_FILE, make_data_file_text("A|1|Q01|3")),
                (
                    2,
                    DATA_FILE,
                    make_data_file_text(
                        "x|5|Q02|1|B|R",
                        header="new|VALUE|period|year|series_id|footnote_codes",
                    ),
                ),
                (
                    3,
                    DATA_FILE,
                    make_data_file_text(
                        "C|1|Q01|3", header="series|year|period|value|footnote_codes"
                    ),
                ),
            ]
        },
        [(1, "A", 1, "Q01", 3.0, None, False), (2, "B", 1, "Q02", 5.0, "R", True)],
    ),
    "fact_merge": (
        {
            "raw_observations": TWO_YEARS,
            "observation_changes": [
                make_change(1, MARCH, None),
                make_change(2, JANUARY, 4, received=MAY),
                make_change(3, MAY, 7, 2021),
            ],
        },
        [("A", 2019, "Q01", 5.0, None, None), ("A", 2021, "Q01", 7.0, None, 3)],
    ),
    "observation_vintages": (
        {
            "raw_observations": TWO_YEARS[1:],
            "observation_changes": [
                make_change(1, JANUARY, 9),
                make_change(2, FEBRUARY, 4),
                make_change(3, MARCH, None),
            ],
        },
        [
            ("A", 2020, "Q01", 1, 9.0, None, None, FEBRUARY),
            ("A", 2020, "Q01", 2, 4.0, None, FEBRUARY, MARCH),
        ],
    ),
    "best_year_as_of": (
        {
            "raw_observations": TWO_YEARS,
            "observation_changes": [make_change(1, MARCH, 4, received=MAY)],
        },
        [
            (date(2026, 1, 1), "A", 2020, 9.0),
            (date(2026, 4, 1), "A", 2020, 9.0),
            (date(2026, 7, 1), "A", 2019, 5.0),
        ],
    ),
    "best_year_revision_impact": (
        {
            "raw_observations": TWO_YEARS,
            "observation_changes": [
                make_change(1, MAY, 4),
                make_change(2, MAY, 1, series_id="B"),
            ],
        },
        [
            ("A", 2020, 2019, 9.0, 5.0, "year_moved"),
            ("B", None, 2020, None, 1.0, "appeared"),
        ],
    ),
    "revision_summary": (
        {
            "raw_observations": TWO_YEARS,
            "observation_changes": [
                make_change(1, MAY, 11),
                make_change(2, MARCH, 99),
                make_change(3, MAY, -1, 2019),
            ],
        },
        [("A", 2, -2.0, 4.0, 6.0, 1)],
    ),
    "series_dimension_history": (
        {
            "raw_series": INDEX,
            "series_changes": [
                make_notice(1, JANUARY, "10"),
                make_notice(2, MARCH, "20"),
            ],
        },
        [("A", 1, "10", "6", "01", "3", "S", None, MARCH, False)]
        + [("A", 2, "20", "6", "01", "3", "S", MARCH, None, True)],
    ),
    "changes_with_series_as_of": (
        {
            "raw_series": INDEX,
            "series_changes": [
                make_notice(7, FEBRUARY, "20"),
                make_notice(8, MARCH, None),
            ],
            "observation_changes": [
                make_change(1, JANUARY, 1),
                make_change(2, FEBRUARY, 1),
                make_change(3, MAY, 1),
            ],
        },
        [
            (1, "A", JANUARY, None, "active", "10", "01"),
            (2, "A", FEBRUARY, 7, "active", "20", "01"),
        ]
        + [(3, "A", MAY, 8, "retired", None, None)],
    ),
    "successor_chains": (
        {"series_changes": [*SUCCESSOR_NOTICES, make_notice(4, MAY, None, "E")]},
        [
            ("A", "C", 2, "continued"),
            ("B", "C", 1, "continued"),
            ("L", None, None, "loop"),
            ("E", "E", 0, "ended"),
        ],
    ),
    "spliced_histories": (
        {
            "raw_observations": [*TWO_YEARS, ("C", "2020", "Q01", "1")],
            "series_changes": SUCCESSOR_NOTICES,
        },
        [("C", 2019, "Q01", 5.0, "A", 2), ("C", 2020, "Q01", 1.0, "C", 0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently and yield futures for their output rows, keyed by job name."""
    input_dir = tmp_path_factory.mktemp("examples")

    def run_job(job_name):
        result_df = discover_jobs()[job_name](
            spark, write_input_tables(input_dir / job_name, **EXAMPLES[job_name][0])
        )
        return [tuple(row.values()) for row in result_df.toArrow().to_pylist()]

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {job_name: pool.submit(run_job, job_name) for job_name in selected_jobs}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_calculated_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
