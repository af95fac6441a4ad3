"""Builders for small test datasets. All data is synthetic, including the malformed text."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quarterlake.sources.inputs import OBSERVATION_COLUMNS, SCHEMAS, SERIES_COLUMNS

QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
DATA_HEADER = "\t".join(OBSERVATION_COLUMNS)
SERIES_HEADER = "\t".join(SERIES_COLUMNS)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def write_input_tables(folder, **tables):
    """Write all twelve input tables and return the folder. Omitted tables are empty; short rows are null-padded."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.replace("`", "").split(","))
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def at(iso_timestamp):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_quarterly_rows(series_id, first_year, values):
    """Build raw observation rows for consecutive quarters, skipping quarters whose value is None."""
    return [
        (series_id, str(first_year + i // 4), QUARTERS[i % 4], repr(float(value)))
        for i, value in enumerate(values)
        if value is not None
    ]


def listed_series(series_id, duration="3", seasonal="S", sector="10"):
    """Build a ``raw_series`` row."""
    return series_id, sector, "6", "01", duration, seasonal


def page(*file_names):
    """Build an HTML directory listing that links to the given files."""
    return "".join(f'<A HREF="/pub/x/{name}">{name}</A><br>' for name in file_names)


def make_edge_case_tables(seed=7):
    """Generate input tables with ties, duplicates, hot keys, cycles, extreme years and malformed files."""
    rng = random.Random(seed)
    series_ids = [
        "PRS30006032",
        "prs30006032",
        "",
        "é",
        "\U0001f600",
        "\uffff",
        "a\tb",
        '"q"',
        "#x",
        "%41",
        "line\nend",
    ]
    series_ids += [f"S{i:02d}" for i in range(30)]
    observations = _make_observations(rng, series_ids)
    series = _make_series(rng, series_ids)
    return {
        "raw_observations": observations,
        "raw_series": series,
        "raw_measures": [
            ("01", "Jobs "),
            ("01 ", "Also jobs"),
            ("02", None),
            ("03", "  "),
            (None, "Nothing"),
            (None,),
        ],
        "raw_sectors": [
            *((str(code), f"Sector {code}", str(code + 1)) for code in range(10, 22)),
            *[
                ("30", "Loop", "31"),
                ("31", "Löop", "32 "),
                ("32", "", "30"),
                ("33", "Into the loop", "31"),
            ],
            *[
                ("40", "Own parent", "40"),
                ("10", "Twin", "05"),
                (None, "No code", "10"),
            ],
        ],
        "raw_seasonals": [
            ("S", "Adjusted"),
            ("U ", "Raw\r\nfigures"),
            ("S", "Adjusted"),
        ],
        "raw_codes": [
            *(("period", code, code) for code in [*QUARTERS, "Q05 "]),
            *[
                ("class", "6", "All"),
                ("duration", "3", "Index"),
                ("duration", "1", ""),
                ("Class", "2", "Ignored"),
            ],
            *[
                ("footnote", "R", "Revised"),
                ("footnote", "R ", "Again"),
                ("footnote", "P", None),
                ("footnote", None),
            ],
        ],
        "population_docs": _make_population_docs(),
        **_make_mirror_tables(rng, observations, series),
        **_make_change_feeds(rng, series_ids, observations),
    }


def _add_noise(rng, text, replacements, probability=0.03):
    return (
        rng.choice(replacements)
        if rng.random() < probability
        else " " * rng.randrange(2) + text + " " * rng.randrange(3)
    )


def _random_value(rng):
    edge_cases = [
        None,
        "",
        "-",
        "1,024.5",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "\t2",
        "2\n",
        "−3",
    ]
    edge_cases += [".5", "5.", "+1.2E+01", "-0.0", "٣"]
    return _add_noise(
        rng,
        f"{rng.randint(-3, 12) / 2:.1f}" if rng.random() < 0.98 else "900.125",
        edge_cases,
        0.05,
    )


def _random_footnote(rng):
    return rng.choice(
        [None, None, None, "R", "R ", "P", "r", "", "  ", "R,P", "R, R", ",E,"]
    )


def _make_observations(rng, series_ids):
    rows = []
    for series_id in series_ids:
        for year in range(rng.choice([2005, 2013, 2015, 2021]), 2025):
            for period in [*QUARTERS, "Q05"]:
                for _ in range(
                    rng.choice([0, *[1] * 25, 2, 2, 3])
                    * (4 if series_id == series_ids[0] else 1)
                ):
                    year_text = _add_noise(
                        rng,
                        str(year),
                        [None, "", f"{year}.0", f"+{year}", f"0{year}", f"{year}\t"],
                    )
                    id_text = _add_noise(rng, series_id, [None], 0.01)
                    period_text = _add_noise(
                        rng, period, [None, " ", "q01", "H01"], 0.01
                    )
                    rows.append(
                        (
                            id_text,
                            year_text,
                            period_text,
                            _random_value(rng),
                            _random_footnote(rng),
                        )
                    )
    for year in ["-1", "0", "2147483647", "-2147483648", "2147483648"]:
        rows += [("S01", year, period, "1.5") for period in ("Q01", "Q04")]
    for series_id, zero in [("COPY1", 0.0), ("COPY2", -0.0), ("copy3", 0.0)]:
        rows += make_quarterly_rows(series_id, 2015, [zero, *range(39)])
    rows += make_quarterly_rows(
        "SHIFTED", 2015, [None, 0, *range(39)]
    ) + make_quarterly_rows("FLAT", 2013, [2.5] * 48)
    rows += [
        ("EMPTY", "2020", "Q01"),
        ("ANNUAL", "2020", "Q05", "1"),
        (None,),
        ("", "", "", "", ""),
        (" ",) * 5,
    ]
    rng.shuffle(rows)
    return rows


def _random_codes(rng):
    choices = [
        ["10", "11", "15", "30", "33", "40", "99"],
        ["6", "2"],
        ["01", "02", "03", "1"],
        ["1", "2", "3"],
        ["S", "U"],
    ]
    return [_add_noise(rng, rng.choice(codes), [None, " "], 0.08) for codes in choices]


def _make_series(rng, series_ids):
    listed_ids = [
        *series_ids[:-3],
        *rng.choices(series_ids, k=8),
        "FLAT",
        "NO_FACTS",
        None,
    ]
    years = ["2005", "2013", "2015", "2024", "2024 ", "n/a", None]
    return [
        (
            series_id,
            *_random_codes(rng),
            "-",
            None,
            rng.choice(years),
            "Q01",
            rng.choice(years),
            "Q04",
        )
        for series_id in listed_ids
    ]


def _make_population_docs():
    def make_body(*records):
        return json.dumps(
            {"page": {"number": 1}, "data": list(records)},
            indent=len(records) % 2 or None,
        )

    def make_record(year, population, nation="United States"):
        return {
            "Nation ID": 7,
            "Nation": nation,
            "Year": year,
            "Population": population,
        }

    bodies = [
        make_body(
            *(
                make_record(year, 1000 + year * year % 97)
                for year in range(2010, 2022)
                if year != 2016
            )
        ),
        make_body(
            make_record(" 2013 ", "5000.9"),
            make_record("2013/14", 1),
            make_record(2014.0, 9999),
            make_record(2015, "n/a"),
            make_record(2016, None),
        ),
        make_body(
            make_record(2017, "1e19"),
            make_record(2018, True),
            make_record(2019, [1]),
            make_record(None, 5),
            {"year": 2016, "Population": 3},
        ),
        make_body(
            None,
            5,
            "text",
            [make_record(2013, 8888)],
            json.dumps(make_record(2013, 7777)),
            {},
        ),
        make_body(
            make_record(2013, -5.5, "Nowhere"),
            make_record(2015, 4, "Nowhere"),
            make_record(2013, 3, "Ñ\t"),
            make_record(2014, 1, None),
        ),
        make_body(
            make_record(2013, 10, "UNITED STATES"),
            make_record(2018, 20, "UNITED STATES"),
            make_record(2013, 1, "United States "),
        ),
        make_body(),
        *[
            make_body(make_record(2013, 99999))[:-2],
            make_body(make_record(2013, 99999)) + " {}",
            "{'data': []}",
            "",
            None,
            "<html>",
        ],
        *[
            '{"data": {"Year": 2013}}',
            '{"Data": []}',
            '{"data": null}',
            '{"data": "[1]"}',
        ],
        *['[{"data": [1]}]', "null", "5"],
    ]
    return [(i, 200, body) for i, body in enumerate(bodies)] + [
        (-1, 500, make_body(make_record(2013, 99999)))
    ]


def _make_file_text(rng, header, rows):
    def make_line(row):
        fields = [(field or "").replace("\t", "").replace("\n", "") for field in row]
        return "\t".join(
            rng.choice(
                [fields] * 12 + [fields[:2], [*fields, "surplus"], [" ", ""], []]
            )
        )

    equivalent_headers = [header.upper(), "\n \t\n" + header.replace("\t", "  \t ")]
    drifted_headers = ["\t".join(reversed(header.split("\t"))), header + "\tmore\tmore"]
    header = rng.choice([header] * 5 + equivalent_headers * 2 + drifted_headers)
    lines = [header, *map(make_line, rows), *rng.choice([[], [""], [header]])]
    return rng.choice(
        [rng.choice(["\n", "\r\n", "\r"]).join(lines)] * 10 + ["", " \n", header]
    )


def _make_folder_files(rng, observations, series):
    rows = [
        row
        for row in observations
        if (row[0] or "").strip() in ("S02", "S03", '"q"', "#x", "")
    ]
    return {
        "pr.data.1.AllData": _make_file_text(
            rng, DATA_HEADER, rng.sample(rows, len(rows) * 2 // 3)
        ),
        "pr.series": _make_file_text(rng, SERIES_HEADER, series),
        "pr.measure": _make_file_text(
            rng,
            "measure_code\tmeasure_text\tmeasure_code",
            [("01", "Jobs", "02"), ("02", '"Pay')],
        ),
        "pr.sector": _make_file_text(
            rng,
            "note.1\tsector_name\tsector_code",
            [("", f"Mills {rng.random()}", "10"), ("", " ", "11")],
        ),
        "pr.seasonal": _make_file_text(
            rng, "seasonal_code\tlabel", [("S", "Adjusted"), ("U", "Raw")]
        ),
        "pr.footnote": _make_file_text(
            rng, "footnote_code\tfootnote_text", [("R", "Révisé")]
        ),
        **{
            name: f"notes {rng.random()}"
            for name in ("pr.a b%20:c", "pr.é\\*", "pr..", "pr.notes.gz", "PR.SERIES")
        },
    }


def _make_mirror_tables(rng, observations, series):
    invalid_names = [
        "..",
        ".hidden",
        "_under",
        "",
        "../outside",
        "pr./../../outside",
        ".withdrawn.json",
    ]
    listing_pages = []
    remote_files = []
    landed_files = []
    for folder_id in [-3, 0, 64, 2**40, *range(1, 13)]:
        old_files, new_files = _make_folder_files(
            rng, observations, series
        ), _make_folder_files(rng, observations, series)
        old_files |= dict.fromkeys(invalid_names, "stray")
        listed_names = [name for name in new_files if rng.random() < 0.85]
        html = rng.choice(
            [page(*listed_names, *listed_names[:2], "pr.dead", "pr.dir/")] * 8
            + [page(*listed_names).lower(), None]
        )
        if folder_id != 12:
            listing_pages.append(
                (
                    folder_id,
                    f"https://stats.example/{folder_id}/",
                    rng.choice([200] * 9 + [403]),
                    html,
                )
            )
        for name, text in new_files.items():
            remote_files.append(
                (
                    folder_id,
                    name,
                    rng.choice(["v1", "v1", "v2", None]),
                    rng.choice([200] * 8 + [404]),
                    text,
                )
            )
        if folder_id != 11:
            entries = [
                (name, rng.choice(["v1", "v1", "v1", "", None]))
                for name in [*old_files, "pr.series"]
                if rng.random() < 0.9
            ]
            manifest = (
                "{"
                + ", ".join(
                    f"{json.dumps(name)}: {json.dumps(version)}"
                    for name, version in entries
                )
                + "}"
            )
            old_files["_manifest.json"] = rng.choice(
                [manifest] * 10 + [manifest[:-1], manifest + "}", f"[{manifest}]", ""]
            )
            sampled_files = {
                name: text for name, text in old_files.items() if rng.random() < 0.9
            }
            landed_files += [
                (folder_id, name, rng.choice([text, text, new_files.get(name, text)]))
                for name, text in sampled_files.items()
            ]
    return {
        "listing_pages": listing_pages,
        "remote_files": remote_files,
        "landed_files": landed_files,
    }


def _make_change_feeds(rng, series_ids, observations):
    def random_timestamp():
        day = at("2025-09-01") + timedelta(
            days=rng.choice([0, 28, 56, 90, 121, 122, 212, 230, 272, 273, 302, 303])
        )
        return day + timedelta(
            minutes=rng.choice([0, 0, 30, 60, 91, 200]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    keys = [
        row[:3]
        for row in rng.sample([row for row in observations if len(row) > 3], 150)
    ]
    keys += [("PRS30006032", "2020", "Q01")] * 80
    keys += [
        ("NEW", "2026", "Q01"),
        ("EMPTY", "2020", "Q01"),
        ("ANNUAL", "2020", "Q02"),
    ]
    observation_changes = []
    for change_id in rng.sample(range(10_000), 900):
        published_at = random_timestamp()
        received_at = published_at + rng.choice(
            [
                timedelta(0),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(days=45),
            ]
        )
        op = rng.choice(["U", "U", "U", "D", " D ", "d"])
        observation_changes.append(
            (
                change_id,
                op,
                *rng.choice(keys),
                rng.choice(["1", _random_value(rng)]),
                _random_footnote(rng),
                published_at,
                received_at,
            )
        )

    candidate_ids = [*series_ids[:20], "NEW", None]
    series_changes = [
        (
            series_change_id,
            rng.choice(["U", "D", "D "]),
            rng.choice(candidate_ids),
            *_random_codes(rng),
            rng.choice([*candidate_ids, "S25 "]),
            random_timestamp(),
        )
        for series_change_id in range(70)
    ]
    series_changes += [
        (i + 100, *change[1:]) for i, change in enumerate(series_changes[:10])
    ]
    successor_chain = ["S20", "S21", *(f"LINK{i}" for i in range(20)), "S22", "S23"]
    edges = [
        *zip(successor_chain, successor_chain[1:]),
        ("S24", "S22"),
        ("S26", "S27"),
        ("S27", "S26"),
        ("S28", "S26"),
        ("S29", "S29"),
    ]
    series_changes += [
        (200 + i, "D", old_id, *[None] * 5, new_id, random_timestamp())
        for i, (old_id, new_id) in enumerate(edges)
    ]

    observation_changes, series_changes = observation_changes + rng.choices(
        observation_changes, k=200
    ), series_changes + rng.choices(series_changes, k=20)
    rng.shuffle(observation_changes)
    rng.shuffle(series_changes)
    return {
        "observation_changes": observation_changes,
        "series_changes": series_changes,
    }
