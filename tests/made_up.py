"""Builders for small test tables. All names, ID card numbers and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.schemas import ATTRIBUTES, COUNTERS, TABLES

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "  padded  ",
        "007",
        "null",
        "\\N",
        '""',
        '"',
        "it's",
        "a,b",
        "#note",
    ),
    *(
        "back\\slash\\",
        '\\"',
        "tab\there",
        "two\nlines",
        "dos\r\nlines",
        "return\r",
        "\ufeffmark",
    ),
    *(
        "ภาควิชา",
        "e\u0301",
        "é",
        "zero\u200bwidth",
        "\U0001f600",
        "\uffee",
        "long" * 12_000,
    ),
)


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 1 March 2024."""
    return date(2024, 3, 1) + timedelta(number - 1)


def make_timestamp(number: int, hours: float = 0) -> datetime:
    """Return the UTC timestamp ``hours`` after midnight on the given :func:`day`."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(number - 1, hours=hours)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, schema: StructType, rows: list[dict]) -> str:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every table to a data folder. Omitted tables are written empty."""
    if "hr_source" in tables:
        tables["hr_source"] = [
            {"row_seq": seq} | row for seq, row in enumerate(tables["hr_source"], 1)
        ]
    for name, schema in TABLES.items():
        write_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def make_extract(number: int, status: str = "complete") -> dict:
    """Build an extract row for the given :func:`day`, with ``run_ts`` at midnight."""
    return {
        "snapshot_date": day(number),
        "run_ts": make_timestamp(number),
        "extract_status": status,
    }


def make_person(number: int, code: str | None, **values: object) -> dict:
    """Build a personnel or advisor row for the given :func:`day`."""
    return {"snapshot_date": day(number), "officer_code": code, **values}


def make_record_json(without: str | None = None, **overrides: str) -> str:
    """Build a JSON feed record from valid defaults and raw JSON overrides, omitting the ``without`` field."""
    defaults = {
        "txn_date": '"2024-03-01"',
        **dict.fromkeys(COUNTERS, "1"),
        "update_date": '"2024-03-01 07:30:00"',
    }
    return (
        "{"
        + ", ".join(
            f'"{key}": {text}'
            for key, text in (defaults | overrides).items()
            if key != without
        )
        + "}"
    )


def make_json_array(*elements: str) -> str:
    """Join raw JSON strings into a JSON array."""
    return f"[{', '.join(elements)}]"


def make_payload(payload_id: int, body: str | None, **values: object) -> dict:
    """Build a feed payload row, by default an HTTP 200 response from source 1."""
    return {
        "payload_id": payload_id,
        "source_id": 1,
        "fetched_at": make_timestamp(2),
        "http_status": 200,
        "body": body,
    } | values


def make_report(row_id: int, source_id: int, number: int, **values: object) -> dict:
    """Build a ``daily_stats`` row for the given :func:`day`, published at 06:00 and loaded at 08:00 UTC."""
    times = {
        "txn_date": day(number),
        "updated_dt": make_timestamp(number, 6),
        "data_updated_dt": make_timestamp(number, 8),
    }
    return {"id": row_id, "source_id": source_id} | times | values


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from a few edge-case values so that nulls, ties, duplicates and boundary values co-occur."""
    rng = random.Random(seed)
    return (
        _random_personnel_tables(rng)
        | _random_feed_tables(rng)
        | {"daily_stats": _random_reports(rng)}
    )


def _to_arrow_table(schema: StructType, rows: list[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _random_attributes(rng: random.Random) -> dict:
    card = f"{rng.randrange(70):012}"
    account = rng.randrange(30)
    choices = {
        "officer_type": (None, 1, 2, 3, 4, 5, 6, 32767, -32768),
        "active_flag": (None, "Y", "N", "N  ", "", " "),
        "first_name_en": (
            None,
            " ",
            "An",
            " an ",
            "ANN",
            "Anna",
            "Aan",
            "Än",
            "än",
            "A\U0001f600",
            "An n",
        ),
        "last_name_en": (
            None,
            "Lee",
            "Le",
            "n Lee",
            "Lée",
            "l" * 60,
            "l" * 61,
            "l" * 60 + "x",
        ),
        "idcard": (
            None,
            "-",
            "0" * 13,
            "๑" * 13,
            "1" * 13 + "\n",
            f"9-{card} ",
            f"9{card}",
        ),
        "login_account": (None, "", " ", f" U{account} ", f"u{account}", f"9{card}"),
        "campus_code": (None, "Z", "S", "C", "B", "Z ", "z"),
        "faculty_code": (None, "F1", "F1", "F2", "f2"),
        "department_code": (None, "D1", "D1", "D2", "D2 "),
        "project_code": (None, None, "", "J1"),
        "project_name_en": EDGE_CASE_TEXTS,
    }
    return {
        name: rng.choice(choices.get(name, EDGE_CASE_TEXTS[:-1])) for name in ATTRIBUTES
    }


def _random_personnel_tables(rng: random.Random) -> dict[str, list[dict]]:
    codes = [
        "",
        "a1",
        "A1",
        " A1",
        "A1\t",
        "12345678",
        "O'Hara",
        "\U0001f600" * 8,
        *(f"P{n}" for n in range(90)),
    ]
    staff = {code: _random_attributes(rng) for code in codes[:-10]}
    statuses = dict.fromkeys((1, 2, 3, 5, 7, 8, 9, 10), "complete") | {
        4: "partial",
        11: "failed",
    }
    people, advisors = [], []
    for number in (1, 2, 4, 5, 6, 7, 8, 9, 10):
        for code in rng.sample(sorted(staff), 65):
            changed_column = rng.choice(ATTRIBUTES)
            staff[code] = staff[code] | {
                changed_column: _random_attributes(rng)[changed_column]
            }
            people.append(
                make_person(number, code + rng.choice(("", "", "  ")), **staff[code])
            )
            padding = rng.choice(("", " ", "  "))
            advisors.append(
                make_person(
                    number, code + padding, advisor_id=rng.choice((None, "x", "y"))
                )
            )
        advisors += [
            make_person(number, code, advisor_id="z")
            for code in (None, None, "nobody", "nobody")
        ]
    for number in (8, 10):
        advisors += [
            make_person(number, code, advisor_id=rng.choice("xY"))
            for code in rng.choices(codes, k=30)
        ]
    for number in (9, 10):
        people += [
            make_person(
                number, rng.choice(("P1", "P1 ", "P2")), **_random_attributes(rng)
            )
            for _ in range(150)
        ]
        people += [make_person(number, "P3", **staff["P3"])] * 2
    for number in (4, 10):
        people += [
            make_person(number, None, active_flag="YN", officer_type=32768),
            make_person(number, "123456789"),
            make_person(number, "123456789 "),
            make_person(number, codes[-1], active_flag=" Y"),
            make_person(number, codes[-2], officer_type=-32769),
        ]
    rng.shuffle(people)

    def make_stored_row(code: str) -> dict:
        row = _random_attributes(rng) | {
            "officer_code": code.ljust(8),
            "advisor_id": rng.choice((None, "x")),
        }
        return row | {"active_flag": rng.choice((None, "Y", "N", " "))}

    def make_audit_columns() -> dict:
        times = (
            None,
            make_timestamp(-9, 23.5),
            make_timestamp(-9, 23.5),
            make_timestamp(-5, 0.5),
            make_timestamp(-rng.randrange(400)),
            make_timestamp(0),
        )
        timestamps = {
            name: rng.choice(times)
            for name in ("created_dt", "updated_dt", "data_updated_dt")
        }
        return timestamps | {
            "record_status": rng.choice((None, "A", "A", "A", "I", "a"))
        }

    master = [
        make_stored_row(code) | make_audit_columns()
        for code in codes
        if not code.startswith("P5")
    ]
    stage = [*master[:20], *map(make_stored_row, codes[30:80])]
    return {
        "hr_extracts": [
            make_extract(n, status) | {"run_ts": make_timestamp(rng.randrange(5), 17)}
            for n, status in statuses.items()
        ],
        "hr_source": people,
        "advisor_source": advisors,
        "personnel_master": master,
        "personnel_stage": stage,
    }


def _random_element(rng: random.Random) -> str:
    date_str = f"2024-03-{rng.randint(1, 9):02}"
    times = (
        "",
        " 06:00:00",
        "T06:00:00Z",
        "T13:00:00+07:00",
        " 00:30:00-05:30",
        " 23:59:59",
    )
    values = {
        "txn_date": json.dumps(date_str),
        "update_date": json.dumps(date_str + rng.choice(times)),
    }
    valid_numbers = (
        "null",
        "0",
        "-0",
        "7",
        '"12"',
        "2.5",
        "-2.5",
        '"3.49"',
        "1.25e1",
        '"1E+2"',
        "1e-400",
        "-2147483648.4",
    )
    values |= {name: rng.choice(valid_numbers) for name in rng.sample(COUNTERS, 3)}
    values |= rng.choice(
        (
            {},
            {},
            {"New_Case": "true"},
            {"a.b \\u0e01": '{"x": [1], "x": 2}', "": "[null]"},
        )
    )
    if rng.random() < 0.8:
        return make_record_json(**values)
    invalid_numbers = (
        "2147483647.5",
        "1e400",
        '"1e400"',
        '"Infinity"',
        '"007"',
        '"+1"',
        '" 1"',
        '""',
        "true",
        "[1]",
    )
    invalid_times = (
        "null",
        "20240301",
        '"2024"',
        '"2023-02-29"',
        '"2024-3-1"',
        '"2024-03-01\\n"',
        '"07:30:00"',
    )
    return rng.choice(
        (
            *("5", "null", "[]", json.dumps(make_record_json())),
            make_record_json(
                without=rng.choice(("txn_date", "update_date", *COUNTERS))
            ),
            make_record_json(new_case='"x"')[:-1] + ', "new_case": 4}',
            make_record_json()[:-1] + ', "new_death": "x"}',
            *(make_record_json(total_case=number) for number in invalid_numbers),
            *(
                make_record_json(txn_date=time, update_date=time)
                for time in invalid_times
            ),
            *(
                make_record_json(update_date=f'"{date_str}{time}"')
                for time in (" 24:00:00", "Z", " 06:00", " 06:00:00.5")
            ),
        )
    )


def _random_feed_tables(rng: random.Random) -> dict[str, list[dict]]:
    valid = make_json_array(make_record_json())
    edge_cases = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"[]"',
            "{}",
            make_record_json(),
            "<html>[1]</html>",
            "[]",
            f" \n{valid}\r\n\t",
        ),
        *(
            valid[:-1],
            valid + valid,
            valid + "]",
            valid + ",1",
            valid + " x",
            valid.replace('"', "'"),
            valid[:-1] + ",]",
        ),
        *(
            make_json_array(make_record_json(new_case="NaN")),
            make_json_array(make_record_json(new_case="01")),
            "\ufeff" + valid,
            "/* c */" + valid,
        ),
    ]
    bodies = 2 * edge_cases + [
        make_json_array(*(_random_element(rng) for _ in range(rng.randint(1, 4))))
        for _ in range(400)
    ]
    payloads = [
        make_payload(
            payload_id,
            body,
            source_id=rng.choice((1, 1, 1, 2, 3, 4, 99)),
            fetched_at=make_timestamp(
                rng.randint(8, 12), rng.choice((0, 6, 10.5, 23.999999))
            ),
            http_status=rng.choice((None, 200, 200, 204, 500)),
        )
        for payload_id, body in zip(
            rng.sample(range(-100, 2**62), len(bodies)), bodies, strict=True
        )
    ]
    payloads.append(make_payload(0, valid, source_id=5, fetched_at=make_timestamp(1)))
    regions = {1: "R1", 2: "R1", 3: "r1", 4: None, 5: "R2", 6: "R2", 7: ""}
    sources = [
        {"source_id": n, "url": f"https://feed{n}.invalid/", "region_code": r}
        for n, r in regions.items()
    ]
    return {"feed_payloads": payloads, "feed_sources": sources}


def _random_reports(rng: random.Random) -> list[dict]:
    counts = (None, 0, -3, 1, 2, 3, 5, 5, 8, 40, INT_MAX, INT_MIN)
    rows = []
    for row_id in rng.sample(range(-50, 2**40), 900):
        number = rng.randint(-40, 12)
        loaded_at = rng.choice(
            (
                make_timestamp(1),
                make_timestamp(number, 8),
                make_timestamp(number + rng.randrange(5), rng.random() * 24),
            )
        )
        rows.append(
            make_report(
                row_id,
                rng.choice((1, 1, 1, 1, 2, 2, 3, 4, 99)),
                number,
                data_updated_dt=loaded_at,
            )
            | {"updated_dt": make_timestamp(number, rng.choice((6, 6, 9.0001, 30)))}
            | {name: rng.choice(counts) for name in COUNTERS}
        )
        if rng.random() < 0.15:
            rows[-1] = rng.choice(rows) | {"id": row_id, "data_updated_dt": loaded_at}
    stale_rows = [
        make_report(2**41 + n, 5, -30, data_updated_dt=make_timestamp(-30, hours))
        for n, hours in enumerate((0, 36, 72.001))
    ]
    return rows + stale_rows
