"""Small synthetic tables with a high proportion of edge-case rows."""

import random
from datetime import datetime
from pathlib import Path

from starload.schemas import DIMENSIONS, SALE_COLUMNS, SALE_NUMERIC_COLUMNS
from starload.sources.stored import TABLE_SCHEMAS
from tests.support import write_parquet_file

# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    *(None, "", " ", "\N{NO-BREAK SPACE}x\t", "é", "e\N{COMBINING ACUTE ACCENT}"),
    *("\N{LATIN SMALL LIGATURE FI}", "\N{GRINNING FACE}"),
]
VALID_DATES = [f"DT{day:05d}" for day in [0, *range(3, 30), *range(33, 50), 77, 90]]
INVALID_DATES = [
    None,
    "",
    "dt00005",
    "DT0005",
    "DT000050",
    "DT00005 ",
    "DT00005\n",
    "DT0000٥",
    "DTx",
]
COLUMN_VALUE_CHOICES = {
    "branch_id": ["B1", "B1", "B2", "B3", "b1", " B1", "B4", *EDGE_CASE_TEXTS],
    "dealer_id": ["D1", "D1", "D2", "D3", "D1 ", "D4", "D5", *EDGE_CASE_TEXTS],
    "model_id": [
        "A-1",
        "A-1",
        "A-2",
        "a-1",
        "B-1-EV",
        "-9",
        "C7",
        *EDGE_CASE_TEXTS[:4],
    ],
    "revenue": [None, 0, -300, 1, 100, 100, 120, 500, 501, 9_000, 6_000_000_000],
    "units_sold": [None, 0, -1, 1, 1, 1, 2, 3, 400],
    "date_id": VALID_DATES + INVALID_DATES,
    "sale_day": [None, 0, 1, 15, 29, 30, 31, 32],
    "sale_month": [None, 0, 1, 1, 2, 2, 12, 13],
    "sale_year": [
        None,
        23,
        1899,
        1900,
        2022,
        2022,
        2023,
        2023,
        2024,
        2024,
        2100,
        2**31 - 1,
    ],
    "branch_name": ["North", "north", 'The "Yard"', "Gate, 2", *EDGE_CASE_TEXTS],
    "dealer_name": [
        "Hill",
        " HILL ",
        "Vale",
        "Back\\slash",
        "É",
        "😀" * 200,
        *EDGE_CASE_TEXTS,
    ],
    "product_name": ["Aldrix", "Brixa", None, ""],
    "source_system": ["web", "web", "Web", "fleet", "", None],
    "inserted_at": [
        datetime(2022, 3, 27, 2, 30),
        datetime(2022, 12, 31, 23, 59, 59, 999_999),
        datetime(2023, 1, 1),
        datetime(2023, 1, 1, 18),
        datetime(2024, 1, 1),
        datetime(2024, 6, 30, 12),
        datetime(2024, 7, 1),
        datetime(2025, 2, 2),
    ],
}
CUSTOMER_IDS = [None, -1, 2**40, 2**40, 2**40, *range(9)]
EDGE_CASE_NUMBERS = [
    *("", " ", " 12 ", "+7", "-0.9", "12.", ".5", "1e3", "1,000", "ten", "١٢", "12\n"),
    *(
        "0" * 30 + "5",
        "2147483648",
        "-2147483648",
        "9223372036854775807.9",
        "9223372036854775808",
    ),
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every table in ``TABLE_SCHEMAS`` to Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every stored table, deterministically for a given seed."""
    rng = random.Random(seed)
    source = _generate_source_rows(rng)
    bronze = [
        row | {"batch_id": rng.choice([-1, 2, 3, 9])} for row in rng.sample(source, 400)
    ]
    non_null_rows = [
        row for row in _generate_source_rows(rng) if None not in row.values()
    ]
    bronze += [
        row | {"batch_id": 5, "revenue": i} for i, row in enumerate(non_null_rows[:30])
    ]
    return {
        "source_cars": source,
        "water_mark": [(None,), ("DT00004",), ("DT00040",)],
        "bronze_cars": bronze,
        **_generate_star_tables(rng, bronze),
        **_generate_landing_tables(rng),
        "customer_sales": [
            row | {"customer_id": rng.choice(CUSTOMER_IDS)} for row in source
        ],
    }


def _generate_sale(rng: random.Random) -> dict:
    return {name: rng.choice(choices) for name, choices in COLUMN_VALUE_CHOICES.items()}


def _generate_source_rows(rng: random.Random) -> list[dict]:
    rows = [_generate_sale(rng) for _ in range(400)]
    timestamps = COLUMN_VALUE_CHOICES["inserted_at"]
    for row in rows:
        if row["date_id"] in VALID_DATES:
            on_time_idx = (
                VALID_DATES.index(row["date_id"]) * len(timestamps) // len(VALID_DATES)
            )
            row["inserted_at"] = rng.choice(
                [timestamps[on_time_idx], rng.choice(timestamps[on_time_idx:])]
            )
    for row in rng.sample(rows, 120):
        changed_column = rng.choice(
            ["revenue", "dealer_name", "source_system", "sale_day"]
        )
        rows.append(
            row | {changed_column: rng.choice(COLUMN_VALUE_CHOICES[changed_column])}
        )
    rows.append(
        _generate_sale(rng)
        | {"source_system": "newcomer", "inserted_at": timestamps[-1]}
    )
    skewed_values = {
        "branch_id": "B1",
        "dealer_id": "D1",
        "model_id": "A-1",
        "revenue": 100,
        "units_sold": 1,
    }
    rows += [_generate_sale(rng) | skewed_values | {"date_id": "DT00010"}] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


def _generate_star_tables(rng: random.Random, bronze: list[dict]) -> dict[str, list]:
    tables, key_pairs_by_dimension = {}, {}
    for dimension in DIMENSIONS:
        distinct_ids = list(dict.fromkeys(COLUMN_VALUE_CHOICES[dimension.id]))
        ids = rng.sample(distinct_ids, len(distinct_ids) * 4 // 5) + [
            None,
            *rng.sample(distinct_ids, 3),
        ]
        keys = rng.sample([*range(-5, 90), 2**40], len(ids))
        names = COLUMN_VALUE_CHOICES.get(dimension.attribute, ["A", "a", "", None])
        tables[f"gold_{dimension.name}"] = [
            (k, i, rng.choice(names)) for k, i in zip(keys, ids)
        ]
        key_pairs_by_dimension[dimension] = list(zip(keys, ids))

    def make_fact_row(row: dict) -> dict:
        fact_row = {
            "revenue": rng.choice([row["revenue"], 7]),
            "units_sold": row["units_sold"],
        }
        for dimension, key_pairs in key_pairs_by_dimension.items():
            matching_keys = [
                key
                for key, natural_key in key_pairs
                if natural_key == row[dimension.id]
            ] or [None]
            orphan_key = max(key for key, _ in key_pairs) + 1
            fact_row[dimension.key] = rng.choice(
                matching_keys if rng.random() < 0.9 else [None, orphan_key]
            )
        return fact_row | {"rev_per_unit": rng.choice([None, 1.5])}

    fact_rows = [make_fact_row(row) for row in rng.sample(bronze, 250)]
    return tables | {"gold_fact": fact_rows + fact_rows[:20]}


def _generate_landing_tables(rng: random.Random) -> dict[str, list]:
    def format_csv_field(value: object) -> str:
        text = "" if value is None else str(value)
        is_quoted = set(text) & set(',"') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    def format_csv_row(values: list) -> str:
        return ",".join(map(format_csv_field, values))

    def generate_line(header: list[str]) -> str:
        row = _generate_sale(rng) | {
            "product_name": rng.choice(["Aldrix", " x" * 150, '",' * 3_000])
        }
        if rng.random() < 0.4:
            row[rng.choice(SALE_NUMERIC_COLUMNS)] = rng.choice(EDGE_CASE_NUMBERS)
        text = format_csv_row([row.get(name) for name in header])
        malformed_lines = [
            "",
            text + ",",
            text[:-9],
            text + '"',
            ' "x"' + text,
            format_csv_row(header),
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.2 else text

    headers = [
        SALE_COLUMNS,
        SALE_COLUMNS[::-1],
        ["note", *SALE_COLUMNS, "note", ""],
        SALE_COLUMNS[2:],
        [*SALE_COLUMNS, "revenue", "date_id"],
        ["Branch_ID", " dealer_id", *SALE_COLUMNS[2:]],
    ]
    line_counts = [90, 40, 40, 3, 3, 3]
    contents = [
        (format_csv_row(h), [generate_line(h) for _ in range(n)])
        for h, n in zip(headers, line_counts)
    ]
    header, lines = contents[1]
    contents += [
        (header, lines),
        (header, lines[::-1]),
        (header, [*lines[:-1], lines[-1] + " "]),
    ]
    contents += [(header, []), (header, []), (None, []), (None, lines[:2]), ("", [""])]
    contents += [(header + '"', lines[:2])]

    for header in (
        ["BRANCHID", *SALE_COLUMNS[1:6], *SALE_COLUMNS[8:]],
        ["SaleDay", *SALE_COLUMNS],
    ):
        contents.append(
            (format_csv_row(header), [generate_line(header) for _ in range(20)])
        )

    file_rows, line_rows = [], [(99, 2, lines[0])]
    for file_id, (header, lines) in enumerate(contents, start=-1):
        source_system, fetched_at = (
            rng.choice(COLUMN_VALUE_CHOICES[name])
            for name in ("source_system", "inserted_at")
        )
        file_rows.append((file_id, "sales (1).csv", source_system, fetched_at, header))
        line_numbers = sorted(rng.sample(range(2, 300_000), len(lines)))
        line_rows += [
            (file_id, line_number, text)
            for line_number, text in zip(line_numbers, lines)
        ]
    rng.shuffle(line_rows)
    return {"landing_files": file_rows, "landing_lines": line_rows}
