"""Generate a small CORE warehouse made up mostly of edge cases.

All data is synthetic, including the corrupted text. Values are sampled from very small pools so
that ties, duplicates, nulls and boundary values occur in every combination.
"""

import random
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from layerwarden.jobs import core

INTEGER = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
STAMP = pa.timestamp("us")
MONEY_TYPE = pa.decimal128(18, 2)

STRING_VALUES = [
    "",
    " ",
    "\t\r\n",
    "NULL",
    "a",
    "A",
    "a ",
    "Иван",
    "é",
    "\U0001f9fe",
    "～",
    "a|b",
    "1\n",
]
AMOUNTS = [Decimal(text) for text in ("0.00", "-0.01", "12.50", "9999999999999999.99")]
DATES = [date(1900, 1, 1), date(2024, 2, 29), date(2024, 6, 27), date(2099, 12, 31)]
BATCH_TIMESTAMPS = [
    datetime(2024, 6, 27, 23, 59, 59, 999999),
    datetime(2024, 6, 28, 1),
    datetime(2024, 6, 28, 1, 30),
    datetime(2024, 6, 28, 2, 0, 0, 1),
]
HISTORY_TIMESTAMPS = [
    datetime(2024, 1, 31, 23, 59, 59, 500000),
    # Before, during and after New York's spring-forward DST gap.
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 3, 10, 2, 15),
    datetime(2024, 3, 10, 3, 10),
    datetime(2024, 5, 31, 12),
    datetime(2024, 6, 1),
    *BATCH_TIMESTAMPS,
    datetime(2024, 6, 28, 4, 30),
    datetime(2024, 6, 28, 5, 0, 0, 2),
]
BINARY_VALUES = [
    b"",
    b" \r\n",
    "текст".encode(),
    "��".encode(),
    b"a\xffb",
    "обрыв".encode()[:-1],
    b"\xc0\xaf",
    b"\xed\xa0\x80x",
    b"\xf4\x90\x80\x80",
    b"\xe2\x82\xd0\x98\xef\xbf\xbd\x80 \xef\xbf\xbd\xef\xbf\xbd",
    b" \xf0\x9f",
    "текст".encode("cp1251"),
]
EXTRA_VALUE_POOLS = [
    [None],
    ["", None],
    [*[None] * 150, "rare"],
    ["1", "-20", "007"],
    ["1", "2.50", "-0.1"],
    ["2024-02-29", "0001-01-01"],
    ["TRUE", "false"],
    ["2023-02-29", "0000-01-01", "2024-1-1", "+1", "1.", "1\n", " 1", "١٢", "falſe"],
]

# Business columns per table pair: (name, type, value pool, max text length in the history table).
COLUMNS = {
    "holder": [
        ("holder_id", INTEGER, [1] * 12 + list(range(-2, 45)), None),
        ("parent_id", INTEGER, [None, 1, 99, *range(45)], None),
        ("full_name", TEXT, STRING_VALUES, 7),
        (
            "tax_code",
            TEXT,
            ["", "000000000000", " tx-1", "TX-1 ", *map(str, range(40))],
            20,
        ),
        ("email", TEXT, [" ", "É@x", "é@x", *map(str, range(50))], None),
        ("city", TEXT, ["Oslo", "oslo", "Осло"], 8),
        ("region_code", TEXT, ["R1", "R22"], 3),
        ("segment", TEXT, ["retail", "small", "Retail"], 12),
        ("credit_limit", MONEY_TYPE, AMOUNTS, None),
        ("opened_on", DAY, DATES, None),
        ("is_resident", pa.bool_(), [True, False], None),
        ("note", TEXT, [None, ""], 5),
    ],
    "balance": [
        ("account_id", INTEGER, [7] * 8 + list(range(14)), None),
        ("currency", TEXT, ["QRA", "QRA", "qra", "QRA ", ""], 3),
        ("holder_id", INTEGER, [1, 1, 1, 99, *range(20)], None),
        ("product", TEXT, ["card", "Card", "loan"], 16),
        ("status", TEXT, ["open", ""], 10),
        ("amount", MONEY_TYPE, AMOUNTS, None),
        ("operation_count", INTEGER, [-1, 2, 10], None),
        ("value_date", DAY, DATES, None),
        ("memo", TEXT, STRING_VALUES, 120),
    ],
    "offer": [
        (
            "offer_code",
            TEXT,
            ["OF-A", "of-a", " OF-A", "OF-А", "OF-а", "", " ", *"BCDEFGH"],
            24,
        ),
        ("title", TEXT, STRING_VALUES, 80),
        ("price", MONEY_TYPE, AMOUNTS, None),
        ("billing_unit", TEXT, ["month", "year"], 10),
        ("valid_until", DAY, DATES, None),
    ],
    "filing": [
        ("filing_no", INTEGER, range(2000), None),
        ("sheet_no", INTEGER, range(9), None),
        ("holder_id", INTEGER, range(60), None),
        ("form_code", TEXT, ["F1", "F2"], 10),
        ("filed_on", DAY, DATES, None),
        ("withdrawn_on", DAY, [None], None),
        ("subject", pa.binary(), BINARY_VALUES, 9),
        ("body", pa.binary(), BINARY_VALUES, 32000),
        *(
            (name, TEXT, EXTRA_VALUE_POOLS[index % len(EXTRA_VALUE_POOLS)], 10)
            for index, name in enumerate(core.FILING_FLEX_COLUMNS)
        ),
    ],
}
KEYS = {name: core.BUSINESS_KEYS.get(f"ods_{name}", ()) for name in core.PAIRS}

VALID_LINE = ["7", "QRA", "1", "card", "open", "1.5", "2", "2024-02-29", "ok"]
FIELD_VARIANTS = [
    ["", "-0", "+7", "1" * 18, "1" * 19, " 7"],
    ["", "РУБ", "QRAX", " "],
    ["", "1.0"],
    ["", "x" * 16, "x" * 17],
    ["я" * 5, "я" * 6],
    ["", "-3", ".5", "1.", "1.234", "9" * 16 + ".99", "9" * 17, "1e3"],
    ["", "٣"],
    [
        "",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2024-2-9",
        "2024-02-29T00",
    ],
    ["", "\r", "a\r\r", "a|b", "m" * 120 + "\r", "m" * 121],
]


def _sample_nullable(rng, values):
    return None if rng.random() < 0.08 else rng.choice(values)


def _build_arrow_table(fields, rows):
    schema = pa.schema(fields)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def _generate_layer_table(rng, name, is_history, baseline_by_key):
    """Generate a history or staging table whose rows mostly repeat their key's baseline values."""
    columns = [(column, dtype, pool) for column, dtype, pool, _ in COLUMNS[name]]
    tech_columns = [
        ("tech_load_ts", STAMP, HISTORY_TIMESTAMPS if is_history else BATCH_TIMESTAMPS),
        ("tech_job_id", INTEGER, [1, 2, 3]),
    ]
    if is_history and name in ("holder", "offer"):
        tech_columns.append(("tech_is_deleted", pa.int32(), [0, 0, 0, 0, 1, 1, 2]))
    key_size, rows = max(len(KEYS[name]), 1), []
    for _ in range(220 if is_history else 70):
        key = tuple(_sample_nullable(rng, pool) for _, _, pool in columns[:key_size])
        new_values = [_sample_nullable(rng, pool) for _, _, pool in columns[key_size:]]
        values = list(baseline_by_key.setdefault(key, new_values))
        while rng.random() < 0.35:
            position = rng.randrange(len(values))
            values[position] = new_values[position]
        row = (
            *key,
            *values,
            *(_sample_nullable(rng, pool) for _, _, pool in tech_columns),
        )
        rows += [row] * (3 if rng.random() < (0.08 if KEYS[name] else 0.005) else 1)
    rng.shuffle(rows)
    return _build_arrow_table(
        [(column, dtype) for column, dtype, _ in columns + tech_columns], rows
    )


def _generate_landed_lines(rng):
    lines = [
        b"",
        b"\r",
        b"7|QRA",
        b"7|QRA|||||||\xff",
        b"||||||||",
        b"x||||||||",
        b"\xd0",
    ]
    for position, variants in enumerate(FIELD_VARIANTS):
        for variant in variants:
            fields = [*VALID_LINE[:position], variant, *VALID_LINE[position + 1 :]]
            lines.append("|".join(fields).encode())
    valid_line = "|".join(VALID_LINE).encode()
    files = {
        "mixed.txt": lines,
        "header_only.txt": [],
        "barely_good.txt": [valid_line] * 19 + [b""],
    }
    rows = [
        (name, line_no, BATCH_TIMESTAMPS[0], line)
        for name, body in files.items()
        for line_no, line in enumerate([b"header\xff", *body], start=1)
    ]
    rng.shuffle(rows)
    fields = {
        "file_name": TEXT,
        "line_no": INTEGER,
        "received_ts": STAMP,
        "raw_line": pa.binary(),
    }
    return _build_arrow_table(fields, rows)


def _generate_catalog(rng, layer_tables):
    tables, columns, keys = [], [], []
    for file_name, table in layer_tables.items():
        schema, name = f"{file_name[:3].upper()}_CORE", file_name[4:]
        limits = {column: limit for column, _, _, limit in COLUMNS[name]}
        tables.append((schema, name))
        for ordinal, field in enumerate(table.schema, start=1):
            dtype = "VarChar" if field.type in (TEXT, pa.binary()) else "other"
            columns.append(
                (schema, name, field.name, dtype, limits.get(field.name), ordinal)
            )
        for ordinal, column in enumerate(
            core.HISTORY_KEYS.get(file_name, KEYS[name]), start=1
        ):
            keys.append((schema, name, column, ordinal, 1))

    names = [
        "id",
        "ID",
        "b",
        "tech_load_ts",
        "tech_load_ts_2",
        "tech_job_id",
        "tech_is_deleted",
    ]
    dtypes = ["int", "INT", "varchar(5)", "VARCHAR(9)", "char", "varbinary(5)"]
    for schema in (
        "ODS_A",
        "STG_A",
        "stg_a",
        "ODS_STG_A",
        "STG_STG_A",
        "X_STG_A",
        "ODS_",
        "STG_",
    ):
        for name in ("report", "Report", "xREPORTx", "report ", "é", "É", "plain"):
            if rng.random() < 0.8:
                tables.append((schema, name))
            for column in rng.sample(names, rng.choice([0, 5, 6, 7])):
                limit = rng.choice([None, 5, 9])
                columns.append(
                    (schema, name, column, rng.choice(dtypes), limit, rng.randrange(4))
                )
            for column in rng.sample(
                ["id", "tech_load_ts", "tech_load_ts_2"], rng.randrange(4)
            ):
                keys.append((schema, name, column, rng.randrange(2), 2))

    table_id = {"table_schema": TEXT, "table_name": TEXT}
    column_id = {**table_id, "column_name": TEXT}
    ordinal = {"ordinal_position": pa.int32()}
    return {
        "meta_tables": _build_arrow_table(table_id, tables),
        "meta_columns": _build_arrow_table(
            {
                **column_id,
                "data_type": TEXT,
                "character_maximum_length": INTEGER,
                **ordinal,
            },
            columns,
        ),
        "meta_primary_keys": _build_arrow_table(
            {**column_id, **ordinal, "constraint_id": INTEGER}, keys
        ),
    }


def _generate_file_tables(rng):
    pools = {INTEGER: range(4), STAMP: HISTORY_TIMESTAMPS[:2], TEXT: STRING_VALUES}
    schemas = {
        "lineitem": {
            "l_orderkey": INTEGER,
            "l_linenumber": INTEGER,
            "l_shipdate": STAMP,
        },
        "orders": {"o_orderkey": INTEGER, "o_orderdate": STAMP, "o_orderstatus": TEXT},
        "events": {"user_id": INTEGER, "ts": STAMP, "props": TEXT},
        "documents": {"doc_id": INTEGER, "text": TEXT},
        "conversations": {"conv_id": INTEGER, "turn": INTEGER, "text": TEXT},
        "pages": {"page_id": INTEGER, "html": TEXT},
    }
    return {
        name: _build_arrow_table(
            fields,
            [
                [_sample_nullable(rng, pools[t]) for t in fields.values()]
                for _ in range(30)
            ],
        )
        for name, fields in schemas.items()
    }


def generate_tables(seed):
    """Generate all warehouse tables, keyed by file name."""
    rng, tables = random.Random(seed), {}
    for name in core.PAIRS:
        baseline_by_key = {}
        tables[f"ods_{name}"] = _generate_layer_table(rng, name, True, baseline_by_key)
        tables[f"stg_{name}"] = _generate_layer_table(rng, name, False, baseline_by_key)
    landed = {"landed_balance": _generate_landed_lines(rng)}
    return {
        **tables,
        **landed,
        **_generate_catalog(rng, tables),
        **_generate_file_tables(rng),
    }


def write(tables, output_dir):
    for name, table in tables.items():
        pq.write_table(table, f"{output_dir}/{name}.parquet")
