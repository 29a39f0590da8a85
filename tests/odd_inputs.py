"""Generate small warehouse input tables that are as irregular as their few data contracts allow.

All names and texts, including the malformed CSV records, are synthetic. Values are sampled from
small pools that include null, so ties, duplicates and boundary cases occur frequently.
"""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)

TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    "é",
    "e\u0301",
    "it's \\ ${x}\n",
    "a|b",
    "𝔘",
]
PARTITION_TEXTS = [
    None,
    "",
    "a",
    "A",
    " a ",
    "007",
    "a|b",
    "b",
    "x/y=z%41",
    "it's",
    "null",
]
AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "0.50", "-0.50", "9999999999.99", "-9999999999.99")),
]
# 02:30 on 12 March 2023 does not exist in time zones that follow North American daylight saving time.
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 7, 1, 0, 0, 0, 1),
    datetime(2024, 1, 31, 12, 0, 0, 120000),
    datetime(2024, 2, 27),
    datetime(2024, 2, 29, 6),
    datetime(2024, 3, 1),
    datetime(2024, 3, 4),
    datetime(2024, 3, 6, 1),
]
TYPE_NAMES = [
    None,
    "int",
    "INT",
    "bigint",
    "tinyint",
    "string",
    "varchar(8)",
    "VARCHAR( 32 )",
    "double",
    "decimal(12,2)",
    "decimal(10, 4)",
    "decimal(38,0)",
    "array<string>",
]
CSV_FIELD_VALUES = {
    "number": [
        "1",
        "2",
        "3",
        "007",
        "-4",
        "3.0",
        '"5"',
        "",
        '""',
        "1.005",
        "-2.675",
        "99999999.995",
        "2147483648",
        "9223372036854775808",
        " 1",
        "1e3",
        "+1",
        "null",
    ],
    "time": [
        "2020-01-01",
        "2020-01-02T03:04:05",
        "2021-06-01T00:00:00",
        "2023-03-12T02:30:00",
        "",
        "2023-02-29",
        "2020-01-01T24:00:00",
        "2020-1-1",
        '"2020-01-01\n"',
    ],
    "flag": ["true", "FALSE", "tRue", "", "1"],
    "text": [
        "plain",
        " padded ",
        "",
        "null",
        "back\\",
        '"a, b"',
        '"say ""hi"""',
        '"two\nlines"',
        '"cr\r\nlf"',
        '"\n\n"',
        '""""',
        "x" * 9000,
        '"' + '""' * 5000 + '"',
        "ünï",
    ],
}
MALFORMED_CSV_RECORDS = [
    "",
    '"unclosed',
    '1,"half"way,',
    '1,5" pipe,',
    "1,bare\nbreak,",
    "1,x,\r",
    "1,2",
    ",,,,,,,,,,,",
]


def write_edge_case_inputs(folder: Path, seed: int) -> str:
    """Write all job input tables to ``folder`` as Parquet files."""
    generator = _InputGenerator(random.Random(seed))
    for name, table in generator.tables().items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


class _InputGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.chance = rng

    def tables(self) -> dict[str, pa.Table]:
        return {
            **self.loads(),
            **self.members_and_leases(),
            **self.metadata(),
            **self.sales(),
        }

    def table(self, size: int, copies: int = 0, **columns: tuple) -> pa.Table:
        """Build a table from ``(type, pool)`` column specs. Ranges give sequential IDs; other pools are sampled."""
        arrays = {
            name: pa.array(
                (
                    pool[:size]
                    if isinstance(pool, range)
                    else self.chance.choices(pool, k=size)
                ),
                dtype,
            )
            for name, (dtype, pool) in columns.items()
        }
        return self.with_copies(pa.table(arrays), copies)

    def with_copies(self, table: pa.Table, copies: int) -> pa.Table:
        indices = [
            *range(table.num_rows),
            *self.chance.choices(range(table.num_rows), k=copies),
        ]
        return table.take(self.chance.sample(indices, len(indices)))

    def loads(self) -> dict[str, pa.Table]:
        load_times = [
            datetime(2024, 2, 20, 2) + timedelta(hours=12 * step) for step in range(25)
        ]
        return {
            "usage_batches": self.table(
                300,
                copies=60,
                row_id=(LONG, range(300)),
                batch_no=(INT, [1, 2, 4, 5, 9]),
                loaded_at=(TIME, load_times),
                usage_id=(LONG, [None, *range(60), *[7] * 30]),
                org_id=(LONG, [None, *range(8)]),
                member_id=(LONG, [None, *range(0, 60, 3)]),
                lease_id=(LONG, [None, *range(25), *[1] * 10]),
                meter=(TEXT, PARTITION_TEXTS[:6]),
                status=(
                    TEXT,
                    [
                        None,
                        "",
                        "posted",
                        "posted",
                        "posted",
                        "Posted",
                        "pending",
                        "voided",
                    ],
                ),
                occurred_at=(TIME, TIMES[:-2] * 20 + TIMES),
                quantity=(INT, [None, 0, -1, 2**31 - 1, -(2**31)]),
                amount=(MONEY, AMOUNTS),
                flags=(LONG, [None, 0, -1, 17, -(2**63) + 1]),
                channel=(TEXT, [None, "", "api", "API"]),
                note=(TEXT, TEXTS),
            ),
            "daily_readings": self.table(
                120,
                copies=20,
                row_id=(LONG, range(120)),
                delivered_at=(
                    TIME,
                    [
                        TIMES[3],
                        datetime(2024, 2, 20),
                        datetime(2024, 2, 19, 23, 59, 59, 500),
                    ],
                ),
                ds=(TEXT, PARTITION_TEXTS),
                site=(TEXT, [None, "", "b|c", "c"]),
                org_id=(LONG, [None, 1, 1, 1]),
                meter=(TEXT, [None, "", "", ""]),
                units=(LONG, [None, 1, 2]),
            ),
            "orgs": self.table(
                7,
                org_id=(LONG, range(2, 9)),
                org_name=(TEXT, TEXTS),
                segment=(TEXT, TEXTS),
                closed_at=(TIME, [None, None, TIMES[2]]),
            ),
            "meter_types": pa.table(
                {"meter": ["a", "007", "unused"], "meter_group": ["one", "one", "two"]}
            ),
            "csv_records": self.csv_records(),
        }

    def csv_records(self) -> pa.Table:
        contacts = {"id": "number", "name": "text", "some_date": "time"}
        tariffs = dict(
            code="number",
            title="text",
            price="number",
            seats="number",
            active="flag",
            starts_on="time",
            opens_at="text",
            changed_at="time",
        )
        depots = dict(
            depot_no="number",
            town="text",
            docks="number",
            capacity="number",
            barcode="number",
            staffed="flag",
            built_in="number",
            opened_on="time",
            audited_at="time",
            remark="text",
        )
        schemas = {
            ("contacts", 1): contacts,
            ("contacts", 2): contacts,
            ("contacts", 3): contacts | {"last_initial": "text"},
            ("tariffs", 1): tariffs,
            ("depots", 1): depots,
        }
        records = [("no_header", 1, 1, "1,2"), ("no_data", 1, 0, "a,b")]
        for (dataset, revision), columns in schemas.items():
            pools = [CSV_FIELD_VALUES[field_type] for field_type in columns.values()]
            texts = [
                ",".join(map(self.chance.choice, pools)) for _ in range(40)
            ] + MALFORMED_CSV_RECORDS
            texts = [",".join(columns), *self.chance.sample(texts, len(texts))]
            records += [(dataset, revision, i, text) for i, text in enumerate(texts)]
        dataset, revision, record_no, csv_text = zip(*records, strict=True)
        return pa.table(
            {
                "record_id": range(len(records)),
                "dataset": dataset,
                "revision": pa.array(revision, INT),
                "file_id": [1] * len(records),
                "record_no": pa.array(record_no, INT),
                "csv_text": csv_text,
            }
        )

    def members_and_leases(self) -> dict[str, pa.Table]:
        entries = [
            None,
            (None, "x"),
            ("a", None),
            ("a", "x"),
            ("𝔘", "x"),
            ("\uffee", "y"),
        ]
        prefs = [
            None,
            *(self.chance.choices(entries, k=size % 5) for size in range(10)),
        ]
        lease_columns = {
            "org_id": (LONG, [None, 1, 1, 1]),
            "plan_code": (TEXT, [None, "a", "a", "a", "A"]),
            "seats": (INT, [None, *[2**31 - 1] * 4]),
            "monthly_fee": (MONEY, [None, *[AMOUNTS[2]] * 4]),
            "updated_at": (TIME, TIMES),
        }
        versions = self.table(
            150,
            lease_id=(LONG, [*range(20), *[1] * 10]),
            **lease_columns,
            scd_updated_at=(TIME, TIMES),
            valid_from=(TIME, TIMES),
            valid_to=(TIME, [None, *TIMES]),
        )
        return {
            "member_extracts": self.table(
                300,
                copies=30,
                row_id=(LONG, range(300)),
                extracted_at=(TIME, TIMES[3:9]),
                member_id=(LONG, [None, *range(35), *[7] * 10]),
                org_id=(LONG, [None, 1, 1, 1]),
                full_name=(TEXT, TEXTS[:1] + TEXTS[7:9]),
                tier=(TEXT, [None, "gold", "gold"]),
                balance=(MONEY, AMOUNTS[:2]),
                updated_at=(TIME, TIMES[:6]),
                last_initial=(TEXT, [None, "A"]),
                tags=(
                    pa.list_(TEXT),
                    [None, [], [None], *[["a", "b"]] * 9, ["b", "a"]],
                ),
                address=(
                    pa.struct({"city": TEXT, "postcode": TEXT}),
                    [None, *[(None, None)] * 9, ("a", "")],
                ),
                prefs=(pa.list_(pa.struct({"setting": TEXT, "choice": TEXT})), prefs),
            ),
            "lease_history": self.with_copies(
                versions.add_column(0, "scd_id", _build_version_ids(versions)), 30
            ),
            "lease_source": self.table(
                18,
                lease_id=(LONG, range(-3, 15)),
                **lease_columns,
                auto_renew=(pa.bool_(), [None, True]),
            ),
        }

    def metadata(self) -> dict[str, pa.Table]:
        column_names = ["a", "A", "b", "c", " c", "d"]
        pools = ([None, *column_names], TYPE_NAMES, TEXTS)
        entries = [None, *(tuple(map(self.chance.choice, pools)) for _ in range(30))]
        entry_type = pa.struct(
            {"column_name": TEXT, "column_type": TEXT, "column_comment": TEXT}
        )
        column_list_spec = (
            pa.list_(entry_type),
            [None, *(self.chance.choices(entries, k=size) for size in range(8))],
        )
        relation_ids = range(-70, 200, 5)
        return {
            "catalog_relations": self.table(
                50,
                relation_id=(LONG, relation_ids),
                table_database=(TEXT, ["main"]),
                table_schema=(TEXT, [None, "", "s"]),
                table_name=(TEXT, ["t"]),
                is_view=(pa.bool_(), [True, False]),
                is_temporary=(pa.bool_(), [True, False]),
                table_comment=(TEXT, TEXTS),
                table_owner=(TEXT, TEXTS),
                lifecycle_days=(INT, [None, None, -3, 0, 4, 2**31 - 1]),
                last_written_at=(TIME, TIMES),
                data_columns=column_list_spec,
                partition_columns=column_list_spec,
            ),
            "declared_columns": self.table(
                200,
                declaration_id=(LONG, range(200)),
                relation_id=(LONG, list(relation_ids[20:])),
                column_name=(TEXT, column_names),
                data_type=(TEXT, TYPE_NAMES),
                description=(TEXT, TEXTS),
            ),
            "model_refs": self.table(
                75,
                copies=10,
                relation_id=(LONG, list(relation_ids)),
                upstream_id=(LONG, list(relation_ids)),
            ),
        }

    def sales(self) -> dict[str, pa.Table]:
        price_spec = (pa.float64(), [None, 0.25, 10.5])
        date_spec = (
            TIME,
            [
                None,
                datetime(1995, 12, 31, 23),
                *(datetime(year, 1, 1) for year in (1996, 1998, 1999)),
            ],
        )
        return {
            "orders": self.table(
                60,
                o_orderkey=(LONG, range(60)),
                o_custkey=(LONG, [None, *range(6)]),
                o_orderstatus=(TEXT, [None, "F", "F", "f"]),
                o_totalprice=price_spec,
                o_orderdate=date_spec,
            ),
            "lineitem": self.table(
                90,
                copies=9,
                l_orderkey=(LONG, list(range(30, 70))),
                l_linenumber=(INT, [None, 1, 2]),
                l_extendedprice=price_spec,
                l_discount=price_spec,
                l_shipdate=date_spec,
            ),
            "customer": self.table(
                5, c_custkey=(LONG, range(5)), c_nationkey=(INT, [None, 0, 1, 1])
            ),
            "nation": self.table(
                2, n_nationkey=(INT, range(2)), n_name=(TEXT, ["north", "south"])
            ),
            "events": self.table(
                60,
                copies=6,
                event_id=(LONG, list(range(30))),
                ts=(TIME, TIMES[:1] + TIMES[6:]),
                user_id=(LONG, [None, *range(5)]),
                event_type=(TEXT, TEXTS),
                value=price_spec,
            ),
        }


def _build_version_ids(versions: pa.Table) -> pa.Array:
    """Build SCD IDs: the MD5 hash of ``lease_id`` and ``valid_from``, or a unique placeholder for duplicates."""
    ids = []
    for i, version in enumerate(versions.to_pylist()):
        valid_from = str(version["valid_from"] or "")
        valid_from = valid_from.rstrip("0") if "." in valid_from else valid_from
        scd_id = hashlib.md5(f"{version['lease_id']}|{valid_from}".encode()).hexdigest()
        ids.append(f"{i:x}" if scd_id in ids else scd_id)
    return pa.array(ids)
