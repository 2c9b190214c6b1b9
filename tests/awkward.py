"""Generate a small random dataset with a high rate of edge cases and invalid values.

All names, addresses and utterances are synthetic test data, and are malformed on purpose.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import Any

from earshot.schema import ENTITY_TABLES, STORED_TABLES, TABLES, Field, Table

IDS = {
    "user_id": [-3, *range(100, 120), 2**40],
    "skill_id": [*range(400, 412), 2**33],
    "device_id": [0, *range(300, 335)],
    "command_id": [*range(200, 700), 2**35],
    "interaction_id": [*range(1, 400)],
}
TEXTS = {
    "name": ["Ana Vell", " ana vell", "Bo Tarn", "Émil", "émil"],
    "location": [
        "Port Averil",
        "Sant Oriel",
        "port averil",
        "Münzarre",
        "\U0001f3d4",
        "Ａ",
    ],
    "device_name": ["Orvane Puck 2", "orvane puck 2", "eVello Slate", "eVello Slate "],
    "success_status": ["ok", "ok", "ok", "timeout", "not_understood", "OK"],
    "command_text": [
        "Check my inbox",
        "Next track",
        "Next track",
        "Next track",
        'say "hi", then\\stop',
        " two\r\nlines\rand\na\ttab ",
        "\\N",
        '""',
        "\U0001f3b5 \x00",
    ],
}
# With OFFSETS added, the second hits a DST gap, the third a week boundary and the fourth a month boundary.
TIMESTAMPS = [
    datetime(2026, 8, 31, 23, 59),
    datetime(2026, 10, 4, 1, 59),
    datetime(2026, 10, 11, 23, 30),
    datetime(2026, 10, 31, 23, 59),
    datetime(2026, 11, 25, 12),
]
OFFSETS = [
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 0, 1, 2, 5, 27, 30, 32, 62, 93, 3000)
    for microseconds in (0, 0, 1)
]
EDGE_CASE_LITERALS = {
    "bigint": [
        "+101",
        " 0102 ",
        "1e2",
        "100.0",
        "",
        "\t100",
        "100\n",
        "١٠٠",
        "9223372036854775808",
    ],
    "int": ["-5", "+007", "2147483647", "2147483648", "1,200", "-"],
    "double": ["+4", " -0.50 ", "4.", ".5", "NaN", "4.5d", "1e0"],
    "date": [
        "0001-01-01",
        "0000-01-01",
        "2026-02-29",
        " 2024-02-29 ",
        "2026-6-1",
        "1582-10-10",
    ],
    "timestamp_ntz": [
        "2026-10-04",
        "2026-10-04 02:15:00",
        "2026-10-04 24:00:00",
        "2026-10-04T02:15:00",
        "2026-10-04  02:15:00",
        "9999-12-31 23:59:59",
    ],
}


def generate_edge_case_tables(
    seed: int, num_statements: int = 150
) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for all tables and feeds. Rows that share a single-column key are exact duplicates."""
    generator = _DataGenerator(seed)
    tables = {
        table.name: [generator.row(table) | {table.key: key} for key in IDS[table.key]]
        for table in ENTITY_TABLES
    }
    unlinked_last_used = [None, datetime(2026, 9, 3, 23, 59), datetime(2026, 9, 4)] * 4
    tables["devices"] += [
        generator.row(TABLES["devices"])
        | {"device_id": 250 + i, "last_used": last_used}
        for i, last_used in enumerate(unlinked_last_used)
    ]
    for name, count in [
        ("user_skills", 200),
        ("device_commands", 300),
        ("skill_usage", 400),
    ]:
        tables[name] = [generator.row(TABLES[name]) for _ in range(count)]
    for name in ("user_updates", "device_updates"):
        tables[name] = [
            generator.update(TABLES[name], i) for i in range(num_statements)
        ]
    tables["admin_requests"] = [
        generator.request(i) for i in range(num_statements // 2)
    ]
    tables["admin_requests"][0] |= {"kind": "delete"} | {
        key: ids[5] for key, ids in IDS.items()
    }
    tables_without_duplicates = ("users", "devices", "skills")
    for name, rows in tables.items():
        rows.extend(
            []
            if name in tables_without_duplicates
            else generator.choices(rows, k=len(rows) // 8)
        )
        generator.shuffle(rows)
    tables["insert_rows"] = generator.inserts(batches=num_statements * 3)
    return tables


class _DataGenerator(random.Random):
    def sometimes(
        self, probability: float, alternatives: Sequence, default: Any
    ) -> Any:
        return self.choice(alternatives) if self.random() < probability else default

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.choice(OFFSETS)

    def id_of(self, column: str) -> int:
        known_ids = IDS[column]
        unknown_ids = [known_ids[-2] + offset for offset in range(2, 8)]
        skewed_id = self.sometimes(0.3, known_ids[1:3], self.choice(known_ids))
        return self.sometimes(0.12, unknown_ids, skewed_id)

    def text(self, column: str, max_length: int) -> str:
        default = self.choice(TEXTS.get(column, ["Speaker", "speaker", "Slate"]))
        if column == "email":
            default = f"{self.choice('pP')}{self.randrange(25)}@mail.example"
        edge_cases = [
            "",
            " ",
            default.ljust(max_length),
            default.ljust(max_length + 3),
            "\U0001f3b5" * max_length,
        ]
        return self.sometimes(
            0.1, [*edge_cases, "é" * (max_length + 1), "x" * max_length + "\t"], default
        )

    def value(self, field: Field) -> Any:
        if self.random() < 0.06:
            return None
        if field.name in IDS:
            return self.id_of(field.name)
        if field.type == "string":
            return self.text(
                field.name, field.limit or (50 if field.name == "device_type" else 100)
            )
        if field.type == "timestamp_ntz":
            return self.moment()
        if field.type == "date":
            return self.moment().date() + timedelta(days=self.randrange(-1, 4))
        if field.type == "double":
            return self.choice([1.0, 4.5, 4.5, 5.0, float("nan")])
        return self.sometimes(0.2, [-1, 0, 2**31 - 1], self.randrange(1, 30))

    def row(self, table: Table) -> dict[str, Any]:
        return {field.name: self.value(field) for field in table.fields}

    def update(self, feed: Table, update_id: int) -> dict[str, Any]:
        set_columns = self.sample([*feed.columns[4:], "Name", None], self.randrange(4))
        return self.row(feed) | {
            "update_id": update_id,
            "issued_at": self.moment(),
            "set_columns": set_columns,
        }

    def request(self, request_id: int) -> dict[str, Any]:
        target_ids = {
            column: self.id_of(column)
            for column in self.sample(list(IDS), self.choice([1, 2]))
        }
        column = next(iter(target_ids))
        return target_ids | {
            "request_id": request_id,
            "issued_at": self.moment(),
            "kind": self.choice(
                ["delete", "rekey", "rekey", "rekey", "hold", "Delete"]
            ),
            "new_id": self.sometimes(
                0.2, [None, target_ids[column]], IDS[column][-2] + self.randrange(8)
            ),
        }

    def literal(self, field: Field) -> str | None:
        value = self.value(field)
        if isinstance(value, datetime):
            value = value.isoformat(" ", "seconds")
        elif isinstance(value, date):
            value = value.isoformat()
        default = None if value is None else str(value)
        return self.sometimes(
            0.05, EDGE_CASE_LITERALS.get(field.type, [default]), default
        )

    def inserts(self, batches: int) -> list[dict[str, Any]]:
        rows = []
        for batch_id in range(batches):
            table, issued_at = (
                self.choice([*STORED_TABLES, *ENTITY_TABLES]),
                self.moment(),
            )
            for _ in range(self.choice([1, 1, 1, 2, 3])):
                omit_key = table.has_sequence and self.random() < 0.5
                fields = [
                    field for field in table.fields[omit_key:] if self.random() < 0.93
                ]
                self.shuffle(fields)
                column_names, literals = [f.name for f in fields], [
                    self.literal(f) for f in fields
                ]
                row = {
                    "table_name": table.name,
                    "column_names": column_names,
                    "literals": literals,
                }
                corruptions = [
                    {"table_name": table.name.title()},
                    {"column_names": None},
                    {"literals": None},
                    {"literals": literals[1:]},
                    {"column_names": [], "literals": []},
                    *(
                        {
                            "column_names": [*column_names, extra_column],
                            "literals": [*literals, "1"],
                        }
                        for extra_column in (None, "colour", table.columns[1])
                    ),
                ]
                row |= self.sometimes(0.06, corruptions, {})
                rows.append(row | {"batch_id": batch_id, "issued_at": issued_at})
        self.shuffle(rows)
        return [row | {"row_id": i * 3} for i, row in enumerate(rows)]
