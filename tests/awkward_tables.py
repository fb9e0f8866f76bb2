"""Small tables covering the edge cases that the schemas allow.

All values, including the malformed ones, are synthetic. They are sampled from short lists so that
ties, nulls and boundary values are common. One hot key accounts for about a third of each table,
and one row is duplicated many times.
"""

import datetime
import random

from domicile.sources import tables
from tests.support import OPEN_END_TS, time, write_table

HOUSE_CUSTOMER_ID = "000000000001"
CUSTOMERS = [f"{number:012d}" for number in range(2, 40)] + [
    "2",
    "000000000003 ",
    "",
    None,
]
PARTY_TYPES = [
    *[
        "INDIVIDUAL",
        "Individual",
        "individual",
        "ORGANIZATION",
        "Organization",
        "organization",
    ]
    * 2,
    *["individual ", "TRUST", "", None],
]
LINES = [
    *[
        "1 Mill St",
        "1 MILL ST",
        " 1  mill\tst ",
        "1, Mill Street",
        "1 Mill Streat",
        "2 Mill St",
    ],
    *[
        "7 Caf\u00e9 Rd",
        "7 Cafe\u0301 Road",
        "7\u00a0Cafe Rd",
        "9 \u0416\u0443\u043a Lane",
    ],
    *[
        '5 "Old" Way, B\\C',
        "4 Elm Ave\r\nRear",
        "PO Box 12",
        "\uff5e Quay",
        "\U0001f3e0 Quay",
    ],
    *["", " ", "\t", "--", None, None],
]
COUNTRIES = ["XA", "XA", "XA", "xa", "XB", " XB", "", None]
SHORT_TEXTS = ["A", "A", "A", "B", "a", "", None]
TIMESTAMPS = [
    time(text)
    for text in (
        "1969-12-31 23:59:59.5",
        "2017-02-01",
        "2021-03-14 02:30:00",
        "2022-02-01",
        "2024-01-01",
        "2024-01-31",
        "2024-03-07 02:30:00",
        "2024-03-10 02:30:00",
        "2024-07-01",
        "2025-01-01",
        "2025-01-08",
    )
]
OFFSET_SECONDS = [0, 0, 0, -1, 0.25, 1, 1800, 1801, 3600, 72 * 3600]
BAD_DATES = [
    "2023-02-30",
    "01/05/2024",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05\n",
    "n/a",
    "",
    None,
]
AMOUNTS = [1, 2, 3, -4, 2**31 - 1, None]
HIGH_WATER_MARK = 650_000
SCNS = [
    -1,
    0,
    1,
    99_999,
    100_000,
    100_001,
    200_000,
    200_002,
    600_000,
    HIGH_WATER_MARK,
    650_001,
]

# Two customers who move together. Hard-coded because random sampling would not produce this case.
HOUSEHOLD = [
    {
        "customer_id": customer_id,
        "record_start_ts": start_ts,
        "street_address_1": line,
        "street_postal_code": "H",
        "street_country_code": "XA",
    }
    for customer_id in ("000000000050", "000000000051")
    for start_ts, line in ((TIMESTAMPS[1], "1 Mill St"), (TIMESTAMPS[2], "2 Mill St"))
]


def write_edge_case_tables(data_dir, seed=1):
    """Write each table as three files and return the data directory."""
    generator = _RandomDataGenerator(seed)
    rows_by_table = {
        tables.VERSIONS: generator.rows(generator.version, 420) + HOUSEHOLD,
        tables.REGISTER: generator.rows(generator.register_row, 90),
        tables.CUSTOMER_EXTRACT: generator.rows(generator.extract_row, 240),
        tables.PERIODS: generator.rows(generator.period, 420),
        tables.NOTICES: generator.rows(generator.notice, 300),
        tables.ALERTS: generator.rows(
            generator.alert, 240, identity=("alert_id", "scn")
        ),
        tables.CASES: generator.rows(generator.case, 120, identity=("case_id", "scn")),
        tables.SYNC_TARGET: generator.rows(generator.target_row, 45),
        tables.BATCH_AUDIT: generator.rows(generator.attempt, 15),
        tables.CSV_LINES: [generator.csv_line(index) for index in range(150)],
        tables.SCN_MARKS: list(
            zip(TIMESTAMPS[3:], [5, 200_000, 100_000, 200_000, HIGH_WATER_MARK])
        ),
    }
    for table, rows in rows_by_table.items():
        for part in range(3):
            write_table(data_dir, table, rows[part::3])
    return str(data_dir)


class _RandomDataGenerator(random.Random):
    def rows(self, make_row, count, identity=()):
        rows = [make_row(index) for index in range(count)]
        if identity:
            rows = list(
                {tuple(row[name] for name in identity): row for row in rows}.values()
            )
        rows += self.choices(rows, k=count // 10) + [self.choice(rows)] * (count // 5)
        self.shuffle(rows)
        return rows

    def skewed(self, hot_key, other_keys):
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def customer(self):
        return self.skewed(HOUSE_CUSTOMER_ID, CUSTOMERS)

    def key(self):
        return self.skewed(7, [*range(30), None])

    def scn(self):
        return self.choice([self.choice(SCNS), self.randrange(300_000)])

    def moment(self):
        return self.choice(TIMESTAMPS) + datetime.timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def start(self):
        return None if self.random() < 0.08 else self.moment()

    def end(self):
        return OPEN_END_TS if self.random() < 0.3 else self.start()

    def date_text(self, day_offset):
        if self.random() < 0.12:
            return self.choice([*BAD_DATES, "5999-01-01", "1970-01-01"])
        return str(datetime.date(2021, 1, 1) + datetime.timedelta(days=day_offset))

    def texts(self, table):
        def get_candidate_values(name):
            if name.endswith(("address_1", "address1", "line_1_text", "address_line")):
                return LINES
            return COUNTRIES if "country" in name and "code" in name else SHORT_TEXTS

        string_cols = [
            column.name for column in table.schema if column.dataType == tables.TEXT
        ]
        return {name: self.choice(get_candidate_values(name)) for name in string_cols}

    def version(self, _):
        customer_id = self.customer()
        postal_code = int(customer_id or 0) + self.choice([0, 1])
        return self.texts(tables.VERSIONS) | {
            "customer_id": customer_id,
            "record_start_ts": self.start(),
            "record_end_ts": self.end(),
            "customer_type_desc": self.choice(PARTY_TYPES),
            "street_postal_code": self.choice(
                [str(postal_code)] * 9 + ["A", "A", None]
            ),
        }

    def register_row(self, _):
        return self.texts(tables.REGISTER) | {
            "party_entity_number": self.choice(
                [self.customer()] * 9 + ["000000000099"]
            ),
            "address_start_date": self.start(),
            "address_end_date": self.end(),
        }

    def extract_row(self, _):
        end_values = [str(OPEN_END_TS), "5999-01-01", "2024-01-01 24:00:00", "", None]
        return self.texts(tables.CUSTOMER_EXTRACT) | {
            "party_number": self.customer(),
            "customer_type_desc": self.choice(PARTY_TYPES),
            "change_begin_date": self.date_text(self.randrange(6)),
            "change_end_date": self.date_text(self.randrange(3, 9)),
            "record_end_ts": self.choice([self.choice(end_values), str(self.moment())]),
        }

    def period(self, _):
        day_offset = self.choice([0, 364, 365, 730, 1095]) + self.randrange(40)
        return self.texts(tables.PERIODS) | {
            "customer_id": self.skewed(1, [*range(2, 25), None]),
            "address_start_date": self.date_text(day_offset),
            "address_end_date": self.date_text(
                day_offset + self.choice([-1, 0, 1, 2, 5, 30])
            ),
        }

    def notice(self, index):
        kinds = ["street_address", "mail_address"] * 3 + [
            "STREET_ADDRESS",
            "other",
            None,
        ]
        return self.texts(tables.NOTICES) | {
            "notice_id": index,
            "customer_id": self.customer(),
            "party_type": self.choice(PARTY_TYPES),
            "address_kind": self.choice(kinds),
            "effective_ts": self.start(),
            "received_ts": self.moment(),
        }

    def image(self, table):
        return self.texts(table) | {
            "scn": self.scn(),
            "common_key_column": self.key(),
            "changed_ts": self.start(),
        }

    def alert(self, _):
        statuses = ["NEW"] * 12 + ["DISMISSED"] * 4 + ["ESCALATED", "new", None]
        return self.image(tables.ALERTS) | {
            "alert_id": self.randrange(130),
            "original_column_alert": self.choice(AMOUNTS),
            "customer_id": self.customer(),
            "alert_status": self.choice(statuses),
        }

    def case(self, _):
        return self.image(tables.CASES) | {
            "case_id": self.randrange(60),
            "original_column_case": self.choice(AMOUNTS),
            "case_status": self.choice(["OPENED", "OPENED", "OPENED", "CLOSED", None]),
        }

    def target_row(self, index):
        scn_stamp = self.choice([None, 0, 99_999, 200_000])
        return (
            self.choice([self.key()] * 9 + [99]),
            index,
            None,
            self.choice([*SCNS, None]),
            scn_stamp,
        )

    def attempt(self, index):
        start_scn = self.randrange(7) * 100_001 + self.choice([0, 0, 0, 50_000])
        end_scn = start_scn + self.choice([100_000, 100_000, 99_999, 250_000, -5])
        status = self.choice(["SUCCESS", "SUCCESS", "EMPTY", "FAILED", "success", None])
        return (
            f"run-{index}",
            self.choice(["ALERTS", "CASES"]),
            start_scn,
            end_scn,
            OPEN_END_TS,
            None,
            status,
        )

    def csv_line(self, index):
        def format_field(value):
            text = "" if value is None else str(value).replace("\r\n", " ")
            should_quote = set(text) & set(',"') or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        row = self.register_row(index)
        line = ",".join(format_field(row[name]) for name in tables.REGISTER.columns)
        header = ",".join(tables.REGISTER.columns)
        malformed_lines = [
            line[:-25],
            line + ",",
            '"' + line,
            line.replace(",", '",', 1),
            header,
            "",
        ]
        text = self.choice(malformed_lines) if self.random() < 0.2 else line
        return f"address_{index // 50}.csv", index % 50 + 1, text
