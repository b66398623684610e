"""Small synthetic input tables covering the edge cases the schemas allow.

They include nulls, NaN, infinities, ties, duplicate rows and keys, labels other than 0 and 1,
month-boundary timestamps, and a hot customer and account key with a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import utc_timestamp

HOT_KEY = 2**33
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
# The last two values sort differently by code point than by UTF-16 code unit.
JOBS = [None, "", "unknown", "__unknown", "clerk", "CLERK", "clerk ", "café", "café"]
JOBS += ["it's ${odd}", "～", "\U0001f600"]
FLAGS = [None, "yes", "yes", "no", "no", "YES", "no "]
LABELS = [None, 0, 0, 0, 0, 1, 1, 1, 2]
TYPES = [
    None,
    "withdrawal",
    "withdrawal",
    "deposit",
    "deposit",
    "DEPOSIT",
    "deposit ",
    "fee",
]
CONTACTS = [
    None,
    date(2022, 1, 1),
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 5, 31),
]
EXTRACT_DATES = [
    date(2022, 8, 31),
    date(2022, 9, 1),
    date(2023, 2, 28),
    date(2023, 5, 31),
]
BOUNDARY_TIMESTAMPS = [
    utc_timestamp(text)
    for text in (
        "2022-12-31 12:00:00",
        "2023-06-30 23:59:59.999999",
        "2023-07-01 00:00:00",
        "2023-11-05 04:00:00",
        "2023-11-30 23:59:59",
        "2024-02-29 00:00:00",
        "2024-03-09 12:00:00",
        "2024-05-31 23:59:59.999999",
        "2024-06-01 00:00:00",
    )
]
DELAYS = [timedelta(0)] * 3 + [timedelta(hours=72), timedelta(hours=72, microseconds=1)]
DELAYS += [timedelta(days=50), timedelta(hours=-1)]

CARD_HEADER = "card_id,X6,X7,X8,X9,fico_range_low,dti,pub_rec,total_acc,remark,default"
# Synthetic CSV lines with deliberately malformed records.
CARD_LINES = [
    "1,0,0,0,0,700,10.5,0,5,,0",
    '"2","1","1","-1","0"," 650.0 ","20","1","9","moved, ""twice""","1"\r',
    " 3 , 0,0,0,0,700,10,0,5,  padded , 1 ",
    '4,0,0,0,0,700,10,0,5,5" disk,0',
    '5,0,0,0,0,700,10,0,5,"never closed,0',
    '6,0,0,0,0,700,10,0,5,,"0',
    '7,0,0,0,0,700,"13,6",0,5,,0',
    "8,0,0,0,0,700,10,0,5,NA,0",
    "9,NA,0,0,0,700,10,0,5,,yes",
    "10,0,0,0,0,700,10,0,5,,",
    "11,0,0,0,0,700,1e3,0,5,,0",
    "12,0,0,0,0,700,.5,0,5,,0",
    "13,0,0,0,0,700,5.,0,5,,0",
    "14,+1,0,0,0,700,5,0,5,,0",
    "15,0,0,0,0,700,\t5,0,5,,0",
    "16,0,0,0,0,700,٥,0,5,,0",
    "17,0,0,0,0,700,5,0,5,,1.0",
    "18.0,0,0,0,0,700,5,0,5,,2",
    "9223372036854775807,0,0,0,0,700,5,0,2147483648,,1",
    "9223372036854775808,0,0,0,0,700,5,0,5,,1",
    "19,0,0,0,0,700,5,0,5,,1\r\r",
    "20,0,0,0,0,700,5,0,5,one,too,many",
    '21,0,0,0,0,700,5,0,5,"' + 'long "", ' * 20_000 + '",1',
    "22,0,0",
    " ",
    "",
    "\r",
    CARD_HEADER,
]
CARD_FILES = {
    "plain.csv": [CARD_HEADER, *CARD_LINES],
    "windows.csv": [CARD_HEADER + "\r", *CARD_LINES[:3], CARD_LINES[18], CARD_HEADER],
    "header_only.csv": ['"a ""b""", c'],
}


class _RowFactory(random.Random):
    def number(self, low: int, high: int) -> float | None:
        if self.random() < 0.06:
            return self.choice(NOT_FINITE)
        fractional_value = self.randint(low * 4, high * 4) / 4
        integer_value = float(self.randint(low, high))
        return self.choice([0.0, -0.0, 1000.0, fractional_value, integer_value])

    def whole(self, low: int, high: int) -> int | None:
        return None if self.random() < 0.05 else self.randint(low, high)

    def key(self, cardinality: int) -> int:
        return HOT_KEY + (0 if self.random() < 1 / 3 else self.randrange(cardinality))

    def mostly(self, value):
        return self.choice([None] + [value] * 15)

    def moment(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            hours=self.choice([0, self.randrange(-900, 0)])
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def profile(self, jobs: list) -> dict:
        return {
            "customer_id": self.key(90),
            "age": self.whole(-1, 45),
            "job": self.choice(jobs),
            "marital": self.choice([None, "single", "married"]),
            "education": "primary",
            "credit_default": self.choice(FLAGS),
        }

    def bank_customer(self) -> dict:
        return self.profile(JOBS) | {"last_contact_date": self.choice(CONTACTS)}

    def account(self, id_offset: int) -> dict:
        return {
            "account_id": HOT_KEY + id_offset,
            "customer_id": self.mostly(self.key(100)),
            "balance": self.number(-9, 9),
        }

    def transaction(self, transaction_id: int) -> dict:
        booked_at = self.moment()
        cents = Decimal(self.randint(-500, 9000))
        return {
            "transaction_id": transaction_id,
            "account_id": self.mostly(self.key(220)),
            "txn_type": self.choice(TYPES),
            "amount": self.choice([None, cents / 100, Decimal("20.00")]),
            "booked_at": self.mostly(booked_at),
            "received_at": booked_at + self.choice(DELAYS),
            "memo": self.choice([None, "rent"]),
        }

    def products(self) -> dict:
        return {
            "customer_id": self.key(100),
            "has_loan": self.choice(FLAGS),
            "has_credit_card": self.choice(FLAGS),
        }

    def labelled_customer(self, jobs: list) -> dict:
        return {
            **self.products(),
            **self.profile(jobs),
            "balance": self.number(-1500, 4000),
            "transaction_count": self.randrange(5),
            "total_withdrawals": self.number(0, 50),
            "total_deposits": self.choice([0.1] * 20 + NOT_FINITE),
            "churned": self.choice(LABELS),
        }

    def archived_customer(self, record_id: int) -> dict:
        metadata = {"record_id": record_id, "extract_date": self.choice(EXTRACT_DATES)}
        return self.labelled_customer(JOBS) | metadata

    def new_customer(self) -> dict:
        return self.labelled_customer([*JOBS[:7], "new"]) | {
            "submitted_at": self.moment()
        }

    def score(self) -> dict:
        run_index = self.randrange(6)
        invalid_prob = self.choice([*NOT_FINITE, -0.1, 1.5])
        rounded_prob = self.randint(0, 100) / 100
        return {
            "customer_id": self.key(160),
            "batch_id": 9 - run_index,
            "model_name": self.choice(["forest", "forest", "Forest", "forest "]),
            "prediction": self.choice([0.0, 0.0, 1.0, 1.0, 0.5]),
            "probability": self.choice(
                [invalid_prob, self.random(), rounded_prob, rounded_prob, rounded_prob]
            ),
            "prediction_timestamp": BOUNDARY_TIMESTAMPS[run_index // 2 + 1]
            + timedelta(days=self.choice([0, 0, 0, 1])),
            "age": self.whole(-1, 45),
            "balance": self.number(-1500, 4000),
            "churned": self.choice(LABELS),
        }

    def card(self, card_id: int) -> dict:
        integer_columns = ("x6", "x7", "x8", "x9", "fico_range_low", "total_acc")
        return {name: self.whole(-2, 4) for name in integer_columns} | {
            "card_id": card_id,
            "dti": self.number(0, 60),
            "pub_rec": 3,
            "defaulted": self.choice(LABELS),
        }

    def loan(self, loan_id: int) -> dict:
        return {
            name: self.whole(0, 900)
            for name in ("credit_score", "income", "loan_amount")
        } | {
            "loan_id": loan_id,
            "employment_years": 7,
            "debt_ratio": self.number(0, 2),
            "defaulted": self.choice(LABELS),
        }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    factory = _RowFactory(seed)
    single_class_score = factory.score() | {
        "model_name": "lonely",
        "probability": 0.5,
        "churned": 0,
    }
    null_features_row = {
        "customer_id": 1,
        "submitted_at": utc_timestamp("2021-01-01 00:00:00"),
    }
    return {
        "bank_customers": factory.with_repeats(
            [factory.bank_customer() for _ in range(90)]
        ),
        "bank_accounts": [factory.account(i) for i in range(200)],
        "bank_transactions": factory.with_repeats(
            [factory.transaction(i) for i in range(600)]
        ),
        "bank_products": factory.with_repeats([factory.products() for _ in range(60)]),
        "customer_history": [factory.archived_customer(i) for i in range(400)],
        "new_customers": factory.with_repeats(
            [null_features_row] + [factory.new_customer() for _ in range(300)]
        ),
        "score_log": factory.with_repeats(
            [single_class_score] + [factory.score() for _ in range(900)]
        ),
        "card_holders": [factory.card(i) for i in range(200)],
        "loans": [factory.loan(i) for i in range(200)],
        "card_csv_lines": [
            {"file_name": name, "line_no": line_no, "raw_line": line}
            for name, lines in CARD_FILES.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    }
