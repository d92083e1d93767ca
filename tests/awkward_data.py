"""Small synthetic test tables that hit edge cases far more often than real data does.

Timestamps cluster around run starts, month ends and a daylight-saving gap, versions have tied timestamps, a hot key
holds a third of each table, and nullable columns are often null. All names and email addresses are fictitious.
"""

import random
from datetime import timedelta

from tallyhouse.sources import inputs
from tests.support import at, make_row, write_tables

BASE_TIMESTAMPS = [
    "2021-12-31 23:59:59",
    "2023-04-01",
    "2024-01-01",
    "2024-02-29 12:00",
    "2024-03-10 02:30",
    "2024-07-01",
    "2024-10-01",
    "2024-11-03 01:30",
    "2024-12-01",
    "2024-12-31",
    "2024-12-31 12:00",
    "2024-12-31 18:00",
    "2025-01-01",
    "2025-03-08",
    "2025-03-18",
    "2025-04-01",
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    -0.000001,
    0.000001,
    0.5,
    600,
    600.000001,
    -3600,
    86_400,
    -1_209_600,
]

HOT_ACCOUNT = "00000000000000000001"
ACCOUNTS = [f"{number:020d}" for number in range(2, 30)]
ACCOUNTS += ["", f" {HOT_ACCOUNT}", "0000000000-0000000002", "я", "😀", "\uffee"]
LEDGER_ACCOUNTS = ["10", "20", "30", " 10", "99"]
TYPES = [
    "deposit",
    "deposit",
    "fee",
    " FEE ",
    "Transfer",
    "withdrawal",
    "",
    " ",
    "ДОХОД",
    "fee\t",
]
AMOUNTS = [
    "0",
    "10",
    "10",
    "10",
    "-10",
    "0.01",
    "-0.50",
    "11",
    "12.50",
    "9",
    "1200",
    "9999999999999.99",
]
EXACT_AMOUNTS = [
    "0",
    "100",
    "250.5",
    "-3",
    "0.000000000000000001",
    "1.005",
    "9999999999999.99",
    "10000000000000",
]
TEXTS = [
    "",
    " ",
    "NULL",
    '"',
    '""',
    "a,b",
    " a \t\r\n b ",
    "\\",
    '\\"',
    "a\rb",
    "\r\n",
    "#x",
    "я" * 256,
    "😀" * 255,
]
NAMES = ["ООО «Ромашка»", "Romashka Ltd", " АО  Лютик ", " ", "ООО «Ромашка»"]
REGISTRATION_NUMBERS = [f"{number:013d}" for number in range(40)] + [
    "000-000 0000001",
    "1",
    "",
    "0000000000002\n",
]
CONTACTS = [f"box{number}@test.example" for number in range(30)]
CONTACTS += [
    " BOX1@TEST.EXAMPLE ",
    "a@b@c",
    "@x",
    "+999 000 0000001",
    "+12",
    "n/a",
    "",
] * 3
STATUSES = (
    [inputs.LOAN_OPEN] * 3
    + [inputs.LOAN_CLOSED] * 3
    + [inputs.LOAN_OVERDUE, "открыт", "Oткрыт", "x" * 151]
)

VALID_LINES = ["1,a", "1,a", " +07 , b ", '"2","x, ""y"""', "-2147483648,", '3,""']
VALID_LINES += ["4,NULL,extra", '" 5 ",я,"z"', "6,a\rb\r"]
INVALID_LINES = ["", " ", "1", "id,value", ",a", "2147483648,a", "1.0,a"]
INVALID_LINES += ['1,a"b', '1,"a', '1,"a"b', "٣,a", "\t1,a", '1,a,"']


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)

    def random_timestamp():
        return at(rng.choice(BASE_TIMESTAMPS)) + timedelta(
            seconds=rng.choice(OFFSET_SECONDS)
        )

    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    def sample_value(values, hot_value=None):
        return (
            hot_value
            if hot_value is not None and rng.random() < 1 / 3
            else maybe_null(rng.choice(values))
        )

    def make_audit_fields():
        return {
            "created_at": maybe_null(random_timestamp()),
            "updated_at": maybe_null(random_timestamp()),
        }

    def make_versioned_rows(source, count, make_fields):
        return [
            make_row(
                source,
                **make_fields(),
                **make_audit_fields(),
                arrived_at=random_timestamp(),
            )
            for _ in range(count)
        ]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_payments(payment_ids):
        return [
            make_row(
                inputs.PAYMENTS,
                payment_id=payment_id,
                loan_id=sample_value(range(-1, 25), hot_value=3),
                payment_date=maybe_null(random_timestamp().date()),
                amount=sample_value(EXACT_AMOUNTS),
                **make_audit_fields(),
            )
            for payment_id in payment_ids
        ]

    postings = make_versioned_rows(
        inputs.POSTINGS,
        900,
        lambda: {
            "transaction_id": sample_value(range(2**40, 2**40 + 400), hot_value=7)
            or -1,
            "analytic_account_number": sample_value(
                [*ACCOUNTS, "unknown", " - "], hot_value=HOT_ACCOUNT
            ),
            "amount": rng.choice(AMOUNTS),
            "transaction_date": maybe_null(random_timestamp()),
            "transaction_type": sample_value(TYPES, hot_value="deposit"),
            "description": sample_value(TEXTS),
        },
    )
    accounts = make_versioned_rows(
        inputs.ANALYTIC_ACCOUNTS,
        200,
        lambda: {
            "analytic_account_number": sample_value(ACCOUNTS, hot_value=HOT_ACCOUNT),
            "organization_id": sample_value([*range(8), 999], hot_value=1),
            "synthetic_account_number": sample_value(LEDGER_ACCOUNTS, hot_value="10"),
            "balance": sample_value(AMOUNTS, hot_value="0"),
        },
    )
    ledger_accounts = make_versioned_rows(
        inputs.SYNTHETIC_ACCOUNTS,
        25,
        lambda: {
            "synthetic_account_number": sample_value(LEDGER_ACCOUNTS[:-1]),
            "description": sample_value(TEXTS),
            "account_type": sample_value(["asset", "Asset", "income"]),
        },
    )
    organizations = make_versioned_rows(
        inputs.ORGANIZATIONS,
        80,
        lambda: {
            "organization_id": sample_value(range(25), hot_value=1),
            "organization_name": sample_value([*NAMES, None]),
            "registration_number": sample_value(REGISTRATION_NUMBERS),
            "address": sample_value(TEXTS),
            "contact_info": sample_value(CONTACTS),
        },
    )
    loans = [
        make_row(
            inputs.LOANS,
            loan_id=sample_value(range(20), hot_value=3),
            customer_id=sample_value(range(3)),
            product_id=sample_value(range(3)),
            amount=sample_value(EXACT_AMOUNTS),
            start_date=maybe_null(random_timestamp().date()),
            end_date=maybe_null(random_timestamp().date()),
            status=sample_value(STATUSES),
            **make_audit_fields(),
        )
        for _ in range(50)
    ]
    source_payments = make_payments(range(-5, 150))
    files = {
        "clean.csv": ["id,value", *VALID_LINES],
        "clean again+100%.csv": ["id,value", *VALID_LINES],
        "_поток/1:2.csv.gz": ["9,a good line as header", *VALID_LINES],
        "blank header.csv": ["", "1,a"],
        "only header.csv": ["id,value"],
        "": ["id,value", "1,a"],
        "blank last line.csv": ["id,value", "1,a", ""],
        "mixed.csv": ["id,value", *VALID_LINES, *INVALID_LINES],
    }
    return write_tables(
        output_dir,
        # Postings with the same transaction ID and arrival time are always exact duplicates.
        postings=add_duplicates(
            list({(row[0], row[-1]): row for row in postings}.values())
        ),
        analytic_accounts=add_duplicates(
            accounts + [(*row[:3], None, *row[4:]) for row in accounts[:30]]
        ),
        synthetic_accounts=add_duplicates(ledger_accounts),
        organizations=add_duplicates(organizations),
        loans=add_duplicates(loans),
        payments=source_payments,
        payments_replica=source_payments[:60] + make_payments(range(80, 170)),
        landing_lines=[
            (name, 3 * n + 2, text)
            for name, lines in files.items()
            for n, text in enumerate(lines)
        ],
        load_marks=[
            ("postings", at("2024-03-10 02:30")),
            ("Postings", random_timestamp()),
            ("organizations", None),
        ],
    )
