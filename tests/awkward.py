"""Small synthetic test tables full of edge-case values.

Users, courses and timestamps are sampled from small pools, so ties, duplicates and boundary
values are common. The data is skewed: one username accounts for a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import add_parquet_file

MISSING_VALUES = [None, "", "NULL", "n/a"]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-05-12 00:00:00",
        "2024-05-12 00:00:01",
        "2024-05-12 00:10:01",
        "2024-05-12 00:20:02",
    ),
    *("2024-05-11 23:55:00", "2024-05-12", " 2024-05-12T09:30:00\N{IDEOGRAPHIC SPACE}"),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09 03:30:00",
        "2025-11-02 01:30:00",
        "2024-02-29 12:00:00",
    ),
    *(
        "2026-03-05",
        "2026-03-11 23:59:59",
        "2026-03-12",
        "2026-03-18 23:59:59",
        "2026-03-19",
    ),
    *(
        "2025-12-19",
        "2025-12-18 23:59:59",
        "2024-03-19",
        "2026-01-31",
        "2025-12-01",
        "2023-11-30",
    ),
    *(
        "2025-02-30 10:00:00",
        "9999-12-31 23:59:59",
        "2025-01-01 24:00:00",
        "never",
        *MISSING_VALUES,
    ),
]
VALUE_POOLS = {
    "username": [
        *(f"user{n}" for n in range(40)),
        "User1",
        "user1 ",
        "zoë",
        *MISSING_VALUES,
    ],
    "branch": ["East", "east", " East\t", "  ", "*", "a|b", *MISSING_VALUES],
    "company": [
        *("Acme Co", "Acme Co.", "acme co", " Acme Co\xa0", "Acmé Co", "Amce Co"),
        *("Acme C\U0001f600", "Acme C\uff21", 'O\'Neil \\ "Sons"', "b:c"),
        *(" nan ", " ", "none", *MISSING_VALUES),
    ],
    "job_title": [
        "CTO",
        "VP",
        "vp sales",
        "IT Ops\nNights",
        " None ",
        "none",
        "開発担当",
        *MISSING_VALUES,
    ],
    "course": [
        *["Basics"] * 2,
        "Basics ",
        "basics",
        "Ünits",
        "\U0001f600",
        "\uff21",
        None,
        "",
    ],
    "status": [
        *["Completed", "Enrolled"] * 4,
        "In Progress",
        "\tCompleted",
        "completed",
        None,
    ],
    "progress": [
        "0",
        "0",
        "-0",
        "0.0",
        "100",
        "1e2",
        "250",
        "-5",
        "50%",
        "1e999",
        "inf",
        None,
    ],
    "mobile": ["Yes", " yes ", "No", "Y", " ", *MISSING_VALUES],
    "completion_date": [*EDGE_CASE_TIMESTAMPS, "1970-01-01", "2030-01-01"],
    "enrollment_date": EDGE_CASE_TIMESTAMPS,
}
MAILBOX_TEMPLATES = ["{0}", "{0}", "finance.{0}", "sales{0}", "R&D{0}"]
DOMAINS = [
    *(
        "@corp.example",
        "@Corp.Example ",
        "@eu.corp.example",
        "@x@corp.example",
        "@acme.example",
    ),
    *(
        "@acme.example",
        "@acne.example",
        "@free.example",
        "@free.example ",
        "@ ",
        "@",
        "",
    ),
]


def _random_cells(rng):
    cells = {column: rng.choice(values) for column, values in VALUE_POOLS.items()}
    if rng.random() < 1 / 3:
        cells["username"] = "front.desk"
    username = cells["username"] or "nobody"
    is_returning_user = len(username) % 2 == 0
    cells["last_access"] = rng.choice(
        EDGE_CASE_TIMESTAMPS
        if is_returning_user
        else [EDGE_CASE_TIMESTAMPS[0], "2023-12-01", None]
    )
    cells["email"] = rng.choice(MAILBOX_TEMPLATES).format(username[:5]) + rng.choice(
        DOMAINS
    )
    return cells | ({"email": None} if rng.random() < 0.05 else {})


def tables(seed=1):
    """Generate rows for each SQL-readable input table, keyed by table name."""
    rng = random.Random(seed)
    rows = [_random_cells(rng) for _ in range(900)]
    rows += rng.choices(rows, k=60)
    row_ids = rng.sample(range(-(10**6), 10**6), len(rows))
    updates = []
    for update_id in range(500):
        exported_at = datetime(2026, 3, 7, 2, 30) + timedelta(
            hours=rng.randrange(0, 96, 6)
        )
        received_at = exported_at + timedelta(hours=rng.choice([0, 1, 24, 25, 100]))
        timestamps = {"exported_at": exported_at, "received_at": received_at}
        new_user_override = {"username": "newcomer"} if update_id % 50 == 0 else {}
        updates.append(
            {
                "update_id": update_id,
                **timestamps,
                **_random_cells(rng),
                **new_user_override,
            }
        )
    period_bounds = [
        None,
        *map(
            datetime.fromisoformat,
            [*EDGE_CASE_TIMESTAMPS[:5], *EDGE_CASE_TIMESTAMPS[7:14]],
        ),
    ]
    return {
        "enrollments": [
            {"row_id": row_id, **row} for row_id, row in zip(row_ids, rows)
        ],
        "enrollment_updates": updates + rng.choices(updates, k=80),
        "consumer_domains": [{"email_domain": "free.example"}],
        "report_periods": [
            {
                "period_id": n,
                "starts_at": rng.choice(period_bounds),
                "ends_at": rng.choice(period_bounds),
            }
            for n in range(80)
        ],
    }


def write(data_dir, rows_by_table):
    """Write the tables to a data directory as Parquet and return its path."""
    for name, rows in rows_by_table.items():
        add_parquet_file(data_dir, name, rows)
    return str(data_dir)
