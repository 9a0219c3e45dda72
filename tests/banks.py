"""A small synthetic bank dataset with dirty data and edge cases for the tests."""

import random
from datetime import datetime, timedelta

from ledgerpulse.sources.schemas import SCHEMAS

START = datetime(2018, 9, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
COMPANY_USER_ID = 1
USER_IDS = range(1, 61)
UNKNOWN_USER_IDS = (901, 902)

COUNTRIES = [("FRA", "FR"), ("FXX", "FR"), ("GBR", "GB"), ("USA", "US"), ("ATA", None)]
PLANS = ["STANDARD"] * 6 + [
    "PREMIUM",
    "PREMIUM_FREE",
    "METAL",
    "METAL ",
    "LEGACY",
    None,
]
STATES = ["COMPLETED"] * 8 + ["DECLINED", "completed", None]
TYPES = ["CARD_PAYMENT"] * 4 + ["TOPUP", "TOPUP", "FEE", "", None]
MERCHANT_COUNTRIES = [
    "FRA",
    "FRA",
    "FXX",
    "GBR",
    "GBR",
    "USA",
    "ATA",
    "fra",
    "ZZZ",
    None,
    None,
]
REASONS = ["WELCOME", "COME_BACK", "COME_BACK", "PLAN_OFFER", "Zürich", "", None]

# Time thresholds used by the jobs. Events fall exactly on them and one microsecond to either side.
BOUNDARY_INTERVALS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 1, 1, 24, 24, 72, 96, 168, 720)
]
LOAD_DELAYS = [timedelta(minutes=5)] * 8 + [
    timedelta(hours=hours) for hours in (30, 47, 48, 900, -400)
]
LOAD_DELAYS += [timedelta(hours=48) + ONE_MICROSECOND]

# Export lines, most of them deliberately malformed.
RAW_LINES = [
    "1,7,2019-01-02 03:04:05,FEE,COMPLETED,-1.5,FRA",
    " 2 , 7 , 2019-01-02 03:04:05 , fee , completed , 10 , ",
    "001,8,2019-01-03 00:00:00,FEE,COMPLETED,2.00,FRA",
    "3,,,,,,",
    "4,7,2019-02-30 00:00:00,FEE,COMPLETED,1,FRA",
    "4,7,2019-02-28 23:59:59,FEE,COMPLETED,9999999999999999.99,FRA",
    "5,7,2019-02-28 24:00:00,FEE,COMPLETED,1,FRA",
    "5,7,2019-2-28 10:00:00,FEE,COMPLETED,1,FRA",
    "5,7,2019-02-28T10:00:00,FEE,COMPLETED,1,FRA",
    "6,7,,FEE,COMPLETED,1.234,FRA",
    "6,7,,FEE,COMPLETED,+1,FRA",
    "6,7,,FEE,COMPLETED,1e3,FRA",
    "6,7,,FEE,COMPLETED,1\n,FRA",
    "6\t,7,,FEE,COMPLETED,1,FRA",
    "٣,7,,FEE,COMPLETED,1,FRA",
    "1234567890123456789,7,,FEE,COMPLETED,1,FRA",
    "7,-7,never,FEE,COMPLETED,much,FRA",
    ",7,,FEE,COMPLETED,1,FRA",
    '8,7,,"FEE,BIG",COMPLETED,1,FRA',
    "transaction_id,user_id,created_date,type,state,amount,country",
    "transaction_id",
    "",
    None,
]


def _generate_user(rng: random.Random, user_id: int) -> dict:
    signup = START + timedelta(
        hours=rng.randrange(24 * 255), minutes=rng.choice([0, 59])
    )
    return {
        "user_id": user_id,
        "birth_year": rng.choice([1900, 1945, 1946, 1980, 1996, 1997, 2011, None]),
        "country": rng.choice(["FR", "FR", "FR", "GB", "GB", "fr", "", None]),
        "city": rng.choice([" Lyon", "", None]),
        "created_date": (
            START
            if user_id == COMPANY_USER_ID
            else None if user_id % 17 == 0 else signup
        ),
        "user_settings_crypto_unlocked": rng.choice([0, 1, None]),
        "plan": rng.choice(PLANS),
        "attributes_notifications_marketing_push": rng.choice([0, 1, None]),
        "attributes_notifications_marketing_email": rng.choice([0, 1, None]),
        "num_contacts": rng.choice([-1, 0, 1, 10, 11, None]),
        "num_referrals": rng.choice([0, 2, None]),
        "num_successful_referrals": 0,
        "referred_by": rng.choice(
            [None, 901, user_id, rng.choice(USER_IDS), *[user_id - 1] * 6]
        ),
    }


def _generate_timestamps(
    rng: random.Random, timestamp: datetime, count: int
) -> list[datetime | None]:
    timestamps = []
    for _ in range(count):
        step = (
            rng.choice(BOUNDARY_INTERVALS)
            if count < 100 or rng.random() < 0.15
            else timedelta()
        )
        timestamp += step + rng.choice(
            [
                -ONE_MICROSECOND,
                ONE_MICROSECOND,
                timedelta(minutes=2),
                *[timedelta()] * 3,
            ]
        )
        timestamps.append(None if rng.random() < 0.03 else timestamp)
    return timestamps


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 20) + [rows[3]] * 30
    rng.shuffle(rows)
    return rows


def generate_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all raw tables with ties, duplicates, nulls, late and postdated rows and a hot key."""
    rng = random.Random(seed)
    users = [_generate_user(rng, user_id) for user_id in USER_IDS]
    signup_times = {user["user_id"]: user["created_date"] for user in users}

    transactions, notifications = [], []
    for owner_id in [*USER_IDS, *UNKNOWN_USER_IDS, None]:
        count = {COMPANY_USER_ID: 450, None: 60}.get(owner_id) or rng.choice(
            [0, 1, 2, 4, 9, 20, 30, 45]
        )
        start = (signup_times.get(owner_id) or START) - rng.choice(
            [timedelta()] * 5 + [timedelta(days=40)]
        )
        for timestamp in _generate_timestamps(rng, start, count):
            event = {"user_id": owner_id, "created_date": timestamp}
            event["loaded_at"] = (timestamp or start) + rng.choice(LOAD_DELAYS)
            if rng.random() < 0.35:
                event |= {
                    "reason": rng.choice(REASONS),
                    "channel": rng.choice(["SMS", "PUSH", None]),
                }
                notifications.append(event)
            else:
                event |= {
                    "transaction_id": len(transactions),
                    "transactions_type": rng.choice(TYPES),
                    "transactions_state": rng.choice(STATES),
                    "amount_usd": rng.choice(
                        [10, 10, -10, 0, 0.1, 19.99, 1234567.89, None]
                    ),
                    "ea_merchant_country": rng.choice(MERCHANT_COUNTRIES),
                    "description": rng.choice(["café\n🙂", None]),
                }
                transactions.append(event)

    def generate_update(update_id: int) -> dict:
        return {
            "update_id": update_id,
            "changed_at": START + timedelta(days=15 * rng.randrange(17)),
        }

    def generate_assignment(indexed_notification: tuple[int, dict]) -> dict:
        index, notification = indexed_notification
        return {
            "assignment_id": index,
            "campaign": notification["reason"],
            "user_id": notification["user_id"],
            "assigned_at": notification["created_date"],
            "arm": rng.choice(["SENT", "SENT", "HELD_OUT", "HELD_OUT", "sent", None]),
        }

    user_updates = [
        generate_update(update_id)
        | _generate_user(
            rng,
            rng.choice(
                [
                    COMPANY_USER_ID,
                    rng.choice(USER_IDS),
                    rng.choice([*USER_IDS[:9], 901]),
                ]
            ),
        )
        | {
            "change_type": rng.choice(
                ["UPSERT", "UPSERT", "UPSERT", "DELETE", "delete"]
            )
        }
        for update_id in range(150)
    ]
    transaction_updates = [
        generate_update(update_id)
        | {
            "transaction_id": rng.randrange(-3, 30),
            "transactions_state": rng.choice(["REVERTED", "COMPLETED", None]),
            "amount_usd": rng.choice([1, 2.5, None, None]),
        }
        for update_id in range(90)
    ]
    return {
        "bank_users": users,
        "devices": [
            {
                "user_id": user_id,
                "devices_type": rng.choice(["Apple", "Android", "", None]),
            }
            for user_id in [*USER_IDS[:50], *UNKNOWN_USER_IDS]
        ],
        "bank_transactions": _add_duplicates(rng, transactions),
        "notifications": _add_duplicates(rng, notifications),
        "country_code": [
            {"alpha_3_code": alpha_3, "alpha_2_code": alpha_2}
            for alpha_3, alpha_2 in COUNTRIES
        ],
        "user_updates": _add_duplicates(rng, user_updates),
        "transaction_updates": _add_duplicates(rng, transaction_updates),
        "transaction_lines": [
            {
                "line_id": index,
                "file_name": f"export_{index // 5}.csv",
                "raw_line": line,
            }
            for index, line in enumerate(RAW_LINES)
        ],
        "campaign_assignments": _add_duplicates(
            rng, list(map(generate_assignment, enumerate(notifications)))
        ),
        "campaign_transactions": [
            {name: row[name] for name in SCHEMAS["campaign_transactions"].names}
            for row in _add_duplicates(rng, transactions)
        ],
        "line_updates": [
            generate_update(1000 + index)
            | {"transaction_id": index % 6, "amount_usd": index}
            for index in range(12)
        ],
    }
