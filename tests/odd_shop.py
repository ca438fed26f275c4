"""A small e-commerce test dataset with edge cases and skewed keys.

All users, locations, products and log lines are synthetic, and many are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone

CITIES = [
    (1, "Ash", "North"),
    (2, "Birch", "North"),
    (3, "Ash", "North"),
    (4, None, "North"),
    (5, "ash", "South"),
    (6, "Pier:Two", "South"),
    (7, "🌲", None),
    (8, "ｚ", None),
    (9, None, "Nameless"),
]
BAD_TIMES = [
    None,
    "",
    "2024-01-10 10:00",
    "2024/01/10 10:00:00",
    "2024-01-10T10:00:00",
    "2024-02-30 10:00:00",
    "2024-01-10 24:00:00",
    "2024-01-10 23:59:60",
    "2024-01-10 10:00:00\n",
    " 2024-01-10 10:00:00",
    "2024-1-10 10:00:00",
    "0000-00-00 00:00:00",
]
EDGE_CASE_TIMES = [
    "1969-12-31 23:59:59",
    "2024-02-29 00:00:00",
    "2024-03-10 02:30:00",
    "1500-06-01 12:00:00",
]
BAD_DATES = [
    None,
    "",
    "20240110",
    "2024-02-30",
    "2024-01-10 ",
    "2024-1-10",
    "1500-06-01",
]
BAD_LISTS = [
    "",
    ",",
    "1,,2",
    "3,3",
    " 4",
    "07",
    "null",
    "5,",
    ",6",
    "1\n",
    "-1",
    "9" * 19,
]
KEYWORDS = [
    "tea",
    "Tea",
    " TEA ",
    "\ttea",
    "",
    "  ",
    "Éclair",
    "茶",
    "🌱",
    "ｚ",
    'say "hi"',
    "x" * 3000,
]
BAD_LINES = [
    None,
    "",
    "ts,area,city,user,ad",
    "1705924800000\tNorth\tAsh\t1\t1",
    "1705924800000,North,Ash,1",
    "1705924800000,North,Ash,1,",
    "1705924800000,North,Ash,1,,7",
    "17059248000000,North,Ash,1,1",
    "-1,North,Ash,1,1",
    " 1705924800000,North,Ash,1,1",
    "1705924800000\n,North,Ash,1,1",
    "١٢٣,North,Ash,1,1",
    ",,,,",
]
AD_USERS = ["", "01", "d-1f", "a:b", *map(str, range(1, 30))]
ADS = ["1", "2", "3", "10", " 1", '"2"', "x:y", "a\\b", "\t", "🌱", "ｚ"]
AD_LOCATIONS = [
    "North,Ash",
    "North,Birch",
    "NORTH,Ash",
    "South,Pier:Two",
    "South:Pier,Two",
    ",",
    "a/b=c,%",
]
FEED_START_MS = 1_705_924_800_000
HOUR_MS = 3_600_000
DELIVERIES = (-1, 2, 7)


def generate_edge_case_tables(seed=5):
    rng = random.Random(seed)
    ages = [None, -1, 0, 5, 24, 25, 30, 30, 40, 50, 51, 150]
    professions = [None, "cook", "Cook "]
    genders = [None, "", "F", "M"]
    seller_types = [None, "own", "OWN"]
    users = [
        (
            user_id,
            f"u{user_id}",
            None,
            rng.choice(ages),
            rng.choice(professions),
            rng.choice(genders),
        )
        for user_id in [*range(1, 7), *range(8, 28), 5_000_000_000]
    ]
    return {
        "user_visit_action": _generate_actions(rng),
        "user_info": [*users, (7, "guest", "", 33, "cook", "M")],
        "product_info": [
            (product_id, rng.choice([None, "mug"]), rng.choice(seller_types))
            for product_id in range(-1, 18)
        ],
        "city_info": CITIES,
        "task_condition": _generate_tasks(),
        "ads_log": _generate_ad_messages(rng),
        "banned_user": [("3",), ("ring-2",), ("nobody",), ("01",)],
        "stored_user_counter": [
            ("5:2024-01-22:1", 99),
            ("a:b:2024-01-22:x:y", 99),
            ("6:2024-01-01:1", 500),
            (":2024-01-22:", 4),
            ("too:few", 2),
            ("", 1),
        ],
        "stored_city_counter": [
            ("2024-01-22:North:Ash:1", 7),
            ("2024-01-22:North:Birch:1", 1),
            ("2024-01-22:North:Ash:10", 8),
            ("2024-01-22:North:Ash:2", 8),
            ("2024-01-22:North:Ash:3", 8),
            ('2024-01-22::Ash:"2"', 0),
            ("2024-01-22:South:Pier:Two:1", 3),
            (":::", 5),
            ("Not/A=Day:North:Ash:1", 1),
            ("too:few", 2),
        ],
    }


def _generate_actions(rng):
    rows = []
    for i in range(160):
        start = datetime(2024, 1, 3) + timedelta(minutes=rng.randrange(25 * 24 * 60))
        session_id = rng.choice([None, "", "S1", "s1 "]) if i % 20 == 0 else f"s{i}"
        rows += _generate_session(
            rng,
            session_id,
            rng.choice([*range(1, 31), 5_000_000_000]),
            start,
            rng.choice([1, 2, 5, 9, 20]),
        )
    rows += _generate_session(rng, "hot", 7, datetime(2024, 1, 20), 700)
    rows += [dict(rows[30])] * 40 + rng.sample(rows, 60)
    rng.shuffle(rows)
    return rows


def _generate_session(rng, session_id, user_id, event_time, num_actions):
    def generate_id_list(upper_bound):
        if rng.random() < 0.25:
            return rng.choice([None, *BAD_LISTS])
        return ",".join(map(str, rng.sample(range(1, upper_bound), rng.randint(1, 6))))

    rows, page_id, last_order = [], 0, ("1", "1")
    for _ in range(num_actions):
        event_time += timedelta(
            seconds=rng.choice([0, 0, 1, 5, 20, 60, 61, 1800, 1801, 4000])
        )
        page_id = page_id % 8 + 1 if rng.random() < 0.7 else rng.choice([1, 2, 3, 10])
        row = {
            "action_date": f"{event_time + timedelta(days=rng.random() < 0.05):%Y-%m-%d}",
            "user_id": user_id if rng.random() < 0.97 else 2,
            "session_id": session_id,
            "page_id": page_id,
            "action_time": f"{event_time:%Y-%m-%d %H:%M:%S}",
            "click_category_id": rng.choice(
                [-1, -1, -1, None, rng.randint(1, 13), rng.randint(1, 13)]
            ),
            "click_product_id": rng.choice([-1, None, rng.randint(1, 20)]),
            "city_id": rng.randint(0, 9),
        }
        if rng.random() < 0.3:
            row["search_keyword"] = rng.choice(KEYWORDS)
        if rng.random() < 0.2:
            row["order_category_ids"], row["order_product_ids"] = last_order = (
                generate_id_list(15),
                generate_id_list(9),
            )
        if rng.random() < 0.15:
            row["pay_category_ids"], row["pay_product_ids"] = (
                last_order[0],
                last_order[1] and last_order[1][::-1],
            )
        if rng.random() < 0.04:
            row["action_time"] = rng.choice(BAD_TIMES + EDGE_CASE_TIMES)
        if rng.random() < 0.03:
            row["action_date"] = rng.choice(BAD_DATES)
        rows.append(row)
    return rows


def _generate_tasks():
    conditions = {
        "task-07": {
            "startDate": "2024-01-08",
            "endAge": 40,
            "city": "Ash",
            "targetPageFlow": "1,2,3,4,5,6,7",
        },
        "everything": {},
        "": {
            "startAge": 30,
            "endAge": 30,
            "endDate": None,
            "note": [1],
            "targetPageFlow": "1,2,1,2,3,3",
        },
        "Lists/1": {
            "gender": "F,,M",
            "keywords": "tea,茶",
            "categoryIds": "1,02,3",
            "professionals": "cook",
        },
        "spaces": {"city": ",", "startAge": -5, "targetPageFlow": "1,2, 3,4,05,6,7,"},
        "reversed": {
            "startDate": "2024-01-20",
            "endDate": "2024-01-10",
            "targetPageFlow": "1,2",
        },
        "quotes": {"startDate": "2024-01-20' or '1'='1", "targetPageFlow": "5"},
        "text-age": {"startAge": "30"},
        "float-age": {"startAge": 30.0},
        "boolean-age": {"endAge": True},
        "number-flow": {"targetPageFlow": 1},
        "array": [],
    }
    return [(task_id, json.dumps(fields)) for task_id, fields in conditions.items()] + [
        ("cut", '{"a": "'),
        ("null", None),
    ]


def _generate_ad_messages(rng):
    def format_click(ts, user_id, ad_id, location=None):
        return f"{ts},{location or rng.choice(AD_LOCATIONS)},{user_id},{ad_id}"

    def random_timestamp_ms():
        return FEED_START_MS + rng.randrange(156 * HOUR_MS)

    midnight_ms = FEED_START_MS + 12 * HOUR_MS
    lines = [
        format_click(random_timestamp_ms(), rng.choice(AD_USERS), rng.choice(ADS))
        for _ in range(700)
    ]
    lines += [
        format_click(
            FEED_START_MS + rng.randrange(30 * 60) * 60_000, 7, rng.choice("1112")
        )
        for _ in range(700)
    ]
    lines += [
        format_click(midnight_ms + step * 1_000, "across-midnight", 1)
        for step in range(-60, 60)
    ]
    lines += [
        format_click(midnight_ms + step * 60_001, "just-under", 1) for step in range(99)
    ]
    lines += [format_click(midnight_ms + 24 * HOUR_MS, "just-under", 1)] + [
        format_click(midnight_ms, "", 2, "North,Ash")
    ] * 130
    lines += [
        format_click(FEED_START_MS, 5, 1),
        format_click(FEED_START_MS, "a:b", "x:y"),
        format_click("0000000000005", 1, 1),
    ]
    lines += [
        format_click(5, 1, 1),
        format_click(1_705_924_800, 1, 1),
        format_click(random_timestamp_ms(), 1, "1,further,fields"),
    ]
    for edge in range(8):
        for _ in range(2 if edge == 5 else 3):
            second_start_ms = random_timestamp_ms() // 1_000 * 1_000
            lines += [
                format_click(
                    second_start_ms + rng.randrange(1_000),
                    f"ring-{edge + endpoint}",
                    3,
                    "North,Ash",
                )
                for endpoint in (0, 1)
            ]
    lines += BAD_LINES + rng.sample(lines, 50)
    rng.shuffle(lines)
    base_received_at = datetime(2024, 1, 22, 12, tzinfo=timezone.utc)
    return [
        (
            msg_id,
            rng.choice(DELIVERIES),
            base_received_at + timedelta(milliseconds=rng.randrange(40) * 2_500),
            line,
        )
        for msg_id, line in enumerate(lines)
    ]
