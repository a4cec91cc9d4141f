"""Small edge-case tables with skewed keys: one hot value accounts for a third of the rows in each join key.

All names, places and malformed strings are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

NAMES = [
    None,
    "",
    " ",
    "ann.lee",
    "Ann.Lee",
    " ann.lee",
    "ann.lee ",
    "@ann.lee",
    "\t@ANN.LEE",
    "ann.lea",
    "ann.le",
    "quilmira-dovreth",
    "zoë-k",
    "zoë-k",
    "ZOË-K",
    "İpek-t",
    "i̇pek-t",
    "ipek-t",
    "ΟΔΥΣΣΕΑΣ",
    "οδυσσεας",
    "🙂-smile",
    "🙃-smile",
    "o'neil",
    "a-name-of-more-than-twenty-letters",
    *[f"user-{number:02d}" for number in range(60)],
]
CITIES = [
    None,
    "",
    "Alden",
    "ALDEN",
    "Brooké",
    "Corve's ford",
    "Дорн",
    'The "Old" Town\n',
    10618,
    ["Alden"],
]
STATES = [None, "", "North", "South", False]
COUNTRIES = [
    None,
    "",
    "Arland",
    "arland",
    " Arland ",
    "Bor/South",
    "Çelia",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
]
LOCATION_TEXTS = [
    None,
    "",
    "Alden, Arland",
    " alden, arland ",
    "Greater Brookéton Area",
    {"text": "Dorn"},
]
OTHER_LOCATIONS = [
    None,
    "",
    "  ",
    "\t",
    "[]",
    "[null]",
    "[{}]",
    '[{"city":"Cut',
    "[1,2]",
    '["Alden"]',
    '[{"city":"Alden"},5]',
    '[[{"city":"Alden"}]]',
    ' [{"city":"Alden"}]',
    '{"city":"Alden"}',
    "[Remote] Alden",
    '[{"City":"Alden"}]',
    "Alden, Arland",
    "ALDEN, ARLAND  ",
    "Greater Brookéton Aera",
    "Nowhere",
    "ab",
]
BAD_LINES = [
    "",
    "  ",
    "null",
    "7",
    "[]",
    '[{"_id":"a"}]',
    '{"_id":"cut',
    '{"_id":5}',
    '{"_id":null}',
    "{}",
    "lost",
]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "2026-02-30T00:00:00Z",
    "2026-01-05 10:00:00",
    "2026-01-05T10:00:00.5Z",
    17,
]
LINKS_WITHOUT_CONTACT = [
    {},
    {},
    *[{"social_profile_id": profile_id} for profile_id in (3, 17, 18, 999)],
]
# Falls in the daylight saving gap (02:00-03:00) of the session time zone.
START = datetime(2025, 3, 9, 2, 30)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else pick(other_values)

    def random_username():
        return pick_skewed("private-member", NAMES)

    def random_contact_id():
        return pick_skewed(1, [None, None, *range(2, 70)])

    def random_timestamp():
        days = pick([0, 0, 7, 14, 21, 150, 250, 251])
        return START + timedelta(
            days=days,
            hours=pick([0, 0, 1, 5]),
            microseconds=pick([0, 0, 1, *range(2, 9)]),
        )

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_location_entry():
        fields = {
            "city": pick(CITIES),
            "country": pick(COUNTRIES),
            "state": pick(STATES),
            "default": pick(LOCATION_TEXTS),
        }
        hot_entry = {
            "city": "Alden",
            "country": "Arland",
            "state": "North",
            "default": "Alden, Arland",
        }
        return pick_skewed(
            hot_entry,
            [
                None,
                *[{key: value for key, value in fields.items() if maybe_null(key)}] * 9,
            ],
        )

    def random_location_entries():
        return [random_location_entry() for _ in range(pick([1, 1, 1, 2, 4]))]

    def random_raw_location():
        return (
            pick(OTHER_LOCATIONS)
            if rng.random() < 0.45
            else json.dumps(random_location_entries(), separators=(",", ":"))
        )

    def make_person_fields():
        return {
            "username": random_username(),
            "full_name": pick(
                [
                    None,
                    "",
                    "Ann Lee",
                    "Lee, Ann",
                    "Ann L.",
                    "Bo",
                    "Wilhelmina Featherstonehaugh",
                ]
            ),
            "company": pick([None, "", "Acme", "Brant & Co"]),
            "job_title": pick([None, "Analyst", "Director"]),
            "updated_at": maybe_null(random_timestamp()),
        }

    def make_location_fields():
        fields = ("city", "country", "state", "original_location")
        values = (
            {}
            if rng.random() < 0.4
            else {field: pick([None, "", "Alden", "Zed", "é"]) for field in fields}
        )
        return {"social_profile_user_name": random_username(), **values}

    def make_export_line():
        document = {
            "_id": f"e{rng.randrange(40)}",
            pick(["userName"] * 9 + ["UserName"]): random_username(),
            "fullName": pick([None, "Ann Lee", 5, {"last": "Lee", "first": "Ann"}]),
            "location": pick(
                [
                    random_raw_location(),
                    random_location_entries(),
                    random_location_entries(),
                    10010,
                ]
            ),
            "updatedAt": pick(
                [*BAD_TIMES, *[f"{random_timestamp():%Y-%m-%dT%H:%M:%S}Z"] * 12]
            ),
            **pick(
                [
                    {},
                    {"rating": 4},
                    {"rating": 4.0},
                    {"unused": None},
                    {"verified": True},
                ]
            ),
        }
        return (
            pick(BAD_LINES)
            if rng.random() < 0.2
            else json.dumps(document, ensure_ascii=pick([True, False]))
        )

    def make_change_event(change_id):
        changed_at = random_timestamp()
        change_type = pick(["insert", "replace", "replace", "delete"])
        values = (
            {}
            if change_type == "delete" and maybe_null(True)
            else {"username": random_username(), "location": random_raw_location()}
        )
        return {
            "change_id": change_id,
            "change_type": change_type,
            "doc_id": f"d{pick_skewed(1, [*range(20), *range(900, 910)]):03d}",
            "changed_at": changed_at,
            "received_at": changed_at
            + timedelta(seconds=pick([1, 600, 86400]), microseconds=pick([0, 1])),
            **values,
        }

    def make_alt_profile(profile_id):
        return {
            "id": profile_id,
            **make_person_fields(),
            "follower_count": maybe_null(2**31 - 1),
            "completeness": maybe_null(Decimal("0.1230")),
            "verified": maybe_null(True),
            "joined_on": maybe_null(date(2024, 2, 29)),
            "photo_digest": pick([None, b"", b"\x00\xff"]),
        }

    def make_bridge_row():
        profile_id = pick_skewed(3, [None, *range(130)])
        return {
            "enriched_contact_id": random_contact_id(),
            "social_profile_id": profile_id,
            "linked_at": maybe_null(random_timestamp()),
        }

    def make_review(review_id):
        return {
            "review_id": review_id,
            "social_profile_id": pick_skewed(3, range(130)),
            "doc_id": f"d{pick_skewed(1, range(320)):03d}",
            "same_person": pick([True, False, None]),
            "reviewed_at": random_timestamp(),
        }

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 4), len(rows) * 5 // 4
        )

    return {
        "contact_documents": [
            {
                "doc_id": f"d{n:03d}",
                "id": pick_skewed(4, [None, *range(170)]),
                **make_person_fields(),
                "location": random_raw_location(),
            }
            for n in range(300)
        ],
        "contact_mapping": [
            {
                "id": n,
                "account_id": pick_skewed(1, [None, *range(2, 9)]),
                "enriched_contact_id": random_contact_id(),
                "created_at": maybe_null(random_timestamp()),
            }
            for n in range(0, 160, 2)
        ],
        "contact_profile_bridge": with_duplicates(
            [make_bridge_row() for _ in range(100)]
        )
        + LINKS_WITHOUT_CONTACT,
        "social_profile": [{"id": n, **make_person_fields()} for n in range(110)],
        "contact_profile_alt": [
            make_alt_profile(n) for n in [-(2**63), *range(80, 125), 2**63 - 1]
        ],
        "profile_target": [
            {
                "id": n,
                **make_location_fields(),
                "created_at": maybe_null(random_timestamp()),
            }
            for n in range(180)
        ],
        "update_staging": with_duplicates(
            [make_location_fields() for _ in range(100)] + [{}] * 4
        ),
        "document_export": [
            {
                "line_id": n,
                "file_name": f"{n % 3}.jsonl",
                "raw_line": make_export_line(),
            }
            for n in range(200)
        ],
        "document_changes": with_duplicates([make_change_event(n) for n in range(300)]),
        "match_reviews": [make_review(n) for n in range(120)],
    }
