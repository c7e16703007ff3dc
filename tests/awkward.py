"""A small synthetic dataset covering many edge cases. All values, including the corrupted text, are made up for the tests.

The data is skewed, with one party in a third of the payments. Timestamps include ties and every boundary value, and
every nullable column contains some nulls.
"""

import random
from datetime import datetime, timedelta

from paysieve.functions import reasons
from paysieve.sources import tables
from tests.builders import MACHINE_TIME, payments

FIRST_DAY = datetime(2023, 3, 24)
DAYS = 11

HUB_PARTY_ID = "77"
# IDs that are numerically equal, differ only in case or Unicode form, or sort differently by code point and in UTF-16.
EDGE_CASE_IDS = [
    "1",
    "01",
    " 1",
    "1 ",
    "a",
    "A",
    "é",
    "é",
    "￮",
    "\U0001f600",
    "9" * 25,
    "null",
    "x,y",
]
IDS = EDGE_CASE_IDS + [f"p{index}" for index in range(25)]
NAMES = [
    "Ann",
    "ann",
    " Ann",
    "",
    'Bo "B" O\'Neil',
    "a,b\tc\\d",
    "\U0001f600",
    "n" * 3000,
    "in\rside",
]
INVALID_TIMESTAMPS = [
    "",
    "time",
    "2023-02-30T10:00:00Z",
    "2023-03-25T24:00:00Z",
    "2023-03-25T10:00:60Z",
    "2023-03-25T10:00:00",
    "2023-03-25 10:00:00Z",
    "2023-3-25T10:00:00Z",
    "2023-03-25T10:00:00.5Z",
    " 2023-03-25T10:00:00Z",
    "2023-03-25t10:00:00z",
    "2023-03-25T10:00:00Z\n",
    "0000-03-25T10:00:00Z",
    "２023-03-25T10:00:00Z",
]
TX_REASONS = [
    reasons.PASSTHRU,
    reasons.NEITHER_BLACKLISTED,
    reasons.SENDER_BLACKLISTED,
    reasons.RECEIVER_BLACKLISTED,
    reasons.BOTH_BLACKLISTED,
    "Passthru",
    None,
]
AUDIT_TEXTS = [
    "[true,volume,3,10,30,acceleration,10,1,3.0]",
    "[true,volume,31,4,30,acceleration,4,0,3]",
    "[false,volume,5,40,30,acceleration,40,5,2.5]",
    "[true,volume,3,9,30,acceleration,9,3,3.0]",
    "[true,volume,45,30,new_to_party]",
    "[true,volume,030,30,new_from_party]",
    "[true,volume,45,30,new_to_party]\n",
    "[true,volume,1234567890,30,new_to_party]",
    "[True,volume,45,30,new_to_party]",
    "manual hold",
    "",
    None,
]
STARTUP_LINES = [
    ("ops_batch", "a,2023-02-25 00:00:00.000+0000,2023-02-26 00:00:00.000+0000,,"),
    (
        "ops_batch",
        "a,2023-02-26 02:00:00.125+0230,,2023-02-26 02:00:00.000-0045,2023-10-01 02:30:00.000+0000",
    ),
    ("ops_batch", "a,2023-02-29 00:00:00.000+0000,,,"),
    ("ops_batch", "b,,,,"),
    ("ops_batch", "c,2023-02-25 00:00:00+0000,,,"),
    ("ops_batch", "d,2023-02-25 00:00:00.000+0060,,,"),
    ("ops_batch", ",,,,"),
    ("ops_batch", "e,1"),
    ("ops_tx_cnt", "approved,5"),
    ("ops_tx_cnt", "approved,9223372036854775807"),
    ("ops_tx_cnt", "approved,9223372036854775808"),
    ("ops_tx_cnt", "denied,-3"),
    ("ops_tx_cnt", "denied, 4"),
    ("ops_tx_cnt", "denied,4.0"),
    ("ops_tx_cnt", " unknown,007"),
    ("ops_tx_cnt", "unknown,1,"),
    ("ops_tx_cnt", ""),
    ("party", "approved,1"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[tables.Table, list]:
    generator = _RandomDataGenerator(seed)
    return {
        tables.TX: generator.transactions(2500),
        tables.TX_MESSAGES: generator.messages(1500),
        tables.TX_LINES: generator.lines(900),
        tables.STATS["from"]: generator.stats(),
        tables.STATS["to"]: generator.stats(),
        tables.PARTY: [
            (party, generator.choice([*NAMES, None, "Old\n"]))
            for party in generator.sample([*IDS, "", "idle"], 30)
        ],
        tables.STATS_EDITS: generator.edits(150),
        tables.PARTY_REVIEWS: generator.reviews(50),
        tables.OPS_BATCH: batch_log(),
        tables.OPS_TX_CNT: [
            ("approved", 2**40),
            ("Denied", 7),
            ("unknown", 0),
            ("other", 3),
        ],
        tables.INIT_LINES: [
            (index, *entry) for index, entry in enumerate(STARTUP_LINES)
        ],
    }


def batch_log() -> list[tuple]:
    """Build batch log rows from window bounds (days after FIRST_DAY) and run times (minutes after MACHINE_TIME)."""
    runs = [
        (0, 1, 30, 31),
        (1, 2, 10, 11),
        (1, 2, 40, 40.5),
        (2, 3, 45, None),
        (3.5, 5, 50, 52),
        (4, 5, 20, 21),
        (3, 2.5, 55, 56),
        (None, 4, 1, 2),
        (5, 6, None, 58),
        (6, 7, 59, None),
    ]

    def add_offset(
        base_time: datetime, unit: timedelta, offset: float | None
    ) -> datetime | None:
        return None if offset is None else base_time + offset * unit

    return [
        (
            f"run-{index}",
            *(add_offset(FIRST_DAY, timedelta(days=1), offset) for offset in run[:2]),
            *(
                add_offset(MACHINE_TIME, timedelta(minutes=1), offset)
                for offset in run[2:]
            ),
        )
        for index, run in enumerate(runs)
    ]


class _RandomDataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.04 else default

    def party(self) -> str:
        return (
            HUB_PARTY_ID
            if self.random() < 1 / 3
            else IDS[int(len(IDS) * self.random() ** 2)]
        )

    def time(self, days: int = DAYS) -> datetime:
        slot = self.choice(
            [0, 72, self.randrange(144), self.randrange(12), 143 - self.randrange(12)]
        )
        day = int(days * self.betavariate(2, 2))
        return FIRST_DAY + timedelta(
            days=day, minutes=10 * slot, seconds=self.choice([0, 0, 1, -1, 300])
        )

    def machine_time(self) -> datetime:
        return MACHINE_TIME + timedelta(milliseconds=250 * self.randrange(120))

    def transactions(self, num_rows: int) -> list[dict]:
        rows = []
        for _ in range(num_rows):
            event_time = self.time()
            (row,) = payments(
                self.rarely(self.party(), None, ""),
                self.rarely(self.party(), None, ""),
                self.rarely(event_time, None, event_time + timedelta.resolution),
                from_party_name=self.rarely(self.choice(NAMES), None),
                to_party_name=self.rarely(
                    self.choice(NAMES) + self.choice(["", "\n", "\r\n"]), None
                ),
                denied=self.rarely(self.random() < 0.2, None),
                reason=self.choice(TX_REASONS),
                written_at=MACHINE_TIME + timedelta(minutes=self.randrange(61)),
                ttl_seconds=self.choice([3600, 1800, None, 0, -5, 2**31 - 1]),
            )
            rows.append(row)
        rows += payments(
            "copy", HUB_PARTY_ID, FIRST_DAY + timedelta(hours=5), copies=40
        )
        # One party stays within the daily limit by splitting payments across midnight; another triples its volume daily.
        for hours in (23, 25):
            rows += payments(
                "straddler", "sink", FIRST_DAY + timedelta(hours=hours), copies=20
            )
        for day, copies in enumerate([1, 4, 13, 40, 2, 7, 22]):
            rows += payments(
                "climber", "sink", FIRST_DAY + timedelta(days=day + 3, hours=1), copies
            )
        # A chain branching off the main graph component, and two separate cycles with an edge from one to the other.
        for path in (
            [IDS[0], *(f"chain{hop}" for hop in range(7))],
            ["r0", "r1", "r2", "r0", "s0", "s1", "s0"],
        ):
            for hop, (sender, receiver) in enumerate(zip(path, path[1:], strict=False)):
                rows += payments(
                    sender, receiver, FIRST_DAY + timedelta(days=6, hours=12 * hop)
                )
        self.shuffle(rows)
        return rows

    def line(self, days: int) -> str:
        event_time = self.rarely(f"{self.time(days).isoformat()}Z", *INVALID_TIMESTAMPS)
        names = [self.rarely("Ann", *NAMES, "semi;colon") for _ in range(2)]
        text = ";".join(
            [
                event_time,
                self.rarely(self.party(), ""),
                names[0],
                self.rarely(self.party(), ""),
                names[1],
            ]
        )
        return self.rarely(text, "", ";;;;", "junk", text.rpartition(";")[0])

    def messages(self, num_rows: int) -> list[tuple]:
        rows = []
        for msg_id in self.sample(range(-50, 3 * num_rows), num_rows):
            line_ending = self.choice(["", "\n", "\r\n", "\n\n"])
            text = f"{self.choice('12')};{self.rarely('2024-02-05T09:00:00Z', '?')};{self.line(days=5)}{line_ending}"
            rows.append(
                (
                    msg_id,
                    self.choice([0, 0, 0, 1, 7]),
                    self.machine_time(),
                    self.rarely(text, None, ""),
                )
            )
        return rows

    def lines(self, num_rows: int) -> list[tuple]:
        rows = []
        for _ in range(num_rows):
            text = self.line(days=6)
            file_name = self.rarely(
                self.choice(["monday.txt", "007", "2023-03-25"]),
                "",
                "a/b c%20.txt",
                "_hidden",
            )
            rows.append(
                (
                    file_name,
                    self.rarely(
                        text, f"{text}\r", f"{text}\r\n", f"﻿{text}", f"{text}\x00"
                    ),
                )
            )
        return rows + rows[:50]

    def stats(self) -> list[tuple]:
        return [
            (
                party,
                self.choice([None, 0, 1, 2, 5, 10, 40]),
                self.choice([None, 1, 10, 30, 31]),
                self.choice([None, 3.0, 3.0, 1.5, 1.1, 100000.0]),
                self.choice([None, 30, 30, 5, 0, 5000000]),
                self.choice([None, True, False, False, False]),
                self.choice(AUDIT_TEXTS),
            )
            for party in self.sample([*IDS, HUB_PARTY_ID, "", "idle"], 34)
        ] + [
            (f"listed{index}", 1, 1, 3.0, 30, True, text)
            for index, text in enumerate(AUDIT_TEXTS)
        ]

    def edits(self, num_rows: int) -> list[tuple]:
        return [
            (
                edit_id,
                self.machine_time(),
                self.rarely(self.choice(tables.ROLES), "FROM", "both"),
                self.rarely(self.party(), "stranger"),
                self.choice([None, True, False]),
                self.choice([None, None, 2.5]),
                self.choice([None, None, 10, 200]),
            )
            for edit_id in self.sample(range(3 * num_rows), num_rows)
        ]

    def reviews(self, num_rows: int) -> list[tuple]:
        start_date = datetime(2023, 4, 20)
        rows = [
            (
                index,
                self.choice([*IDS, "idle"]),
                start_date + timedelta(self.randrange(7)),
                self.choice([None, True, False]),
            )
            for index in range(num_rows)
        ]
        return rows + rows[:5]
