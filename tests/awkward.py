"""Synthetic edge-case tables with low-cardinality values to produce many ties, duplicates and nulls."""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import at

# Period and guard boundaries, plus New York's DST transitions (nonexistent 02:30 and ambiguous 01:30).
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "1999-12-31 23:30",
        "2000-01-01 00:00",
        "2000-01-02 14:30",
        "2000-03-31 00:00",
        "2000-04-02 02:30",
        "2000-08-13 00:00",
        "2000-09-30 00:00",
        "2000-10-29 01:30",
        "2000-11-01 00:00",
        "2000-11-05 14:30",
        "2000-11-11 14:30",
        "2000-11-12 14:30",
        "2000-11-15 14:30",
        "2000-11-18 14:30",
        "2000-11-30 00:00",
        "2001-02-01 00:00",
    )
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 1e-6, -1e-6, 59, -1800, 1800, 3600.5, -90_000)
]
DURATIONS = [
    timedelta(seconds=n)
    for n in (0, 0.5, 1, 600, 600, 1800, 5400, -300, 86_400, 86_400.25, 250_000)
]
STATUSES = [
    "finalized",
    "Client Finalized",
    "EMAILED  ",
    " locked",
    "locked",
    "hold b",
    "Hold B ",
    "new",
    "",
]
PHONES = [
    "(000) 111-2222",
    "000.111.2222 home",
    "000-333-4444",
    "0005556666",
    "0000000000",
    "",
    "☎" * 19 + "😀😀 x",
]
JOB_IDS = [*range(60), -5, 2**40]
MANAGER_IDS = [*range(14), -3, 2**40]


class EdgeCaseGenerator(random.Random):
    def some(self, values, null_rate=0.1):
        return None if self.random() < null_rate else self.choice(values)

    def hot(self, values):
        """Simulate a hot key: return the first value a third of the time, otherwise a random value or None."""
        return values[0] if self.random() < 1 / 3 else self.some(values)

    def moment(self, null_rate=0.1):
        return (
            None
            if self.random() < null_rate
            else self.choice(BOUNDARY_TIMESTAMPS) + self.choice(TIME_OFFSETS)
        )

    def money(self):
        return self.some(
            [Decimal(text) for text in ("0.00", "5.25", "12.10", "30.00", "-2.50")], 0.2
        )

    def wave(self):
        return {
            "client_id": self.some([0, 1, 2, 3]),
            "survey_id": self.some([0, 10, 11, 12, 5731]),
            "wave_id": self.some([-1, 0, 1, 2], 0.2),
        }

    def job(self):
        return self.wave() | {
            "job_id": self.hot(JOB_IDS),
            "job_status": self.some(STATUSES),
            "shopper_fname": self.some(["Ana", "ana", "", "Ａ", "😀"]),
            "status_label": self.some(["", " ", 'a,"b"\\\r\nc']),
            "scheduler_mgr_id": self.some(MANAGER_IDS),
            "user_loc_id": self.some(MANAGER_IDS),
            "shopper_id": self.some(range(150)),
            "phone1": self.some(PHONES, 0.8),
            "phone2": self.some(PHONES, 0.9),
            "shopper_state": self.some(["", "AQ", "x" * 30, "x" * 30 + " "]),
            "shopper_zip": self.some(["00123"]),
            **{name: self.moment() for name in ("report_date", "job_date", "due_date")},
            **{
                name: self.money()
                for name in ("job_pay", "bonus_pay", "job_exp", "sp_exp")
            },
        }

    def timecard(self):
        end = self.moment(0)
        return (
            self.hot([*JOB_IDS, *range(100, 110)]),
            self.hot([*MANAGER_IDS, 99]),
            self.some([end - self.choice(DURATIONS)]),
            self.some([end]),
        )

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def tables(seed):
    gen = EdgeCaseGenerator(seed)
    jobs = [gen.job() for _ in range(130)]
    near_duplicates = [job | {"loc_zip": "1"} for job in gen.sample(jobs, 20)]
    card_fee_columns = (
        "approved_shopper_fee",
        "max_approved_fee",
        "reimbursement",
        "fee",
    )
    job_fee_columns = (
        "approved_shopper_fee",
        "max_approved_fee",
        "approved_reimbursement",
        "client_fee",
    )
    export_days = [
        "2000-04-04",
        "2000-07-03",
        "2000-11-15",
        "2000-11-15 02",
        "2001-02-03",
        "2001-03-04",
        "2001-05-06",
    ]
    run_ids = [f"run {number}" for number in range(12)]
    file_names = ["a.csv", "A.csv", "b c.xlsx", "d", ""]
    return {
        "job_export": gen.with_repeats(jobs + near_duplicates),
        "export_archive": gen.with_repeats(
            [
                job | {"exported_at": at(day)}
                for day in export_days
                for job in gen.sample(jobs[:70] + near_duplicates, 70)
            ]
            + [{"exported_at": at("2000-09-01")}]
        ),
        "loaded_jobs": gen.with_repeats(
            [
                job
                | {"card_id": gen.some(range(45), 0.4)}
                | {column: gen.money() for column in job_fee_columns}
                for job in jobs[:25]
                + [gen.job() | {"job_id": gen.some(range(40, 80))} for _ in range(40)]
            ]
        ),
        "rate_cards": [
            gen.wave()
            | {column: gen.money() for column in card_fee_columns}
            | {
                "card_id": card_id,
                "est_minutes": gen.some(
                    [Decimal(text) for text in ("0.00", "10.00", "12.33")], 0.3
                ),
                "release_flag": gen.some([0, 1, 2]),
                "rollup_type": gen.some(
                    ["S", "s ", " S", "W", "W", "W", "W", "W", "M"]
                ),
            }
            for card_id in range(40)
        ],
        "match_overrides": gen.with_repeats(
            [
                gen.wave()
                | {
                    "scope": "wave",
                    "client_id": gen.randrange(4),
                    "card_id": gen.randrange(42),
                }
                for _ in range(60)
            ]
            + [
                ("client", 1, None, None, 20),
                ("client", 1, 10, 1, 25),
                ("client", 2, None, None, 99),
            ]
            + [("Client", 3, None, None, 1)]
        ),
        "managers": [
            (mgr_id, "Kim", None, gen.some([1, 1, 1, 1, 0, 2]))
            for mgr_id in MANAGER_IDS
        ]
        + [(50, "No", "Work", 1), (51, "No", "Start", 1)],
        "timecards": gen.with_repeats([gen.timecard() for _ in range(300)])
        + [(None, 51, None, at("2000-11-14"))],
        "load_audit": gen.with_repeats(
            [
                (
                    run_id,
                    seq,
                    gen.moment(0),
                    gen.hot(["feed", "Feed", "other", ""]),
                    gen.some(file_names),
                    gen.choices(
                        ["begin", "imported", "load", "run_end"], [10, 6, 3, 1]
                    )[0],
                    gen.some([0, 1, 5, 10, 10, 20, 21, 100]),
                )
                for run_id in run_ids[:10]
                for seq in range(25)
            ]
        ),
        "load_errors": gen.with_repeats(
            [
                (
                    gen.choice(run_ids[2:]),
                    gen.some(file_names),
                    gen.choice(["fetch", "load"]),
                    gen.some([1, 10]),
                    gen.some(["reader"]),
                    gen.some(["bad", "bad\tcell", "bad\nline", "😀", "Ａ"]),
                )
                for _ in range(25)
            ]
        ),
    }
