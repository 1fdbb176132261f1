"""Small edge-case tables with nulls, NaN/infinity, ties, duplicates, hot keys and malformed values.

All patients, names, notes and corrupted payloads are synthetic test data.
"""

from __future__ import annotations

from random import Random

from tests.support import INF, NAN, at
from vitalrisk.spec import VITALS

SPECIAL_VALUES = [None, NAN, INF, -INF]
TYPICAL_VITALS = [
    (24, 108, 70, 6.4, 36.8, 72),
    (33, 130, 84, 8.6, 37.7, 86),
    (44, 156, 99, 12.1, 39.0, 104),
]
INVALID_PROBABILITIES = [
    None,
    [],
    [0.5, 0.5],
    [0.25, 0.25, 0.25, 0.25],
    [0.2, None, 0.8],
    [NAN, 0.1, 0.1],
    [70.0, 20.0, 10.0],
    [-0.1, 0.6, 0.5],
    [0.0, 0.0, INF],
]
TIED_PROBABILITIES = [
    [0.4, 0.4, 0.2],
    [0.0, 0.5, 0.5],
    [1.0, 0.0, 0.0],
    [-0.0, 0.0, 0.0],
    [1.0, 1.0, 1.0],
]
PAYLOADS = [
    "27,113,74,5.8,36.7,77,0",
    " 31 ,  128,81 ,7,37.15,085, 1 ",
    ",,,,,,",
    " , ,90,, ,,2",
    "40,150,95,11." + "3" * 10_000 + ",38.9,101,2",
    None,
    "",
    "27,113,74",
    "27,113,74,5,8,36.7,77,0",
    "27;113;74;5.8;36.7;77;0",
    "age,systolic_bp,diastolic_bp,blood_glucose,body_temp,heart_rate,risk_level",
    "27,113 mmHg,74,5.8,36.7,77,0",
    "27,1 13,74,5.8,36.7,77,0",
    "27,1130,74,5.8,36.7,77,0",
    "27.0,113,74,5.8,36.7,77,0",
    "+27,113,74,5.8,36.7,77,0",
    "27,113,74,5.,36.7,77,0",
    "27,113,74,.8,36.7,77,9",
    "27,113,74,5e0,36.7,77,0",
    "27,113,74,NaN,36.7,77,0",
    "27,\N{NO-BREAK SPACE}113,74,5.8,36.7,77,0",
    "27,113,74,\N{FULLWIDTH DIGIT FIVE}.8,36.7,77,0",
    "27,113,74,5.8,36.7,77\t,0",
    '"27",113,74,5.8,36.7,77,0',
    "27,113,74,5.8,36.7,77,0\n",
    "27,113,74,5.8,36.7,77,00",
    "27,113,74,5.8,36.7,77,3",
    "27,113,74,5.8,36.7,77," + " " * 10_000 + "x",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def maybe_replace(value, *edge_cases):
        return value if rng.random() < 0.9 else rng.choice(edge_cases)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_clinic_id() -> int | None:
        return rng.choice([1, 1, 1, 2, 3, 4, 2**62, None])

    def make_timestamp():
        return at(rng.choice([0, 1, 31, 58]) * 1440 + rng.choice([-1e-6, 0, 600, 1439]))

    def make_label() -> int | None:
        return maybe_replace(rng.choice([0, 0, 1, 2]), None, -1, 3, 9)

    def make_vitals(risk: int) -> list:
        ints = [v + rng.randint(-6, 6) for v in TYPICAL_VITALS[risk]]
        floats = [round(v + rng.uniform(-0.6, 0.6), 1) for v in TYPICAL_VITALS[risk]]
        return [
            (
                maybe_replace(floats[i], *SPECIAL_VALUES, 98.6)
                if i in (3, 4)
                else maybe_replace(ints[i], None, 0, 999)
            )
            for i in range(6)
        ]

    def make_probabilities() -> list | None:
        weights = [rng.random() ** 3 for _ in range(3)]
        normalized = [w / sum(weights) for w in weights]
        rounded = [round(p, 1) for p in normalized]
        return maybe_replace(
            rng.choice(
                [normalized, normalized, rounded, rng.choice(TIED_PROBABILITIES)]
            ),
            *INVALID_PROBABILITIES,
        )

    def make_checkup(record_id: int) -> dict:
        risk = rng.choice([0, 0, 1, 2])
        return dict(zip(VITALS, make_vitals(risk))) | {
            "record_id": record_id,
            "clinic_id": make_clinic_id(),
            "received_at": make_timestamp(),
            "risk_level": maybe_replace(risk, None, -1, 3, 9),
        }

    def make_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "clinic_id": make_clinic_id(),
            "requested_at": maybe_replace(make_timestamp(), None),
            "received_at": make_timestamp(),
            "name": maybe_replace(
                "Test Patient", None, "", " te\N{COMBINING ACUTE ACCENT}st\n"
            ),
            "vitals": maybe_replace(
                make_vitals(request_id % 3), None, [], [1.0] * 5, [1.0] * 7, [1e9] * 6
            ),
            "note": maybe_replace("routine visit", None, "long note " * 3000),
        }

    def make_epoch_log(run_id: str, epoch: int, minute: int) -> dict:
        plateau_loss = 1 / (20 if 20 <= epoch < 200 else epoch)
        base_loss = 1 - 0.00003 * epoch if run_id == "flat" else plateau_loss
        val_loss = (
            None
            if run_id == "unvalidated"
            else base_loss + rng.choice([0, 0, 0, -0.001])
        )
        return {
            "run_id": run_id,
            "epoch": epoch,
            "logged_at": at(minute),
            "loss": maybe_replace(1 / epoch, *SPECIAL_VALUES),
            "accuracy": rng.random(),
            "val_loss": maybe_replace(val_loss, *SPECIAL_VALUES),
            "val_accuracy": maybe_replace(round(rng.random(), 1), *SPECIAL_VALUES),
            "lr": maybe_replace(rng.choice([0.001, 0.0005, 1e-6]), *SPECIAL_VALUES),
        }

    record_ids = [-(2**63), 2**63 - 1, *range(0, 900, 3)]
    run_lengths = {
        "long": 300,
        "short": 1,
        "flat": 60,
        "unvalidated": 30,
        "Long ": 25,
        "stray": 40,
    }
    learning_rates = {
        "long": 0.001,
        "short": 0.01,
        "flat": 0.001,
        "unvalidated": 3e-6,
        "Long ": 1e-7,
    }
    return {
        "checkups": [make_checkup(record_id) for record_id in record_ids],
        "scoring_requests": add_duplicates(
            [make_request(request_id) for request_id in range(200)]
        ),
        "checkup_uploads": add_duplicates(
            [
                {
                    "upload_id": upload_id,
                    "record_id": maybe_replace(
                        rng.choice([3, rng.randrange(60)]), None
                    ),
                    "sent_at": at(rng.randrange(3)),
                    "received_at": at(upload_id),
                    "payload": payload,
                }
                for upload_id, payload in enumerate(PAYLOADS[:5] * 25 + PAYLOADS * 2)
            ]
        ),
        "holdout_scores": [
            {
                "record_id": i,
                "scored_at": make_timestamp(),
                "label": make_label(),
                "probability": make_probabilities(),
            }
            for i in [*record_ids, *range(1, 60, 3)]
        ],
        "device_scores": add_duplicates(
            [
                {
                    "record_id": i,
                    "scored_at": at(minute),
                    "probability": make_probabilities(),
                }
                for minute, i in enumerate(
                    [*record_ids[20:], *record_ids[:60], *[6] * 150, 5000, 5001]
                )
            ]
        ),
        "training_runs": [
            {
                "run_id": run_id,
                "started_at": at(0),
                "learning_rate": rate,
                "l2_penalty": penalty,
            }
            for (run_id, rate), penalty in zip(
                (learning_rates | {"unlogged": 0.001}).items(),
                [0.01, 0.0, None, NAN, INF, 0.02],
            )
        ],
        "epoch_logs": add_duplicates(
            [
                make_epoch_log(run_id, epoch, minute)
                for run_id, length in run_lengths.items()
                for epoch in range(1, length + 1)
                for minute in range(maybe_replace(1, 0, 2, 3))
            ]
            + [make_epoch_log("long", 2**31 - 1, 0)]
        ),
        "run_scores": add_duplicates(
            [
                {
                    "run_id": run_id,
                    "record_id": record_id,
                    "split": maybe_replace(
                        rng.choice(["train", "val", "test"]), None, "Test", "val "
                    ),
                    "label": 1 if run_id == "flat" else make_label(),
                    "probability": make_probabilities(),
                }
                for run_id, length in run_lengths.items()
                for record_id in range(length)
            ]
        ),
        "lineitem": add_duplicates(
            [
                {
                    "l_quantity": maybe_replace(
                        float(rng.randrange(5)), *SPECIAL_VALUES
                    ),
                    "l_extendedprice": 1e6 + rng.random(),
                    "l_discount": 0.1,
                    "l_tax": rng.choice(SPECIAL_VALUES),
                }
                for _ in range(100)
            ]
        ),
        "events": add_duplicates(
            [
                {
                    "event_type": maybe_replace(
                        "view", None, "", "View", "view ", f"rare {i}"
                    ),
                    "value": maybe_replace(
                        rng.expovariate(1) ** 3, *SPECIAL_VALUES, -0.0, 0.0
                    ),
                }
                for i in range(300)
            ]
        ),
        "embeddings": [
            {
                "vec_id": vec_id,
                "embedding": maybe_replace(
                    [0.1, *(rng.gauss(vec_id % 10, 1) for _ in range(63))],
                    None,
                    [1.0] * 63,
                    *([1.0] * 63 + [special_value] for special_value in SPECIAL_VALUES),
                ),
                "label": maybe_replace(vec_id % 10, None, 10),
            }
            for vec_id in range(120)
        ],
    }
