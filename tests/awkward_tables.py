"""Small edge-case tables with nulls, non-finite values, duplicates, ties and corrupt data.

All data, including the names and the corrupted files, is synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np

from tests.helpers import (
    INF,
    NAN,
    make_data_file_rows,
    png_file,
    wav_file,
    write_tables,
)

# 30 seconds before daylight saving time starts in New York, skipping the hour from 02:00 to 03:00.
BEFORE_DST_CHANGE = datetime(2025, 3, 9, 1, 59, 30)

NAMES = [
    None,
    "",
    ",.",
    "Solo",
    "Only, Title",
    "Ambry, Mr. Tolm",
    "Ambry,Mr.Tolm",
    "\xa0Quill ,\tMrs\u2003. Ana B. Vey, Jr. ",
    "Øvrel, mr. Ünn",
    "Zeph, Miss. 😀",
    "Zeph, Miss. ～",
    "Hane, Master. Line\nBreak\n",
    'Kesk, Dr. "Pim"',
    "Lurn, Ms. Noage",
]

PHOTOS = {
    "pets/cat/color.png": np.random.default_rng(1).integers(0, 256, (256, 256, 3)),
    "pets/cat/alpha.png": np.random.default_rng(2).integers(0, 256, (256, 256, 4)),
    "pets/cat/gray.png": np.random.default_rng(3).integers(0, 256, (256, 256, 1)),
    "pets/cat/indoor/dot.png": np.array([[[9, 99, 199]]]),
    "pets/dog/wide.png": np.random.default_rng(4).integers(0, 256, (31, 700, 3)),
    "pets/bird/other.png": np.zeros((2, 2, 3), int),
}

SOUNDS = {
    "sounds/mono.wav": np.random.default_rng(5).integers(-32768, 32768, (1000, 1)),
    "sounds/stereo.wav": np.random.default_rng(6).integers(-500, 500, (600, 2)),
    "sounds/one_frame.wav": np.full((256, 1), 7),
    "sounds/short.wav": np.ones((255, 1), int),
    "sounds/no_samples.wav": np.ones((0, 1), int),
}


def write_edge_case_tables(data_dir: Path, models_from: str) -> str:
    chance = random.Random(7)
    builders = [
        _passengers,
        _housing_blocks,
        _bike_hours,
        _corpus_images,
        _class_names,
        _data_files,
    ]
    builders += [_scan_slices, _video_frames, _training_runs, _batch_log, _head_scores]
    return write_tables(
        data_dir,
        models_from,
        **{builder.__name__[1:]: builder(chance) for builder in builders},
    )


def _sample_fields(chance: random.Random, **choices: list) -> dict:
    return {name: chance.choice(values) for name, values in choices.items()}


def _maybe_corrupt(
    chance: random.Random, value: float, rate: float = 0.1
) -> float | None:
    return chance.choice([None, NAN, INF, -INF]) if chance.random() < rate else value


def _with_duplicates(chance: random.Random, rows: list[dict]) -> list[dict]:
    """Duplicate a fifth of the rows, add skew so that one row makes up a third of the table, and shuffle."""
    rows = rows + chance.sample(rows, len(rows) // 5) + rows[:1] * (len(rows) * 3 // 5)
    return chance.sample(rows, len(rows))


def _passengers(chance):
    rows = []
    for index in range(400):
        row = _sample_fields(
            chance,
            source_file=["train", "train", "test", "Train"],
            survived=[0, 1, 0, 1, None, 2],
            pclass=[1, 2, 3, 3, None],
            full_name=NAMES,
            sex=["male", "female", "Female", "male ", "", None],
            sibsp=[0, 0, 1, -1, None],
            parch=[0, 0, 1, None],
            ticket=["CHARTER", f"T{index}", None],
            embarked=["S", "C", "s", "missing", "", None],
        )
        age = (
            None
            if row["full_name"] == NAMES[-1]
            else _maybe_corrupt(chance, chance.randint(1, 99) / 2, 0.3)
        )
        fare = _maybe_corrupt(chance, chance.random() * 90, 0.2)
        rows.append(
            {
                **row,
                "passenger_id": (index - 200) * 10**16 + 1,
                "age": age,
                "fare": fare,
            }
        )
    return rows


def _housing_blocks(chance):
    columns = "med_inc house_age ave_rooms ave_bedrms population ave_occup longitude med_house_val".split()
    constant_fields = {"latitude": 0.1}
    rows = [
        {name: _maybe_corrupt(chance, chance.gauss(0, 3), 0.02) for name in columns}
        | constant_fields
        for _ in range(150)
    ]
    for boundary_value in (
        127.9,
        128.0,
        -128.9,
        -129.0,
        32768.0,
        2.0**31,
        2.0**63,
        -(2.0**62),
        1e39,
    ):
        rows.append(dict.fromkeys(columns, boundary_value))
    return [{**row, "block_id": block_id} for block_id, row in enumerate(rows)]


def _bike_hours(chance):
    instants_by_station = {
        1: range(-3, 130),
        2: range(1, 24),
        3: range(1500, 1560),
        -4: range(0, 50 * 2**40, 2**40),
    }
    rows = []
    for station_id, instant in (
        (station_id, instant)
        for station_id, instants in instants_by_station.items()
        for instant in instants
    ):
        row = _sample_fields(
            chance,
            dteday=[
                "2024-02-29",
                "2023-02-29",
                "2023-7-4",
                "2023-07-04 ",
                "2023-12-31",
                "",
                None,
            ],
            weathersit=[1, 2, 3, 4, 0, 5, None],
            hr=[0, 23, None],
            cnt=[0, 5, 70, 300, None],
        )
        readings = {
            name: _maybe_corrupt(chance, chance.random())
            for name in ("temperature", "atemp", "hum", "windspeed")
        }
        if (station_id, instant) != (1, 60):
            rows.append(
                {**row, **readings, "station_id": station_id, "instant": instant}
            )
    return _with_duplicates(chance, rows)


def _corpus_images(chance):
    rows = []
    for image_id in range(160):
        row = _sample_fields(
            chance,
            corpus=["digits"] * 4 + ["objects"] * 4 + ["Objects", "a/b=c"],
            split_name=["train"] * 6 + ["test"] * 3 + ["Test", ""],
            class_no=[*range(10), None, -1, 10],
        )
        complete_pixels = chance.randbytes(784 if row["corpus"] == "digits" else 3072)
        rows.append(
            {
                **row,
                "image_id": image_id,
                "pixels": chance.choice(
                    [complete_pixels] * 12 + [None, b"", complete_pixels[:-1]]
                ),
            }
        )
    return rows + [
        {"image_id": 900, "corpus": "blank", "split_name": "train", "pixels": b""}
    ]


def _class_names(_):
    return [
        {"corpus": "digits", "class_no": class_no, "class_name": f"digit {class_no}"}
        for class_no in range(-1, 7)
    ]


def _data_files(chance):
    def make_wine_line(quality):
        return ";".join(
            [
                *(f"{chance.random():.3f}" for _ in range(9)),
                " 1.5e-1 ",
                "+.5",
                str(quality),
            ]
        )

    def make_bike_line(day, last_field="7"):
        return ",".join(
            ["1", day, *(f"{chance.random():.4f}" for _ in range(14)), last_field]
        )

    invalid_numbers = ["nan", "inf", "1e999", "5,5", "0x5", "5d", "", "5;5"]
    wine_lines = [
        make_wine_line(quality)
        for quality in [*range(10)] * 6 + [-0.5, 9.9, -1, 10, "5.", *invalid_numbers]
    ]
    bike_lines = [
        make_bike_line(day)
        for day in ("2024-02-29", "2023-02-29", " 2023-01-05", "2023-1-5", "5", "")
    ]
    bike_lines += [
        make_bike_line("2023-01-31", last_field)
        for last_field in [" -2E3 ", '"7"', *invalid_numbers]
    ]
    png_bytes = png_file(PHOTOS["pets/cat/color.png"])
    wav_bytes = wav_file(SOUNDS["sounds/mono.wav"])
    files = {
        "wine/a.csv": "\r\n".join(
            [make_wine_line(5), *wine_lines[:40], "", wine_lines[0]]
        ),
        "wine/b.csv": "\n".join(["", *wine_lines[40:], ""]),
        "wine/empty.csv": "",
        "wine/old/c.csv": "\n".join(wine_lines),
        "wine/d.CSV": "\n".join(wine_lines),
        "bikes/a.csv": "\r\n".join(["header", *bike_lines, "", bike_lines[0], ""]),
        "passengers/a.csv": (
            "\nAge,PassengerId,Name,Extra,Pclass,Fare\r\n"
            '30.5,1,"Ambry, Mr. ""Tolm""",x,1,1e1\r\n'
            'nan,1,"Two\r\n\r\nLines\n",,,nan\n\n'
            ',2, Plain 5" ,,2,\n'
            '"",3,"",,"3","7.5"\n'
            "1,,No Id,,1,1\n1,4,Half Class,,1.5,1\n1,5,Huge Class,,3000000000,1\n"
            '1,6,Comma,,1,"7,5"\ninf,7,Endless,,1,1\n1,8,Short\n1,9,Long,,1,1,1\n \n'
            "2,5000000000,Last,,3,2"
        ),
        "passengers/header_only.csv": "PassengerId,Name",
        "passengers/no_id.csv": "Name\nAmbry\n",
        **{path: png_file(pixels) for path, pixels in PHOTOS.items()},
        "pets/cat/empty.png": b"",
        "pets/cat/no_end.png": png_bytes[:-12],
        "pets/cat/cut.png": png_bytes[:5000],
        "pets/cat/loud.PNG": png_bytes,
        "pets/dog/notes.jpg": "no picture",
        **{path: wav_file(samples, 16000) for path, samples in SOUNDS.items()},
        "sounds/cut.wav": wav_bytes[:-2],
        "sounds/empty.wav": b"",
        "sounds/eight_bits.wav": wav_file(np.ones((400, 1)), sample_bytes=1),
        "sounds/no_rate.wav": wav_bytes[:24] + bytes(4) + wav_bytes[28:],
    }
    return make_data_file_rows(files)


def _scan_slices(chance):
    slices = [
        (2, 3, [5, -1024, 7, 32767, -32768, 0]),
        (1, 1, [4]),
        (2, 2, [9] * 4),
        (2, 2, [1, 2, 3]),
        (2, 2, [1, None, 3, 4]),
        (2, 2, None),
        (0, 0, []),
        (-1, -2, [1, 2]),
        (65536, 65536, []),
    ]
    rows = [
        {
            "volume_id": volume_id,
            "slice_no": 3 * index,
            "height": height,
            "width": width,
            "voxels": voxels,
        }
        for volume_id in (1, 2)
        for index, (height, width, voxels) in enumerate(slices)
    ]
    return _with_duplicates(chance, rows)


def _video_frames(chance):
    rows = []
    for video_id, frame_numbers in {
        1: range(-2, 120, 2),
        2: range(16),
        3: range(0, 2**30, 2**24),
    }.items():
        for frame_no in frame_numbers:
            height, width = chance.choice([(2, 3)] * 8 + [(3, 2), (0, 0), (-2, -3)])
            complete_pixels = chance.randbytes(height * width * 3)
            pixels = chance.choice([complete_pixels] * 8 + [None, complete_pixels[1:]])
            rows.append(
                {
                    "video_id": video_id,
                    "frame_no": frame_no,
                    "height": height,
                    "width": width,
                    "pixels": pixels,
                }
            )
    return _with_duplicates(chance, rows)


def _training_runs(chance):
    rows = []
    for run_id in range(1, 30):
        row = _sample_fields(
            chance,
            project=["objects_cnn", "Objects_cnn", "unknown"],
            optimizer=["SGD", "Adam", "", None],
            weight_decay=[0.0, 0.002, 0.0021, NAN, None],
            dropout=[True, False, None],
            normalization=["batch_norm", None],
            validation_interval=[1, 3, 0, -2, None],
            patience=[1, 2, 3, 0, None],
        )
        started_at = BEFORE_DST_CHANGE + timedelta(
            minutes=5 * run_id, microseconds=999_999 * (run_id % 2)
        )
        duration_seconds = chance.choice(
            [None, 0, -0.5, 59.999999, -90061.7, 40 * 86400]
        )
        ended_at = (
            None
            if duration_seconds is None
            else started_at + timedelta(seconds=duration_seconds)
        )
        rows.append(
            {**row, "run_id": run_id, "started_at": started_at, "ended_at": ended_at}
        )
    return rows


def _batch_log(chance):
    rows = []
    for run_id, epoch_no in (
        (run_id, epoch_no)
        for run_id in range(3, 33)
        for epoch_no in range(chance.choice([1, 4, 25]))
    ):
        for phase in ("train", "validation", "Validation"):
            for batch_no in range(chance.randint(0, 3)):
                loss = [
                    1.0,
                    1 - epoch_no * 0.00004,
                    1 / (epoch_no + 1),
                    chance.random(),
                ][run_id % 4]
                row = _sample_fields(
                    chance, n_samples=[0, 7, 32], n_correct=[0, 5, None]
                )
                logged_at = BEFORE_DST_CHANGE + timedelta(
                    minutes=7 * epoch_no, microseconds=batch_no // 2
                )
                key = {
                    "run_id": run_id,
                    "epoch_no": epoch_no,
                    "phase": phase,
                    "batch_no": batch_no,
                }
                rows.append(
                    {
                        **key,
                        **row,
                        "loss": _maybe_corrupt(chance, loss, 0.05),
                        "logged_at": logged_at,
                    }
                )
    return _with_duplicates(chance, rows)


def _head_scores(chance):
    def sample_scores():
        typical = [chance.gauss(0, 4) for _ in range(10)]
        edge_cases = [
            [0.0] * 10,
            [0.1] * 10,
            [1000 + x for x in typical],
            [-1000 + x for x in typical],
            [1, 3, 3] + [0] * 7,
        ]
        invalid_cases = [
            None,
            [],
            typical[:9],
            typical + [1],
            typical[:9] + [None],
            typical[:9] + [NAN],
            [INF] + typical[1:],
        ]
        return chance.choice([typical] * 14 + edge_cases + invalid_cases)

    rows = [
        {
            "run_id": run_id,
            "image_id": image_id,
            "batch_no": chance.choice([0, 0, 1, image_id]),
        }
        | {
            head: sample_scores()
            for head in ("main_scores", "aux1_scores", "aux2_scores")
        }
        for run_id in (1, 2, 3, 4, 99)
        for image_id in chance.sample(range(20, 180), 70)
    ]
    return _with_duplicates(chance, rows)
