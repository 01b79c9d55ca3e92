"""Synthetic input tables made up mostly of edge cases.

Covers null and near-identical keys, timestamps at and just past every threshold, duplicate
positions with conflicting zones, multi-day visits, files that arrive days late, and corrupt files.
"""

import gzip
import json
import random
from datetime import UTC, datetime, timedelta, timezone

from tests.builders import HOME, PLACES, at, document, gzip_json_lines, poll, report

# The date range covers the end of daylight saving time, a weekend and the models' cutoff.
START = datetime(2019, 2, 15, 20, tzinfo=UTC)
DAYS = 4
LINES = ["L1-10", "l1-10", "A-B-10", "Ç9-21", None]
VEHICLES = ["1", " 1", "2", "", "é", None]
GAPS = [
    0.4,
    30,
    60,
    60,
    299,
    299.2,
    300,
    303,
    600,
    1200,
    1800,
    1800.1,
    3600,
    7200,
    7200.5,
    7201,
]
REQUEST_DELAYS = [-0.0005, 0.5, 1.25, 40, 40.000001, 55]
ERRORS = ["", " ", "Timeout: a: b", "timeout", "Two\nlines: x", ":bare"]
INVALID_TIMESTAMPS = [None, "", "n/a", "2019", "12:30:00", "2019-13-41T25:61:00Z"]


def tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    documents = [
        *_moving_bus_documents(rng),
        *_parked_bus_documents(rng),
        *_failing_collector_documents(rng),
        *_malformed_documents(),
    ]
    objects = _bucket_objects(rng, documents)
    runs = [
        (
            n,
            rng.choice(["c1", "c 2"]),
            rng.choice(["feed", "other", "unwatched"]),
            _random_run_time(rng),
        )
        for n in range(40)
    ]
    return {
        "raw_snapshots": [
            _raw_snapshot_row(rng, n, fields) for n, fields in enumerate(documents)
        ],
        "bucket_objects": objects,
        "landed_files": _landing_listing(rng, objects),
        "collector_runs": runs,
        "poll_results": _results(rng, runs),
        "ride_requests": _requests(rng, documents),
        "line_registry": _registry(rng),
        "watched_routes": [
            (source, line, direction)
            for source in ("feed", "feed", "other")
            for line in [*LINES, "L1-010", "L110", "L1-10 "]
            for direction in (1, 2, None)
        ],
        "geo_zones": [
            (HOME.name, HOME.lat, HOME.lon, HOME.radius_m, 1),
            ("Zebra", *PLACES["P"], 400.0, 2),
            ("apple", *PLACES["P"], 900.0, 2),
            ("point", *PLACES["O"], 0.0, 0),
            ("district", -23.5, -46.6, 14_000.0, 9),
            ("nowhere", 10.0, 10.0, 500.0, 1),
        ],
    }


def _random_report(
    rng: random.Random, time: datetime, vehicle: str | None, place: str
) -> dict:
    timestamp = rng.choice(
        [
            time.isoformat().replace("+00:00", "Z"),
            time.astimezone(timezone(timedelta(hours=-3))).isoformat(),
            time.replace(tzinfo=None).isoformat(),
        ]
    )
    lat, lon = (
        degrees + rng.choice([0, 0, 0.0001, 0.004, -0.007]) for degrees in PLACES[place]
    )
    return report(
        timestamp, p=vehicle, a=rng.choice([True, False, None]), py=lat, px=lon
    )


def _moving_bus_documents(rng: random.Random) -> list[dict]:
    """Generate buses that jump between zones, with duplicate reports that sometimes conflict."""
    documents = []
    for vehicle in VEHICLES:
        time, route = START, {}
        while (time := at(rng.choice(GAPS), time)) < START + timedelta(days=DAYS):
            if not route or rng.random() < 0.1:
                route = {
                    "line": rng.choice(LINES),
                    "direction": rng.choice([1, 2, None]),
                }
            for report_index in range(rng.choice([1, 1, 2, 3])):
                run_at = at(
                    rng.choice([-61, -60, 0, 0, 20, 20, 45, 300, 300.5, 900]), time
                )
                entry = _random_report(rng, time, vehicle, rng.choice("HHPPO"))
                overrides = {"direction": 2} if report_index == 2 else {}
                code = rng.choice([1, 2, 3, None])
                documents.append(
                    document(run_at, poll(entry, **route | overrides, code=code))
                )
    return documents


def _parked_bus_documents(rng: random.Random) -> list[dict]:
    """Generate a bus that stays at home for several days, except for brief trips to the park."""
    times = [at(minute * 60, START) for minute in range(0, DAYS * 1440, 14)]
    places = rng.choices("HP", [99, 1], k=len(times))
    times += [at(minute * 60 + 5, START) for minute in range(20)]
    places += "O" * 20
    return [
        document(t, poll(report(t, place, p="parked")))
        for t, place in zip(times, places)
    ]


def _failing_collector_documents(rng: random.Random) -> list[dict]:
    """Generate one collector's runs across midnight, with failure streaks and missed minutes."""
    documents, is_down = [], False
    for minute in range(180, 330):
        is_down ^= rng.random() < 0.15
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            polls = [
                poll(line=line, error=rng.choice(ERRORS) if is_down else None)
                for line in LINES[3:]
            ]
            delay = REQUEST_DELAYS[minute % len(REQUEST_DELAYS)]
            polls[0]["requested_at"] = at(minute * 60 + delay, START).isoformat()
            documents.append(
                document(at(minute * 60, START), *polls, collector="steady")
            )
    return documents


def _malformed_documents() -> list[dict]:
    time = at(3600, START)
    coords = [
        (None, None),
        (0.0, 0.0),
        (-46.66, -23.66),
        (-24.1, -47.0),
        (-24.1001, -47.0),
    ]
    return [
        *[
            document(invalid, poll(report(time)), poll(error="Boom"))
            for invalid in INVALID_TIMESTAMPS
        ],
        document(
            time, poll(*[report(invalid) for invalid in INVALID_TIMESTAMPS], None), None
        ),
        document(
            time,
            poll(*[report(time, p=str(lat), py=lat, px=lon) for lat, lon in coords]),
        ),
        document(
            time, poll(report(time), error=""), poll(response=None), poll(response={})
        ),
        document(time, source=None),
        document(time, lines=None),
        document(None, source=None, lines=None),
        document(at(-5 * 86400, START), poll(), collector="sparse"),
        document(time, poll(error="Boom"), collector="sparse"),
    ]


def _raw_snapshot_row(rng: random.Random, index: int, fields: dict) -> dict:
    run_at = (
        START
        if fields["run_at"] in INVALID_TIMESTAMPS
        else datetime.fromisoformat(fields["run_at"])
    )
    delay = rng.choice([-2, 15, 15, 15, 15, 4000, 90_000, 300_000])
    metadata = {"collector": rng.choice(["c1", "c2"]), "landed_at": at(delay, run_at)}
    return {"source_file": f"f{index}"} | metadata | fields


def _bucket_objects(rng: random.Random, documents: list[dict]) -> list[tuple]:
    valid = documents[0]
    drifted = document(
        START, poll(report(START, p=12, speed=3.5), extra={"p": 1}), version=[2]
    )
    files = {
        f"c1/dt={n % 3}/{n}.json.gz": gzip_json_lines(*documents[n::40])
        for n in range(40)
    } | {
        "copy/a.json.gz": gzip_json_lines(valid),
        "copy/b.json.gz": gzip_json_lines(valid),
        "_hidden/.dot.json.gz": gzip_json_lines(valid, "", "  ", drifted),
        "odd name: [ç] %20*.json.gz": gzip_json_lines(drifted)
        + gzip_json_lines("", valid),
        "top.json.gz": gzip_json_lines(json.dumps(valid) + "\r", "{}"),
        "cut.json.gz": gzip_json_lines(*documents[:50])[:-9],
        "plain.json.gz": json.dumps(valid).encode(),
        "empty.json.gz": b"",
        "blank.json.gz": gzip.compress(b" \n\n"),
        "cut_json.json.gz": gzip_json_lines(valid, json.dumps(valid)[:-3]),
        "not_objects.json.gz": gzip_json_lines(
            "[{}]", "null", "{} x", "{}{}", "{'a': 1}", '{"a": NaN}'
        ),
        "UPPER.JSON.GZ": gzip_json_lines(valid),
        "copy/a.json.gz.tmp": gzip_json_lines(valid),
        "c1/_done": b"",
    }
    objects = {f"raw/positions/{path}": content for path, content in files.items()}
    objects["raw/positions_old/x.json.gz"] = gzip_json_lines(valid)
    return [
        (key, at(rng.randrange(5) * 600, START), content)
        for key, content in objects.items()
    ]


def _landing_listing(rng: random.Random, objects: list[tuple]) -> list[tuple]:
    landed = [
        (
            key.replace("raw/", "/landing/") + rng.choice(["", "", ".x.tmp", ".old"]),
            len(content),
        )
        for key, _, content in objects
        if rng.random() < 0.6
    ]
    return [(path, size + rng.choice([0, 0, 1]), START) for path, size in landed]


def _random_run_time(rng: random.Random) -> datetime:
    return at(rng.choice([-1, 0, 0.25, 7200, 7200, 86_400, 9 * 86_400.5]), START)


def _results(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    response = {"hr": "9:00", "vs": [report(START, p=5, extra="São"), None], "more": 1}
    bodies = [
        json.dumps(response),
        json.dumps(response, indent=1),
        "{}",
        '{"hr":null,"vs":null}',
    ]
    bodies += [
        None,
        "",
        " ",
        "null",
        " null\n",
        "[]",
        "7",
        '{"hr":"9',
        "{} x",
        "<html>ç</html>",
    ]
    errors = [None] * 12 + ERRORS
    return [
        (
            run_id,
            code,
            at(rng.choice([1, 1, 1.5]), run_at),
            rng.choice(errors),
            rng.choice(bodies),
        )
        for run_id, _, _, run_at in runs
        for code in rng.choices([1, 2, 3, 99], k=rng.randrange(7))
    ]


def _requests(rng: random.Random, documents: list[dict]) -> list[tuple]:
    timestamps = (
        fields["lines"][0]["response"]["vs"][0]["ta"] for fields in documents[:1500]
    )
    times = [datetime.fromisoformat(text) for text in timestamps if text.endswith("Z")]
    trips = ["home_to_park", "park_to_home"] * 4 + [
        "HOME_TO_PARK",
        " home_to_park",
        None,
    ]
    request_times = [
        None,
        *(at(rng.choice([0, -1e-6, 3600, 3600 - 1e-6]), time) for time in times),
    ]
    requests = [(n, time, rng.choice(trips)) for n, time in enumerate(request_times)]
    return requests + requests[:20]


def _registry(rng: random.Random) -> list[tuple]:
    publish_times = [at(hours * 3600, START) for hours in (0, 2, 3, 24, 80)]
    routes = [
        ("L1", 10),
        ("l1", 10),
        ("A-B", 10),
        ("Ç9", 21),
        ("L1", 21),
        (None, 10),
        ("L1", None),
    ]
    return [
        (
            code,
            number,
            suffix,
            direction,
            rng.choice(["Praça", None]),
            "Sé",
            published_at,
        )
        for published_at in publish_times
        for number, suffix in routes
        for direction in (1, 2, None)
        for code in rng.choices([1, 1, 1, 2, 3], k=rng.choice([0, 1, 1, 1, 2]))
    ]
