"""Fuzzed input tables with valid keys and required columns, and edge cases everywhere else.

All data, including the deliberately corrupted payloads, is synthetic. Keys are heavily skewed,
timestamps tie and cross a daylight-saving transition, and strings contain characters that could
break a parser or a CSV file.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from random import Random

from sensorloom.settings import (
    MAIN_NETWORK,
    PARTICLE_LABELS,
    SITE_STATION,
    WEATHER_METRICS,
)
from tests.support import rows
from tests.support.rows import at, guid

NAMES = [
    *(
        "Hall",
        " hall ",
        "HALL",
        "co2 lab",
        "lab CO2",
        " Light",
        "Lightwell",
        "Air Quality 1",
    ),
    *(
        "Café 東 🙂",
        "CAFÉ 東 🙂",
        'a "quoted", name',
        "it's 50%_[x]",
        "two\nlines",
        "car\rriage",
    ),
    *(
        "both\r\nends\n",
        "\\N",
        "back\\slash\\",
        "#hash",
        '""',
        "tab\t",
        "null",
        " ",
        "",
        None,
    ),
]
VALUE_FRAGMENTS = [
    *(
        "1",
        "20",
        "20.0",
        "-3.5",
        "5.22857142857143",
        "",
        " 7",
        "1e3",
        "NaN",
        "1,5",
        "7\n",
        ".5",
    ),
    *(
        "a%2Cb",
        "🙂" * 11,
        "Humidity",
        "Celsius",
        " celsius ",
        "AVeryLongLabelThatIsCutShort",
    ),
]
NUMBER_STRINGS = [
    "5",
    "-5",
    "007",
    "2.5",
    "",
    " 5",
    "5\n",
    "+5",
    "1e3",
    "NaN",
    "9" * 12,
    "9" * 20,
    None,
]
DATE_STRINGS = [
    "2021-09-31 00:00:00",
    "2021-9-1 0:0:0",
    "2021-09-01T00:00:00",
    "2021-09-01",
    "",
    None,
]
FLAGS = ["True", "False", "true", "maybe", "", None]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
LABELS = [
    "Humidity",
    "Celsius",
    "Lux",
    "Motion",
    "CO2",
    "DewPoint",
    "PM2.5",
    "celsius",
    "",
]


class _FuzzRandom(Random):
    def mostly(
        self, default: object, edge_cases: list, edge_rate: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_rate else default

    def packed(self) -> str | None:
        parts = [
            self.choice(VALUE_FRAGMENTS) + self.choice(["%2c", "|", "%7c"])
            for _ in range(self.randrange(4))
        ]
        return self.mostly(
            "".join(parts) + self.choice(VALUE_FRAGMENTS),
            [None, "", "1%7c2%7c3%7c0", "1%7c2"],
            0.3,
        )

    def packed_labels(self) -> str | None:
        return self.mostly(self.packed(), [*PARTICLE_LABELS, "Humidity|Celsius"], 0.5)

    def packed_types(self) -> str | None:
        return self.mostly(self.packed(), ["Micrograms|Micrograms|Micrograms"], 0.3)

    def guid(self, invalid_rate: float = 0.12) -> str | None:
        text = guid(self.mostly(self.randrange(400), [399], 0.33))
        invalid_guids = [None, "", f" {text}", f"{text}\n", text[:-1]]
        return self.mostly(
            self.choice([text, text.upper()]), invalid_guids, invalid_rate
        )

    def time(self) -> datetime:
        ts = at(
            minutes=15 * self.randrange(8 * 96),
            microseconds=self.mostly(0, [1, 500_000]),
        )
        return self.mostly(ts, [at(96.5)], 0.33)

    def corrupted(self, payload: str) -> str | None:
        variants = [
            None,
            "",
            "ping",
            "null",
            "{}",
            payload[:-1],
            payload[:90],
            f"[{payload}]",
        ]
        return self.mostly(
            payload, [*variants, f"{payload} x", payload * 2, f" {payload}\n"], 0.2
        )


def write_edge_case_tables(data_dir: str, seed: int = 0) -> None:
    """Generate and write all input tables with fuzzed data."""
    rng = _FuzzRandom(seed)
    readings = _random_readings(rng)
    rows.write_tables(
        data_dir,
        webhook_posts=[_random_post(rng, i) for i in range(260)],
        history_pages=[_random_page(rng, i) for i in range(70)],
        device_lists=_random_device_lists(rng),
        legacy_messages=[_random_legacy_row(rng, i) for i in range(500)],
        sensors=_random_sensors(rng),
        data_types=[
            {"data_type_id": f"type-{i}", "data_type": name}
            for i, name in enumerate(["Micrograms ", "micrograms", "20", ""])
        ],
        plot_labels=[
            *rows.labels(*LABELS),
            {"plot_label_id": "Twin", "plot_label": "Celsius"},
        ],
        readings=readings,
        reading_status=_random_status_rows(rng, readings),
        weather_polls=_random_polls(rng),
        logon_events=[_random_logon(rng, i) for i in range(400)],
        ip_allowlist=[
            {"ip_address": address}
            for address in (
                "10.0.0.1",
                "10.0.0.1",
                "10.0.1.* ",
                "10.*.*.*",
                "<LOCAL machine>",
                None,
            )
        ],
    )


def _random_post(rng: _FuzzRandom, post_id: int) -> dict:
    def random_message() -> object:
        fields = rows.make_message(
            0,
            sensorID=rng.mostly(str(rng.randrange(6)), NUMBER_STRINGS),
            sensorName=rng.choice(NAMES),
            applicationID=rng.mostly(
                str(rng.randrange(200, 204)), NUMBER_STRINGS, 0.03
            ),
            networkID=rng.mostly(
                str(MAIN_NETWORK), ["04100", "9", "", None, MAIN_NETWORK]
            ),
            dataMessageGUID=rng.guid(0.03),
            messageDate=rng.mostly(
                str(rng.time().replace(microsecond=0)), DATE_STRINGS, 0.03
            ),
            dataType=rng.packed_types(),
            plotLabels=rng.packed_labels(),
            pendingChange=rng.choice(FLAGS),
            unknownField="ignored",
            **{name: rng.packed() for name in ("rawData", "dataValue", "plotValues")},
            **{
                name: rng.choice(NUMBER_STRINGS)
                for name in ("state", "batteryLevel", "voltage")
            },
        )
        fields.pop(rng.mostly(None, list(fields)), None)
        return rng.mostly(fields, [None, 5, "text", [], {}], 0.04)

    body = {
        "gatewayMessage": {
            "gatewayID": rng.mostly(str(rng.randrange(3)), NUMBER_STRINGS, 0.2),
            "gatewayName": rng.choice(NAMES),
            "date": rng.mostly(str(at(96.5)), DATE_STRINGS),
            "count": rng.choice(NUMBER_STRINGS),
            "pendingChange": rng.choice(FLAGS),
        },
        "sensorMessages": [random_message() for _ in range(rng.randrange(6))],
    }
    for key, invalid in (
        ("gatewayMessage", [None, "x", [], {}]),
        ("sensorMessages", [None, "x", {}]),
    ):
        body[key] = rng.mostly(body[key], invalid, 0.05)
    single_quoted = rows.make_post(post_id, [rows.make_message(1000 + post_id)])[
        "payload"
    ].replace('"', "'")
    payload = rng.mostly(
        json.dumps(body), [single_quoted.replace("'Hall'", '"it\'s"')], 0.05
    )
    return {
        "post_id": post_id,
        "received_at": rng.time(),
        "payload": rng.corrupted(payload),
    }


def _random_page(rng: _FuzzRandom, page_id: int) -> dict:
    def random_record() -> object:
        sensor_id = rng.randrange(30)
        fields = rows.make_record(
            rng.randrange(4),
            DataMessageGUID=rng.guid(),
            SensorID=rng.mostly(sensor_id, [None, "7"]),
            GatewayID=rng.mostly(
                1 + (sensor_id + rng.mostly(0, [1], 0.1)) // 3, [None, -1, 0]
            ),
            Voltage=rng.choice([3.1, 3, None, "3.1", "NaN"]),
            Battery=rng.choice([90, 80, None, "low", 2**40]),
            MetNotificationRequirements=rng.choice([True, False, None, "true"]),
            DisplayData=rng.choice(NAMES),
            DataTypes=rng.packed_types(),
            PlotLabels=rng.packed_labels(),
            **{name: rng.packed() for name in ("Data", "DataValues", "PlotValues")},
        )
        edge_case_dates = [
            None,
            "",
            "/Date(-1630454400000)/",
            "/Date(1630454400123+0100)/",
            "(x)(1630454400)",
        ]
        fields["MessageDate"] = rng.mostly(fields["MessageDate"], edge_case_dates)
        return rng.mostly(fields, [None, 5, {}], 0.04)

    page = rows.make_page(
        page_id,
        rng.mostly(
            [random_record() for _ in range(rng.randrange(20))],
            ["Invalid token", None, []],
        ),
        pull_no=rng.mostly(rng.choice([1, 2]), [3]),
        network_id=rng.choice([MAIN_NETWORK, 9]),
        request_day=rng.mostly(rng.time().date(), [date(2022, 1, 13)], 0.05),
        http_status=rng.mostly(200, [500]),
    )
    return page | {"payload": rng.corrupted(page["payload"])}


def _random_device_lists(rng: _FuzzRandom) -> list[dict]:
    def random_sensor() -> dict:
        return {
            "SensorID": rng.mostly(rng.randrange(3, 35), [None]),
            "ApplicationID": rng.mostly(201, [None, "x"]),
            "SensorName": rng.choice(NAMES),
            "AccountID": 1,
        }

    def random_gateway() -> dict:
        return {
            "GatewayID": rng.mostly(rng.randrange(12), [None]),
            "NetworkID": rng.mostly(MAIN_NETWORK, [None, 9]),
            "Name": rng.choice(NAMES),
        }

    factories = [
        ("SensorList", random_sensor),
        ("GatewayList", random_gateway),
        ("sensorlist", random_sensor),
    ] * 4
    return [
        rows.make_list_page(
            i,
            endpoint,
            [make_entry() for _ in range(20)],
            http_status=rng.mostly(200, [429]),
        )
        for i, (endpoint, make_entry) in enumerate(factories)
    ]


def _random_legacy_row(rng: _FuzzRandom, row_id: int) -> dict:
    device_id = rng.mostly(rng.randrange(60), [0], 0.33)
    overlapping_name = f"Room {device_id + rng.randrange(2)}"
    return rows.legacy_row(
        row_id,
        data_message_guid=rng.guid(),
        vendor_sensor_id=rng.mostly(device_id, [None, -1], 0.05),
        sensor_name=rng.choice(NAMES) if device_id < 20 else overlapping_name,
        application_id=rng.mostly(rng.randrange(200, 208), [None]),
        network_id=rng.mostly(MAIN_NETWORK, [None, 9]),
        message_date=rng.mostly(
            rng.time(), [None, datetime(1969, 12, 31, 23, 59, 59, 500)]
        ),
        data_type=rng.packed_types(),
        plot_labels=rng.packed_labels(),
        pending_change=rng.choice(FLAGS),
        signal_strength=rng.mostly(0.1 + 0.2, EDGE_CASE_NUMBERS),
        **{name: rng.packed() for name in ("raw_data", "data_value", "plot_values")},
    )


def _random_sensors(rng: _FuzzRandom) -> list[dict]:
    return [
        rows.make_sensor(
            f"s{i}", name, application_id=204 + i % 3, network_id=rng.choice([9, 4100])
        )
        for i, name in enumerate(
            ["HALL", "Hall ", None, None, "café 東 🙂", "", " ", "a\r\nb"]
        )
    ]


def _random_readings(rng: _FuzzRandom) -> list[dict]:
    value_generators = {
        "Humidity": lambda hour: rng.mostly(
            [35, 40, 50, 60, 61.5][int(hour / 9) % 5], [39.9, 99]
        ),
        "Celsius": lambda hour: rng.mostly(
            rng.choice(["20", "20.0"]), [rng.uniform(-5, 30)], hour % 50 / 50
        ),
        "Motion": lambda hour: rng.choice(["1", "1", "0", "1.0"]),
        "CO2": lambda hour: rng.randrange(400, 1700, 100),
    }
    readings = []
    for i in range(1500):
        sensor_id = f"s{rng.mostly(rng.randrange(10), [0], 0.33)}"
        ts = rng.mostly(
            rng.time(), [at(96.5, seconds=rng.uniform(0, 7200)), at(-400)], 0.1
        )
        hour = (ts - rows.START).total_seconds() / 3600
        for label in rng.sample(LABELS, 4):
            value = value_generators.get(label, lambda hour: rng.uniform(0, 30))(hour)
            reading = rows.make_reading(
                sensor_id,
                label,
                ts,
                rng.mostly(value, VALUE_FRAGMENTS, 0.05),
                data_message_guid=rng.mostly(
                    guid(2000 + i), [guid(i % 60).upper()], 0.05
                ),
                data_type_id=rng.mostly("type-1", ["type-0", "TYPE-1"]),
                plot_label_id=rng.mostly(f"label-{label}", ["Twin", "unknown"], 0.03),
            )
            for _ in range(rng.mostly(1, [2, 3, 30], 0.05)):
                raw_data = rng.mostly(reading["raw_data"], [None, ""])
                reading_id = f"{rng.choice('aZé🙂ｚ')}{len(readings)}"
                readings.append(
                    reading | {"reading_id": reading_id, "raw_data": raw_data}
                )
    return readings


def _random_status_rows(rng: _FuzzRandom, readings: list[dict]) -> list[dict]:
    return [
        rows.status(
            reading,
            data_message_guid=rng.mostly(
                reading["data_message_guid"], ["other", "another"], 0.02
            ),
            battery_level=rng.mostly(
                100 - 9 * (reading["message_date"].day % 6), [None]
            ),
            signal_strength=rng.mostly(70.0, EDGE_CASE_NUMBERS),
            voltage=rng.mostly(3.0, EDGE_CASE_NUMBERS, 0.05),
            pending_change=rng.mostly(False, [True, None], 0.05),
        )
        for reading in readings
        for _ in range(rng.mostly(1, [0, 2]))
    ]


def _random_polls(rng: _FuzzRandom) -> list[dict]:
    polls = []
    for _ in range(2500):
        ts = at(minutes=15 * rng.randrange(8 * 96), seconds=rng.mostly(0, [1, -1]))
        edge_case_timestamps = [
            None,
            "",
            str(ts),
            "2021-09-31T00:00:00",
            "2021-02-28T23:59:59",
        ]
        poll = rows.make_poll(
            rng.mostly(
                rng.choice([*WEATHER_METRICS, "Solar"]), ["temperature", "solar"], 0.4
            ),
            ts,
            rng.mostly(float(rng.randrange(0, 361, 45)), EDGE_CASE_NUMBERS),
            device_guid=rng.mostly(SITE_STATION, [SITE_STATION.lower(), " ", ""], 0.15),
            request_day=rng.mostly(ts.date(), [at(-48).date()], 0.02),
            poll_time_stamp=rng.mostly(ts.isoformat(), edge_case_timestamps, 0.05),
        )
        polls += [poll] * rng.mostly(1, [2, 3])
    return polls


def _random_logon(rng: _FuzzRandom, logon_id: int) -> dict:
    edge_case_hosts = [
        None,
        "",
        " ",
        "<local MACHINE>",
        "10.0.0.1 ",
        " 10.0.0.1",
        "10.0.1.",
        "10.0.1.2222222222.7",
    ]
    host = rng.mostly(
        f"10.0.{rng.randrange(3)}.{rng.randrange(30)}", edge_case_hosts, 0.3
    )
    return {"logon_id": logon_id, "logon_at": rng.time(), "client_host": host}
