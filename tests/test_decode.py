"""Decoding rules on made-up messages, and coverage on the stored topic."""

import datetime as dt

from aloft.operators import alerts, decode, series
from aloft.plans import telemetry

T0 = dt.datetime(2026, 6, 1, 8, 0, 0)
GOOD = '"latitude": 40.7, "longitude": -74.0, "barometric_reading": 399.5, "TimeStamp": 1780300800.25'

# Each value is made up for the test, with the reason it must get (None = accepted).
CASES = [
    ('{"device_id": 7, ' + GOOD + '}', None),
    ('{"device_id": "7", ' + GOOD + '}', None),
    ('{"device_id": " 12 ", ' + GOOD + ', "note": "Höhe", "diag": "' + "x" * 5000 + '"}', None),
    ('{' + GOOD.replace(", ", ",") + ',"device_id":3}', None),
    ('{"device_id": 7, ' + GOOD + ', "gyrometer_x": null, "wind_speed": "fast"}', None),
    ('{"device_id": 7.0, ' + GOOD + '}', "bad_device_id"),
    ('{"device_id": "7a", ' + GOOD + '}', "bad_device_id"),
    ('{"device_id": 99999999999999999999, ' + GOOD + '}', "bad_device_id"),
    ('{"Device_ID": 7, ' + GOOD + '}', "bad_device_id"),
    ('{' + GOOD + '}', "bad_device_id"),
    ('{"device_id": null, ' + GOOD + '}', "bad_device_id"),
    ('{"device_id": 7, "barometric_reading": 399.5}', "bad_time"),
    ('{"device_id": 7, "barometric_reading": 399.5, "TimeStamp": null}', "bad_time"),
    ('{"device_id": 7, "TimeStamp": 1780300800.25, "barometric_reading": NaN}', "bad_reading"),
    ('{"device_id": 7, "TimeStamp": 1780300800.25}', "bad_reading"),
    ('{"device_id": 7, "TimeStamp": 1780300800.25, "barometric_reading": Infinity}', "bad_reading"),
    ('{"device_id": 7, "latitude": 40.7, "longi', "malformed"),
    ("ERR sensor bus timeout", "malformed"),
    ("", "malformed"),
    (None, "malformed"),
    ("[1, 2]", "malformed"),
    ("5", "malformed"),
    ("{'device_id': 7, 'TimeStamp': 1780300800.25, 'barometric_reading': 399.5}", "malformed"),
]


def test_reasons(spark):
    rows = [(0, i, T0, None, v) for i, (v, _) in enumerate(CASES)]
    msgs = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    parsed = {r.offset: r for r in decode.parse_telemetry(msgs).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert parsed[i].reason == reason, (i, CASES[i][0])
    acc = {r.offset: r for r in decode.decode_telemetry(msgs).collect()}
    assert acc[2].device_id == 12
    assert acc[4].gyrometer_x is None and acc[4].wind_speed is None
    assert acc[0].event_time == dt.datetime(2026, 6, 1, 8, 0, 0, 250000)


def test_every_message_once(spark, sf001):
    msgs = telemetry.messages(spark, sf001)
    parsed = decode.parse_telemetry(msgs)
    n_acc = decode.accepted(parsed).count()
    n_rej = decode.rejected(parsed).count()
    assert n_acc + n_rej == msgs.count()
    keys = decode.accepted(parsed).select("partition", "offset").union(
        decode.rejected(parsed).select("partition", "offset"))
    assert keys.distinct().count() == msgs.count()


def test_dedup_keeps_earliest_copy(spark):
    v = '{"device_id": 7, ' + GOOD + '}'
    rows = [(1, 5, T0 + dt.timedelta(seconds=2), None, v), (0, 9, T0 + dt.timedelta(seconds=1), None, v),
            (2, 3, T0 + dt.timedelta(seconds=1), None, v)]
    msgs = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    out = decode.dedup_telemetry(decode.decode_telemetry(msgs)).collect()
    assert len(out) == 1 and (out[0].partition, out[0].offset, out[0].n_copies) == (0, 9, 3)


def test_only_one_object_counts_and_every_finite_time(spark):
    # Made-up messages: text behind the object, a second object, a wrong type, single quotes inside.
    good = '{"device_id": 7, ' + GOOD + '}'
    cases = [(good + " x", "malformed"), (good + good, "malformed"), (good + ", " + good, "malformed"), (good + "]", "malformed"),
             (" " + good + "\n", None), ("\n" + good, None), ("\t\r\n " + good + "\t", None), ("\f" + good, "malformed"),
             (good + ",{}] junk", "malformed"), (good + ',{"_hash":"1"}] junk', "malformed"), ("null", "malformed"),
             ('{"TimeStamp": "abc"}', "bad_device_id"), ("{}", "bad_device_id"),
             ('{"device_id": 7, "diag": {"a": {}}, ' + GOOD + '}', None), ('{"device_id": 7, "diag": {"a": 1}, ' + GOOD + '} x', "malformed"),
             (good.replace("1780300800.25", "1780300800250"), None), (good.replace("1780300800.25", "1e300"), None),
             (good.replace("1780300800.25", "253402300799.5"), None), (good.replace("1780300800.25", "253402300800"), None)]
    rows = [(0, i, T0, None, value) for i, (value, _) in enumerate(cases)]
    msgs = spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    assert {r.offset: r.reason for r in decode.parse_telemetry(msgs).collect()} == {i: reason for i, (_, reason) in enumerate(cases)}
    readings = {r.offset: r for r in decode.decode_telemetry(msgs).collect()}
    late = {r.epoch_s: r.event_time for r in readings.values()}
    assert late[1780300800250.0] is None and late[1e300] is None and late[253402300800.0] is None
    assert late[253402300799.5] == dt.datetime(9999, 12, 31, 23, 59, 59, 500000)
    status = telemetry.status_of(series.with_window(decode.decode_telemetry(msgs))).collect()
    assert sum(r.n_readings for r in status) == sum(reason is None for _, reason in cases)


def test_alerts_are_strict_json(spark):
    values = ['{"device_id": 5}', "{'device_id': 5}", '{"device_id": 5} x', '{"device_id": "6"}', '\n\t{"device_id": 7}\r\n',
              '{"device_id": 8},{}] x', "[]", "", None]  # made up
    msgs = spark.createDataFrame([(0, i, T0, None, value) for i, value in enumerate(values)],
                                 "partition INT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING")
    assert [r.device_id for r in alerts.decode_alerts(msgs).orderBy("offset").collect()] == [5, 6, 7]
