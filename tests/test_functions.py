import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    HOUR,
    floor_time,
    from_micros,
    iso_seconds,
    to_micros,
)
from gaugehouse.functions.status import STATUS_NAMES
from gaugehouse.functions.values import format_double
from gaugehouse.operators.readings import parse_typed_values
from gaugehouse.operators.registry import normalize_node_ids
from gaugehouse.operators.samples import (
    label_quality,
    with_data_type,
    render_values,
    split_by_quality,
)
from gaugehouse.schemas import LIVE, NODES, SAMPLES
from tests.rows import NOW, make_df, reading, sample, values


def test_timestamp_functions_ignore_session_timezone_and_handle_pre_epoch_dates(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    timestamps = [
        datetime(1601, 1, 1, 0, 0, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        dst_gap_ts,
    ]
    df = make_df(spark, LIVE, [reading(i, ts) for i, ts in enumerate(timestamps)])
    ts_col = F.col("timestamp")
    actual = df.select(
        to_micros(ts_col),
        from_micros(to_micros(ts_col)),
        floor_time(ts_col, HOUR),
        iso_seconds(ts_col),
    ).collect()
    assert [tuple(row) for row in actual] == [
        (
            (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.isoformat(timespec="seconds"),
        )
        for ts in timestamps
    ]


def test_quality_is_classified_by_status_code_severity(spark):
    codes = [0, 0x00300400, 0x40000000, 0x808C0000, 0xC0010000, None]
    samples_df = make_df(
        spark,
        SAMPLES,
        [sample(i, NOW, status_code=code) for i, code in enumerate(codes)],
    )
    good_df, rejected_df = split_by_quality(samples_df)
    assert (values(good_df, "sample_id"), values(rejected_df, "sample_id")) == (
        [0, 1],
        [2, 3, 4, 5],
    )
    labelled_df = label_quality(samples_df, STATUS_NAMES | {0xC001: "VendorFault"})
    assert [row.quality for row in labelled_df.collect()] == [
        *("Good", "GoodClamped", "Uncertain", "BadSensorFailure", "VendorFault", None)
    ]


def test_values_are_serialized_as_strings_with_data_type(spark):
    cases = [
        ({"type_id": None, "v_text": "ignored"}, "null", "Unknown"),
        ({"type_id": 1, "v_bool": True}, "True", "Boolean"),
        ({"type_id": 11, "v_double": 100.0}, "100", "Double"),
        ({"type_id": 11, "v_double": 0.1 + 0.2}, "0.3", "Double"),
        ({"type_id": 11, "v_double": -0.0}, "0", "Double"),
        ({"type_id": 11, "v_double": -math.inf}, "-Infinity", "Double"),
        ({"type_id": 10, "v_double": 9999999.5}, "1E+07", "Single"),
        ({"type_id": 6, "is_array": True}, "System.Int32[]", "Int32[]"),
        ({"type_id": 15}, "System.Byte[]", "Byte[]"),
        (
            {"type_id": 9, "v_text": "18446744073709551615"},
            "18446744073709551615",
            "UInt64",
        ),
        ({"type_id": 21, "is_array": True, "v_text": "other"}, "other", "Unknown"),
    ]
    rendered_df = with_data_type(
        render_values(make_df(spark, SAMPLES, [input_row for input_row, _, _ in cases]))
    )
    assert [(row.value, row.data_type) for row in rendered_df.collect()] == [
        case[1:] for case in cases
    ]


def test_format_double_rounds_from_shortest_repr(spark):
    def format_expected(number: float, digits: int) -> str:
        rounded = Context(prec=digits, rounding=ROUND_HALF_UP).normalize(
            Decimal(repr(number))
        )
        exponent = rounded.adjusted()
        return (
            f"{rounded:f}"
            if -4 <= exponent < digits
            else f"{rounded.scaleb(-exponent):f}E{exponent:+03d}"
        )

    rng = random.Random(7)
    numbers = [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 25) for _ in range(10_000)]
    numbers += [
        float(
            f"{rng.randrange(10 ** (digits - 1), 10**digits)}5e{rng.randint(-20, 10)}"
        )
        for digits in (7, 15) * 5000
    ]
    numbers += [
        sign * 2.0**exponent for exponent in range(-1074, 1024) for sign in (1, -1)
    ]
    numbers += [5e-324, 8e-323, 2e23, 1.7976931348623157e308, 1.797693134862315e308]
    df = make_df(spark, SAMPLES, [{"v_double": number} for number in numbers])
    actual = df.select(
        *(format_double(F.col("v_double"), F.lit(digits)) for digits in (7, 15))
    ).collect()
    assert [tuple(row) for row in actual] == [
        (format_expected(number, 7), format_expected(number, 15)) for number in numbers
    ]


def test_typed_values_round_trip_through_strings(spark):
    rows = [
        {"type_id": 1, "v_bool": False},
        {"type_id": 8, "v_int": -(2**63)},
        {"type_id": 11, "v_double": 9.4e-05},
        {"type_id": 12, "v_text": "null"},
        {"type_id": 13, "v_time": datetime(2024, 3, 10, 2, 30)},
    ]
    samples_df = make_df(spark, SAMPLES, rows)
    typed_columns = ("v_bool", "v_int", "v_double", "v_text", "v_time")
    rendered_df = with_data_type(render_values(samples_df)).select("value", "data_type")
    assert values(parse_typed_values(rendered_df), *typed_columns) == values(
        samples_df, *typed_columns
    )


def test_node_ids_are_validated_and_normalized(spark):
    canonical_ids = {
        "ns=002;i=0007": "ns=2;i=7",
        "ns=0;s=a;b=c": "s=a;b=c",
        "s=two\nlines": "s=two\nlines",
        "i=4294967296": None,
        "ns=65536;s=a": None,
        "i=7\n": None,
        "s=": None,
    }
    nodes_df = make_df(
        spark, NODES, [{"node_id": node_id} for node_id in canonical_ids]
    )
    actual = [
        (row.valid, row.canonical_id) for row in normalize_node_ids(nodes_df).collect()
    ]
    assert actual == [
        (canonical is not None, canonical) for canonical in canonical_ids.values()
    ]
