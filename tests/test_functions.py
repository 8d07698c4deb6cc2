import math
from datetime import datetime

import pyarrow as pa
import pytest

from fleetmotion.functions import clock, csv_fields, file_names, values
from tests.support import rows_of

# The malformed strings below are synthetic test data.
CASES = {
    file_names.event_type_from_path: {
        "gentle_lane_change_1700000000000000": "gentle_lane_change",
        "s3a://fleet_uploads/gentle_stop_1.csv": "gentle_stop",
        "/a_b/plain.csv": "",
        "soft stop_1.csv": "soft stop",
    },
    file_names.name_stamp: {
        "a_007.csv": 7,
        "a_1/b.csv": None,
        "a_-1.csv": None,
        f"a_{'1' * 19}.csv": None,
    },
    clock.second_text: {
        1_550_163_148_987_654: "2019-02-14 16:52:28.000",
        1_541_291_400_000_000: "2018-11-04 00:30:00.000",
        -1: "1969-12-31 23:59:59.000",
        None: None,
    },
    clock.second_start: {
        1_999_999: datetime(1970, 1, 1, 0, 0, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
    },
    clock.epoch_second: {2**63 - 1: (2**63 - 1) // 10**6, -(2**63): -(2**63) // 10**6},
    values.finite: {1.5: 1.5, math.nan: None, -math.inf: None},
    csv_fields.field_texts: {
        "a,, b ,": ["a", "", " b ", ""],
        '"x, y","say ""hi""",""': ["x, y", 'say "hi"', ""],
        '5" pipe,b': ['5" pipe', "b"],
    },
    csv_fields.quote: {"a b": "a b", "a,b": '"a,b"', 'a"b': '"a""b"', None: ""},
    csv_fields.to_integer: {"-12": -12, "1.0": None, " 1": None, str(2**63): None},
    csv_fields.to_number: {
        "1e-3": 0.001,
        "+.5": 0.5,
        "NaN": None,
        "1f": None,
        "0x1p3": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, function):
    inputs = spark.createDataFrame(pa.table({"value": list(CASES[function])}))
    results = [row[0] for row in rows_of(inputs.select(function("value")))]
    assert results == list(CASES[function].values())


@pytest.mark.parametrize(
    ("folder", "url"),
    [
        ("file:/data/in box", "file:/data/in%20box/a+b/50%25%20x.csv"),
        ("file:/data/in box", "file:///data/in%20box/a+b/50%25%20x.csv"),
        ("s3a://bucket/landing", "s3a://bucket/landing/a+b/50%25%20x.csv"),
    ],
)
def test_relative_path_decodes_percent_encoding(spark, folder, url):
    urls = spark.createDataFrame(pa.table({"url": [url]}))
    assert (
        urls.select(file_names.relative_path("url", folder)).first()[0]
        == "a+b/50% x.csv"
    )
