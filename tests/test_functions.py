"""Tests for column functions and the jobs that thinly wrap them, using Python's standard library as the reference."""

import json
import math
import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import unquote_to_bytes

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyhouse.functions.numbers import decade, hundredths
from tallyhouse.functions.records import parse_records
from tallyhouse.functions.times import micros_between
from tallyhouse.plans.activity.payloads import event_properties, page_parameters
from tallyhouse.plans.catalogue.content import clean_titles, normalized_texts
from tallyhouse.plans.partners.order_files import ORDER_LINE_FIELDS
from tests.awkward import EDGE_CASE_NUMBERS, EDGE_CASE_PROPERTIES
from tests.support import (
    assert_same_rows,
    write_input_file,
    collect_rows,
    run_sql,
    settings,
)

# Each Hypothesis example is a whole table, so a few examples are enough.
few_examples = hypothesis_settings(max_examples=8, deadline=None, database=None)


def evaluate(spark, values, data_type, column_fn):
    df = spark.createDataFrame(pa.table({"x": pa.array(values, data_type)}))
    return [value for (value,) in collect_rows(df.select(column_fn(col("x"))))]


def with_adjacent_floats(values):
    return [
        value
        for x in values
        for value in (math.nextafter(x, -math.inf), x, math.nextafter(x, math.inf))
    ]


def reference_round_to_hundredths(value):
    if value is None or not abs(value) < 1e11:
        return None
    rounded = int((Decimal(repr(value)) * 100).to_integral_value(ROUND_HALF_UP))
    return rounded if abs(rounded) < 10**12 else None


def test_hundredths_matches_decimal_half_up_rounding_at_midpoints(spark):
    rng = random.Random(1)
    midpoints = [
        (2 * rng.randrange(10 ** rng.randint(1, 12)) + 1) / 200 * rng.choice([1, -1])
        for _ in range(5_000)
    ]
    exact_hundredths = [
        rng.randrange(10 ** rng.randint(1, 12)) / 100 for _ in range(2_000)
    ]
    values = EDGE_CASE_NUMBERS + with_adjacent_floats(
        midpoints + exact_hundredths + [9999999999.995]
    )
    assert evaluate(spark, values, pa.float64(), hundredths) == [
        reference_round_to_hundredths(x) for x in values
    ]


@few_examples
@given(st.lists(st.floats(), min_size=30, max_size=60))
def test_hundredths_matches_reference_for_arbitrary_doubles(spark, values):
    assert evaluate(spark, values, pa.float64(), hundredths) == [
        reference_round_to_hundredths(x) for x in values
    ]


def test_decade_is_exact_around_every_power_of_ten(spark):
    powers = {exponent: float(f"1e{exponent}") for exponent in range(-324, 309)}
    values = [x for x in with_adjacent_floats(powers.values()) if x > 0] + [
        1.7976931348623157e308,
        3.2,
        3.1,
    ]
    expected = [
        max(exponent for exponent, power in powers.items() if power <= x)
        for x in values
    ]
    assert evaluate(spark, values, pa.float64(), decade) == expected


def test_micros_between_ignores_session_time_zone(spark):
    start = datetime(2024, 3, 10, 1, 59, 59, 999_999)
    ends = [
        start,
        datetime(2024, 3, 10, 2, 30),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        start_col = lit(start.isoformat()).cast("timestamp_ntz")
        df = spark.createDataFrame(
            [(end and end.isoformat(),) for end in ends], "end string"
        )
        actual = collect_rows(
            df.select(micros_between(start_col, col("end").cast("timestamp_ntz")))
        )
    assert actual == [
        (end and (end - start) // timedelta(microseconds=1),) for end in ends
    ]


def test_clean_titles_lowercases_with_full_unicode_case_mapping(spark, tmp_path):
    titles = [
        "ΟΔΟΣ  ΟΔΟΣ.",
        "İSTANBUL I",
        "STRAẞE Ǆ",
        "\U0001d400 \U00010400",
        " \x0b\x1f ",
    ]
    write_input_file(
        tmp_path,
        "products",
        [{"product_id": n, "title": t, "description": t} for n, t in enumerate(titles)],
    )
    words = [re.findall(r"[^ \t\n\v\f\r]+", title.lower()) for title in titles]
    expected = [
        (n, " ".join(w), w[0], len(" ".join(w)), len(w)) for n, w in enumerate(words)
    ]
    assert_same_rows(clean_titles(spark, str(tmp_path)), expected)


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward, samples):
    return awkward if request.param == "awkward" else str(samples / "sf0.01")


def test_normalized_texts(spark, data_dir):
    def normalize(text):
        return text and unicodedata.normalize("NFKC", text)

    products = collect_rows(
        run_sql("SELECT product_id, title, description FROM products", data_dir)
    )
    expected = [
        (product_id, normalize(a), normalize(b), (normalize(a), normalize(b)) != (a, b))
        for product_id, a, b in products
    ]
    assert_same_rows(normalized_texts(spark, data_dir), expected)


def reference_properties(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def get_field(obj, name, expected_type):
        value = obj.get(name) if type(obj) is dict else None
        return (
            value
            if type(value) is expected_type
            and (expected_type is not int or -(2**63) <= value < 2**63)
            else None
        )

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        parsed = None
    client = get_field(parsed, "client", dict)
    flags = get_field(parsed, "flags", list)
    n_flags = None if flags is None else len(flags)
    fields = (
        get_field(parsed, "k", int),
        get_field(client, "os", str),
        get_field(client, "build", int),
        n_flags,
    )
    return type(parsed) is dict, *fields


def write_property_events(data_dir, payloads):
    return write_input_file(
        data_dir,
        "activity_log",
        [{"event_id": n, "props": text} for n, text in enumerate(payloads)],
    )


def assert_properties_match_reference(spark, data_dir):
    events = collect_rows(
        run_sql("SELECT DISTINCT event_id, props FROM activity_log", data_dir)
    )
    assert_same_rows(
        event_properties(spark, data_dir),
        [(event_id, *reference_properties(text)) for event_id, text in events],
    )


def test_event_properties(spark, data_dir):
    assert_properties_match_reference(spark, data_dir)


def test_event_properties_with_duplicate_json_keys(spark, tmp_path):
    payloads = [
        text.replace("{", '{"z": 0, "z": 0, ', 1)
        for text in EDGE_CASE_PROPERTIES
        if text
    ]
    assert_properties_match_reference(spark, write_property_events(tmp_path, payloads))


def test_event_properties_with_corrupted_json(spark, tmp_path):
    # Fuzz the parser with synthetic payloads, each deliberately corrupted at one position.
    rng = random.Random(2)
    originals = [
        text
        for text in EDGE_CASE_PROPERTIES
        if text and 8 < len(text) < 200 and "\\ud" not in text
    ]
    originals = [
        text for text in originals if text.count('"k"') < 2 and text.count('"os"') < 2
    ]
    corrupted = []
    for text in rng.choices(originals, k=6_000):
        pos = rng.randrange(len(text))
        corrupted.append(
            text[:pos]
            + rng.choice(["", *'{}[]",:\\ 0.e-x\t'])
            + text[pos + rng.randint(0, 1) :]
        )
    assert_properties_match_reference(spark, write_property_events(tmp_path, corrupted))


def assert_parameters_match_reference(spark, data_dir):
    def decode(text):
        return unquote_to_bytes(text.replace("+", " ")).decode("utf-8", "replace")

    expected = []
    for event_id, url in collect_rows(
        run_sql("SELECT DISTINCT event_id, page_url FROM activity_log", data_dir)
    ):
        params = filter(
            None, (url or "").partition("#")[0].partition("?")[2].split("&")
        )
        for position, (name, separator, value) in enumerate(
            (param.partition("=") for param in params), start=1
        ):
            expected.append(
                (event_id, position, decode(name), decode(value) if separator else None)
            )
    assert_same_rows(page_parameters(spark, data_dir), expected)


def test_page_parameters(spark, data_dir):
    assert_parameters_match_reference(spark, data_dir)


def test_page_parameters_with_random_percent_encoding(spark, tmp_path):
    rng = random.Random(3)
    boundary_bytes = (
        "00 25 41 7F 80 8f 90 9F a0 BF C0 C2 DF E0 E1 ED ed EF F0 F1 F4 F5 FF".split()
    )
    tokens = [f"%{byte}" for byte in boundary_bytes] * 2 + [*"%%+=&?#aAbé\U0001f381\n"]
    urls = [
        "?" + "".join(rng.choices(tokens, k=rng.randint(0, 9))) for _ in range(20_000)
    ]
    events = [{"event_id": n, "page_url": url} for n, url in enumerate(urls)]
    assert_parameters_match_reference(
        spark, write_input_file(tmp_path, "activity_log", events)
    )


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            'r," 2024-02-29 ",007,-0.5,"a, ""b"" \\"',
            ("r", date(2024, 2, 29), 7, Decimal("-0.50"), 'a, "b" \\', None),
        ),
        (
            "r,2024-03-01,1,1,  ",
            ("r", date(2024, 3, 1), 1, Decimal("1.00"), None, None),
        ),
        (",2023-02-29,0,1.,x", (None, None, None, None, "x", "bad_ref")),
        ("r,2023-02-29,0,1.,", ("r", None, None, None, None, "bad_date")),
        (
            "r,2024-03-01,0,1.,",
            ("r", date(2024, 3, 1), None, None, None, "bad_quantity"),
        ),
        ("r,2024-03-01,1,1.234,", ("r", date(2024, 3, 1), 1, None, None, "bad_amount")),
        ('r,2024-03-01,1,1,"open', (None, None, None, None, None, "malformed")),
        ("r,2024-03-01,1,1,x,y", (None, None, None, None, None, "malformed")),
    ],
)
def test_order_line_is_parsed_or_rejected_with_first_validation_error(
    spark, line, expected
):
    lines_df = spark.range(1).select(lit(line).alias("line"))
    assert collect_rows(
        parse_records(lines_df, "line", ORDER_LINE_FIELDS).drop("line")
    ) == [expected]
