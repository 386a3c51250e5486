"""The line parsers against a plain-Python model, on generated dirty lines."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rivulet.functions.parsing import parse_people_lines, parse_sensor_lines
from tests.models import BLANKS, parse_double, parse_long, split_fields, parse_sensor

# Made-up field fragments, many of them deliberately malformed.
pieces = st.sampled_from(
    ["sensor_1", " sensor_2 ", "SENSOR_3", "1682899200197", " 42 ", "+7", "-3", "1.5", "-0.0", "NaN", "+Infinity",
     "1e3", "2.", ".5", "abc", "", " ", "\t", "\r", "99999999999999999999", "1,2", "p_9", "ü", "1.2.3", "0x1F"]
)
line = st.lists(pieces, min_size=0, max_size=6).map(lambda xs: ",".join(xs)) | st.text(
    alphabet=st.sampled_from(list("0123456789,.-+ \teNa")), max_size=20
)


def people_model(value):
    f = split_fields(value)
    if len(f) < 3:
        return None
    i, s = parse_long(f[0].strip(BLANKS)), parse_double(f[2].strip(BLANKS))
    if i is None or s is None:
        return None
    return i, f[1], s


def _norm(t):
    return None if t is None else tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in t)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(line, min_size=1, max_size=30))
def test_parsers_match_model(spark, values):
    lines = spark.createDataFrame(list(enumerate(values)), "seq long, value string")
    sensor = parse_sensor_lines(lines)
    got = {r.seq: _norm((r.id, r.ts_ms, r.temperature)) for r in sensor.good.collect()}
    want = {i: _norm(parse_sensor(v)) for i, v in enumerate(values) if parse_sensor(v) is not None}
    assert got == want
    assert sorted(r.seq for r in sensor.bad.collect()) == sorted(set(range(len(values))) - set(want))
    people = parse_people_lines(lines)
    got_p = {r.seq: _norm((r.id, r.name, r.score)) for r in people.good.collect()}
    want_p = {i: _norm(people_model(v)) for i, v in enumerate(values) if people_model(v) is not None}
    assert got_p == want_p
