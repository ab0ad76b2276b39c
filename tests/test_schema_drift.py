"""The drift report against Python's own JSON parser, on made-up lines with values of every kind."""

import datetime as dt
import json
import random
from collections import defaultdict

from durastream.functions.records import RECORD_FIELDS
from durastream.operators.records import schema_drift

VALUES = ["1", "-7", "1.0", "2e3", "1E2", "99999999999", "123456789012345678901", '"7"', '"1.5"', '"é \\"x\\""', "true", "null", '{"a": 1.5}', "[1, 2]", "[]", '""']


def kind_of(value):
    if isinstance(value, tuple):
        return "fraction" if set(value[0]) & set(".eE") else "integer"
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}[type(value)]


def test_every_kind_of_value_is_counted(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        names = rng.sample([*RECORD_FIELDS[:5], "TotalWages", "recordnumber", "Notes é"], rng.randint(0, 6))
        raw = "{" + ", ".join(f'"{name}": {rng.choice(VALUES)}' for name in names) + "}"
        rows.append((f"f{i % 9}", i, dt.datetime(2026, 5, 4, i % 24, i % 60), rng.choice([raw] * 9 + [f"  {raw} ", raw[:-1], "", "[1]"])))
    expected = defaultdict(lambda: [0, 0, dt.datetime.max])
    n_lines = 0
    for _, _, landed_at, raw in rows:
        try:
            record = json.loads(raw, parse_int=lambda text: (text,), parse_float=lambda text: (text,))
        except ValueError:
            continue
        if isinstance(record, dict):
            n_lines += 1
            for name in {*record, *RECORD_FIELDS}:
                kind = kind_of(record[name]) if name in record else "absent"
                lost = kind not in ("null", "absent") and (name not in RECORD_FIELDS or (name == "RecordNumber" and not (kind == "integer" and abs(int(record[name][0])) < 2**31)))
                row = expected[name, kind]
                row[0], row[1], row[2] = row[0] + 1, row[1] + lost, min(row[2], landed_at)
    found = schema_drift(spark.createDataFrame(rows + rows[:50], "file_path string, line_no int, landed_at timestamp, raw string")).collect()
    assert {(r.field, r.json_type): [r.n_lines, r.n_lost, r.first_landed_at] for r in found} == expected and len(found) == len(expected)
    assert all(r.is_declared == (r.field in RECORD_FIELDS) for r in found)
    assert {sum(r.n_lines for r in found if r.field == name) for name in RECORD_FIELDS} == {n_lines}
