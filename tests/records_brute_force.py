"""A plain-Python statement of how landed lines decode, for brute-force tests."""

from __future__ import annotations

import json
import os

import pandas as pd

FIELDS = [
    "RecordNumber", "Zipcode", "ZipCodeType", "City", "State", "LocationType",
    "Lat", "Long", "Xaxis", "Yaxis", "Zaxis", "WorldRegion", "Country",
    "LocationText", "Location", "Decommisioned",
]


class _Num(str):
    """A JSON number kept as the text it was written as."""


def _reject(_text):
    raise ValueError("not strict JSON")


def parse_object(raw: str):
    """The parsed object of a line, or None when the trimmed line is not
    exactly one JSON object."""
    text = raw.strip(" \t\r\n")
    try:
        value = json.loads(text, parse_float=_Num, parse_int=_Num, parse_constant=_reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(raw: str) -> dict:
    obj = parse_object(raw)
    out = dict.fromkeys(FIELDS)
    if obj is None:
        return out
    rn = obj.get("RecordNumber")
    if isinstance(rn, _Num) and "." not in rn and "e" not in rn.lower() and -2**31 <= int(rn) < 2**31:
        out["RecordNumber"] = int(rn)
    for name in FIELDS[1:]:
        v = obj.get(name)
        if v is None:
            continue
        if isinstance(v, bool):
            out[name] = "true" if v else "false"
        elif isinstance(v, (str, _Num)):
            out[name] = str(v)
        else:
            out[name] = json.dumps(v, separators=(",", ":"))
    return out


def problem(raw: str):
    obj = parse_object(raw)
    if obj is None:
        return "malformed"
    rn = obj.get("RecordNumber")
    if rn is not None and decode(raw)["RecordNumber"] is None:
        return "bad_type"
    return None


def is_blank(raw: str) -> bool:
    return raw.strip() == ""


def landed(data_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir, "landed_lines.parquet"))
    df = df.drop_duplicates(["file_path", "line_no"])
    df["landed_at"] = pd.to_datetime(df["landed_at"], utc=True).dt.tz_localize(None)
    return df


def decoded(data_dir: str) -> pd.DataFrame:
    df = landed(data_dir)
    df = df[~df["raw"].map(is_blank)]
    rows = [dict(file_path=f, line_no=n, landed_at=t, **decode(r))
            for f, n, t, r in zip(df.file_path, df.line_no, df.landed_at, df.raw)]
    return pd.DataFrame(rows, columns=["file_path", "line_no", "landed_at", *FIELDS])
