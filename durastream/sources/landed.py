"""Landed JSON Lines files, held as a table with one row per line.

``landed_lines`` rows are ``(file_path, line_no, landed_at, raw)``.  A line
delivered twice is one line: rows equal in ``(file_path, line_no)`` are
copies, so de-duplication shuffles on that key only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from durastream.functions.records import RECORD_FIELDS, RECORD_SCHEMA, decode_frame, is_blank
from durastream.operators.copies import distinct_copies


def distinct_lines(landed: DataFrame, *cols: str) -> DataFrame:
    """One row per ``(file_path, line_no)`` with ``cols`` (all columns when
    none are named): a line delivered twice counts once."""
    return distinct_copies(landed, ["file_path", "line_no"], cols or None)


def record_lines(landed: DataFrame, *cols: str) -> DataFrame:
    """Distinct lines that are not empty or only white space."""
    return distinct_lines(landed.where(~is_blank(F.col("raw"))), *cols)


def decoded_records(landed: DataFrame, keep_raw: bool = False, fields: Sequence[str] | None = None,
                    with_landed_at: bool = True) -> DataFrame:
    """Decode every non-blank distinct line against the declared schema.

    Returns ``file_path, line_no`` (with ``landed_at`` and ``raw`` when
    asked) plus the declared ``fields`` (all sixteen when not given).  Lines
    are decoded where they are read, parsing only the fields asked for, and
    de-duplicated afterwards, so the shuffle on ``(file_path, line_no)``
    carries only the short decoded fields the query uses rather than whole
    raw lines; repeated deliveries are rare, so decoding them twice is cheap.
    """
    lines = landed.where(~is_blank(F.col("raw")))
    keep = ["file_path", "line_no"] + (["landed_at"] if with_landed_at else []) + (["raw"] if keep_raw else [])
    wanted = list(fields) if fields is not None else RECORD_FIELDS
    decoded = decode_frame(lines, "raw", keep, wanted)
    return distinct_copies(decoded, ["file_path", "line_no"], [*keep, *wanted])


def decode_lines(lines: DataFrame, column: str = "value", fields: Sequence[str] | None = None,
                 schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Decode a DataFrame of raw JSON lines (batch or streaming), dropping
    blank lines, into the ``fields`` of ``schema`` (all when not given) plus
    the other columns."""
    others = [c for c in lines.columns if c != column]
    return decode_frame(lines.where(~is_blank(F.col(column))), column, others, fields, schema)
