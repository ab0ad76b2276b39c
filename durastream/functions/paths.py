"""Object addresses: URIs, checkpoint roots and kinds of checkpoint files.

All functions return Column expressions, so they run inside whole-stage
codegen and can be used on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A client-written target: optional lower-case s3 scheme, one optional '/',
# then a bucket without ':' and a non-empty key, which may hold line breaks.
URI_PATTERN = r"(?s)^(?:s3a://|s3n://|s3://)?/?([^/:]+)/(.+)$"

# Whitespace removed around client-written targets and record text.
WHITESPACE_CLASS = r"[\s\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\u001c-\u001f]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode white space included)."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def split_uri(uri: Column) -> Column:
    """Split a request target into ``struct(bucket, key, is_valid)``.

    The target is trimmed, one lower-case ``s3a://``, ``s3n://`` or ``s3://``
    scheme and then one leading ``/`` are dropped; the bucket is the text up
    to the next ``/`` and the key is the rest.  An empty bucket or key, a
    bucket holding ``:`` (an ``http://host:port`` endpoint) or a null target
    is invalid and gives null parts.
    """
    text = strip_ws(uri)
    valid = F.coalesce(F.regexp_like(text, F.lit(URI_PATTERN)), F.lit(False))
    bucket = F.when(valid, F.regexp_extract(text, URI_PATTERN, 1))
    key = F.when(valid, F.regexp_extract(text, URI_PATTERN, 2))
    return F.struct(bucket.alias("bucket"), key.alias("key"), valid.alias("is_valid"))


# Segments that end a checkpoint root: the key before the first of them.
ROOT_PATTERN = r"^(.*?)/(?:offsets|commits|sources|state|metadata)(?:/|$)"
LOG_ROOT_PATTERN = r"^(.*?)/(?:offsets/|commits/|sources/|metadata)"


def checkpoint_root(key: Column) -> Column:
    """Checkpoint root of an object key: the key before its first path segment
    named offsets, commits, sources, state or metadata; null if there is none."""
    return F.when(F.regexp_like(key, F.lit(ROOT_PATTERN)), F.regexp_extract(key, ROOT_PATTERN, 1))


def log_root(file_key: Column) -> Column:
    """Checkpoint root of a log file key: the text before '/offsets/',
    '/commits/', '/sources/' or '/metadata'; null if there is none."""
    return F.when(F.regexp_like(file_key, F.lit(LOG_ROOT_PATTERN)),
                  F.regexp_extract(file_key, LOG_ROOT_PATTERN, 1))


def checkpoint_kind(key: Column) -> Column:
    """Kind of a checkpoint object, first match wins.

    checksum (ends in .crc), offsets, commits, sources, state_delta,
    state_snapshot, state_metadata, metadata, other.
    """
    last = F.regexp_extract(key, r"([^/]*)$", 1)

    def has(segment: str) -> Column:
        return F.regexp_like(key, F.lit(rf"(^|/){segment}(/|$)"))

    return (
        F.when(key.endswith(".crc"), "checksum")
        .when(has("offsets"), "offsets")
        .when(has("commits"), "commits")
        .when(has("sources"), "sources")
        .when(has("state") & last.endswith(".delta"), "state_delta")
        .when(has("state") & last.endswith(".snapshot"), "state_snapshot")
        .when(has("state") & has("_metadata"), "state_metadata")
        .when(last == "metadata", "metadata")
        .otherwise("other")
    )


def normalize_source_path(path: Column) -> Column:
    """A checkpoint source path compared with landed file paths: drop one
    leading 'file://', 'file:' or 's3a://', then any leading '/'."""
    no_scheme = F.regexp_replace(path, r"^(?:file://|file:|s3a://)", "")
    return F.regexp_replace(no_scheme, r"^/+", "")


def utc_hour(ts: Column) -> Column:
    """The UTC hour holding ``ts``, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * 3_600_000_000)


def utc_minute(ts: Column) -> Column:
    """The UTC minute holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * 60_000_000)


def utc_second(ts: Column) -> Column:
    """The UTC second holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(1_000_000)) * 1_000_000)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
