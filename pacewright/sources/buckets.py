"""Traffic buckets and their controller settings."""

import math
import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

_NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


class ConfigError(ValueError):
    """Raised when the bucket configuration is invalid."""


@dataclass(frozen=True)
class Bucket:
    """A traffic segment that is allocated ``1 / proportion_cnt`` of every budget.

    ``pid_p`` and ``pid_d`` are the PID gains, and ``dual_tmp`` is the initial price for each day.
    """

    iscons: int
    pid_p: float
    pid_d: float
    dual_tmp: float
    proportion_cnt: float


def parse_bucket_config(config: str) -> tuple[Bucket, ...]:
    """Parse comma-separated ``iscons:pid_p:pid_d:dual_tmp:proportion_cnt`` records."""
    buckets = tuple(_parse_record(record) for record in config.split(","))
    if len({bucket.iscons for bucket in buckets}) < len(buckets):
        raise ConfigError(
            f"malformed bucket config {config!r}: a bucket is listed twice"
        )
    return buckets


def read_buckets(config_df: DataFrame) -> tuple[Bucket, ...]:
    """Read the buckets from the single-row config table."""
    rows = config_df.select("config").take(2)
    if len(rows) != 1 or rows[0].config is None:
        raise ConfigError(
            "malformed bucket config: the table must hold exactly one value"
        )
    return parse_bucket_config(rows[0].config)


def _parse_record(record: str) -> Bucket:
    fields = record.split(":")
    if len(fields) != 5 or not all(map(_is_number, fields)):
        raise ConfigError(
            f"malformed bucket config record {record!r}: expected five numbers"
        )
    bucket_id = Decimal(fields[0])
    if bucket_id != bucket_id.to_integral_value() or abs(bucket_id) >= 2**63:
        raise ConfigError(
            f"malformed bucket config record {record!r}: bucket is not an integer"
        )
    bucket = Bucket(int(bucket_id), *map(float, fields[1:]))
    if bucket.proportion_cnt <= 0:
        raise ConfigError(
            f"malformed bucket config record {record!r}: divisor is not positive"
        )
    return bucket


def _is_number(text: str) -> bool:
    return bool(_NUMBER_PATTERN.fullmatch(text)) and math.isfinite(float(text))
