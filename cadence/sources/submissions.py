"""Parsing uploaded ranked lists from raw text lines.

Line 1 of an upload is its header. Both fields are trimmed of spaces and tabs; a user
id must be ASCII digits fitting a bigint and a date exactly yyyy-MM-dd naming a real
day. The first valid line of a user wins. Kept lines are ranked in line order with an
exact distributed row number, so a very long upload is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import row_number_by

_BLANKS = " \t"
_DIGITS = r"^[0-9]+\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MAX_BIGINT_TEXT = "9223372036854775807"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with trimmed fields, parsed values and a reject reason (null if valid)."""
    body = lines.where(F.col("line_no") > 1)
    uid = F.btrim("user_id", F.lit(_BLANKS))
    day = F.btrim("pred_date", F.lit(_BLANKS))
    # Strip leading zeros before the length test so "007" is 7 and 20 digits never parse.
    digits = F.regexp_replace(uid, "^0+(?=[0-9])", "")
    fits = (F.length(digits) < 19) | ((F.length(digits) == 19) & (digits <= F.lit(MAX_BIGINT_TEXT)))
    uid_ok = uid.rlike(_DIGITS) & fits
    parsed_date = F.try_to_date(day, "yyyy-MM-dd")
    date_ok = day.rlike(_ISO_DATE) & parsed_date.isNotNull() & (F.date_format(parsed_date, "yyyy-MM-dd") == day)
    reason = (F.when(~uid_ok & ~date_ok, F.lit("bad user_id and pred_date"))
              .when(~uid_ok, F.lit("bad user_id"))
              .when(~date_ok, F.lit("bad pred_date")))
    return body.select(
        "sub_id", "line_no", F.col("user_id").alias("raw_user_id"), F.col("pred_date").alias("raw_pred_date"),
        F.when(uid_ok, digits.cast("long")).alias("user_id"),
        F.when(date_ok, parsed_date).alias("pred_date"),
        reason.alias("reason"))


def validate_submissions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected). kept: sub_id, rank, user_id, pred_date in line order.
    rejected: sub_id, line_no, raw fields and reason (repeats of a user included)."""
    parsed = parse_lines(lines)
    valid = parsed.where(F.col("reason").isNull())
    first = valid.groupBy("sub_id", "user_id").agg(F.min("line_no").alias("line_no"))
    kept = valid.join(first, ["sub_id", "user_id", "line_no"], "left_semi")
    repeats = valid.join(first, ["sub_id", "user_id", "line_no"], "left_anti") \
        .withColumn("reason", F.lit("user repeated in upload"))
    rejected = parsed.where(F.col("reason").isNotNull()).unionByName(repeats) \
        .select("sub_id", "line_no", "raw_user_id", "raw_pred_date", "reason")
    ranked = row_number_by(kept.select("sub_id", "line_no", "user_id", "pred_date"), ["sub_id"], [F.col("line_no")])
    return ranked.select("sub_id", "rank", "user_id", "pred_date"), rejected


VALIDATE_SUBMISSION_SQL = r"""
WITH body AS (
  SELECT sub_id, line_no,
         regexp_replace(user_id, '^[ \t]+|[ \t]+$', '', 'g') AS u,
         regexp_replace(pred_date, '^[ \t]+|[ \t]+$', '', 'g') AS d
  FROM submissions WHERE line_no > 1),
parsed AS (
  SELECT sub_id, line_no, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(d AS DATE) AS pred_date, u, d FROM body),
valid AS (
  SELECT * FROM parsed
  WHERE regexp_full_match(u, '[0-9]+') AND user_id IS NOT NULL
    AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND pred_date IS NOT NULL
    AND strftime(pred_date, '%Y-%m-%d') = d),
firsts AS (SELECT *, row_number() OVER (PARTITION BY sub_id, user_id ORDER BY line_no) AS k FROM valid)
SELECT sub_id, row_number() OVER (PARTITION BY sub_id ORDER BY line_no) AS rank, user_id, pred_date
FROM firsts WHERE k = 1
"""
