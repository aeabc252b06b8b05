"""The raw play log line by line: typed plays, and the damaged lines set aside.

Nothing is guessed: a line has six tab-separated fields, a listener, and a time
that is empty or exists.  Its fields are taken verbatim, an empty one as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["user_id", "time", "artist_id", "artist", "track_id", "track"]
TIME_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plays, quarantine) of (line_no, line): every line is in exactly one of them.

    ``seq`` of a play is its line number; a quarantined line has a ``reason``.
    """
    parts = F.split("line", "\t", -1)
    time = F.get(parts, F.lit(1))
    ts = F.when(time.rlike(TIME_FORM), time.try_cast("timestamp"))
    reason = (F.when(F.col("line").isNull(), "no line")
              .when(F.size(parts) != len(FIELDS), "not six fields")
              .when(F.get(parts, F.lit(0)) == "", "no listener")
              .when((time != "") & ts.isNull(), "no such time"))
    judged = lines.select("line_no", "line", parts.alias("parts"), ts.alias("ts"), reason.alias("reason"))
    field = {name: F.nullif(F.get("parts", F.lit(i)), F.lit("")).alias(name) for i, name in enumerate(FIELDS)}
    plays = judged.where("reason is null").select(
        F.col("line_no").alias("seq"), field["user_id"], "ts", field["artist_id"], field["artist"], field["track_id"],
        field["track"])
    return plays, judged.where("reason is not null").select("line_no", "line", "reason")


IMPORT_RAW_LOG_SQL = r"""
WITH parts AS (SELECT line_no, string_split(line, chr(9)) AS p FROM raw_log_lines WHERE line IS NOT NULL),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(p[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(p[2], '%Y-%m-%dT%H:%M:%SZ') END AS ts
  FROM parts WHERE len(p) = 6 AND p[1] <> '')
SELECT line_no AS seq, p[1] AS user_id, ts, nullif(p[3], '') AS artist_id, nullif(p[4], '') AS artist,
       nullif(p[5], '') AS track_id, nullif(p[6], '') AS track
FROM timed WHERE p[2] = '' OR ts IS NOT NULL
"""
