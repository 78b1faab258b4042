"""Search log reader.

A search log line holds records of four tokens, ``D_M_YYYY H_M_S address
kw+kw+...``; tokens are runs of characters other than U+0020, so tabs stay
inside tokens and doubled spaces separate nothing.  A line may hold several
records.  A line is rejected whole when its token count is not a multiple
of four or any record has an unreal date or time; blank lines hold no
records and are not rejected.

Records are parsed in stages: tokens, then records of raw fields with
their date and clock parts, then validity and timestamps, each computed
once per line.  For the rejected-lines output, one regular expression over
the whole line first picks the lines that fail, and only those go through
the staged check that names the first failing field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.datetime import REAL_CLOCK, REAL_DATE, clock_parts, date_parts, parts_timestamp, real_clock, real_date
from weft.functions.keywords import keyword_list
from weft.functions.text import drop_final_cr, space_tokens
from weft.sources.checked import rejected, rows_where, split_checked

# One record: a real date, a real clock time, an address and a keyword field.
RECORD = rf"{REAL_DATE} +{REAL_CLOCK} +[^ ]+ +[^ ]+"
# An accepted line: any number of records (none for a blank line).  The repeated part
# gives nothing back, so a line of any length needs no backtracking stack.
ACCEPTED_LINE = rf"^ *(?:{RECORD}(?: +{RECORD})*+)? *\z"


def _with_verdict(lines: DataFrame) -> DataFrame:
    body = lines.select("file", "offset", "line", drop_final_cr(F.col("line")).alias("_body"))
    b = F.col("_body")
    return body.select("file", "offset", "line", "_body", F.coalesce(b.rlike(ACCEPTED_LINE), F.lit(False)).alias("_ok"))


def checked_search_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``_recs`` (their records) and ``reason`` (NULL when accepted)."""
    toks = lines.select("file", "offset", "line", space_tokens(drop_final_cr(F.col("line"))).alias("_toks"))
    tk = F.col("_toks")
    parts = F.transform(
        F.filter(tk, lambda x, i: i % 4 == 0),
        lambda x, r: F.struct(r.alias("record"), x.alias("date"), F.get(tk, r * 4 + 1).alias("time"),
                              F.get(tk, r * 4 + 2).alias("ip"), F.get(tk, r * 4 + 3).alias("raw"),
                              date_parts(x).alias("dp"), clock_parts(F.get(tk, r * 4 + 1)).alias("tp")))
    stage2 = toks.select("file", "offset", "line", F.size(tk).alias("_n"), parts.alias("_p"))
    k = F.size("_p")
    recs = F.transform("_p", lambda r: F.struct(
        r["record"].alias("record"), r["date"].alias("date"), r["time"].alias("time"), r["ip"].alias("ip"),
        r["raw"].alias("raw"), parts_timestamp(r["dp"], r["tp"]).alias("ts"),
        (r["record"] == k - 1).alias("last_record"),
        real_date(r["dp"]).alias("date_ok"), real_clock(r["tp"]).alias("time_ok")))
    stage3 = stage2.select("file", "offset", "line", "_n", recs.alias("_recs"))
    first_bad = F.get(F.filter("_recs", lambda r: ~(r["date_ok"] & r["time_ok"])), 0)
    stage4 = stage3.select("file", "offset", "line", "_n", "_recs", first_bad.alias("_bad"))
    reason = (F.when(F.col("_n") % 4 != 0, F.lit("token_count"))
              .when(F.col("_bad").isNotNull(),
                    F.when(~F.col("_bad.date_ok"), F.lit("bad_date")).otherwise(F.lit("bad_time"))))
    return stage4.select("file", "offset", "line", "_recs", reason.alias("reason"))


def search_record_fields(lines: DataFrame, path: str | None = None) -> DataFrame:
    """Accepted records with their raw fields.

    Columns: file, offset, line, record, date, time, ip, raw, ts, keywords,
    and last_record (true for the line's final record).  With a ``path``, all
    parsed lines are written there, rejected ones under ``accepted=false``.
    """
    checked, columns = checked_search_lines(lines), ["file", "offset", "line", "_recs"]
    per_line = split_checked(checked, columns, path) if path else rows_where(checked, F.col("reason").isNull(), columns)
    recs = per_line.select("file", "offset", "line", F.inline("_recs"))
    return recs.select("file", "offset", "line", F.col("record").cast("int").alias("record"),
                       "date", "time", "ip", "raw", "ts", keyword_list(F.col("raw")).alias("keywords"),
                       "last_record")


def read_search_log(lines: DataFrame) -> DataFrame:
    """Typed search records of the accepted lines.

    Columns: file, offset, record (0-based in the line), ts (timestamp_ntz),
    ip (the address token as is) and keywords (the '+' pieces of the fourth
    token, empty pieces dropped; possibly empty).
    """
    checked = checked_search_lines(lines)
    recs = checked.select("file", "offset", F.inline(F.when(F.col("reason").isNull(), F.col("_recs"))))
    return recs.select("file", "offset", F.col("record").cast("int").alias("record"), "ts", "ip",
                       keyword_list(F.col("raw")).alias("keywords"))


def search_log_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected line with its first failing reason.

    ``token_count`` when the token count is not a multiple of four,
    otherwise ``bad_date`` or ``bad_time`` for the first failing field,
    records scanned in order and the date before the time.
    """
    failing = rows_where(_with_verdict(lines), ~F.col("_ok"), ["file", "offset", "line"])
    return rejected(checked_search_lines(failing))


def split_search_log(lines: DataFrame, path: str) -> DataFrame:
    """The records of ``read_search_log``, with the lines parsed once and written to ``path``.

    Records are stored under ``accepted=true``; rejected lines, with file,
    offset, line and reason, under ``accepted=false``.
    """
    ok = F.col("reason").isNull()
    # Blank lines have neither a record nor a reason.
    parsed = rows_where(checked_search_lines(lines), ~ok | (F.size("_recs") > 0), ["file", "offset", "line", "_recs", "reason"])
    rows = parsed.select(
        "file", "offset", F.when(~ok, F.col("line")).alias("line"), "reason", F.inline_outer(F.when(ok, F.col("_recs"))))
    kept = rows.select(
        "file", "offset", "line", "reason", F.col("record").cast("int").alias("record"), "ts", "ip",
        F.when(ok, keyword_list(F.col("raw"))).alias("keywords"), ok.alias("accepted"))
    kept.write.mode("overwrite").partitionBy("accepted").parquet(path)
    written = lines.sparkSession.read.schema(kept.schema).parquet(path)
    return written.where("accepted").select("file", "offset", "record", "ts", "ip", "keywords")
