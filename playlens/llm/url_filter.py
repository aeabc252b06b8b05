"""Judge URLs by allow and block rules, fetched through their rarest token.

Every rule is a pattern with literal text.  It is indexed under the one of its
tokens that the judged URLs contain least often.  A URL looks up its own tokens and
meets only rules that share one with it, so a list of any length costs a URL a few
regular expressions.

The two kinds of rule:

- *Site rules* such as ``example.net/en/``: host and path prefix.  They fit the
  host, its subdomains and every path that starts alike.  The longest one wins.
- *Word rules* such as ``cheap-pills``: a phrase anywhere in host or path, between
  characters that are no letters or digits.  They decide where no site rule fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[^\p{L}\p{N}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _ascii_lower(column: Column) -> Column:
    return F.translate(column, _UPPER, _LOWER)


def _tokens(text: Column) -> Column:
    return F.filter(F.split(_ascii_lower(text), SEPARATORS), lambda token: token != "")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return _ascii_lower(F.coalesce(host, F.lit(""))), F.coalesce(path, F.lit(""))


def _patterns(rules: DataFrame) -> DataFrame:
    """Every rule with its regular expression and the tokens that a fitting URL must hold."""
    quoted = F.concat(F.lit(r"\Q"), F.replace("rule", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    site = F.col("kind") == "site"
    regex = F.when(site, F.concat(F.lit(r"^(?:[^/]*\.)?"), quoted)).otherwise(
        F.concat(F.lit(r"(?i)(?:^|[^\p{L}\p{N}])"), quoted, F.lit(r"(?:$|[^\p{L}\p{N}])")))
    # The last token of a path prefix may go on in the URL.
    whole = F.when(site, F.regexp_replace("rule", r"[\p{L}\p{N}]+$", "")).otherwise(F.col("rule"))
    return (rules.where("rule is not null and rule != ''").select("kind", "rule", "action").distinct()
            .select("kind", "rule", "action", regex.alias("regex"), _tokens(whole).alias("tokens")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per input row: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``word_rule``.

    ``rules`` has the columns ``kind`` (``site`` or ``word``), ``rule`` and ``action``.
    ``rule`` is the longest site rule that fits, ``word_rule`` the longest word rule;
    either may be null.  The verdict is the action of the first, else of the second,
    else ``default``.  Of one rule with two actions the later by name holds.  A null
    URL or one without ``://`` has an empty host and path, which no site rule fits.
    Other columns of ``pages`` are ignored, whatever their names.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("target", F.concat("host", "path"))
    # The empty token, which every URL holds, fetches rules without a token of their own.
    held = judged.select("target").distinct().select(
        "target", F.explode(F.array_distinct(F.concat(_tokens(F.col("target")), F.array(F.lit(""))))).alias("token"))
    patterns = _patterns(rules)
    own = patterns.select("kind", "rule", F.explode_outer("tokens").alias("token")).fillna("", ["token"]).distinct()
    seen = held.join(own.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    rarest = (own.join(seen, "token", "left").groupBy("kind", "rule")
              .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))
    index = patterns.drop("tokens").join(rarest, ["kind", "rule"])
    fitting = held.join(index, "token").where(F.expr("target rlike regex"))
    choice = F.struct(F.length("rule").alias("size"), "rule", "action")
    best = fitting.groupBy("target").agg(F.max(F.when(F.col("kind") == "site", choice)).alias("site"),
                                         F.max(F.when(F.col("kind") == "word", choice)).alias("word"))
    return judged.join(best, "target", "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("site.rule").alias("rule"),
        F.coalesce("site.action", "word.action", F.lit(default)).alias("verdict"),
        F.col("word.rule").alias("word_rule"))
