"""Page filtering by a tree of path templates per host.

Pages with known verdicts are those that a host and path rule covers, and those whose
host or own text says what they are. They judge other pages through the shape of their
paths: segments that vary from page to page become wildcards, sibling branches whose
known pages are alike share one template, and a template is rejected when most of its
known pages are bad, smoothed by the share of bad pages overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrolake.sources.staging import staged

#: (host and path, verdict): the longest rule that fits a page decides.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
         ("com/fr/", "allow"), ("com/de/", "block"))

#: Words within a host name that tell unwanted sites.
BAD_HOST_WORDS = ("casino", "betting", "bets", "poker", "pills", "viagra", "porn", "xxx", "ads", "track",
                  "replica", "payday")

#: A path segment is variable if it holds a number, a hash or a title of many words.
VARIABLE = r"^(\d+|[0-9a-f]{8,}|[^.]*\d[^.]*|([^-_.]+[-_]){3,}[^.]*)(\.\w+)?$"

#: Words in a page's text that tell unwanted pages; some words of hosts are too common in texts.
BAD_TEXT_WORDS = tuple(w for w in BAD_HOST_WORDS if w not in ("ads", "track", "replica", "bets"))

#: What a page doesn't show: scripts, styles and tags.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>"

SMOOTHING = 4.0  # weight of the overall share of bad pages, in pages
WILDCARD = "*"   # any variable segment
UNKNOWN = "?"    # any branch without known pages; no path holds a question mark

#: Chi-square value with one degree of freedom that equal shares exceed once in a hundred times.
UNLIKE = 6.635


def host_of(url: Column) -> Column:
    """The host of a URL with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL, up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules) -> Column:
    """The longest of ``rules`` that fits: its host or a subdomain, and its path's start."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_keys(host: Column, segments: Column) -> Column:
    """A key for each start of a path, from the host alone to the end, which counts as a last segment."""
    return F.aggregate(F.concat(segments, F.array(F.lit(""))), F.array(F.xxhash64(host)),
                       lambda keys, s: F.concat(keys, F.array(F.xxhash64(F.element_at(keys, -1), s))))


def _stands_apart() -> Column:
    """Whether a branch's known pages (``known``, ``bad``) are unlike those of its siblings.

    ``all_known`` and ``all_bad`` count the pages of all siblings, its own included. Siblings
    without known pages are no match, nor are such whose majority is of the other kind.
    """
    known, bad = F.col("known"), F.col("bad")
    other_known, other_bad = F.col("all_known") - known, F.col("all_bad") - bad
    good, other_good, n = known - bad, other_known - other_bad, F.col("all_known")
    gap = F.greatest(F.abs(bad * other_good - good * other_bad) - n / 2, F.lit(0.0))
    margins = known.cast("double") * other_known * F.col("all_bad") * (n - F.col("all_bad"))
    unlike = F.when(margins > 0, n * gap * gap / margins > UNLIKE).otherwise(False)
    return (known > 0) & ((other_known == 0) | unlike | ((bad > good) != (other_bad > other_good)))


def template_rates(paths: DataFrame) -> DataFrame:
    """Find the template of every distinct path and the smoothed share of its bad pages.

    ``paths`` has host, segments, pages, known and bad (counts). Returns host, ``path_key``
    (the last of :func:`path_keys`), template and ``rate``. A path belongs to its deepest
    branch that stands apart from its siblings; all others below that branch share its
    template. Paths that leave it through a branch without known pages have one of their
    own. All starts of all paths are counted at once, however long a path is.
    """
    counts = [F.sum(c).alias(c) for c in ("known", "bad")]
    keyed = paths.withColumn("keys", path_keys(F.col("host"), F.col("segments")))
    # One row for each start of each path.
    starts = keyed.select("host", F.element_at("keys", -1).alias("path_key"), "known", "bad", "keys",
                          F.posexplode("keys").alias("depth", "key")).withColumn(
        "above", F.get("keys", F.col("depth") - 1)).drop("keys")
    branches = staged(starts.groupBy("host", "depth", "key", "above").agg(*counts), "url-branches")
    parents = branches.select("host", F.col("depth") + 1, F.col("key"), F.col("known"), F.col("bad")).toDF(
        "host", "depth", "above", "all_known", "all_bad")
    # A branch that is its parent's only one is no split.
    alone = branches.groupBy("host", "depth", "above").agg((F.count("*") == 1).alias("alone"))
    marks = branches.join(parents, ["host", "depth", "above"]).join(alone, ["host", "depth", "above"]).where(
        ~F.col("alone")).select("host", "depth", "key", _stands_apart().alias("apart"),
                                (F.col("known") == 0).alias("unknown")).where("apart or unknown")
    found = starts.select("host", "path_key", "depth", "key").join(marks, ["host", "depth", "key"]).groupBy(
        "host", "path_key").agg(F.max(F.when(F.col("apart"), F.col("depth"))).alias("apart"),
                                F.max("unknown").alias("unknown"))
    depth = F.coalesce("apart", F.lit(0))
    template = F.concat(F.array_join(F.slice(F.concat("segments", F.array(F.lit(""))), F.lit(1), depth), "/"),
                        F.when(F.col("unknown"), "/" + UNKNOWN).otherwise(""))
    placed = staged(keyed.select("host", "segments", "known", "bad", F.element_at("keys", -1).alias("path_key")).join(
        found, ["host", "path_key"], "left").select("host", "path_key", "known", "bad", template.alias("template")),
        "url-templates")
    overall = placed.agg(*counts).first()
    prior = min(((overall["bad"] or 0) + 0.5) / ((overall["known"] or 0) + 1), 0.5)
    rates = placed.groupBy("host", "template").agg(
        ((F.sum("bad") + SMOOTHING * prior) / (F.sum("known") + SMOOTHING)).alias("rate"))
    return placed.join(rates, ["host", "template"]).select("host", "path_key", "template", "rate")


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", bad_words: tuple[str, ...] = BAD_HOST_WORDS,
               bad_text_words: tuple[str, ...] = BAD_TEXT_WORDS) -> DataFrame:
    """Allow or block every page by its URL.

    Returns the id column, host, path, rule (the deciding rule or null),
    template, rate (both null where a rule decides) and verdict. Without a
    rule, a page is blocked if its template's smoothed rate of bad pages
    exceeds one half, whatever is known of the page itself. A page is known to be
    bad by a rule or by words of its host or text, and known to be good by a rule or
    by a text without such words; a table without ``html_col`` has no texts.
    Null and malformed URLs have an empty host and path and form one template of
    their own. Repeated rows get the same verdict; an empty table gives no rows.
    """
    url, host, path = F.col(f"`{url_col}`"), F.col("host"), F.col("path")
    verdict = F.create_map(*[F.lit(x) for r in rules for x in r])[F.col("rule")] if rules \
        else F.lit(None).cast("string")
    shown = F.regexp_replace(F.col(f"`{html_col}`"), MARKUP, " ") if html_col in pages.columns \
        else F.lit(None).cast("string")
    told = F.when(F.trim(shown) != "", shown.rlike(rf"(?i)\b({'|'.join(bad_text_words)})\b"))
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    parsed = pages.select(F.col(f"`{id_col}`").alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                          told.alias("told")).select("*", matching_rule(host, path, rules).alias("rule")).select(
        "*", verdict.alias("ruled"),
        F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), WILDCARD).otherwise(s)).alias("segments"))
    named = F.arrays_overlap(F.split(host, r"[.\-]"), F.array(*[F.lit(w) for w in bad_words]))
    bad = F.when(F.col("ruled").isNotNull(), F.col("ruled") == "block").when(named, True).otherwise(F.col("told"))
    paths = staged(parsed.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count(bad).alias("known"), F.count_if(bad).alias("bad")), "url-paths")
    rates = staged(template_rates(paths), "url-rates")
    judged = parsed.drop("told").withColumn("path_key", F.element_at(path_keys(host, F.col("segments")), -1)).join(
        rates, ["host", "path_key"], "left")
    free = F.col("rule").isNull()
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.when(free, F.col("template")).alias("template"),
        F.when(free, F.col("rate")).alias("rate"),
        F.coalesce("ruled", F.when(F.col("rate") > 0.5, "block").otherwise("allow")).alias("verdict"))
