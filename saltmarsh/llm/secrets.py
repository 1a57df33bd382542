"""Find secrets in every version of every file, scanning each distinct content once per rule.

Contents are addressed by their SHA-256. A ledger, kept as Parquet, records which content was
scanned by which version of which rule and what was found. A scan takes only the pairs that the
ledger lacks, appends them, and joins the findings back to every path that holds the content.

A finding is a span ``kind, start, end`` in code points, the end exclusive. The ledger lists the matches
of a text with the gap before each and their own length; running sums over the rows of all matches turn
them into places, so a text may hold any number of secrets.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltmarsh.llm.common import saved


@dataclasses.dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that don't overlap; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


# Group 0 is the whole match. Spans of equal start are listed in this order. In a run of one
# character class a minimum length can stand in the pattern; elsewhere a match that is too short
# still takes its place, so its length is judged afterwards.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
    Rule("key_block", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
)
SPANS = "array<struct<kind: string, version: int, start: int, end: int>>"
MATCHES = "array<struct<kind: string, version: int, place: int, gap: int, size: int, kept: boolean>>"
# Declared, so that a ledger whose first write was broken off reads as empty.
LEDGER = f"digest binary, scanned array<string>, matches {MATCHES}"


def _matches(text: Column, rule: Rule) -> Column:
    """The matches of one rule, in order, each with the number of characters since the one before."""
    found = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(1))
    secret = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(rule.group + 1)) if rule.group else found
    lengths = [F.transform(c, F.length) for c in (F.split(text, rule.pattern, -1), found, secret)]
    matches = F.slice(F.arrays_zip(*(x.alias(n) for x, n in zip(lengths, ("gap", "size", "own")))), F.lit(1), F.size(found))
    described = F.transform(matches, lambda m, i: F.struct(F.lit(rule.kind), F.lit(rule.version), i, m.gap, m.size, m.own >= rule.least))
    return F.when(text.rlike(rule.pattern), described.cast(MATCHES)).otherwise(F.array().cast(MATCHES))


def _label(rule: Rule) -> str:
    return f"{rule.kind}/{rule.version}"


def scan_contents(files: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the contents of ``files`` (``digest, content``) with the rules not yet applied to them.

    Returns all entries known afterwards: ``digest, scanned, matches``, where ``scanned`` lists the
    rule versions that an entry covers. New entries are appended to the Parquet folder ``ledger``.
    """
    spark, labels = files.sparkSession, [_label(r) for r in rules]
    known = spark.read.schema(LEDGER).parquet(ledger) if ledger and _exists(spark, ledger) else None
    if known is not None:
        done = known.select("digest", F.explode("scanned").alias("rule")).filter(F.col("rule").isin(labels)).distinct()
        complete = done.groupBy("digest").count().filter(F.col("count") == len(labels))
        files = files.join(complete, "digest", "left_anti")
    contents = files.groupBy("digest", "content").agg(F.lit(1).alias("one"))
    if known is None:
        contents = contents.withColumn("done", F.array().cast("array<string>"))
    else:
        contents = contents.join(done.groupBy("digest").agg(F.collect_set("rule").alias("done")), "digest", "left")
        contents = contents.withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
    text, nothing = F.col("content"), F.array().cast(MATCHES)
    matches = [F.when(F.array_contains("done", _label(r)), nothing).otherwise(_matches(text, r)) for r in rules]
    fresh = contents.select("digest", F.array_except(F.lit(labels), "done").alias("scanned"), F.concat(*matches).alias("matches"))
    if not ledger:
        return saved(fresh, "secret-ledger")
    fresh.write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def _exists(spark, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def find_secrets(
    files: DataFrame, path: str = "path", text: str = "text", ledger: str | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """The secrets in every row of ``files``, one row for each: ``path, digest, spans``.

    ``spans`` is an array of ``kind, version, start, end``, ordered by start and then as the rules
    are; it is empty where nothing was found. With a ``ledger`` folder only contents and rules that
    it doesn't list are scanned, and it grows by them. A NULL text counts as empty. Repeated rows
    and NULL paths stay; other columns are not read.
    """
    rows = files.select(F.col(path).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("content", 256)))
    entries = scan_contents(rows.select("digest", "content"), ledger, rules)
    current = F.lit([_label(r) for r in rules])
    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))))
    hits = entries.select("digest", F.explode("matches").alias("m")).select("digest", "m.*")
    # A broken-off run may have left an entry twice.
    hits = hits.filter(F.array_contains(current, F.concat_ws("/", "kind", "version"))).repartition("digest").distinct()
    so_far = Window.partitionBy("digest", "kind", "version").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = hits.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far).cast("int")).filter("kept")
    hits = hits.select("digest", F.struct("kind", "version", (F.col("end") - F.col("size")).alias("start"), "end").alias("s"))
    # The secrets of one text: as many as its length allows, however many paths hold it.
    listed = hits.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("s.start", order[F.col("s.kind")].alias("rule"), "s"))).alias("found"))
    found = rows.drop("content").join(listed, "digest", "left")
    return found.select("path", "digest", F.coalesce(F.col("found.s"), F.array().cast(SPANS)).alias("spans"))
